from __future__ import annotations

import os
import random
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from serpsmith.session import session_builder
from tests import odd_tables
from tests.helpers import load, session_settings, write_tables

TABLE_SETS = os.environ.get("TEST_TABLE_SETS", "odd").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session with one task retry and a non-UTC time zone to expose time-zone-dependent results."""
    session = (
        session_builder()
        .master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=TABLE_SETS)
def data_dir(request: pytest.FixtureRequest, data_root: Path) -> str:
    """Return the directory of each sample dataset selected by ``TEST_TABLE_SETS``."""
    return _resolve_sample_dataset(data_root, request.param)


@pytest.fixture(scope="session", params=[*TABLE_SETS, "generated"])
def any_dir(
    request: pytest.FixtureRequest, spark, data_root: Path, tmp_path_factory
) -> str:
    """Return the directory of each selected sample dataset, plus one with synthetic page, search and speed data."""
    if request.param != "generated":
        return _resolve_sample_dataset(data_root, request.param)
    rng = random.Random(2)
    return write_tables(
        tmp_path_factory.mktemp("generated"),
        web_events=load(str(data_root / "sf0.001"), "web_events"),
        site_pages=odd_tables.site_pages(rng),
        **odd_tables.make_search_tables(rng),
        **odd_tables.make_speed_tables(rng),
    )


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def _resolve_sample_dataset(root: Path, name: str) -> str:
    """Return a dataset's path. ``odd`` is ``sf0.01`` plus nulls and duplicates; if missing, ``sf0.01`` is used."""
    return str(
        root / ("sf0.01" if name == "odd" and not (root / name).exists() else name)
    )
