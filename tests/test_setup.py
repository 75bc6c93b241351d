"""Tests for settings, the shared folder, the CLI, and running every job on empty tables."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from serpsmith import cli, workspace
from serpsmith.plans.metadata_job import JobInputs, MetadataJob
from serpsmith.settings import DEFAULT_SETTINGS, Period, Shop, load_settings
from serpsmith.sources.schemas import TABLE_SCHEMAS
from tests.helpers import assert_rows, records, write_tables

EXAMPLE_SETTINGS = str(Path(__file__).parents[1] / "examples" / "shop.toml")
JOB_DOCS = Path(__file__).parents[1] / "docs" / "jobs.md"
# Row counts of the reports that return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "overview_report": 9,
    "conversion_report": 7,
    "funnel_steps": 5,
    "url_pattern_purge": 1,
    "crawl_issue_summary": 1,
    "dashboard_refresh": 3 * (9 + 7),
}


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.mark.parametrize("name", cli.get_jobs())
def test_job_handles_empty_tables_and_returns_documented_schema(spark, no_rows, name):
    result_df = cli.get_jobs()[name](spark, no_rows)
    assert len(records(result_df)) == FIXED_ROW_COUNTS.get(name, 0)
    documented_schema = re.search(
        rf"### {name}\n.*?- Returns `(.*?)`", JOB_DOCS.read_text("utf-8"), re.DOTALL
    )[1]
    assert ", ".join(map(" ".join, result_df.dtypes)) == documented_schema


def test_loads_settings_from_file(tmp_path):
    settings = load_settings(EXAMPLE_SETTINGS)
    assert settings.shop.home_urls == [
        "https://maps.example/en/",
        "https://maps.example/fr/",
    ]
    assert settings.calendar.current_search == Period(
        date(2026, 6, 24), date(2026, 6, 27)
    )
    assert settings.sessions == DEFAULT_SETTINGS.sessions
    (tmp_path / "typo.toml").write_text("[shop]\nnmae = 'x'")
    with pytest.raises(ValueError, match="nmae"):
        load_settings(str(tmp_path / "typo.toml"))


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = workspace.materialize(spark.range(1), "probe").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_local_session_falls_back_to_local_folder(monkeypatch):
    def resolve_shared_folder(master: str) -> str:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return workspace.get_shared_folder(
            SimpleNamespace(sparkContext=context, conf={})
        )

    monkeypatch.setattr(workspace, "_local_folder", None)
    with pytest.raises(RuntimeError):
        resolve_shared_folder("local[2]")
    workspace.set_local_folder("/scratch")
    assert resolve_shared_folder("local[2]") == "/scratch"
    with pytest.raises(RuntimeError):
        resolve_shared_folder("yarn")


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = workspace.materialize(spark.range(1), "released")
    workspace.release_materialized(external_df, materialized_df)
    assert external_df.count() == 1 and not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("released-*")
    )


def test_cli_lists_and_runs_jobs(spark, data_root, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "funnel_steps" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "run",
                "funnel_steps",
                "--data",
                str(data_root / "sf0.001"),
                "--out",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_metadata_job_runs_on_files_with_custom_shop_settings(spark, no_rows, tmp_path):
    (tmp_path / "menu_fr.html").write_text(
        '<ul id="departments"><li><a href="/fr/4-atlas">ATLAS</a></li></ul>'
    )
    (tmp_path / "page_titles_missing.csv").write_text(
        "Address\nhttps://maps.example/fr/4-atlas/\n/en/5-globes\n"
    )
    work_dir = str(tmp_path / "work")
    command = [
        "metadata",
        "--data",
        no_rows,
        "--work",
        work_dir,
        "--settings",
        EXAMPLE_SETTINGS,
    ]
    assert (
        cli.main([*command, "--menus", str(tmp_path), "--exports", str(tmp_path)]) == 0
    )
    master_df = MetadataJob(spark, work_dir, JobInputs(), Shop()).current_master()
    expected = [
        ("fr", "Atlas - Old Map Room, cartes et atlas anciens", "pending"),
        ("en", "", "pending"),
    ]
    assert_rows(master_df.select("lang", "new_title", "status"), expected)
    assert cli.main([*command, "--stage", "validation"]) == 0
