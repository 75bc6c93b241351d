"""Materialize intermediate tables in the cluster's shared folder.

Results that are reused by several steps, or whose lineage would grow in a loop, are written as Parquet
under ``spark.checkpoint.dir``. They then survive executor loss, support column pruning, and give
Spark accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from serpsmith.sources import filesystem

Written = TypeVar("Written")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_local_folder: str | None = None
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def set_local_folder(folder: str | None) -> None:
    """Name the folder for single-machine sessions that set no ``spark.checkpoint.dir``. No cluster uses it."""
    global _local_folder
    _local_folder = folder


def needs_local_folder(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode with no checkpoint directory or fallback folder."""
    return _is_local(spark) and not (_get_checkpoint_dir(spark) or _local_folder)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors."""
    folder = _get_checkpoint_dir(spark) or _is_local(spark) and _local_folder
    if not folder:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    path = new_temp_path(spark, purpose)
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            fs, hadoop_path = filesystem.resolve_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it finishes instead of waiting for garbage collection.

    Peak disk usage for a chain of materialized steps is then that of the largest step, not the sum of all.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named aggregate metrics."""
    return write_with_metrics(
        rows, lambda observed: materialize(observed, purpose), **metrics
    )


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], Written], /, **metrics: Column
) -> tuple[Written, dict[str, Any]]:
    """Run ``write`` on ``rows`` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return write(rows.observe(observation, *metric_columns)), observation.get


def write_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes concurrently so that small ones do not leave the cluster idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        for future in [pool.submit(inherit_job_group(write)) for write in writes]:
            future.result()


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
