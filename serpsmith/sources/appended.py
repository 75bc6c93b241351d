"""Append-only Parquet tables."""

from __future__ import annotations

import secrets
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from serpsmith.sources import filesystem
from serpsmith.sources.tables import empty_table


@dataclass(frozen=True)
class AppendedTable:
    """An append-only table stored as a plain Parquet directory. Reads are empty until the first append."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    def read(self, partition_values: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        paths = [self.path] if filesystem.exists(self.spark, self.path) else []
        if paths and partition_values is not None:
            partition_dirs = {
                f"{self.partition_by}={value}" for value in partition_values
            }
            paths = [
                f"{self.path}/{name}"
                for name in filesystem.list_child_names(self.spark, self.path)
                if name in partition_dirs
            ]
        if not paths:
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def append(self, df: DataFrame) -> None:
        if self.partition_by:
            # Rebalance so that small partitions get one file and skewed ones are split across tasks.
            df = df.hint("rebalance", self.partition_by)
        # Appends share a staging directory by default, so this write would also commit files left by a
        # killed earlier job. A random attempt ID gives each append its own staging directory.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.parquet(self.path, mode="append", partitionBy=self.partition_by)
