"""Read and write change sets as JSON Lines for the CMS loader, partitioned by resource type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD_SCHEMA = """
    resource_type string,
    resource_id bigint,
    languages array<struct<lang_id: int, new_title: string, new_meta: string, url_count: bigint>>"""


def write_change_set(changes: DataFrame, path: str) -> None:
    """Write one record per resource with its per-language changes. An empty string leaves a field unchanged."""
    # The array is bounded: a resource has at most one change per shop language.
    languages = F.expr(
        "sort_array(collect_list(struct(lang_id, new_title, new_meta, url_count)))"
    )
    records = changes.groupBy("resource_type", "resource_id").agg(
        languages.alias("languages")
    )
    records.write.partitionBy("resource_type").json(path)


def read_change_set(spark: SparkSession, path: str) -> DataFrame:
    """Read a change set and flatten it to one row per resource and language."""
    records = spark.read.schema(_RECORD_SCHEMA).json(path, mode="FAILFAST")
    return records.select("resource_type", "resource_id", F.inline("languages"))
