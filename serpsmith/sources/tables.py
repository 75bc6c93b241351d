"""Batch and streaming readers for a directory that stores each input table as ``<name>.parquet``.

A table may be a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serpsmith.functions.arrow import set_default_batch_size
from serpsmith.sources import filesystem
from serpsmith.sources.schemas import TABLE_SCHEMAS
from serpsmith.sources.sizes import estimate_size_bytes

# Spark's minimum input split size.
SPLIT_BYTES = 4 << 20
# Caps the broadcast at about 10 MB. Superseded fetches of any remaining URLs are dropped after parsing.
MAX_REFETCHED_URLS = 100_000


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return filesystem.exists(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``cms_resources`` for XML parsing in Python, using small Arrow batches."""
    set_default_batch_size(spark)
    return _repartition_for_parsing(
        read_table(spark, data_dir, "cms_resources"), "resource_id"
    )


def read_fetches(
    spark: SparkSession, data_dir: str, all_fetches: bool = False
) -> DataFrame:
    """Read ``site_pages`` for HTML parsing in Python, using small Arrow batches.

    Unless ``all_fetches`` is set, most superseded fetches are filtered out to avoid unnecessary
    parsing. The latest fetch of each URL is always included.
    """
    set_default_batch_size(spark)
    fetches = read_table(spark, data_dir, "site_pages")
    return _repartition_for_parsing(
        fetches if all_fetches else _drop_superseded_fetches(fetches), "fetch_id"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream that picks up new files as they arrive."""
    path = f"{data_dir}/{name}.parquet"
    if filesystem.is_file(spark, path):
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(path)


def _repartition_for_parsing(documents: DataFrame, key: str) -> DataFrame:
    """Repartition a table whose scan would leave most cores idle. This affects parallelism only, not the results.

    Markup compresses so well that a single input split can take many seconds to parse.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    has_few_splits = 2 * estimate_size_bytes(documents) < parallelism * SPLIT_BYTES
    return documents.repartition(parallelism, key) if has_few_splits else documents


def _drop_superseded_fetches(fetches: DataFrame) -> DataFrame:
    """Drop older fetches of the most frequently fetched URLs, identified from ``url`` and ``fetched_at`` alone."""
    url_hash = F.sha2("url", 256)
    refetched_urls = (
        fetches.groupBy(url_hash.alias("page"))
        .agg(F.count("*").alias("fetch_count"), F.max("fetched_at").alias("newest"))
        .filter("fetch_count > 1")
        .orderBy(F.desc("fetch_count"))
        .limit(MAX_REFETCHED_URLS)
    )
    is_superseded = (url_hash == F.col("page")) & (
        F.col("fetched_at") < F.col("newest")
    )
    return fetches.join(F.broadcast(refetched_urls), is_superseded, "left_anti")
