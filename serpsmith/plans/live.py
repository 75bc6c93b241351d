"""Live-mode wrappers for the publishing jobs, for schedulers that pass only a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serpsmith.plans import metadata


def publish_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending proposals and record the CMS responses in the master table."""
    return metadata.publish_live(spark, data_dir, live=True)


def metadata_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table from a crawl, then repair, generate, validate and publish."""
    return metadata.metadata_full_run(spark, data_dir, live=True)


def metadata_resume_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume and publish an interrupted, manually edited batch."""
    return metadata.metadata_resume_run(spark, data_dir, live=True)


def stage_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume and publish an interrupted batch, and count the rows per stage and outcome."""
    return metadata.stage_outcome_counts(spark, data_dir, live=True)
