"""Reader for navigation menus stored as one HTML file per language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_menu_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the UTF-8 ``menu_<lang>.html`` files in a directory into a menus DataFrame.

    ``menu_id`` is only used to order menus within a language, so it is always 1.
    """
    return spark.read.text(
        directory, wholetext=True, pathGlobFilter="menu_*.html"
    ).select(
        F.lit(1).cast("bigint").alias("menu_id"),
        F.regexp_extract("_metadata.file_name", r"menu_(.*)\.html", 1).alias("lang"),
        F.col("value").alias("html"),
    )
