"""Purge a site section, such as the blog, from the job's tables by URL pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def purge_urls(df: DataFrame, url_col: str, pattern: str) -> DataFrame:
    """Drop rows whose URL contains the literal pattern. All rows are kept if ``url_col`` does not exist."""
    return df.filter(~_purge_condition(df, url_col, pattern))


def count_purged(
    df: DataFrame, url_col: str, pattern: str, *group_by: str
) -> DataFrame:
    """Count the rows that :func:`purge_urls` removes and keeps, in total or per group."""
    should_purge = _purge_condition(df, url_col, pattern)
    return df.groupBy(*group_by).agg(
        F.count("*").alias("rows_before"),
        F.count_if(should_purge).alias("rows_removed"),
        F.count_if(~should_purge).alias("rows_kept"),
    )


def contains_pattern(url_col: str, pattern: str) -> Column:
    """Check whether the URL contains the literal, case-sensitive pattern. Null URLs evaluate to false."""
    return F.coalesce(F.col(url_col).contains(pattern), F.lit(False))


def validate_pattern(pattern: str) -> None:
    if not pattern:
        raise ValueError("An empty pattern would purge every row")


def _purge_condition(df: DataFrame, url_col: str, pattern: str) -> Column:
    validate_pattern(pattern)
    return contains_pattern(url_col, pattern) if url_col in df.columns else F.lit(False)
