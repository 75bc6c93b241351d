"""Streaming jobs that process all available input files and return the updated tables.

With a ``work_dir``, later calls resume from the checkpoint and read only new files. To run a stream
continuously, call ``start`` on the classes in :mod:`serpsmith.streaming`. If event files are
``in_arrival_order``, old event IDs can be evicted, which keeps the state bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serpsmith.settings import DEFAULT_SETTINGS, Settings
from serpsmith.sources.tables import stream_table
from serpsmith.streaming.events import LiveBotAlerts, LiveFunnel, LiveSessions
from serpsmith.streaming.pages import LivePageIssues
from serpsmith.streaming.search import LiveSearchTotals
from serpsmith.workspace import new_temp_path


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    in_arrival_order: bool = False,
) -> DataFrame:
    """Return all sessions to date, handling duplicate and late-arriving events."""
    table = LiveSessions(
        spark, work_dir or new_temp_path(spark, "sessions"), settings, in_arrival_order
    )
    return table.catch_up(stream_table(spark, data_dir, "web_events"))


def stream_daily_funnel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    in_arrival_order: bool = False,
) -> DataFrame:
    """Return funnel event counts and revenue to date, by day and device."""
    table = LiveFunnel(
        spark, work_dir or new_temp_path(spark, "funnel"), settings, in_arrival_order
    )
    return table.catch_up(stream_table(spark, data_dir, "web_events"))


def stream_bot_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    in_arrival_order: bool = False,
) -> DataFrame:
    """Return the hours in which first visits matching the bot profile triggered an alert."""
    table = LiveBotAlerts(
        spark, work_dir or new_temp_path(spark, "alerts"), settings, in_arrival_order
    )
    return table.catch_up(stream_table(spark, data_dir, "web_events"))


def stream_search_totals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Return daily search totals for the blog and shop, handling late and restated exports."""
    table = LiveSearchTotals(
        spark, work_dir or new_temp_path(spark, "search"), settings
    )
    return table.catch_up(stream_table(spark, data_dir, "search_daily"))


def stream_page_issues(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Return each URL's metadata issues as of its latest fetch."""
    table = LivePageIssues(spark, work_dir or new_temp_path(spark, "issues"), settings)
    return table.catch_up(stream_table(spark, data_dir, "site_pages"))
