"""Search performance reports. Blog URLs are excluded everywhere except in the fact load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serpsmith.operators import keywords, models, pages, search
from serpsmith.operators.master import issue_rows
from serpsmith.operators.periods import filter_by_period
from serpsmith.operators.sessions import (
    NOT_SET,
    filter_events_with_margin,
    sessionize,
    exclude_blog_sessions,
)
from serpsmith.settings import DEFAULT_SETTINGS, Settings
from serpsmith.sources.search_store import SearchStore
from serpsmith.sources.tables import read_fetches, read_table
from serpsmith.workspace import new_temp_path


def search_fact_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert the search export into the web search fact table and return that table."""
    store = SearchStore(
        spark, work_dir or new_temp_path(spark, "search"), settings.shop
    )
    store.load(read_table(spark, data_dir, "search_daily"))
    return store.facts.read().drop("exported_at")


def search_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate clicks, impressions, CTR, average position and query count by URL and month."""
    month = F.trunc("search_date", "month").alias("month_start")
    return search.aggregate_search_metrics(
        _load_facts(spark, data_dir, settings), "url", month
    ).drop("fact_count")


def tracked_url_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each watchlist URL's current-period metrics with the URL baseline month."""
    return search.compute_watchlist_metrics(
        _load_facts(spark, data_dir, settings),
        _load_watchlist(spark, data_dir, "url", "url"),
        current=settings.calendar.current_search,
        baseline=settings.calendar.url_baseline,
    )


def tracked_query_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each watchlist query's current-period metrics with the last stable month."""
    return search.compute_watchlist_metrics(
        _load_facts(spark, data_dir, settings),
        _load_watchlist(spark, data_dir, "query", "search_query"),
        current=settings.calendar.current_search,
        baseline=settings.calendar.stable_month,
    )


def best_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top 100 URLs and top 100 queries by average position in the current period."""
    return search.rank_by_position(_load_current_facts(spark, data_dir, settings))


def search_opportunities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the current period's pages in three opportunity classes: ``invisible``, ``low_ctr`` and ``low_exposure``."""
    return search.find_opportunities(_load_current_facts(spark, data_dir, settings))


def click_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of search clicks per URL, cumulatively by rank, and per page type."""
    return search.compute_click_concentration(
        _load_facts(spark, data_dir, settings), settings.shop
    )


def query_cannibalisation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find queries for which multiple shop pages compete in search results."""
    return search.find_cannibalisation(
        _load_facts(spark, data_dir, settings), settings.shop
    )


def metadata_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the CTR lift of pages with published metadata, using the remaining pages as a control group."""
    return search.measure_impact(
        read_table(spark, data_dir, "master_urls"),
        _load_facts(spark, data_dir, settings),
        before=settings.calendar.stable_month,
        after=settings.calendar.current_search,
    )


def repair_priority(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank pages with metadata issues for editorial review, by descending impressions."""
    issues = issue_rows(read_table(spark, data_dir, "crawl_issues"))
    return search.prioritise_repairs(
        issues, _load_current_facts(spark, data_dir, settings), settings.shop
    )


def landing_page_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each page's search metrics with its landing sessions and their revenue over the same period."""
    period = settings.calendar.current_search
    events = filter_events_with_margin(
        read_table(spark, data_dir, "web_events"), period, settings.sessions
    )
    sessions = exclude_blog_sessions(sessionize(events, settings, ["landing_page"]))
    sessions = filter_by_period(sessions, "session_date", period).filter(
        F.col("landing_page") != NOT_SET
    )
    return search.compute_landing_page_value(
        _load_current_facts(spark, data_dir, settings), sessions, settings.shop
    )


def expected_ctr_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the expected CTR and click gap of each recent fact at its position, training on earlier facts."""
    facts = _load_facts(spark, data_dir, settings).filter("impressions > 0")
    is_training = F.col("search_date") < settings.calendar.current.first
    return models.predict_ctr(
        facts.filter(is_training), facts.filter(~is_training)
    ).select("row_id", "url", "url_clicks", "impressions", "expected_ctr", "click_gap")


def keyword_gap_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how well each page's title and description cover its search terms, and suggest a keyword to add."""
    metadata = pages.extract_metadata(read_fetches(spark, data_dir), settings.shop)
    return keywords.find_keyword_gaps(metadata, _load_facts(spark, data_dir, settings))


def _load_facts(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return search.get_shop_facts(
        read_table(spark, data_dir, "search_daily"), settings.shop
    )


def _load_current_facts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return filter_by_period(
        _load_facts(spark, data_dir, settings),
        "search_date",
        settings.calendar.current_search,
    )


def _load_watchlist(
    spark: SparkSession, data_dir: str, kind: str, column: str
) -> DataFrame:
    entries = read_table(spark, data_dir, "watchlist").filter(F.col("kind") == kind)
    return entries.select(F.col("watched").alias(column))
