"""Recurring reports built on the other pipelines: the weekly dashboard and the site audit scorecard."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serpsmith.functions.structured_data import entities
from serpsmith.operators import assets, markup, pages, search, traffic
from serpsmith.operators.periods import filter_by_period
from serpsmith.plans.speed import field_vitals_p75
from serpsmith.settings import DEFAULT_SETTINGS, Period, Settings
from serpsmith.sources.event_store import EventStore
from serpsmith.sources.search_store import SearchStore
from serpsmith.sources.tables import read_fetches, read_table
from serpsmith.sources.versioned import PartitionedTable, VersionedFolder
from serpsmith.workspace import (
    materialize,
    new_temp_path,
    release_materialized,
    write_concurrently,
)

_REPORT_SCHEMA = """
    report_date date, section string, item string, metric string, current_value double, comparison_value double"""
_TRACKED_METRICS = ("clicks", "impressions", "ctr", "position")


class Dashboard:
    """Stores events, search facts and one report snapshot per date. Late-arriving data never changes a snapshot."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings):
        self.spark, self.settings = spark, settings
        self.event_store = EventStore(spark, f"{root}/analytics")
        self.search_store = SearchStore(spark, f"{root}/search", settings.shop)
        self.reports = PartitionedTable(
            spark, f"{root}/reports", _REPORT_SCHEMA, "report_date"
        )

    def refresh(
        self,
        report_date: date,
        events: DataFrame,
        exports: DataFrame,
        watchlist: DataFrame,
        backdated: bool = False,
    ) -> None:
        """Incrementally load new rows and write the report for ``report_date``, unless it already exists.

        Each report stores a high watermark per source. The next load includes the watermark itself, since more rows
        may share that timestamp. A ``backdated`` report skips rows that arrived after its date. Loads are idempotent
        and the report is written last, so an interrupted refresh can safely be rerun.
        """
        existing_dates = sorted(map(date.fromisoformat, self.reports.partitions()))
        if report_date in existing_dates:
            return
        if existing_dates and report_date < existing_dates[-1]:
            raise ValueError(
                f"What arrived up to {existing_dates[-1]} is already loaded"
            )
        # Epoch microseconds, keyed by each source's arrival timestamp column.
        watermarks = json.loads(existing_dates and self.reports.latest().label or "{}")

        def load_incremental(
            store: EventStore | SearchStore, df: DataFrame, arrival_col: str
        ) -> None:
            if arrival_col in watermarks:
                df = df.filter(
                    F.col(arrival_col)
                    >= F.timestamp_micros(F.lit(watermarks[arrival_col]))
                )
            if backdated:
                df = df.filter(F.col(arrival_col) <= _end_of_day(report_date))
            if (
                new_watermark := df.agg(F.unix_micros(F.max(arrival_col))).first()[0]
            ) is not None:
                store.load(df)
                watermarks[arrival_col] = new_watermark

        write_concurrently(
            self.spark,
            partial(load_incremental, self.event_store, events, "received_at"),
            partial(load_incremental, self.search_store, exports, "exported_at"),
        )
        settings = replace(
            self.settings,
            calendar=replace(self.settings.calendar, report_date=report_date),
        )
        session_days = materialize(
            traffic.build_comparison_session_days(
                self.event_store.events.read(), settings
            ),
            "session-days",
        )
        report = self._report(settings, session_days, watchlist).withColumn(
            "report_date", F.lit(report_date)
        )
        self.reports.replace([report_date], report, json.dumps(watermarks))
        release_materialized(session_days)

    def _report(
        self, settings: Settings, session_days: DataFrame, watchlist: DataFrame
    ) -> DataFrame:
        calendar = settings.calendar
        facts = self.search_store.facts.read().filter("segment = 'Ecommerce'")

        def build_comparison_section(section: str, metrics: DataFrame) -> DataFrame:
            return metrics.select(
                F.lit(section), F.lit(""), "metric", "current_value", "previous_value"
            )

        def build_watchlist_section(
            section: str, kind: str, key_col: str, baseline: Period
        ) -> DataFrame:
            watched_keys = watchlist.filter(F.col("kind") == kind).select(
                F.col("watched").alias(key_col)
            )
            stack_args = ", ".join(
                f"'{name}', double(current_{name}), double(baseline_{name})"
                for name in _TRACKED_METRICS
            )
            metrics = search.compute_watchlist_metrics(
                facts, watched_keys, current=calendar.current_search, baseline=baseline
            )
            return metrics.select(
                F.lit(section),
                key_col,
                F.expr(f"stack({len(_TRACKED_METRICS)}, {stack_args})"),
            )

        sections = [
            build_comparison_section(
                "overview", traffic.compare_audience(session_days, settings)
            ),
            build_comparison_section(
                "conversion", traffic.compare_sales(session_days, settings)
            ),
            build_watchlist_section("urls", "url", "url", calendar.url_baseline),
            build_watchlist_section(
                "queries", "query", "search_query", calendar.stable_month
            ),
        ]
        return reduce(DataFrame.union, sections).toDF(
            "section", "item", "metric", "current_value", "comparison_value"
        )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    report_dates: Sequence[date] = (),
) -> DataFrame:
    """Load new events and search exports, write the four dashboard sections for each date, and return all reports.

    The dates default to the calendar's report date and the dates one and two weeks earlier. The latest report uses
    all available data; earlier reports use only the data that had arrived by their date.
    """
    dashboard = Dashboard(
        spark, work_dir or new_temp_path(spark, "dashboard"), settings
    )
    dates = sorted(
        report_dates
        or (
            settings.calendar.report_date - timedelta(weeks=weeks_ago)
            for weeks_ago in range(3)
        )
    )
    tables = [
        read_table(spark, data_dir, name)
        for name in ("web_events", "search_daily", "watchlist")
    ]
    for report_date in dates:
        dashboard.refresh(report_date, *tables, backdated=report_date < dates[-1])
    return dashboard.reports.read()


def site_audit_scorecard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Return each shop page's metadata, markup and speed issue counts, joined with its search metrics.

    A page is ``held_back`` if it has search impressions and its mobile LCP is rated worse than good. The scorecard
    and its underlying findings are written as a single version. The HTML is read once and shared by all audits.
    """
    shop = settings.shop
    extractors = {
        "links": pages.alternate_links,
        "entities": entities,
        "tags": assets.asset_tags,
    }
    parsed_pages = materialize(
        pages.extract_metadata(read_fetches(spark, data_dir), shop, **extractors),
        "crawl",
    )
    page_assets = materialize(
        assets.list_assets(parsed_pages.repartition("url"), keep_bare_pages=True),
        "assets",
    )
    # Audit name -> (findings DataFrame, per-page aggregate expressions).
    audits = {
        "metadata": (
            pages.detect_issues(parsed_pages, shop),
            ["count(*) AS metadata_issues"],
        ),
        "duplicates": (
            pages.find_duplicates(parsed_pages),
            ["count(*) AS duplicate_fields"],
        ),
        "alternates": (
            pages.check_alternates(parsed_pages, shop),
            ["count_if(verdict != 'ok') AS hreflang_errors"],
        ),
        "markup": (
            markup.audit_markup(
                parsed_pages.select("url", "page_type", "entities").repartition("url")
            ),
            [
                "count(*) AS markup_findings",
                "count_if(severity = 'high') AS high_markup_findings",
            ],
        ),
        "assets": (assets.audit_assets(page_assets), ["count(*) AS asset_issues"]),
        "blocking": (
            assets.count_render_blocking_assets(page_assets),
            ["sum(blocking_total) AS blocking_total"],
        ),
    }
    mobile_lcp = field_vitals_p75(spark, data_dir, settings).filter(
        "device = 'mobile' AND metric = 'LCP'"
    )
    facts = search.get_shop_facts(read_table(spark, data_dir, "search_daily"), shop)
    search_metrics = search.aggregate_search_metrics(
        filter_by_period(facts, "search_date", settings.calendar.current_search), "url"
    )
    lcp_threshold = next(
        thresholds.good for thresholds in settings.vitals if thresholds.metric == "LCP"
    )

    output = VersionedFolder(
        spark, f"{work_dir or new_temp_path(spark, 'audit')}/site_audit"
    )
    with output.next_version() as version:
        version_dir = output.path(version)
        write_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{version_dir}/{name}")
                for name, (df, _) in audits.items()
            ),
        )
        scorecard = parsed_pages.filter(
            ~F.col("url").contains(shop.blog_marker)
        ).select("url", "page_type")
        for name, (df, agg_exprs) in audits.items():
            findings = spark.read.schema(df.schema).parquet(f"{version_dir}/{name}")
            scorecard = scorecard.join(
                findings.groupBy("url").agg(*map(F.expr, agg_exprs)), "url", "left"
            )
        scorecard = (
            scorecard.fillna(0)
            .join(
                mobile_lcp.groupBy("url").agg(F.max("p75").alias("mobile_lcp")),
                "url",
                "left",
            )
            .join(
                search_metrics.select(
                    "url", "url_clicks", "impressions", "avg_position"
                ),
                "url",
                "left",
            )
            .fillna(0, ["url_clicks", "impressions"])
            .withColumn(
                "held_back",
                (
                    (F.col("impressions") > 0) & (F.col("mobile_lcp") >= lcp_threshold)
                ).eqNullSafe(True),
            )
        )
        scorecard.write.parquet(f"{version_dir}/scorecard")
    release_materialized(parsed_pages, page_assets)
    return spark.read.schema(scorecard.schema).parquet(f"{version_dir}/scorecard")


def _end_of_day(day: date) -> datetime:
    return datetime.combine(day, time.max, UTC)
