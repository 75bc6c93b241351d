"""Page speed audits: real-user field data, lab measurements and performance issues in the HTML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serpsmith.functions.dates import instant_in
from serpsmith.operators import assets, speed
from serpsmith.operators.periods import filter_by_period
from serpsmith.operators.pruning import filter_by_keys
from serpsmith.operators.sessions import (
    filter_events_with_margin,
    sessionize,
    exclude_blog_sessions,
)
from serpsmith.settings import DEFAULT_SETTINGS, Settings
from serpsmith.sources.tables import read_fetches, read_table


def page_assets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract every script, link and image from the current pages, with their performance-related attributes."""
    return assets.extract_assets(read_fetches(spark, data_dir))


def asset_findings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find images and web fonts that slow page loads, resolving placeholders to the actual image URL."""
    return assets.audit_assets(page_assets(spark, data_dir, settings))


def render_blocking_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the render-blocking stylesheets and scripts on each current page."""
    assets_df = assets.extract_assets(
        read_fetches(spark, data_dir), keep_bare_pages=True
    )
    return assets.count_render_blocking_assets(assets_df)


def page_weight(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute total, uncached and non-WebP image bytes per tested page and device."""
    return speed.compute_page_weight(read_table(spark, data_dir, "lab_runs")).select(
        "url",
        "device",
        "run_id",
        "request_count",
        "total_bytes",
        "uncached_bytes",
        "non_webp_image_bytes",
        "same_payload",
    )


def top_asset_offenders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top three assets by size and the top three by blocking time per tested page and device."""
    return speed.rank_costliest_assets(read_table(spark, data_dir, "lab_runs"))


def lab_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the median lab score and timings by page type (home, category, product) and device."""
    return speed.pivot_lab_results(read_table(spark, data_dir, "lab_runs"))


def lab_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rate each timing of a page's latest lab run as good, needs improvement or poor, using per-device thresholds."""
    return speed.rate_lab_runs(read_table(spark, data_dir, "lab_runs"), settings.lab)


def field_vitals_p75(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute p75 per page, device and metric, falling back to the origin's p75 for pages with too few samples."""
    return speed.compute_page_percentiles(
        _load_field_samples(spark, data_dir, settings)
    )


def vitals_assessment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rate each field metric per origin and device, and give the overall Core Web Vitals assessment."""
    return speed.assess_vitals(
        _load_field_samples(spark, data_dir, settings, by_page=False), settings.vitals
    )


def rolling_vitals_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate rolling percentiles of the field metrics for each day, to track the effect of fixes."""
    samples = speed.clean_samples(
        read_table(spark, data_dir, "vitals_samples").drop("url")
    )
    return speed.compute_rolling_percentiles(
        samples, settings.calendar.field_vitals.days
    )


def lab_field_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each page's lab measurements with real-user field data."""
    runs = read_table(spark, data_dir, "lab_runs")
    return speed.compare_lab_with_field(
        runs, _load_field_samples(spark, data_dir, settings, by_page=False)
    )


def speed_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per tested page and device with lab results, page weight, field assessment and issue counts."""
    runs = read_table(spark, data_dir, "lab_runs")
    fetches = filter_by_keys(read_fetches(spark, data_dir), runs.select("url"))
    return speed.audit_speed(
        speed.compute_page_weight(runs),
        vitals_assessment(spark, data_dir, settings),
        assets.count_performance_issues(
            assets.extract_assets(fetches, keep_bare_pages=True)
        ),
    )


def shared_asset_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the pages and recent page views using each stylesheet, script and image, and join its lab transfer cost."""
    events = read_table(spark, data_dir, "web_events").filter(
        instant_in("event_ts", settings.calendar.current)
    )
    page_views = (
        events.filter("event_name = 'page_view' AND user_id IS NOT NULL")
        .select("event_id", "page_url")
        .distinct()
    )
    asset_usage = assets.compute_asset_usage(
        page_assets(spark, data_dir, settings), page_views, settings.shop
    )
    return asset_usage.join(
        speed.aggregate_asset_transfers(read_table(spark, data_dir, "lab_runs")),
        "asset_url",
        "left",
    )


def bounce_by_speed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare session bounce and conversion rates by the landing page's LCP rating."""
    period = settings.calendar.field_vitals
    events = filter_events_with_margin(
        read_table(spark, data_dir, "web_events"), period, settings.sessions
    )
    sessions = exclude_blog_sessions(
        sessionize(events, settings, ["landing_page", "device"])
    )
    sessions = filter_by_period(sessions, "session_date", period)
    samples = _load_field_samples(spark, data_dir, settings, "LCP")
    lcp_thresholds = next(
        thresholds for thresholds in settings.vitals if thresholds.metric == "LCP"
    )
    rates = speed.compute_bounce_rate_by_speed(
        sessions, speed.compute_page_percentiles(samples), lcp_thresholds
    )
    return rates.withColumnRenamed("rating", "lcp_rating")


def _load_field_samples(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    *only: str,
    by_page: bool = True,
) -> DataFrame:
    samples = read_table(spark, data_dir, "vitals_samples")
    if only:
        samples = samples.filter(samples["metric"].isin(*only))
    return speed.clean_samples(
        samples if by_page else samples.drop("url"), settings.calendar.field_vitals
    )
