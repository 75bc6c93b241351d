"""Web analytics reports: audience, engagement, the conversion funnel and traffic anomalies.

Unless noted otherwise, reports exclude sessions that land on the blog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serpsmith.operators import anomalies, funnel, models, traffic
from serpsmith.operators.periods import filter_by_period
from serpsmith.operators.sessions import (
    LANDING_ATTRIBUTES,
    SESSION_KEY,
    filter_events_with_margin,
    build_session_spans,
    sessionize,
    exclude_blog_sessions,
)
from serpsmith.settings import DEFAULT_SETTINGS, Settings
from serpsmith.sources.event_store import EventStore
from serpsmith.sources.tables import read_table
from serpsmith.workspace import new_temp_path

_ORIGIN = ("device", "traffic_source", "browser", "country")


def web_event_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Load deduplicated events into daily partitions, quarantine invalid ones, and return counts of both."""
    store = EventStore(spark, work_dir or new_temp_path(spark, "events"))
    return store.load(read_table(spark, data_dir, "web_events"))


def web_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all sessions, including blog sessions, with duration, engagement and landing attributes."""
    return sessionize(read_table(spark, data_dir, "web_events"), settings).select(
        *SESSION_KEY,
        "session_end",
        "session_date",
        "duration_s",
        "event_count",
        "page_views",
        "is_new",
        "converted",
        "engaged",
        *LANDING_ATTRIBUTES,
        "segment",
    )


def overview_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare audience and engagement metrics between the current and previous periods."""
    return traffic.compare_audience(read_table(spark, data_dir, "web_events"), settings)


def conversion_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare revenue, units and conversion ratios between the current and previous periods."""
    return traffic.compare_sales(read_table(spark, data_dir, "web_events"), settings)


def funnel_steps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the current period's events at each funnel step to show drop-off."""
    period = settings.calendar.current
    events = filter_events_with_margin(
        read_table(spark, data_dir, "web_events"), period, settings.sessions
    )
    spans = exclude_blog_sessions(build_session_spans(events, settings, attributes=()))
    return funnel.count_funnel_steps(filter_by_period(spans, "event_date", period))


def audience_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count monthly users and sessions by device and overall, excluding the bot-inflated period."""
    sessions = exclude_blog_sessions(_sessions(spark, data_dir, settings, "device"))
    sessions = filter_by_period(
        sessions, "session_date", without=settings.calendar.spoiled
    )
    month = F.trunc("session_date", "month").alias("month_start")
    return traffic.compute_session_kpis(
        traffic.add_total_group(sessions, "device"), month, "device"
    ).select(
        "month_start",
        "device",
        "total_users",
        "new_users",
        "session_count",
        "sessions_per_user",
    )


def engagement_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute blog and shop engagement by traffic source and device, excluding the bot-inflated period."""
    sessions = _sessions(spark, data_dir, settings, "traffic_source", "device")
    sessions = filter_by_period(
        sessions, "session_date", without=settings.calendar.spoiled
    )
    group_cols = ("segment", "traffic_source", "device")
    return traffic.compute_session_kpis(sessions, *group_cols).select(
        *group_cols, "session_count", "engaged_sessions", *traffic.ENGAGEMENT_RATIOS
    )


def ecommerce_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily sales and conversion ratios by session traffic source."""
    spans = _load_shop_spans(spark, data_dir, settings, "traffic_source")
    return traffic.commerce_kpis(spans, "event_date", "traffic_source")


def traffic_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the current period's sessions by device, source, browser, city, landing page and event name."""
    dimensions = ("device", "traffic_source", "browser", "city", "landing_page")
    period = settings.calendar.current
    events = filter_events_with_margin(
        read_table(spark, data_dir, "web_events"),
        period,
        settings.sessions,
        first_visits=True,
    )
    spans = exclude_blog_sessions(build_session_spans(events, settings, dimensions))
    return traffic.aggregate_by_dimensions(
        filter_by_period(spans, "session_date", period), dimensions
    )


def checkout_abandonment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count sessions reaching each funnel step in order, and active versus passive cart abandonment."""
    return funnel.compute_session_funnel(
        _load_shop_spans(spark, data_dir, settings, "device", funnel_order=True)
    )


def checkout_completion_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the purchase probability of each recent checkout with a model trained on earlier ones."""
    spans = _load_shop_spans(spark, data_dir, settings, *_ORIGIN, funnel_order=True)
    checkouts = funnel.get_started_checkouts(spans, _ORIGIN)
    is_training = F.col("session_date") < settings.calendar.checkouts_scored_from
    return models.predict_completion(checkouts, _ORIGIN, is_training).select(
        *SESSION_KEY, "completed", "completion_probability"
    )


def rolling_users_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the dashboard's rolling distinct user count for each day, by device and overall."""
    sessions = exclude_blog_sessions(_sessions(spark, data_dir, settings, "device"))
    return traffic.estimate_rolling_users(sessions, settings.calendar.period_days)


def traffic_spike_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find runs of consecutive days with a spike in new users and compare their revenue with the baseline."""
    return anomalies.find_spike_episodes(
        exclude_blog_sessions(_sessions(spark, data_dir, settings))
    )


def traffic_anomaly_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare sessions in the configured spike period with baseline sessions, by landing attribute."""
    sessions = exclude_blog_sessions(
        _sessions(spark, data_dir, settings, *LANDING_ATTRIBUTES)
    )
    calendar = settings.calendar
    return anomalies.profile_spike(
        sessions, LANDING_ATTRIBUTES, calendar.spike, calendar.spoiled
    )


def bot_session_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all sessions, including blog sessions, with each bot signal and the ``is_bot`` flag."""
    sessions = _sessions(spark, data_dir, settings, *_ORIGIN)
    flagged = anomalies.flag_bots(sessions, settings.bots)
    return flagged.select(*SESSION_KEY, *anomalies.bot_signals(settings.bots), "is_bot")


def traffic_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster all sessions, including blog sessions, to find bots that the rule-based signals miss."""
    sessions = _sessions(spark, data_dir, settings, *_ORIGIN)
    return models.cluster_sessions(anomalies.flag_bots(sessions, settings.bots))


def _sessions(
    spark: SparkSession, data_dir: str, settings: Settings, *attributes: str
) -> DataFrame:
    return sessionize(read_table(spark, data_dir, "web_events"), settings, attributes)


def _load_shop_spans(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    *attributes: str,
    funnel_order: bool = False,
) -> DataFrame:
    events = read_table(spark, data_dir, "web_events")
    return exclude_blog_sessions(
        build_session_spans(events, settings, attributes, funnel_order)
    )
