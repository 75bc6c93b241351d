"""Audience, engagement and sales metrics.

Ratios and distinct user counts are non-additive, so each function recomputes them at the requested grain.
A ratio with a zero denominator is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.functions.dates import day_in, instant_in
from serpsmith.operators.periods import compare_periods, explode_trailing_windows
from serpsmith.operators.sessions import (
    SESSION_KEY,
    is_session_days_table,
    filter_events_with_margin,
    over_session_window,
    session_days,
    build_session_spans,
    sessionize,
    exclude_blog_sessions,
)
from serpsmith.settings import Settings
from serpsmith.sources.schemas import ALL_LABEL

ENGAGEMENT_RATIOS = (
    "engagement_rate",
    "bounce_rate",
    "events_per_session",
    "mean_duration_s",
)
# 2^15 buckets give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def compute_session_kpis(sessions: DataFrame, *by: Column | str) -> DataFrame:
    """Compute user, session, engagement and bounce metrics per group."""
    return sessions.groupBy(*by).agg(
        F.expr("count(DISTINCT user_id) AS total_users"),
        F.expr("count_if(is_new) AS new_users"),
        F.expr("count(*) AS session_count"),
        F.expr("try_divide(count(*), count(DISTINCT user_id)) AS sessions_per_user"),
        F.expr("count_if(engaged) AS engaged_sessions"),
        F.expr("try_divide(count_if(engaged), count(*)) AS engagement_rate"),
        F.expr("try_divide(count_if(NOT engaged), count(*)) AS bounce_rate"),
        F.expr("avg(event_count) AS events_per_session"),
        F.expr("avg(duration_s) AS mean_duration_s"),
    )


def commerce_kpis(activity: DataFrame, *by: Column | str) -> DataFrame:
    """Compute revenue, units and conversion ratios per group of spans or sessions.

    Purchases count units while views and cart additions count events, and users are not tracked across
    funnel steps, so a ratio may exceed 1.
    """
    totals = activity.groupBy(*by).agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        *(
            F.sum(name).alias(name)
            for name in ("units_purchased", "item_views", "cart_additions")
        ),
    )
    return totals.selectExpr(
        "*",
        "try_divide(cart_additions, item_views) AS cart_per_view",
        "try_divide(units_purchased, cart_additions) AS purchase_per_cart",
        "try_divide(units_purchased, item_views) AS purchase_per_view",
    )


def build_comparison_session_days(events: DataFrame, settings: Settings) -> DataFrame:
    """Build the session-days table that :func:`compare_audience` and :func:`compare_sales` accept instead of events."""
    both_periods = settings.calendar.current.with_previous()
    days = session_days(
        filter_events_with_margin(
            events, both_periods, settings.sessions, first_visits=True
        ),
        settings,
    )
    # A whole session is attributed to its start date, and a sale to its event date.
    return exclude_blog_sessions(days).filter(
        instant_in("session_start", both_periods) | day_in("event_date", both_periods)
    )


def compare_audience(events: DataFrame, settings: Settings) -> DataFrame:
    """Compare the shop's :func:`compute_session_kpis` for the current and previous periods, one row per metric."""

    def compute_kpis(sessions: DataFrame, key: str) -> DataFrame:
        return compute_session_kpis(sessions, key).withColumnRenamed(
            "session_count", "sessions"
        )

    period = settings.calendar.current
    if not is_session_days_table(events):
        events = filter_events_with_margin(
            events, period.with_previous(), settings.sessions, first_visits=True
        )
    return compare_periods(
        exclude_blog_sessions(sessionize(events, settings, attributes=())),
        "session_date",
        period,
        compute_kpis,
        totals=("total_users", "new_users", "sessions", "engaged_sessions"),
        ratios=("sessions_per_user", *ENGAGEMENT_RATIOS),
    )


def compare_sales(events: DataFrame, settings: Settings) -> DataFrame:
    """Compare the shop's :func:`commerce_kpis` for the current and previous periods, one row per metric."""
    period = settings.calendar.current
    if not is_session_days_table(events):
        events = filter_events_with_margin(
            events, period.with_previous(), settings.sessions
        )
        events = build_session_spans(events, settings, attributes=())
    return compare_periods(
        exclude_blog_sessions(events),
        "event_date",
        period,
        commerce_kpis,
        totals=("revenue", "units_purchased", "item_views", "cart_additions"),
        ratios=("cart_per_view", "purchase_per_cart", "purchase_per_view"),
    )


def add_total_group(df: DataFrame, column: str) -> DataFrame:
    """Duplicate each row with ``column`` set to ``(all)``, so that grouping by it also yields a total."""
    return df.withColumn(column, F.explode(F.array(column, F.lit(ALL_LABEL))))


def aggregate_by_dimensions(spans: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count sessions, new users and events per value of each session dimension, and per event name."""
    per_event_name = (
        spans.groupBy(*SESSION_KEY, *dimensions, "event_name")
        .agg(
            F.sum("event_count").alias("events"),
            F.bool_or("opens_session").alias("stands_for_session"),
            F.bool_or("is_earliest_visit").alias("is_new"),
        )
        .withColumn("is_new", over_session_window("bool_or(is_new)"))
    )
    # A session has one row per event name. For session dimensions, count only one of them to avoid double counting.
    counts_as_session = "(stands_for_session OR dimension = 'event_name')"
    return (
        per_event_name.unpivot(
            ["is_new", "stands_for_session", "events"],
            [*dimensions, "event_name"],
            "dimension",
            "dimension_value",
        )
        .groupBy("dimension", "dimension_value")
        .agg(
            F.expr(f"count_if({counts_as_session}) AS session_count"),
            F.expr(f"count_if({counts_as_session} AND is_new) AS new_users"),
            F.sum("events").alias("event_count"),
        )
    )


def estimate_rolling_users(sessions: DataFrame, days: int) -> DataFrame:
    """Count sessions and approximate distinct users over a trailing window of ``days``, per device and overall.

    Each day's users are aggregated into a small HyperLogLog sketch, and each window unions its daily sketches.
    """
    daily_sketches = sessions.groupBy("session_date", "device").agg(
        F.count("*").alias("sessions"),
        F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
    )
    return (
        add_total_group(
            explode_trailing_windows(daily_sketches, "session_date", days), "device"
        )
        .groupBy("end_date", "device")
        .agg(
            F.sum("sessions").alias("session_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )
