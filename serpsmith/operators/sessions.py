"""Sessionize analytics events with one wide scan and one skew-resistant shuffle.

The unit of work is a *span*: events with the same user and event name that are guaranteed to fall in one
session. For nearly all users each event is its own span, and the shuffle co-locates them by user. Events of
hot users, such as an in-store terminal or a bot, are salted across all tasks in the same shuffle
and pre-aggregated into one span per event name and time slot. The number of slots bounds the rows
left to co-locate for such a user: at most 48 half-hour slots per day.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serpsmith.functions.dates import (
    SECONDS_PER_DAY,
    day_in,
    instant_in,
    seconds_between,
    time_bucket,
    utc_day,
)
from serpsmith.functions.urls import ECOMMERCE, classify_content_segment
from serpsmith.operators.skew import (
    find_hot_keys,
    join_lookup,
    repartition_and_split_hot_keys,
)
from serpsmith.settings import Period, SessionRules, Settings
from serpsmith.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

NOT_SET = "(not set)"
SESSION_KEY = ("user_id", "session_start")
# Attributes a session can inherit from its first event, in addition to the content segment.
LANDING_ATTRIBUTES = (
    "landing_page",
    "device",
    "traffic_source",
    "browser",
    "country",
    "city",
)
# Sort keys of a span's first and last event. The event ID breaks timestamp ties.
FIRST_EVENT = "struct(event_ts, event_id)"
LAST_EVENT = "struct(last_ts AS event_ts, last_id AS event_id)"
# Per-session reference events that the other funnel steps are compared against.
FUNNEL_MARKS = {
    "first_view": f"min(if(event_name = 'view_item', {FIRST_EVENT}, NULL))",
    "first_checkout": f"min(if(event_name = 'begin_checkout', {FIRST_EVENT}, NULL))",
    "last_purchase": f"max(if(event_name = 'purchase', {LAST_EVENT}, NULL))",
}

# Users with more events than this are treated as hot keys and pre-aggregated before partitioning by user.
BUSY_USER_EVENTS = 20_000
_SLOTS_PER_MARGIN = 48
_USABLE = "user_id IS NOT NULL AND event_name != ''"

# Additive measures that each span contributes to its session. The optimizer prunes those a job does not use.
_AMOUNTS = {
    "first_visits": "if(event_name = 'first_visit', event_count, 0)",
    "page_views": "if(event_name = 'page_view', event_count, 0)",
    "item_views": "if(event_name = 'view_item', event_count, 0)",
    "cart_additions": "if(event_name = 'add_to_cart', event_count, 0)",
    "cart_removals": "if(event_name = 'remove_from_cart', event_count, 0)",
    "checkouts": "if(event_name = 'begin_checkout', event_count, 0)",
    "purchases": "if(event_name = 'purchase', event_count, 0)",
    "units_purchased": "if(event_name = 'purchase', coalesce(quantity, 0), 0)",
    "revenue": "if(event_name = 'purchase', coalesce(revenue, 0), 0)",
}


def filter_events_with_margin(
    events: DataFrame, period: Period, rules: SessionRules, first_visits: bool = False
) -> DataFrame:
    """Filter events so that every session overlapping the period is the same as when built from the full table.

    Keeps the period's events plus a margin on either side, using a filter that is pushed down to the scan. A session
    can only cross a margin if its user is active in every slot of it, so those few users keep their
    full history. With ``first_visits``, all ``first_visit`` events are kept too, as ``is_new`` depends on them.
    Stored events are filtered on ``event_date`` to enable partition pruning.
    """
    in_period = (
        partial(day_in, "event_date")
        if "event_date" in events.columns
        else partial(instant_in, "event_ts")
    )
    margin = timedelta(
        days=math.ceil(_SLOTS_PER_MARGIN * rules.gap_seconds / SECONDS_PER_DAY)
    )
    in_padded_period = in_period(Period(period.first - margin, period.last + margin))
    always_active_users, metrics = materialize_with_metrics(
        events.filter(
            in_padded_period & ~in_period(period) & F.col("user_id").isNotNull()
        )
        .groupBy("user_id")
        .agg(
            F.count_distinct(time_bucket("event_ts", rules.gap_seconds)).alias("slots")
        )
        .filter(F.col("slots") >= _SLOTS_PER_MARGIN - 1),
        "restless-users",
        users=F.count("*"),
    )
    is_required = (
        in_padded_period | F.col("event_name").eqNullSafe("first_visit")
        if first_visits
        else in_padded_period
    )
    if not metrics["users"]:
        release_materialized(always_active_users)
        return events.filter(is_required)
    history_events = join_lookup(
        events.filter(~is_required),
        always_active_users,
        ["user_id"],
        "left_semi",
        spread_by=["event_id"],
    )
    return events.filter(is_required).unionByName(history_events)


def build_session_spans(
    events: DataFrame,
    settings: Settings,
    attributes: Sequence[str] = LANDING_ATTRIBUTES,
    funnel_order: bool = False,
) -> DataFrame:
    """Build spans from the deduplicated events that have a user ID and an event name.

    Each span has its own ``event_date``, ``event_name`` and measures, plus its session's start, date,
    ``segment`` and ``attributes``. With ``funnel_order``, no span crosses any of the
    ``FUNNEL_MARKS``, so comparing spans against them is as exact as comparing individual events.
    """
    landing_cols = ["segment", *attributes]
    rules = settings.sessions
    valid_events = (
        events.filter(_USABLE)
        .withColumn("segment", classify_content_segment("page_url", settings.shop))
        .withColumnRenamed("page_url", "landing_page")
        .select(
            "user_id",
            "event_name",
            "event_ts",
            "event_id",
            "quantity",
            "revenue",
            *landing_cols,
        )
    )
    # Hot key detection only scans two narrow columns.
    if hot_users := find_hot_keys(
        valid_events, ["user_id"], BUSY_USER_EVENTS
    ).toArrow():
        regular_events, hot_events = repartition_and_split_hot_keys(
            valid_events,
            "user_id",
            events.sparkSession.createDataFrame(hot_users),
            "event_id",
        )
        # A union of co-partitioned inputs preserves their partitioning, so the windows below need no extra shuffle.
        hot_spans = _aggregate_by_slot(
            _events_to_spans(hot_events), landing_cols, rules, funnel_order
        ).repartition("user_id")
        spans = _events_to_spans(regular_events).unionByName(hot_spans)
    else:
        spans = _events_to_spans(valid_events)

    user_window = "PARTITION BY user_id ORDER BY event_ts, event_id"
    over_preceding = (
        f"OVER ({user_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    over_cumulative = f"OVER ({user_window} ROWS UNBOUNDED PRECEDING)"
    idle_seconds = seconds_between(F.expr(f"max(last_ts) {over_preceding}"), "event_ts")
    is_first_visit = "event_name = 'first_visit'"
    flag_cols = {
        "is_copy": F.expr(f"event_id <=> lag(event_id) OVER ({user_window})"),
        "opens_session": F.coalesce(idle_seconds > rules.gap_seconds, F.lit(True)),
        "is_earliest_visit": F.expr(
            f"{is_first_visit} AND count_if({is_first_visit}) {over_preceding} = 0"
        ),
    }
    first_event_exprs = {"session_start": "event_ts"} | {
        name: f"coalesce({name}, '{NOT_SET}')" for name in landing_cols
    }
    session_cols = {
        name: F.expr(f"last(if(opens_session, {sql}, NULL), true) {over_cumulative}")
        for name, sql in first_event_exprs.items()
    }
    date_cols = {
        "event_date": utc_day("event_ts"),
        "session_date": utc_day("session_start"),
    }
    return (
        spans.withColumns(flag_cols)
        .filter("NOT is_copy")
        .withColumns(session_cols)
        .withColumns(date_cols | {name: F.expr(sql) for name, sql in _AMOUNTS.items()})
        .drop("is_copy")
    )


def session_days(events: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate spans per session and ``event_date`` without an extra shuffle.

    The much smaller result can replace the raw events in several reports, both session-level and daily.
    """
    spans = build_session_spans(events, settings, attributes=())
    return _merge_session_parts(
        _add_conversion_flag(spans, settings.sessions), "segment", "event_date"
    )


def is_session_days_table(rows: DataFrame) -> bool:
    """Check whether ``rows`` is the output of :func:`session_days` rather than raw events."""
    return "session_start" in rows.columns


def sessionize(
    events: DataFrame,
    settings: Settings,
    attributes: Sequence[str] = LANDING_ATTRIBUTES,
) -> DataFrame:
    """Aggregate raw events, or the output of :func:`session_days`, into one row per session.

    A session ends when its user is inactive for longer than the session gap. Only the requested ``attributes``
    are read and shuffled. ``is_new`` is true if the session contains the user's earliest ``first_visit``.
    To restrict ``events`` to a period, always use :func:`filter_events_with_margin`.
    """
    rules = settings.sessions
    if not is_session_days_table(events):
        events = _add_conversion_flag(
            build_session_spans(events, settings, attributes), rules
        )
    return (
        _merge_session_parts(events, "segment", *attributes)
        .withColumnsRenamed({"last_ts": "session_end", "is_earliest_visit": "is_new"})
        .withColumns(
            {
                "session_date": utc_day("session_start"),
                "duration_s": seconds_between("session_start", "session_end"),
                "engaged": is_engaged(rules),
            }
        )
    )


def is_engaged(rules: SessionRules) -> Column:
    """Check whether a session met the duration or page view threshold, or converted. Any other session is a bounce."""
    return (
        (seconds_between("session_start", "session_end") > rules.engaged_after_seconds)
        | (F.col("page_views") >= rules.engaged_page_views)
        | F.col("converted")
    )


def over_session_window(agg_expr: str) -> Column:
    """Evaluate an aggregate over each row's session. The rows are already co-located, so no shuffle is needed."""
    return F.expr(agg_expr).over(Window.partitionBy(*SESSION_KEY))


def exclude_blog_sessions(rows: DataFrame) -> DataFrame:
    """Keep only the sessions, or session spans, whose landing page is in the e-commerce segment."""
    return rows.filter(F.col("segment") == ECOMMERCE)


def exclude_blog_events(
    events: DataFrame, condition: Column, settings: Settings
) -> DataFrame:
    """Return the deduplicated events in e-commerce sessions that match ``condition``, with their name and page URL.

    A slot is no longer than the session gap and so belongs to one session, which makes user and slot a valid join
    key. Unlike a range join on session times, this stays balanced however many sessions one user has.
    """
    join_keys = ["user_id", "slot"]
    slot = time_bucket("event_ts", _slot_seconds(settings.sessions)).alias("slot")
    spans = build_session_spans(events, settings, attributes=())
    blog_slots = materialize(
        spans.filter(F.col("segment") != ECOMMERCE).select("user_id", slot).distinct(),
        "blog-slots",
    )
    matching_events = events.filter(condition & F.expr(_USABLE)).select(
        "user_id", slot, "event_id", "event_name", "page_url"
    )
    return (
        join_lookup(
            matching_events, blog_slots, join_keys, "left_anti", spread_by=["event_id"]
        )
        .drop(*join_keys)
        .distinct()
    )


def _slot_seconds(rules: SessionRules) -> int:
    """Return a slot length that divides both the session gap and a day, so no slot spans two sessions or dates."""
    return math.gcd(rules.gap_seconds, SECONDS_PER_DAY)


def _add_conversion_flag(spans: DataFrame, rules: SessionRules) -> DataFrame:
    return spans.withColumn("converted", F.col("event_name") == rules.conversion_event)


def _merge_session_parts(parts: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial session aggregates into one row per session and ``group_cols``."""
    return parts.groupBy(*SESSION_KEY, *group_cols).agg(
        F.expr("max(last_ts) AS last_ts"),
        *(
            F.expr(f"bool_or({name}) AS {name}")
            for name in ("is_earliest_visit", "converted")
        ),
        *(F.expr(f"sum({name}) AS {name}") for name in ("event_count", *_AMOUNTS)),
    )


def _events_to_spans(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "*", "event_ts AS last_ts", "event_id AS last_id", "1L AS event_count"
    )


def _aggregate_by_slot(
    event_spans: DataFrame,
    landing_cols: Sequence[str],
    rules: SessionRules,
    funnel_order: bool,
) -> DataFrame:
    slot = time_bucket("event_ts", _slot_seconds(rules))
    # event_id alone identifies duplicates. Including the salt column (share) avoids a shuffle, and including
    # the string columns lets Spark use hash aggregation instead of sort aggregation.
    events = event_spans.dropDuplicates(
        ["share", "event_id", "event_name", *landing_cols]
    ).withColumn("slot", slot)
    slot_key = ["user_id", "slot"]
    split_conditions = []
    if funnel_order:
        # A session's funnel mark is also the mark of its slot, so splitting spans at each slot's marks is sufficient.
        slot_marks = events.groupBy(*slot_key).agg(
            *(F.expr(sql).alias(name) for name, sql in FUNNEL_MARKS.items())
        )
        events = join_lookup(
            events, slot_marks, slot_key, "inner", spread_by=["event_id"]
        )
        split_conditions = [
            F.expr(f"{FIRST_EVENT} {op} {mark}") for mark in FUNNEL_MARKS for op in "<>"
        ]
    return (
        events.groupBy(*slot_key, "event_name", *split_conditions)
        .agg(
            F.min(F.struct("event_ts", "event_id", *landing_cols)).alias("first"),
            F.max(F.struct("last_ts", "last_id")).alias("last"),
            *(
                F.sum(name).alias(name)
                for name in ("event_count", "quantity", "revenue")
            ),
        )
        .select(
            "user_id",
            "event_name",
            "first.*",
            "last.*",
            "event_count",
            "quantity",
            "revenue",
        )
    )
