"""Purchase funnel metrics: view, cart, checkout, purchase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serpsmith.functions.dates import seconds_between
from serpsmith.operators.sessions import (
    FIRST_EVENT,
    FUNNEL_MARKS,
    LAST_EVENT,
    SESSION_KEY,
    over_session_window,
)

# (event name, count column, rate denominator column) for each step.
_FUNNEL_STEPS = (
    ("view_item", "item_views", None),
    ("add_to_cart", "cart_additions", "item_views"),
    ("begin_checkout", "checkouts", "cart_additions"),
    ("purchase", "purchases", "checkouts"),
    ("remove_from_cart", "cart_removals", "cart_additions"),
)


def count_funnel_steps(activity: DataFrame) -> DataFrame:
    """Compute each step's event count and conversion rate. Individual visitors are not tracked across steps."""
    steps = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(event).alias("event_name"),
            F.zeroifnull(F.sum(count_col)).alias("event_count"),
            F.try_divide(
                F.sum(count_col),
                F.sum(denominator_col) if denominator_col else F.lit(0),
            ).alias("step_rate"),
        )
        for step_no, (event, count_col, denominator_col) in enumerate(_FUNNEL_STEPS, 1)
    ]
    return activity.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def compute_session_funnel(spans: DataFrame) -> DataFrame:
    """Count sessions that reached each step in order or abandoned a cart, by device and new/returning visitor.

    A cart addition counts if it follows the first view, and a checkout counts if it follows the first
    such addition. The funnel is complete if one of those checkouts precedes the last purchase.
    ``spans`` must preserve the order of funnel events.
    """
    is_cart = "event_name = 'add_to_cart'"
    is_checkout = "event_name = 'begin_checkout'"
    is_abandoned = "cart IS NOT NULL AND NOT bought"
    return (
        _add_funnel_markers(spans)
        .groupBy(*SESSION_KEY, "device")
        .agg(
            F.expr("bool_or(is_earliest_visit) AS is_new"),
            F.expr("sum(item_views) > 0 AS viewed"),
            F.expr("sum(purchases) > 0 AS bought"),
            F.expr("sum(cart_removals) > 0 AS removed"),
            F.expr(
                f"min({FIRST_EVENT}) FILTER (WHERE {is_cart} AND {FIRST_EVENT} > first_view) AS cart"
            ),
            F.expr(f"max({LAST_EVENT}) FILTER (WHERE {is_checkout}) AS checkout"),
            F.expr(
                f"max({LAST_EVENT}) FILTER (WHERE {is_checkout} AND {LAST_EVENT} < last_purchase) AS paid"
            ),
        )
        .groupBy("device", "is_new")
        .agg(
            F.expr("count(*) AS session_count"),
            F.expr("count_if(viewed) AS viewed"),
            F.expr("count(cart) AS carted"),
            F.expr("count_if(checkout > cart) AS checked_out"),
            F.expr("count_if(paid > cart) AS purchased"),
            F.expr(f"count_if({is_abandoned} AND removed) AS abandoned_active"),
            F.expr(f"count_if({is_abandoned} AND NOT removed) AS abandoned_passive"),
        )
    )


def get_started_checkouts(spans: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per session with a checkout, with features as of its first checkout and a ``completed`` label.

    ``spans`` must preserve the order of funnel events.
    """
    is_completed = F.expr(
        "coalesce(last_purchase > first_checkout, false) AS completed"
    )
    return (
        _add_funnel_markers(spans)
        .filter(f"{LAST_EVENT} <= first_checkout")
        .groupBy(*SESSION_KEY, "session_date", *attributes, is_completed)
        .agg(
            F.expr("bool_or(is_earliest_visit) AS is_new"),
            *(
                F.sum(name).alias(name)
                for name in ("item_views", "cart_additions", "cart_removals")
            ),
            F.expr(
                "greatest(sum(quantity) FILTER (WHERE event_name = 'begin_checkout'), 0) AS units"
            ),
            seconds_between("session_start", F.max("last_ts")).alias(
                "seconds_browsing"
            ),
        )
    )


def _add_funnel_markers(spans: DataFrame) -> DataFrame:
    """Filter to funnel-related spans, keeping at least one per session, and add session-level funnel markers."""
    is_funnel_event = F.col("event_name").isin([event for event, _, _ in _FUNNEL_STEPS])
    funnel_spans = spans.filter(
        is_funnel_event | F.expr("opens_session OR is_earliest_visit")
    )
    return funnel_spans.withColumns(
        {name: over_session_window(marker) for name, marker in FUNNEL_MARKS.items()}
    )
