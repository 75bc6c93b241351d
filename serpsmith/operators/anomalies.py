"""Traffic spike detection, spike profiling and bot flagging."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serpsmith.functions.dates import day_in
from serpsmith.operators.sessions import NOT_SET
from serpsmith.settings import BotProfile, Period
from serpsmith.workspace import materialize_with_metrics


def origin_signals(profile: BotProfile) -> dict[str, Column]:
    """Return the bot signals that can be evaluated on a single event."""
    return {
        "is_direct": F.col("traffic_source") == profile.traffic_source,
        "is_desktop": F.col("device") == profile.device,
        "is_profile_browser": F.col("browser") == profile.browser,
        "unusual_country": ~F.col("country").isin(*profile.usual_markets),
    }


def bot_signals(profile: BotProfile) -> dict[str, Column]:
    """Return all session-level bot signals: traffic origin and immediate bounce."""
    signals = origin_signals(profile)
    return signals | {
        # Sessions use NOT_SET in place of a null country.
        "unusual_country": signals["unusual_country"] & (F.col("country") != NOT_SET),
        "near_zero_duration": F.col("duration_s") <= profile.max_duration_seconds,
        "only_first_visit": F.col("first_visits") == F.col("event_count"),
    }


def has_all_signals(signals: dict[str, Column]) -> Column:
    return reduce(and_, signals.values())


def flag_bots(sessions: DataFrame, profile: BotProfile) -> DataFrame:
    """Add one column per signal and an ``is_bot`` flag for sessions that match all of them."""
    signals = bot_signals(profile)
    return sessions.withColumns(signals | {"is_bot": has_all_signals(signals)})


def profile_spike(
    sessions: DataFrame,
    dimensions: Sequence[str],
    spike_period: Period,
    excluded_period: Period,
) -> DataFrame:
    """Compute each dimension value's share of spike sessions and of baseline sessions.

    The baseline is every day outside ``spike_period`` and the surrounding ``excluded_period``.
    """
    in_spike = day_in("session_date", spike_period)
    counts = (
        sessions.filter(in_spike | ~day_in("session_date", excluded_period))
        .withColumn("in_spike", in_spike)
        .unpivot(
            ["in_spike", "duration_s", "converted"],
            list(dimensions),
            "dimension",
            "dimension_value",
        )
        .groupBy("dimension", "dimension_value")
        .agg(
            F.expr("count_if(in_spike) AS spike_sessions"),
            F.expr("count_if(NOT in_spike) AS baseline_sessions"),
            F.expr("avg(if(in_spike, duration_s, NULL)) AS spike_mean_duration_s"),
            F.expr("count_if(in_spike AND converted) AS spike_converted"),
        )
    )
    counts, totals = materialize_with_metrics(
        counts,
        "spike-profile",
        spike=F.sum("spike_sessions"),
        baseline=F.sum("baseline_sessions"),
    )
    # The unpivot counts each session once per dimension, so divide the totals by the dimension count.
    shares = [
        F.try_divide(
            f"{period}_sessions", F.lit((total or 0) // len(dimensions))
        ).alias(f"{period}_share")
        for period, total in (
            ("spike", totals["spike"]),
            ("baseline", totals["baseline"]),
        )
    ]
    return counts.select(
        "dimension",
        "dimension_value",
        "spike_sessions",
        "baseline_sessions",
        *shares,
        "spike_mean_duration_s",
        "spike_converted",
    )


def find_spike_episodes(
    sessions: DataFrame, lookback_days: int = 28, factor: float = 3
) -> DataFrame:
    """Find runs of consecutive days on which new users exceed ``factor`` times the trailing median.

    ``revenue_ratio`` compares an episode's mean daily revenue with that of the preceding lookback period:
    real demand raises it, while bots do not. The unpartitioned windows process at most one row per day.
    """
    day_window = Window.orderBy("day")
    lookback_window = day_window.rowsBetween(-lookback_days, -1)
    daily_totals = sessions.groupBy("session_date").agg(
        F.count_if("is_new").alias("new_users"), F.sum("revenue").alias("revenue")
    )
    # Fill date gaps with zero-valued rows for days without sessions.
    gap_filled_totals = (
        daily_totals.withColumn(
            "until",
            F.expr(
                "coalesce(lead(session_date) OVER (ORDER BY session_date) - 1, session_date)"
            ),
        )
        .withColumn("day", F.expr("explode(sequence(session_date, until))"))
        .selectExpr(
            "day",
            "if(day = session_date, new_users, 0) AS new_users",
            "if(day = session_date, revenue, 0) AS revenue",
        )
    )
    baseline = F.greatest(
        F.percentile("new_users", 0.5).over(lookback_window), F.lit(1)
    )
    has_history = F.count("*").over(lookback_window) == lookback_days
    return (
        gap_filled_totals.withColumns(
            {
                "is_spike": has_history & (F.col("new_users") > baseline * factor),
                "usual_revenue": F.sum("revenue").over(lookback_window).cast("double")
                / lookback_days,
            }
        )
        .filter("is_spike")
        # Gaps and islands: date minus row number is constant across consecutive spike days.
        .withColumn("episode", F.date_sub("day", F.row_number().over(day_window)))
        .groupBy("episode")
        .agg(
            F.expr("min(day) AS start_date"),
            F.expr("max(day) AS end_date"),
            F.expr("CAST(count(*) AS int) AS day_count"),
            F.expr("sum(new_users) AS new_users"),
            F.expr("CAST(sum(revenue) AS decimal(28,2)) AS revenue"),
            F.expr("min_by(day, struct(-new_users, day)) AS peak_date"),
            F.expr(
                "try_divide(double(sum(revenue)) / count(*), min_by(usual_revenue, day)) AS revenue_ratio"
            ),
        )
        .drop("episode")
    )
