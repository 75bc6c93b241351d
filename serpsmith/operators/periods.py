"""Period-over-period comparisons and trailing windows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serpsmith.functions.dates import day_in
from serpsmith.settings import Period
from serpsmith.workspace import materialize


def filter_by_period(
    df: DataFrame,
    date_col: str,
    period: Period | None = None,
    without: Period | None = None,
) -> DataFrame:
    """Keep rows whose ``date_col`` is inside ``period`` and outside ``without``. Both filters are optional."""
    df = df.filter(day_in(date_col, period)) if period else df
    return df.filter(~day_in(date_col, without)) if without else df


def compare_periods(
    df: DataFrame,
    date_col: str,
    period: Period,
    compute_metrics: Callable[[DataFrame, str], DataFrame],
    totals: Sequence[str],
    ratios: Sequence[str],
) -> DataFrame:
    """Return one row per metric with its current value, previous-period value and relative change.

    ``compute_metrics(df, key)`` aggregates the metrics grouped by ``key``. For an empty period, metrics
    in ``totals`` are 0 and metrics in ``ratios`` are null.
    """
    both_periods = filter_by_period(df, date_col, period.with_previous())
    period_metrics = compute_metrics(
        both_periods.withColumn("is_current", day_in(date_col, period)), "is_current"
    )

    def metric_sql(metric: str, condition: str) -> str:
        value_sql = f"CAST(max(if({condition}, {metric}, NULL)) AS double)"
        return f"coalesce({value_sql}, 0D)" if metric in totals else value_sql

    structs_sql = ", ".join(
        f"""struct('{metric}' AS metric,
                   {metric_sql(metric, "is_current")} AS current_value,
                   {metric_sql(metric, "NOT is_current")} AS previous_value)"""
        for metric in (*totals, *ratios)
    )
    return (
        period_metrics.agg(F.expr(f"array({structs_sql}) AS lines"))
        .select(F.inline("lines"))
        .withColumn(
            "relative_change",
            F.expr("try_divide(current_value - previous_value, previous_value)"),
        )
    )


def explode_trailing_windows(
    daily: DataFrame, date_col: str, window_days: int
) -> DataFrame:
    """Explode each daily aggregate into one row per ``end_date`` whose trailing window includes it.

    Windows are ``window_days`` long and end no later than the latest date in the data.
    """
    daily = materialize(daily, "daily")
    max_date = daily.agg(F.max(date_col)).scalar()
    end_dates = F.sequence(date_col, F.date_add(date_col, window_days - 1))
    return daily.withColumn("end_date", F.explode(end_dates)).filter(
        F.col("end_date") <= max_date
    )
