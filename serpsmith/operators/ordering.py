"""Order-dependent operators (latest, top-k, ranks, exact percentiles) that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serpsmith.operators.skew import find_hot_keys, split_hot_keys
from serpsmith.workspace import materialize, materialize_with_metrics

# Maximum number of values from one group that a task should hold in memory.
VALUES_PER_TASK = 100_000


def top_k_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``rank_no``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies the
    limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to the ``order_by`` columns."""
    return top_k_per_group(rows, key, [F.desc(column) for column in order_by], 1).drop(
        "rank_no"
    )


def add_running_totals(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add each amount's cumulative sum within the group as ``name`` and its group total as ``name_total``.

    A plain window would sort a whole group, or the whole table, in one task. Instead, the rows are
    range-partitioned into similar sizes, summed within each partition, and offset by the subtotals of
    preceding partitions. ``order_by`` must not have ties within a group. Sum ``lit(1)`` to get ranks.
    """
    # Range boundaries are sampled, so materialize to ensure both reads see the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    ).withColumn("_part", F.struct(*group_by, "_range"))

    group_window = Window.partitionBy(*(f"_part.{column}" for column in group_by))
    preceding_window = group_window.orderBy("_part._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_part")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_part",
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(offsets, "_part")
        .withColumns(running_totals)
        .drop("_part", "_range")
    )


def add_global_rank(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "rank_no",
    stands_for: str | None = None,
) -> DataFrame:
    """Add a consecutive global row number starting at 1. ``order_by`` must not have ties.

    ``stands_for`` optionally names a weight column holding the number of rows that each row represents.
    The rank is then the cumulative weight, i.e. the number of the last represented row.
    """
    weight = F.col(stands_for) if stands_for else F.lit(1)
    return add_running_totals(rows, order_by, **{name: weight}).drop(f"{name}_total")


def exact_percentile(
    rows: DataFrame, group_by: Sequence[str], value_col: str, share: float
) -> DataFrame:
    """Return ``value_count`` and the exact discrete ``percentile`` per group.

    The percentile is the smallest value whose cumulative distribution is at least ``share``.
    """
    return _order_statistic(
        rows,
        group_by,
        value_col,
        of_values=f"percentile_disc({share}D) WITHIN GROUP (ORDER BY {value_col}) AS percentile",
        of_ranks=f"min({value_col}) FILTER (WHERE up_to >= up_to_total * {share}D)",
    )


def exact_median(rows: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return ``value_count`` and the exact ``median`` per group, averaging the middle two values for even counts."""
    lower, upper = (
        f"min({value_col}) FILTER (WHERE 2 * up_to {op} up_to_total)"
        for op in (">=", ">")
    )
    return _order_statistic(
        rows,
        group_by,
        value_col,
        of_values=f"median({value_col}) AS median",
        of_ranks=f"({lower} + {upper}) / 2",
    )


def _order_statistic(
    rows: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    of_values: str,
    of_ranks: str,
) -> DataFrame:
    """Compute an order statistic with Spark's exact aggregate, or by distributed ranking for hot keys.

    The ``of_values`` aggregate holds all of a group's values in memory, so it is used only for groups
    that fit in one task. Larger groups evaluate ``of_ranks`` on each distinct value's cumulative row
    count, ``up_to``. Nulls and NaNs are ignored; a group with no other values yields null.
    """
    values, metrics = materialize_with_metrics(
        rows.select(*group_by, F.nanvl(value_col, F.lit(None)).alias(value_col)),
        "values",
        count=F.count("*"),
    )
    builtin_aggs = F.count(value_col).alias("value_count"), F.expr(of_values)
    if metrics["count"] <= VALUES_PER_TASK:
        return values.groupBy(*group_by).agg(*builtin_aggs)

    small_groups, large_groups = split_hot_keys(
        values, group_by, find_hot_keys(values, group_by, VALUES_PER_TASK)
    )
    value_counts = large_groups.groupBy(*group_by, value_col).agg(
        F.count(value_col).alias("count")
    )
    ranked = add_running_totals(
        value_counts, [value_col], group_by, up_to=F.col("count")
    )
    return (
        small_groups.groupBy(*group_by)
        .agg(*builtin_aggs)
        .union(ranked.groupBy(*group_by).agg(F.max("up_to"), F.expr(of_ranks)))
    )
