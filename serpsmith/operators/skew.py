"""Detect hot keys and mitigate data skew in joins and per-group operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serpsmith.sources.sizes import can_broadcast

# Caps the broadcast at 16 MB. Any key beyond this limit holds less than a millionth of the rows.
MAX_HOT_KEYS = 1_000_000
ROWS_PER_SHARE = 2_000


def split_hot_keys(
    rows: DataFrame, key: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into regular and hot key rows without a shuffle. ``hot_keys`` comes from :func:`find_hot_keys`."""
    hot_keys = F.broadcast(hot_keys)
    matches_hot_key = F.xxhash64(*key) == F.col("_key_hash")
    return rows.join(hot_keys, matches_hot_key, "left_anti"), rows.join(
        hot_keys, matches_hot_key, "left_semi"
    )


def repartition_and_split_hot_keys(
    rows: DataFrame, key: str, hot_keys: DataFrame, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split like :func:`split_hot_keys` on a non-null bigint key, with both outputs sharing one scan and one shuffle.

    Rows with regular keys are partitioned by the key. Rows with hot keys are partitioned by an added salt column,
    ``share``, a hash of ``spread_by``. Every column of ``rows`` is shuffled, so select only what you need first.
    """
    matches_hot_key = F.col("_key_hash").isNotNull()
    partitioned = (
        rows.join(F.broadcast(hot_keys), F.xxhash64(key) == F.col("_key_hash"), "left")
        .withColumn("_hot_key", F.when(matches_hot_key, F.col(key)))
        .withColumn(
            key, F.when(matches_hot_key, F.xxhash64(spread_by)).otherwise(F.col(key))
        )
        .select(*rows.columns, "_hot_key")
        .repartition(key)
    )
    # Spark only reuses an exchange across branches that read the same rows and columns. spark_partition_id() blocks
    # predicate pushdown, and referencing every column blocks column pruning. The OR short-circuits before the hash.
    always_true = (F.spark_partition_id() >= 0) | (F.hash(*rows.columns) == 0)
    is_hot = F.col("_hot_key").isNotNull() == always_true
    hot_rows = partitioned.filter(is_hot).withColumns(
        {"share": F.col(key), key: F.col("_hot_key")}
    )
    return partitioned.filter(~is_hot).drop("_hot_key"), hot_rows.drop("_hot_key")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run ``rows.join(lookup, on, how)`` where ``rows`` may be skewed and ``lookup`` has few rows per key.

    If the lookup is below the session's broadcast threshold, Spark is left to broadcast it. Otherwise the rows
    of each hot key are salted by hashing the ``spread_by`` columns, which should have high cardinality within
    a key, and only the hot keys' lookup rows are replicated, once per salt value. ``rows`` is then read twice,
    so materialize it first if it is expensive to compute. Adaptive query execution (AQE) is not sufficient
    here: it does not split a skewed join whose lookup was just aggregated on the join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if can_broadcast(lookup):
        return rows.join(lookup, list(on), how)

    hot_keys = find_hot_keys(rows, on, ROWS_PER_SHARE)
    max_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.expr(
        f"least(coalesce(ceil(_rows / {ROWS_PER_SHARE}), 1), {max_salts})"
    )
    # Equal keys must hash identically on both sides, so cast the lookup's keys to the types used in rows.
    key_hash = F.xxhash64(
        *(
            F.col(name).try_cast(rows.schema[name].dataType.simpleString())
            for name in on
        )
    )

    def add_hot_key_counts(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", key_hash).join(hot_keys, "_key_hash", "left")

    salted_rows = add_hot_key_counts(rows).withColumn(
        "_share", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated_lookup = add_hot_key_counts(lookup).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    temp_cols = ("_key_hash", "_rows")
    return (
        salted_rows.drop(*temp_cols)
        .join(replicated_lookup.drop(*temp_cols), [*on, "_share"], how)
        .drop("_share")
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str], threshold: int) -> DataFrame:
    """Return the hash (``_key_hash``) and row count (``_rows``) of keys with more than ``threshold`` rows.

    The result has a broadcast hint. Null is counted like any other key.
    """
    return F.broadcast(
        rows.groupBy(F.xxhash64(*key).alias("_key_hash"))
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > threshold)
        .orderBy(F.desc("_rows"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )
