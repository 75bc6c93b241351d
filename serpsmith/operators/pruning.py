"""Semi-joins and Bloom filters that prune rows from wide tables before parsing or shuffling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words in the Bloom filter. Caps the broadcast at about 10 MB regardless of key count.
BLOOM_FILTER_WORDS = 1 << 18


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys``. AQE picks the join strategy from the runtime size of ``keys``."""
    return df.join(keys, keys.columns, "left_semi")


def flag_bloom_matches(
    df: DataFrame, keys: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key may be in ``keys``, with no false negatives.

    The false positive rate is under 1% at a million keys and grows beyond that, so an exact
    join must follow. The key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(BLOOM_FILTER_WORDS))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    mask = reduce(lambda a, b: a.bitwiseOR(b), map(_bit_mask, bit_positions))
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return (
        df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn(flag_col, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )


def apply_bloom_filter(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep only the rows flagged by :func:`flag_bloom_matches`."""
    return (
        flag_bloom_matches(df, keys, on, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
