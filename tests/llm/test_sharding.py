from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest

from serpsmith.llm import jobs
from serpsmith.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_rows, load, records
from tests.llm.corpus import prose, uses_python_udf, table


def get_shard_sizes(rows: list[dict]) -> list[int]:
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return [
        sum(row["size"] for row in shards[shard]) for shard in range(max(shards) + 1)
    ]


def test_grid_is_partitioned_into_quadrants(spark):
    rows = [(4 * x + y, f"{x}{y}", x, y * 1000) for x in range(4) for y in range(4)]
    grid_df = table(
        spark,
        rows,
        "doc_id bigint, text string, x int, y int",
        extra="shard size point",
    )
    sharded_df = assign_shards(
        grid_df, ["x", "y"], target_bytes=12, carry=["x", "y", "point"]
    )
    assert not uses_python_udf(sharded_df)
    assert_rows(
        sharded_df.drop("slot"),
        [(x, y, "point", 3, x // 2 * 2 + y // 2000) for _, _, x, y in rows],
    )


def test_median_is_weighted_by_bytes(spark):
    rows = [(1, "é" * 4), (2, None), (3, ""), (4, "ab"), (5, "abc")]
    sharded_df = assign_shards(table(spark, rows), ["doc_id"], shards=2).drop("slot")
    assert_rows(sharded_df, [(1, 9, 0), (2, 1, 1), (3, 1, 1), (4, 3, 1), (5, 4, 1)])


def test_kd_tree_matches_recursive_reference(spark):
    def axis_range(partition: list[tuple], axis: int) -> float:
        return max(row[axis] for row in partition) - min(row[axis] for row in partition)

    def build_leaves(partition: list[tuple], num_shards: int) -> list[list[tuple]]:
        if num_shards == 1:
            return [partition]
        axis = max(
            (2, 3),
            key=lambda axis: axis_range(partition, axis) / axis_range(rows, axis),
        )
        partition = sorted(partition, key=lambda row: row[axis])
        offsets = list(accumulate((len(row[1]) + 1 for row in partition), initial=0))
        split = min(
            range(len(offsets)),
            key=lambda i: abs(
                offsets[i] - offsets[-1] * (num_shards // 2) / num_shards
            ),
        )
        return build_leaves(partition[:split], num_shards // 2) + build_leaves(
            partition[split:], num_shards - num_shards // 2
        )

    rng = random.Random(3)
    rows = [
        (n, "x" * rng.randint(50, 400), rng.gauss(0, 1), rng.expovariate(0.01))
        for n in range(500)
    ]
    points_df = table(spark, rows, "doc_id bigint, text string, x double, y double")
    expected = [
        (row[0], shard)
        for shard, leaf in enumerate(build_leaves(rows, 7))
        for row in leaf
    ]
    assert_rows(
        assign_shards(points_df, ["x", "y"], shards=7).select("doc_id", "shard"),
        expected,
    )


@pytest.mark.parametrize(("slack", "shards_with_copies"), [(0.09, 2), (0.11, 1)])
def test_duplicates_are_split_only_when_slack_is_exceeded(
    spark, slack, shards_with_copies
):
    # The median falls in the middle of 20 duplicates, so keeping them together skews a 100-row shard by 10%.
    rows = [
        (n, "copy", 100) if 90 <= n < 110 else (n, f"{n:04d}", n) for n in range(200)
    ]
    docs_df = table(spark, rows, "doc_id bigint, text string, place int")
    sharded_df = assign_shards(
        docs_df, ["place"], shards=2, carry=["text"], slack_for_copies=slack
    )
    assert (
        len({row["shard"] for row in records(sharded_df) if row["text"] == "copy"})
        == shards_with_copies
    )


def test_shards_are_balanced_with_skewed_null_and_non_finite_keys(spark, no_broadcast):
    rng = random.Random(1)
    scores = [None, math.nan, math.inf, -math.inf, 0.0, 0.5]
    sources = ["hot", "hot", "other", None]
    rows = [
        (n, prose(rng, 9), rng.choice(sources), rng.choice(scores)) for n in range(1200)
    ]
    rows += [(None, prose(random.Random(2), 9), "hot", 0.5)] * 800
    docs_df = table(
        spark, rows, "doc_id bigint, text string, source string, score double"
    )
    assignments = records(assign_shards(docs_df, ["score", "source"], shards=5))
    sizes = get_shard_sizes(assignments)
    assert (
        len(assignments) == len(rows)
        and len(sizes) == 5
        and max(sizes) < 1.02 * min(sizes)
    )


def test_handles_tables_too_small_to_balance(spark):
    assert not records(assign_shards(table(spark, []), target_bytes=100))
    sizes = get_shard_sizes(
        records(assign_shards(table(spark, [(1, "x" * 2_000_000), (2, "y")]), shards=4))
    )
    assert len(sizes) <= 4 and sum(sizes) == 2_000_003
    with pytest.raises(ValueError, match="either shards or target_bytes"):
        assign_shards(table(spark, []))


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(10)] + [
        (3, "text 3"),
        (None, None),
    ]
    write_shards(table(spark, rows, extra="doc size"), str(tmp_path / "out"), shards=2)
    assert {path.name for path in (tmp_path / "out").glob("shard=*")} == {
        "shard=0",
        "shard=1",
    }
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows(
        written_df.drop("shard", "slot"), [(*row, "doc", "size") for row in rows]
    )


def test_rows_with_duplicate_id_and_text_preserve_other_columns(
    spark, no_broadcast, tmp_path
):
    rows = [
        (1, "same", "web", None),
        (1, "same", None, "web"),
        (1, "same", "books", ""),
    ]
    rows += [(2, "copy", "web", None)] * 5_000
    docs_df = table(
        spark, rows, "doc_id bigint, text string, source string, `meta.note` string"
    )
    write_shards(
        docs_df.selectExpr("*", "map('from', source) AS tags"),
        str(tmp_path / "out"),
        shards=2,
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows(
        written_df.filter("tags['from'] <=> source").drop("shard", "slot", "tags"), rows
    )


def test_job_balances_shards_by_bytes(spark, data_dir):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in load(data_dir, "documents")
    }
    assignments = records(jobs.document_shards(spark, data_dir))
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in assignments
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = get_shard_sizes(assignments)
    assert len(sizes) == 16 and max(
        abs(size - sum(sizes) / 16) for size in sizes
    ) <= max(map(len, texts.values()))
