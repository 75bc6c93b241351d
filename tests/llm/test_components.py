from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from serpsmith.llm import components
from tests.helpers import records
from tests.llm.corpus import find_connected_components, table

EDGES_SCHEMA = "node bigint, target bigint"


def test_path_random_graph_and_self_loops_match_brute_force(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(150)] + [(400, 400), (0, 1), (1, 0)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    actual = records(components.connected_components(table(spark, edges, EDGES_SCHEMA)))
    roots = {row["node"]: row["root"] for row in actual}
    assert len(roots) == len(actual)
    for node, members in enumerate(find_connected_components(401, edges)):
        assert {
            other
            for other in range(401)
            if roots.get(other, other) == roots.get(node, node)
        } == members


def test_high_degree_node_is_split_across_partitions(spark, monkeypatch):
    original_to_stars = components._to_stars
    nodes_df = spark.range(3_000)

    def to_stars_with_size_check(partition: pa.Table) -> pa.Table:
        assert len(partition) < 400
        return original_to_stars(partition)

    monkeypatch.setattr(components, "_to_stars", to_stars_with_size_check)
    # Use the node that sorts last by hash, so it is the larger endpoint of all its edges.
    hub = nodes_df.select(F.max_by("id", F.xxhash64("id"))).first()[0]
    star_df = nodes_df.select(
        F.lit(hub).cast("bigint").alias("node"), F.col("id").alias("target")
    )
    sizes_df = (
        components.connected_components(star_df, links_per_task=200)
        .groupBy("root")
        .count()
    )
    assert [row["count"] for row in records(sizes_df)] == [2_999]


def test_empty_input_returns_no_rows(spark):
    assert not records(components.connected_components(table(spark, [], EDGES_SCHEMA)))
