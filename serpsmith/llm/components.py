"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serpsmith.operators.chains import resolve_chains
from serpsmith.workspace import materialize_with_metrics, release_materialized

LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, given edges between 64-bit ``node`` and ``target`` ids.

    The root is one of the component's nodes and has no output row of its own.

    Nodes are ranked pseudorandomly, and each edge points to its lower-ranked endpoint. Each pass partitions the edges,
    using at least the configured number of shuffle partitions, and replaces each partition with star graphs. The first
    pass distributes edges evenly, so even a high-degree node ends up with at most one parent per partition. Later
    passes partition by the higher-ranked endpoint until no node has multiple parents. The graph is then a forest, and
    each node is resolved to its root. Roots have only incoming edges, so even a very large component stays
    distributed across all partitions.
    """
    # Hashing a 64-bit integer is bijective, so the hash serves as a unique rank for the node.
    ranks = F.xxhash64("node").alias("rank"), F.xxhash64("target").alias("target_rank")
    min_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links, metrics = materialize_with_metrics(
        links.select("node", "target").filter("node != target"),
        "links",
        links=F.count("*"),
    )
    is_first_pass = True
    is_forest = not metrics["links"]
    while not is_forest:
        num_partitions = max(
            min_partitions, math.ceil(metrics["links"] / links_per_task)
        )
        partition_key = (
            F.xxhash64("node", "target")
            if is_first_pass
            else F.greatest("rank", "target_rank")
        )
        stars = (
            links.select(
                "node",
                "target",
                *ranks,
                F.pmod(partition_key, F.lit(num_partitions)).cast("int").alias("part"),
            )
            # Hash partitioning on these ids would leave a third of the tasks idle and give others five groups.
            .repartitionById(num_partitions, "part")
            .groupBy("part")
            .applyInArrow(_to_stars, "node bigint, target bigint, forked boolean")
        )
        previous_links = links
        links, metrics = materialize_with_metrics(
            stars, "links", links=F.count("*"), forked=F.bool_or("forked")
        )
        release_materialized(previous_links)
        is_first_pass, is_forest = False, not (is_first_pass or metrics["forked"])
    return resolve_chains(links.select("node", "target")).select(
        "node", F.col("target").alias("root")
    )


def find_component_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges between nodes numbered 0 to ``count - 1``."""
    parent = np.arange(count)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _to_stars(part: pa.Table) -> pa.Table:
    """Link each node to its local component's lowest-ranked node. ``forked`` is set if any had multiple parents."""
    endpoints = np.concatenate([part["node"].to_numpy(), part["target"].to_numpy()])
    ranks = np.concatenate([part["rank"].to_numpy(), part["target_rank"].to_numpy()])
    _, first_indices, local_ids = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes, (lower_ids, higher_ids) = endpoints[first_indices], np.sort(
        local_ids.reshape(2, -1), axis=0
    )
    has_multiple_parents = len(np.unique(higher_ids * len(nodes) + lower_ids)) > len(
        np.unique(higher_ids)
    )
    roots = nodes[find_component_roots(len(nodes), lower_ids, higher_ids)]
    is_leaf = nodes != roots
    return pa.table(
        {
            "node": nodes[is_leaf],
            "target": roots[is_leaf],
            "forked": np.full(is_leaf.sum(), has_multiple_parents),
        }
    )
