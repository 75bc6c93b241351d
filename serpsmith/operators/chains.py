"""Resolve chains in which each node has a single outgoing edge, such as redirects or parent IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serpsmith.operators.skew import join_lookup
from serpsmith.workspace import materialize_with_metrics


def resolve_chains(edges: DataFrame, with_path: bool = False) -> DataFrame:
    """Follow each (``node``, ``target``) edge to the first target that has no outgoing edge.

    Returns ``node``, the final ``target``, the number of ``hops`` and whether the chain ``ends``.
    If ``ends`` is false, the chain leads into a cycle and the other results are not meaningful. With
    ``with_path``, ``path`` lists the visited nodes, starting with ``node``.

    Uses pointer jumping, so a chain of n hops takes about log2(n) iterations. Each iteration resolves
    at least one remaining acyclic chain; if it resolves none, only cyclic chains are left.
    ``edges`` is read twice, so it should be a plain scan.
    """
    state = edges.select(
        "node",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("ends"),
        *([F.array("node").alias("path")] if with_path else []),
    )
    jump_exprs = [
        "node",
        "if(onward IS NULL, target, onward.target) AS target",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.ends, true) AS ends",
        *(["coalesce(concat(path, onward.path), path) AS path"] if with_path else []),
    ]
    resolved = state.limit(0)
    unresolved = state
    prev_unresolved_count = None
    while True:
        next_hops = resolved.union(unresolved).selectExpr(
            "node AS target", "struct(*) AS onward"
        )
        joined = join_lookup(
            unresolved, next_hops, ["target"], "left", spread_by=["node"]
        )
        state, metrics = materialize_with_metrics(
            joined.selectExpr(*jump_exprs), "chains", open=F.expr("count_if(NOT ends)")
        )
        if metrics["open"] in (0, prev_unresolved_count):
            return resolved.union(state)
        resolved = resolved.union(state.filter("ends"))
        unresolved = state.filter("NOT ends")
        prev_unresolved_count = metrics["open"]
