"""Groups near-duplicate vectors with a pivot-permutation index (Amato and Savino, 2008; Tellez and others, 2011).

Similar vectors rank a set of reference vectors, the pivots, in nearly the same order. A vector's signature is the
ranked list of its nearest pivots, and it is added to the posting lists of the first few. Two vectors in the same
posting list form a candidate pair if they share enough pivots, and candidates are verified by cosine similarity.
Links are aggregated locally, so a task emits only one row per vector and posting list, regardless of the pair count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.llm.batches import concat_ranges
from serpsmith.llm.components import connected_components, find_component_roots
from serpsmith.operators.skew import find_hot_keys, join_lookup
from serpsmith.workspace import (
    dropping_shuffle_files,
    materialize,
    release_materialized,
)

MIN_COSINE = 0.98

_PAIRS_PER_STEP = 1 << 21
_TRIAL_PAIRS = 1_000
_FEWEST_BLOCK_ROWS = 64
# Approximate per-pair speedup of dense matrix multiplication over gathering individual pairs.
_DENSE_ADVANTAGE = 50


@dataclass(frozen=True)
class PivotIndex:
    """Initial index settings, relaxed until they reach ``recall`` on synthetic pairs at the cosine threshold."""

    # Signature length, posting lists per vector, and the minimum number of pivots a candidate pair must share.
    nearest: int = 12
    lists: int = 4
    min_shared: int = 4
    recall: float = 0.97
    # The pivots are a sample of about 4 * sqrt(rows) vectors, capped at this many values in total (32 MB).
    max_pivot_values: int = 1 << 23
    # Longer posting lists are split into blocks of at most about this size. Each block pair is a unit of work.
    block_rows: int = 1_000


def group_similar_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster rows of ``vec_id``, ``embedding`` and ``label`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. Two rows are linked if their labels
    are equal and their double-precision cosine similarity is at least ``min_cosine``. The index may miss links but
    produces no false positives. ``n_links`` counts the other rows linked directly, ``component_id`` is the minimum
    id in the connected component, and ``kept`` is true if that is the row's own id.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows are linked to each other.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored. Empty input
    returns no rows.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    rows = vectors.select(
        "vec_id", "label", "embedding", F.when(is_valid, digest).alias("digest")
    )
    valid_rows = rows.filter("digest IS NOT NULL")

    with dropping_shuffle_files(vectors.sparkSession):
        # Deduplicate identical vectors into a single node, weighted by its number of copies.
        deduplicated = valid_rows.groupBy("digest", "label", "embedding").agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        signature, index = _fit_pivot_index(valid_rows, min_cosine, index)
        nodes = materialize(
            deduplicated.withColumns(
                {"node": F.monotonically_increasing_id(), "pivots": signature}
            ),
            "index",
        )
        edges = materialize(_link_on_lists(nodes, min_cosine, index), "stars")
        linked_nodes = (
            nodes.select("node", "digest", "copies", "first_id")
            .join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(
                connected_components(edges.select("node", "target").distinct()),
                "node",
                "left",
            )
            .filter("copies > 1 OR links > 0")
            .selectExpr(
                "digest",
                "first_id",
                "copies - 1 + nvl(links, 0) AS links",
                "nvl(root, node) AS root",
            )
        )
        linked_nodes = materialize(linked_nodes, "linked")
        min_ids = linked_nodes.groupBy("root").agg(F.min("first_id").alias("smallest"))
        components = materialize(
            join_lookup(linked_nodes, min_ids, ["root"], "inner", spread_by=["digest"]),
            "components",
        )
    release_materialized(nodes, edges, linked_nodes)

    component_id = F.coalesce("smallest", "vec_id")
    return join_lookup(
        rows.select("vec_id", "digest"),
        components,
        ["digest"],
        "left",
        spread_by=["vec_id"],
    ).select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _fit_pivot_index(
    vectors: DataFrame, min_cosine: float, index: PivotIndex
) -> tuple[Column, PivotIndex]:
    """Sample the pivots. Return a column of each vector's nearest pivot indices, in rank order, and the tuned index."""
    row_count, max_dim = vectors.select(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    max_dim = max_dim or 1
    sample_size = max(
        1, min(max(64, 4 * math.isqrt(row_count)), index.max_pivot_values // max_dim)
    )
    sampled_rows = vectors.filter(
        F.pmod("digest.low", F.lit(max(1, row_count // sample_size))) == 0
    )
    sample = (
        sampled_rows.select("digest", "embedding")
        .distinct()
        .orderBy("digest")
        .limit(sample_size)
        .toArrow()
    )
    candidates = (
        _to_unit_vectors(sample["embedding"].combine_chunks(), max_dim)
        if len(sample)
        else np.eye(1, max_dim)
    )
    pivots = _deduplicate_pivots(candidates.astype(np.float32), min_cosine)
    index, broadcast_pivots = _tune_index_for_recall(
        index, pivots, min_cosine
    ), vectors.sparkSession.sparkContext.broadcast(pivots)
    # A unit of work holds two blocks and should be no larger than an average shuffle partition.
    rows_per_partition = (
        row_count
        * index.lists
        // int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    index = replace(
        index,
        block_rows=min(
            index.block_rows, max(_FEWEST_BLOCK_ROWS, rows_per_partition // 2)
        ),
    )

    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        pivot_matrix = broadcast_pivots.value
        chunk_size = max(1, _PAIRS_PER_STEP // max(pivot_matrix.shape))
        chunks = (
            _to_unit_vectors(embeddings[start : start + chunk_size], max_dim)
            for start in range(0, len(embeddings), chunk_size)
        )
        signatures = np.concatenate(
            [
                _top_k_indices(chunk.astype(np.float32) @ pivot_matrix.T, index.nearest)
                for chunk in chunks
            ]
        )
        offsets = np.arange(0, signatures.size + 1, signatures.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, signatures.astype(np.int32).ravel())

    return F.arrow_udf(find_nearest_pivots, "array<int>")("embedding"), index


def _top_k_indices(cosines: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's ``count`` largest values, largest first."""
    top_k = np.argpartition(-cosines, min(count, cosines.shape[1]) - 1)[:, :count]
    return np.take_along_axis(
        top_k, np.argsort(-np.take_along_axis(cosines, top_k, 1)), 1
    )


def _tune_index_for_recall(
    index: PivotIndex, pivots: np.ndarray, min_cosine: float
) -> PivotIndex:
    """Raise ``lists`` and lower ``min_shared`` to meet the recall target, as dense data and low thresholds require.

    Recall is estimated on synthetic pairs: a pivot, excluded from the pair's own signatures, and a copy of it
    rotated by the threshold angle.
    """
    anchors = pivots[: min(_TRIAL_PAIRS, 8 * _PAIRS_PER_STEP // len(pivots))]
    orthogonal = np.roll(anchors, 1, axis=0) - np.roll(anchors, 2, axis=0)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal *= math.sqrt(1 - min_cosine**2) / np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6
    )
    signatures = []
    for queries in (anchors, min_cosine * anchors + orthogonal):
        cosines = queries @ pivots.T
        np.fill_diagonal(cosines, -2)
        signatures.append(_top_k_indices(cosines, index.nearest))
    matches = signatures[0][:, :, None] == signatures[1][:, None, :]

    # Allocate half of the false-negative budget to the min_shared filter.
    shared_cutoff = int(np.quantile(matches.sum(axis=(1, 2)), (1 - index.recall) / 2))
    index = replace(index, min_shared=min(index.min_shared, max(1, shared_cutoff)))
    meets_min_shared = matches.sum(axis=(1, 2)) >= index.min_shared
    for num_lists in range(index.lists, index.nearest):
        if (
            np.mean(
                meets_min_shared & matches[:, :num_lists, :num_lists].any(axis=(1, 2))
            )
            >= index.recall
        ):
            return replace(index, lists=num_lists)
    return replace(index, lists=index.nearest)


def _deduplicate_pivots(candidates: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop near-duplicates of earlier pivots, since noise alone would determine how nearby vectors rank them."""
    max_cosine = math.cos(min(max(1.25 * math.acos(min_cosine), 0.1), math.pi / 3))
    keep_mask = np.ones(len(candidates), bool)
    chunk_size = max(1, _PAIRS_PER_STEP // len(candidates))
    for start in range(0, len(candidates), chunk_size):
        for position, cosines in enumerate(
            candidates[start : start + chunk_size] @ candidates.T, start
        ):
            keep_mask[position] = not np.any(
                keep_mask[:position] & (cosines[:position] > max_cosine)
            )
    return candidates[keep_mask]


def _link_on_lists(nodes: DataFrame, min_cosine: float, index: PivotIndex) -> DataFrame:
    """Return one row per linked ``node`` and block pair, with its ``links`` count and a ``target`` in its component."""
    list_key = ["label", "length", "pivot"]
    postings = nodes.select(
        "*",
        F.size("embedding").alias("length"),
        F.explode(F.slice("pivots", 1, index.lists)).alias("pivot"),
    )
    hot_keys = find_hot_keys(postings, list_key, index.block_rows)
    with_sizes = postings.join(
        hot_keys, F.xxhash64(*list_key) == F.col("_key_hash"), "left"
    )
    num_blocks = F.coalesce(F.ceil(F.col("_rows") / index.block_rows), F.lit(1))
    replicated = with_sizes.withColumn(
        "block", F.pmod("digest.high", num_blocks)
    ).withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    block_pair = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")

    def link_block_pair(members: pa.Table) -> pa.Table:
        # Sort by node so that all block pairs map a group of near-duplicates to the same few targets.
        return _link_blocks(members.sort_by("node"), min_cosine, index)

    return (
        replicated.select(
            *list_key, *block_pair, "block", "node", "copies", "pivots", "embedding"
        )
        .groupBy(*list_key, "low", "high")
        .applyInArrow(link_block_pair, "node bigint, target bigint, links bigint")
    )


def _link_blocks(members: pa.Table, min_cosine: float, index: PivotIndex) -> pa.Table:
    current_pivot, dim, low, high = (
        members[name][0].as_py() for name in ("pivot", "length", "low", "high")
    )
    node_ids, copies, block_ids = (
        members[name].to_numpy() for name in ("node", "copies", "block")
    )
    unit_vectors = _to_unit_vectors(members["embedding"].combine_chunks(), dim)
    pivots = (
        members["pivots"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(node_ids), -1)
    )
    unique_pivots, pivot_codes = np.unique(pivots, return_inverse=True)
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)

    # Inverted lists as boolean masks. To avoid double counting, a pair counts only in its lowest-numbered shared list.
    has_pivot, in_earlier_list = np.zeros((2, len(unique_pivots), len(right)), bool)
    has_pivot[pivot_codes[right].T, np.arange(len(right))] = True
    in_earlier_list[pivot_codes[right, : index.lists].T, np.arange(len(right))] = True
    in_earlier_list[unique_pivots >= current_pivot] = False

    link_counts = np.zeros(len(node_ids), np.int64)
    roots = np.arange(len(node_ids))
    chunk_size = max(1, _PAIRS_PER_STEP // len(node_ids))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        shared_counts = has_pivot[pivot_codes[chunk]].sum(axis=1, dtype=np.int16)
        is_candidate = shared_counts >= min(index.min_shared, pivots.shape[1])
        is_candidate &= ~in_earlier_list[pivot_codes[chunk, : index.lists]].any(
            axis=1
        ) & ((low != high) | (chunk[:, None] < right))
        src, dst = np.nonzero(is_candidate)
        if _DENSE_ADVANTAGE * len(src) > is_candidate.size:
            cosines = (unit_vectors[chunk] @ unit_vectors[right].T)[src, dst]
        else:
            cosines = np.einsum(
                "ij,ij->i", unit_vectors[chunk[src]], unit_vectors[right[dst]]
            )
        src = chunk[src[cosines >= min_cosine]]
        dst = right[dst[cosines >= min_cosine]]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = find_component_roots(len(node_ids), roots[src], roots[dst])[roots]
    return pa.table(
        {
            "node": node_ids[link_counts > 0],
            "target": node_ids[roots[link_counts > 0]],
            "links": link_counts[link_counts > 0],
        }
    )


def _to_unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """Return the L2-normalised vectors as a float64 matrix, zero-padded to ``width`` columns."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix.ravel()[
        concat_ranges(np.arange(len(lengths)) * width, lengths)
    ] = embeddings.flatten().to_numpy()
    # Rescale first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
