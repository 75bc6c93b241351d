from __future__ import annotations

import math

import numpy as np
import pytest

from serpsmith.llm import embeddings, jobs
from serpsmith.llm.embeddings import PivotIndex, group_similar_vectors
from tests.helpers import assert_rows, records
from tests.llm.corpus import find_connected_components, save, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, centres: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=centres.shape)
    orthogonal = l2_normalize(
        noise - centres * (noise * centres).sum(axis=1, keepdims=True)
    )
    return cosine * centres + math.sqrt(1 - cosine**2) * orthogonal


def test_groups_match_hand_computed_results(spark, tmp_path):
    def at_angle(degrees: float, norm: float = 1) -> list[float]:
        return [
            norm * math.cos(math.radians(degrees)),
            norm * math.sin(math.radians(degrees)),
        ]

    # A cosine similarity of 0.98 corresponds to an angle of 11.48 degrees.
    rows = [
        (3, at_angle(0), 1),
        (2, at_angle(11.4, 50), 1),
        (1, at_angle(22.8), 1),
        (4, at_angle(34.4), 1),
        (5, at_angle(0), 2),
    ]
    rows += [
        (6, at_angle(90), 1),
        (6, at_angle(90), 1),
        (None, at_angle(91), 1),
        (7, [1.0, 0.0, 0.0], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors] * 2 + [
        (at_angle(0), None)
    ] * 2
    rows += [(vec_id, *row) for vec_id, row in enumerate(singletons, 10)]
    expected = [(3, 1, 1, False), (2, 2, 1, False), (1, 1, 1, True)]
    expected += [(6, 2, 6, True), (6, 2, 6, True), (None, 2, 6, False)]
    expected += [
        (vec_id, 0, vec_id, True)
        for vec_id in (4, 5, 7, *range(10, 10 + len(singletons)))
    ]
    data_dir = save(
        tmp_path,
        "embeddings",
        [(*row, 0, 0) for row in rows],
        f"{VECTORS_SCHEMA}, node int, digest int",
    )
    assert_rows(jobs.similar_vector_groups(spark, data_dir), expected)


def test_recall_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(3000, 64)))
    above = make_vectors_at_cosine(rng, centres[:2000], 0.9801)
    below = make_vectors_at_cosine(rng, centres[2000:], 0.9799)
    points = np.concatenate([centres, above, below])
    results = records(
        group_similar_vectors(
            table(
                spark, [(*row, 0) for row in enumerate(points.tolist())], VECTORS_SCHEMA
            )
        )
    )
    dropped = [row for row in results if not row["kept"]]
    assert all(
        row["component_id"] == row["vec_id"] - 3000 < 2000 and row["n_links"] == 1
        for row in dropped
    )
    assert len(dropped) > 0.99 * 2000


def test_dense_cluster_keeps_inverted_lists_short_and_recall_high(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = make_vectors_at_cosine(
        rng, np.tile(l2_normalize(rng.normal(size=64)), (4000, 1)), math.sqrt(0.9)
    )
    points = np.concatenate(
        [centres, make_vectors_at_cosine(rng, centres[:1000], 0.9801)]
    ).astype(np.float32)
    max_list_sizes = []
    original_link_on_lists = embeddings._link_on_lists

    def spy_link_on_lists(nodes, min_cosine, index):
        list_sizes = (
            nodes.selectExpr(f"explode(slice(pivots, 1, {index.lists})) AS pivot")
            .groupBy("pivot")
            .count()
        )
        max_list_sizes.append(max(row["count"] for row in records(list_sizes)))
        return original_link_on_lists(nodes, min_cosine, index)

    monkeypatch.setattr(embeddings, "_link_on_lists", spy_link_on_lists)
    results = records(
        group_similar_vectors(
            table(
                spark, [(*row, 0) for row in enumerate(points.tolist())], VECTORS_SCHEMA
            )
        )
    )
    exact_link_counts = (
        l2_normalize(points.astype(float)) @ l2_normalize(points.astype(float)).T
        >= 0.98
    ).sum(axis=1) - 1
    assert all(row["n_links"] <= exact_link_counts[row["vec_id"]] for row in results)
    assert (
        sum(row["n_links"] for row in results) > 0.93 * exact_link_counts.sum()
        and max_list_sizes[0] < len(points) / 10
    )


@pytest.mark.parametrize("block_rows", [1_000, 70])
def test_large_group_matches_brute_force(spark, no_broadcast, block_rows):
    rng = np.random.default_rng(2)
    group = make_vectors_at_cosine(
        rng, np.tile(l2_normalize(rng.normal(size=32)), (300, 1)), 0.988
    )
    points = rng.permutation(
        np.concatenate([group, group[:40], rng.normal(size=(500, 32))])
    ).astype(np.float32)
    adjacency = (
        l2_normalize(points.astype(float)) @ l2_normalize(points.astype(float)).T
        >= 0.98
    )
    component_ids = list(
        map(
            min, find_connected_components(len(points), np.argwhere(adjacency).tolist())
        )
    )
    vectors = table(
        spark, [(*row, 0) for row in enumerate(points.tolist())], VECTORS_SCHEMA
    )
    assert_rows(
        group_similar_vectors(vectors, index=PivotIndex(block_rows=block_rows)),
        [
            (vec_id, adjacency[vec_id].sum() - 1, min_id, min_id == vec_id)
            for vec_id, min_id in enumerate(component_ids)
        ],
    )


def test_empty_table(spark):
    assert not records(group_similar_vectors(table(spark, [], VECTORS_SCHEMA)))
