from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from serpsmith.llm import jobs
from serpsmith.llm.components import connected_components
from serpsmith.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_fingerprint_pairs,
)
from tests.helpers import assert_rows, load, records
from tests.llm.corpus import (
    replace_random_words,
    find_connected_components,
    prose,
    table,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = find_connected_components(
        len(rows), find_near_duplicate_pairs(fingerprints, 2)
    )
    min_ids = [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], fp, min_id) for row, fp, min_id in zip(rows, fingerprints, min_ids)
    ]


def to_signed_int64(value: int) -> int:
    return int.from_bytes(value.to_bytes(8), signed=True)


def test_edge_cases_and_near_duplicates_match_brute_force(spark, no_broadcast):
    rng = random.Random(1)
    base_text = prose(rng, 1_500)
    rows = [
        (doc_id, replace_random_words(rng, base_text, doc_id % 7))
        for doc_id in range(20, 50)
    ]
    rows += [
        (3, None),
        (2, ""),
        (4, " \t\n"),
        (5, "One"),
        (6, "oNE "),
        (7, "a b"),
        (8, "a\xa0b"),
        (9, "É"),
        (10, "é"),
    ]
    rows += [(11, "a b c d"), (11, "a b c d"), (11, "another text")]
    rows += [(None, "a\x0bb"), (None, "only without an id")]
    rows += [(12, " ".join(prose(rng, 1) * 200 for _ in range(2_500)))]
    expected = brute_force_clusters(rows)
    assert (
        len({fp for _, fp, _ in expected})
        > len({min_id for _, _, min_id in expected}) + 3
    )
    docs_df = table(spark, rows, extra="fingerprint doc row")
    assert_rows(
        group_near_duplicates(docs_df),
        [(doc_id, to_signed_int64(fp), min_id) for doc_id, fp, min_id in expected],
    )
    expected_deduped = {
        (*row, "fingerprint", "doc", "row")
        for row, (doc_id, _, min_id) in zip(rows, expected)
        if doc_id == min_id
    }
    assert_rows(drop_near_duplicates(docs_df), expected_deduped)


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 2), (2, 2), (3, 2), (2, 5), (6, 3)]
)
def test_index_finds_each_similar_pair_exactly_once(spark, distance, segments):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 4)))
        for _ in range(300)
    )
    fingerprints = list({rng.choice(centres) ^ mask for mask in flip_masks})
    input_df = table(
        spark, [(to_signed_int64(fp),) for fp in fingerprints], "fingerprint bigint"
    )
    pairs_df = find_similar_fingerprint_pairs(input_df, distance, segments).selectExpr(
        "least(node, target)", "greatest(node, target)"
    )
    assert_rows(
        pairs_df,
        [
            sorted((to_signed_int64(fingerprints[i]), to_signed_int64(fingerprints[j])))
            for i, j in find_near_duplicate_pairs(fingerprints, distance)
        ],
    )


def test_finds_connected_components_spanning_many_tasks(spark):
    rng = random.Random(3)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(151, 250)),
        (250, 250),
        (251, 252),
        (252, 251),
    ]
    edges += [tuple(rng.sample(range(253, 400), 2)) for _ in range(90)]
    actual = records(
        connected_components(
            table(spark, edges, "node bigint, target bigint"), links_per_task=100
        )
    )
    roots = {row["node"]: row["root"] for row in actual}
    assert len(roots) == len(actual)
    for members in find_connected_components(400, edges):
        (root,) = {roots.get(member, member) for member in members}
        assert root in members


def test_handles_empty_table(spark):
    assert not records(group_near_duplicates(table(spark, [])))


def test_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in load(data_dir, "documents")]
    )
    expected_hex = [(doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in expected]
    assert_rows(jobs.simhash_groups(spark, data_dir), expected_hex)
