from __future__ import annotations

import random

import pytest

from serpsmith.llm import decontamination, jobs, jobs_sql
from serpsmith.llm.decontamination import drop_contaminated, find_overlaps
from tests.helpers import assert_rows, records
from tests.llm.corpus import reference_tokenize, uses_python_udf, query_rows, table

ITEMS_SCHEMA = "item_id bigint, text string"
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, set[int], list[int]]:
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_ids - {None})


def test_overlaps_match_hand_computed_results(spark):
    documents = [
        (1, "Intro: ONE, two-three\nfour_five six seven eight nine ten. End"),
        (2, "one two three four five six seven eight nine"),
        (3, f"{TWELVE_WORDS} gap Éa b"),
        (4, "éa b"),
        (5, None),
        (6, ""),
        (None, "Éa b"),
        (7, "Éa b"),
        (7, "Éa b"),
        (7, "clean"),
    ]
    items = [
        (10, TWELVE_WORDS),
        (10, TWELVE_WORDS),
        (9, "Éa B!"),
        (None, "intro"),
        (11, None),
        (12, " ... "),
    ]
    input_dfs = table(spark, documents, extra="doc words fingerprint n_hit"), table(
        spark, items, ITEMS_SCHEMA, extra="length"
    )
    result = find_overlaps(*input_dfs)
    assert not uses_python_udf(result)
    assert_rows(
        result.selectExpr(
            "doc_id", "n_words", "n_hit", "spans.start", "spans.end", "item_ids"
        ),
        [
            (1, 12, 11, [0], [11], [10]),
            (2, 9, 0, [], [], []),
            (3, 15, 14, [0, 13], [12, 15], [9, 10]),
            (4, 2, 0, [], [], []),
            (5, 0, 0, [], [], []),
            (6, 0, 0, [], [], []),
            (None, 2, 2, [0], [2], [9]),
            (7, 2, 2, [0], [2], [9]),
            (7, 2, 2, [0], [2], [9]),
            (7, 1, 0, [], [], []),
        ],
    )
    clean_rows = [
        (*documents[i], "doc", "words", "fingerprint", "n_hit") for i in (1, 3, 4, 5, 9)
    ]
    assert_rows(drop_contaminated(*input_dfs), clean_rows)


@pytest.mark.parametrize("item_lengths", [(10, 14, 30), (4, 7, 9, 12), (5, 11)])
def test_finds_every_shared_ngram(spark, no_broadcast, item_lengths):
    # A two-word vocabulary causes hash ties within most windows and makes shared n-grams common.
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("ab", k=length)) for length in [*range(60), 60_000]
    ] + ["a " * 50]
    items = list(
        enumerate(
            [
                *(" ".join(rng.choices("ab", k=length)) for length in item_lengths),
                "a " * 10,
            ]
        )
    )
    results = records(
        find_overlaps(
            table(spark, list(enumerate(texts))), table(spark, items, ITEMS_SCHEMA)
        )
    )
    assert len(results) == len(texts)
    for row in results:
        covered = {
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        }
        assert (row["n_words"], covered, row["item_ids"]) == brute_force_contamination(
            texts[row["doc_id"]], items
        )
        assert row["n_hit"] == len(covered)


def test_short_item_adds_one_fingerprint_without_changing_others(spark, monkeypatch):
    fingerprint_sets = []
    original_materialize = decontamination.materialize

    def spy_materialize(df, purpose):
        if purpose == "fingerprints":
            fingerprint_sets.append(set(df.collect()))
        return original_materialize(df, purpose)

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    items = [
        (1, " ".join(f"word{i}" for i in range(500))),
        (2, "one two three four five"),
    ]
    for n_items in (1, 2):
        find_overlaps(
            table(spark, [(1, TWELVE_WORDS)]),
            table(spark, items[:n_items], ITEMS_SCHEMA),
        )
    without_short, with_short = fingerprint_sets
    assert len(without_short) < 200 and len(with_short ^ without_short) == 1


def test_handles_skew_from_passage_in_a_third_of_documents(spark, no_broadcast):
    rows = [
        (doc_id, f"page {doc_id} {TWELVE_WORDS if doc_id % 3 == 0 else 'is clean'}")
        for doc_id in range(7_500)
    ]
    input_dfs = table(spark, rows), table(
        spark, [(1, TWELVE_WORDS), (2, TWELVE_WORDS)], ITEMS_SCHEMA
    )
    result = find_overlaps(*input_dfs).select("doc_id", "n_hit", "item_ids")
    assert_rows(
        result,
        [(doc_id, 0, []) if doc_id % 3 else (doc_id, 12, [1, 2]) for doc_id, _ in rows],
    )


def test_empty_tables(spark):
    assert_rows(
        find_overlaps(
            table(spark, [(1, TWELVE_WORDS)]), table(spark, [], ITEMS_SCHEMA)
        ),
        [(1, 12, 0, [], [])],
    )
    assert_rows(
        find_overlaps(
            table(spark, []), table(spark, [(1, TWELVE_WORDS)], ITEMS_SCHEMA)
        ),
        [],
    )


def test_job_matches_reference_sql(spark, data_dir):
    expected = query_rows(
        jobs_sql.BENCHMARK_OVERLAP_SQL, data_dir, "documents", "benchmark"
    )
    assert any(row["contaminated"] for row in expected)
    assert_rows(jobs.benchmark_overlap(spark, data_dir), expected)
