from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from serpsmith.llm import jobs, line_dedup, line_sets
from serpsmith.llm.line_dedup import dedupe_lines
from tests.helpers import assert_rows, load, records
from tests.llm.corpus import replace_random_words, reference_tokenize, prose, table


def brute_force_line_dedup(
    documents: list[tuple[int, str | None]], threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    """Deduplicate lines by comparing each with every earlier line whose word set size could meet the threshold."""
    seen_by_size, result = {}, []
    for doc_id, text in sorted(documents):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            words = frozenset(reference_tokenize(line))
            sizes = range(int(len(words) * threshold), int(len(words) / threshold) + 1)
            candidates = (
                candidate for size in sizes for candidate in seen_by_size.get(size, ())
            )
            if not words or not any(
                meets_jaccard_threshold(words, candidate, threshold)
                for candidate in candidates
            ):
                kept_lines.append(line)
            seen_by_size.setdefault(len(words), set()).add(words)
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return result


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, threshold: Fraction
) -> bool:
    overlap = len(left & right)
    return (
        overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
    )


def make_near_threshold_lines(
    rng: random.Random, sizes: list[int], n_variants: int
) -> list[str]:
    """Generate shuffled line variants, truncated and with words replaced to fall near the similarity threshold."""
    lines = []
    for size in sizes:
        base = prose(rng, size)
        for _ in range(n_variants):
            truncated = base.rsplit(" ", rng.randint(0, size // 4))[0]
            lines.append(
                replace_random_words(rng, truncated, rng.randint(0, size // 9))
            )
    return rng.sample(lines, len(lines))


def test_dedup_matches_hand_computed_results(spark):
    rows = [
        (2, "A, b; c d!\n\n---\nown line\nown  LINE\r\n"),
        (1, "a b c d e\n---\nu v w x y"),
        (3, "u v w x z\nÉ\né"),
        (4, "e d c b a"),
        (5, None),
        (6, ""),
        (None, "own line\nunnumbered"),
        (7, "twice\nown line"),
        (7, "twice\nown line"),
    ]
    extra_columns = ("doc", "row", "lines", "line_nos", "number")
    expected = [
        (2, "\n---\nown line\n", 6, 2),
        (1, "a b c d e\n---\nu v w x y", 3, 0),
        (3, "u v w x z\nÉ\né", 3, 0),
        (4, "", 1, 1),
        (5, None, 0, 0),
        (6, "", 1, 0),
        (None, "unnumbered", 2, 1),
        (7, "twice", 2, 1),
        (7, "twice", 2, 1),
    ]
    result = dedupe_lines(
        table(spark, rows, extra=" ".join(extra_columns)), with_counts=True
    )
    assert_rows(
        result,
        [
            (doc_id, text, *extra_columns, total, removed)
            for doc_id, text, total, removed in expected
        ],
    )


def test_shared_line_is_kept_once_across_texts_with_same_id(spark):
    texts = [
        row["text"]
        for row in records(
            dedupe_lines(table(spark, [(1, "shared\nleft"), (1, "shared\nright")]))
        )
    ]
    assert sorted("\n".join(texts).split("\n")) == ["left", "right", "shared"]


@pytest.mark.parametrize(
    "similarity", [Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_candidate_filters_have_no_false_negatives(similarity):
    lines = make_near_threshold_lines(
        random.Random(1), [1, 2, 5, 9, 20, 70, 80, 90, 160, 180, 400, 1500, 4000], 12
    )
    batch = pa.record_batch(
        {"number": range(len(lines)), "variant": [0] * len(lines), "text": lines}
    )
    rarity = np.random.default_rng(1).integers(0, 9, line_sets.TOKEN_SLOTS, np.uint8)
    (hashed,) = line_sets.iter_hashed_lines([batch])
    signatures = line_sets.compute_line_signatures(
        *hashed, rarity, similarity
    ).append_column("probes", pa.array([True] * len(lines)))
    candidate_pairs = set()
    for _, entries in line_sets.postings(signatures, similarity):
        later, earlier, _ = line_sets.find_candidate_pairs(
            entries, similarity, len(lines)
        )
        candidate_pairs |= set(
            zip(later["number"].tolist(), earlier["number"].tolist())
        )
    word_sets = [frozenset(reference_tokenize(line)) for line in lines]
    assert signatures["size"].to_pylist() == list(map(len, word_sets))
    similar_pairs = {
        (i, j)
        for i in range(len(word_sets))
        for j in range(i)
        if meets_jaccard_threshold(word_sets[i], word_sets[j], similarity)
    }
    assert similar_pairs and similar_pairs <= candidate_pairs


@pytest.mark.parametrize("postings_per_cell", [100_000, 40])
def test_near_duplicate_groups_match_brute_force(
    spark, no_broadcast, postings_per_cell
):
    rng = random.Random(2)
    lines = make_near_threshold_lines(
        rng, [4, 10, 30, 80, 300], 12
    ) + make_near_threshold_lines(rng, [27], 200)
    long_line = prose(rng, 150_000)
    rows = [(doc_id, "\n".join(lines[doc_id::50])) for doc_id in range(50)]
    rows += [
        (50, long_line),
        (51, replace_random_words(rng, long_line, 100)),
        (52, "one more line\n" * 20_000),
    ]
    result = dedupe_lines(
        table(spark, rows), with_counts=True, postings_per_cell=postings_per_cell
    )
    assert_rows(result, brute_force_line_dedup(rows))


def test_rare_words_with_slot_collisions_need_one_verification_pass(spark, monkeypatch):
    for module in (line_dedup, line_sets):
        monkeypatch.setattr(module, "TOKEN_SLOTS", 64)
    verify_calls = []
    original_verify = line_dedup._verify
    monkeypatch.setattr(
        line_dedup,
        "_verify",
        lambda *args: verify_calls.append(args) or original_verify(*args),
    )
    lines = [
        " ".join(f"w{line_no}x{position}" for position in range(20))
        for line_no in range(600)
    ]
    rows = list(enumerate(lines + [f"{line} more" for line in lines[::10]]))
    assert_rows(
        dedupe_lines(table(spark, rows), with_counts=True, postings_per_cell=20),
        brute_force_line_dedup(rows),
    )
    assert len(verify_calls) == 1


def test_words_with_colliding_truncated_hashes_stay_distinct(spark):
    # Synthetic order numbers whose hashes collide in the first 40 bits.
    word_a, word_b = "101731176", "100552894"
    lines = [
        word_a,
        word_b,
        f"Order {word_a}",
        f"Order {word_b}",
        f"{word_a} {word_b} {word_a}",
        f"{word_b} {word_a}",
        f"order {word_b}",
    ]
    rows = list(enumerate(lines))
    assert_rows(dedupe_lines(table(spark, rows)), [*rows[:5], (5, ""), (6, "")])
    ((*_, hashes),) = line_sets.iter_hashed_lines(
        [pa.record_batch({"number": [0], "variant": [0], "text": [lines[5]]})]
    )
    assert len(set(hashes)) == 2 and len(set(line_sets.truncate_hashes(hashes))) == 1


def test_empty_table_and_blank_texts(spark):
    assert_rows(dedupe_lines(table(spark, [])), [])
    assert_rows(
        dedupe_lines(table(spark, [(1, None), (2, "\n")])), [(1, None), (2, "\n")]
    )


def test_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = brute_force_line_dedup(
        [(row["doc_id"], row["text"]) for row in load(data_dir, "documents")]
    )
    assert_rows(jobs.deduplicated_lines(spark, data_dir), expected)
