from __future__ import annotations

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from serpsmith.llm.periodic_runs import find_runs, group_suffixes, most_repeated_run
from tests.helpers import records
from tests.llm.corpus import prose, table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force_runs(
    words: list[str], min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run, found by checking each possible period."""
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(left == right for left, right in zip(words, words[period:]))
        for match in re.finditer(b"\x01+", match_mask):
            if (length := len(match[0]) + period) >= max(
                min_words, min_repeats * period
            ):
                min_period_by_span.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def get_dropped_positions(runs: list[tuple[int, int, int]]) -> set[int]:
    return {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }


def runs_as_tuples(row: dict) -> list[tuple]:
    return [tuple(run.values()) for run in row["runs"]]


def make_repetitive_text(rng: random.Random) -> str:
    """Generate text with nested repetitions over a small vocabulary, separated by mixed whitespace."""
    words = rng.choices(
        ["a", "b", "A", "é ß", "語"][: rng.randint(1, 5)], k=rng.randint(0, 12)
    )
    for _ in range(rng.randint(0, 4)):
        start = rng.randint(0, len(words))
        cycle = words[start : start + rng.randint(1, 15)]
        words[start:start] = (cycle * 6)[: rng.randint(0, 6 * len(cycle))]
    separators = rng.choices([" ", " ", "\n", "\t ", "\r\n\v\f"], k=len(words))
    return rng.choice(["", " "]) + "".join(
        map("".join, zip(words, separators))
    ).removesuffix(" ")


@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_grouping_finds_longest_lyndon_words(symbols):
    symbols = [0, *symbols]
    ends, groups = group_suffixes(np.array(symbols))
    n_symbols = len(symbols)
    assert ends.tolist() == [
        next(
            end
            for end in range(start + 1, n_symbols + 1)
            if symbols[end:] < symbols[start:]
        )
        for start in range(n_symbols)
    ]
    lyndon_words = [symbols[start:end] for start, end in enumerate(ends)]
    for i, j in itertools.product(range(n_symbols), repeat=2):
        assert (lyndon_words[i] < lyndon_words[j]) == (groups[i] < groups[j])


@pytest.mark.parametrize("limits", [(4, 6), (3, 1)])
def test_runs_match_brute_force(spark, limits):
    rng = random.Random(1)
    texts = [make_repetitive_text(rng) for _ in range(1500)]
    texts += [" ".join(letters) for letters in itertools.product("ab", repeat=11)]
    result = find_runs(table(spark, list(enumerate(texts))), *limits).withColumn(
        "strongest", most_repeated_run("runs")
    )
    rows = records(result)
    assert len(rows) == len(texts)
    for row in rows:
        runs = brute_force_runs(re.findall(WORD_PATTERN, row["text"]), *limits)
        dropped, positions = get_dropped_positions(runs), itertools.count()
        most_repeated = max(
            runs, key=lambda run: Fraction(run[1], run[2]), default=None
        )
        assert runs_as_tuples(row) == runs
        assert (row["strongest"] and tuple(row["strongest"].values())) == most_repeated
        expected_text = re.sub(
            rf"[\x20\x09-\x0D]*{WORD_PATTERN}",
            lambda match: match[0] * (next(positions) not in dropped),
            row["text"],
        )
        assert row["collapsed"] == expected_text


def test_collapses_run_to_one_period_and_preserves_whitespace(spark):
    text = "Title\n\nsee the end see the end see the end see the end see you.\n"
    (row,) = records(find_runs(table(spark, [(1, text)])))
    assert (
        runs_as_tuples(row) == [(1, 13, 3)]
        and row["collapsed"] == "Title\n\nsee the end you.\n"
    )


def test_runs_do_not_cross_document_boundaries(spark):
    rows = records(
        find_runs(
            table(spark, [(doc_id, "go go go") for doc_id in range(50)]).coalesce(1)
        )
    )
    assert all(not row["runs"] and row["collapsed"] == "go go go" for row in rows)


def test_long_texts_are_searched_without_truncation(spark):
    cycle = prose(random.Random(2), 30_000) + " stop"
    texts = [
        f"{'la ' * 150_000}stop{' la' * 150_000}",
        " ".join(["start", *[cycle] * 4]),
    ]
    same_word, long_period = records(
        find_runs(table(spark, list(enumerate(texts)))).orderBy("doc_id")
    )
    assert (
        runs_as_tuples(same_word) == [(0, 150_000, 1), (150_001, 150_000, 1)]
        and same_word["collapsed"] == "la stop la"
    )
    assert (
        runs_as_tuples(long_period) == [(1, 120_004, 30_001)]
        and long_period["collapsed"] == f"start {cycle}"
    )


def test_handles_edge_case_rows_without_shuffle(spark):
    repeated_text = "x " * 6
    input_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, repeated_text),
        (4, repeated_text),
        (4, repeated_text),
    ]
    result = find_runs(table(spark, input_rows, extra="runs collapsed start"))
    assert result.columns == ["doc_id", "text", "runs", "collapsed", "start"]
    assert [
        (runs_as_tuples(row), row["collapsed"], row["start"]) for row in records(result)
    ] == [
        ([], None, "start"),
        ([], "", "start"),
        ([], " \n", "start"),
        *[([(0, 6, 1)], "x ", "start")] * 3,
    ]
    assert not records(find_runs(table(spark, [])))
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError, match="min_repeats"):
        find_runs(table(spark, []), min_repeats=2)
