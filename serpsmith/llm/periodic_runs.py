"""Detect periodic repetitions in text and collapse each one to its first period.

A *run* is a maximal span of words that repeats with a given minimal period. Under either the word order or its
reverse, one rotation of a run's period is the longest Lyndon word at each of its occurrences in the run (Bannai et
al., "The Runs Theorem"). The first phase of Baier's suffix sorting algorithm computes those Lyndon words for all
positions without comparing suffixes, and groups equal ones together. Each root followed by a copy of itself is then
extended in both directions by its longest common extensions. Words are not compared by hash, so every run is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.llm.batches import (
    to_binary_array,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_size,
)

# Texts are batched up to this size so that the working arrays fit in the CPU cache.
_BATCH_BYTES = 64 << 10
_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_runs(
    documents: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add each text's ``runs`` of at least ``min_repeats`` periods and ``min_words`` words, and its ``collapsed`` text.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, ``length`` and ``period`` in
    words, and runs are sorted by start, then period. ``collapsed`` drops every word after a run's first period,
    along with the whitespace before that word. The rest of the text is unchanged.

    No shuffle is needed, and duplicate rows get identical results. A null or empty text has no runs and is returned
    unchanged. Texts of any length are searched in full, using about 400 bytes of memory per word. Existing ``runs``
    and ``collapsed`` columns are overwritten; other columns pass through, nulls included. Empty input returns no rows.
    """
    if min_repeats < 3:
        raise ValueError(
            "min_repeats must be 3 or more: only then is a run sure to hold its root twice"
        )

    @F.arrow_udf(_RESULT_SCHEMA)
    def periodic_runs(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(byte_lengths(texts), _BATCH_BYTES)
        return pa.concat_arrays(
            [
                _find_runs_in_batch(texts[chunk], min_repeats, min_words)
                for chunk in chunks
            ]
        )

    result = periodic_runs("text")
    return documents.withColumns(
        {"runs": result["runs"], "collapsed": F.coalesce(result["collapsed"], "text")}
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the most repeats, or null if there are no runs. Ties go to the first run."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def group_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each position, the end of its longest Lyndon word and a group id shared by equal Lyndon words.

    The first symbol must be less than all others. A *group* is a range of ``order``, identified by its first slot,
    whose suffixes start with the same Lyndon word, their *context*. The contexts of the highest group are final.
    They are appended to the contexts on their left, their *parents*, which move to new groups just above their old ones.
    """
    count = len(symbols)
    sorted_indices = np.argsort(symbols)
    group_starts = np.searchsorted(symbols[sorted_indices], symbols[sorted_indices])
    inverse_order = np.empty_like(sorted_indices)
    inverse_order[sorted_indices] = np.arange(count)
    order = sorted_indices.tolist()
    slot = inverse_order.tolist()
    group = group_starts[inverse_order].tolist()
    group_size = np.bincount(group_starts, minlength=count).tolist()
    # For each position: the start of the context that ends just before it, and the end of the one that starts at it.
    prev_start = list(range(-1, count + 1))
    context_end = prev_start[2:]

    group_end = count
    while group_end > 1:
        member = order[group_end - 1]
        group_start = group[member]
        if group_end - group_start == 1:
            # Fast path of the steps below for the common case of a single-member group.
            group_end = group_start
            parent = prev_start[member]
            new_end = context_end[parent] = context_end[member]
            prev_start[new_end] = parent
            if group_size[old_group := group[parent]] > 1:
                group_size[old_group] -= 1
                last_slot = group[parent] = old_group + group_size[old_group]
                swapped = order[slot[parent]] = order[last_slot]
                slot[swapped], slot[parent] = slot[parent], last_slot
                order[last_slot], group_size[last_slot] = parent, 1
            continue

        parents_by_growth: dict[int, list[int]] = {}
        for member in order[group_start:group_end]:
            if group[parent := prev_start[member]] != group_start:
                new_end = context_end[member]
                while new_end < count and group[new_end] == group_start:
                    new_end = context_end[new_end]
                context_end[parent], prev_start[new_end] = new_end, parent
                parents_by_growth.setdefault(new_end - member, []).append(parent)
        group_end = group_start
        # Parents extended by more copies of the context sort higher, so move them out of their groups first.
        for _, parents in sorted(parents_by_growth.items(), reverse=True):
            for parent in parents:
                group_size[old_group := group[parent]] -= 1
                last_slot = old_group + group_size[old_group]
                swapped = order[slot[parent]] = order[last_slot]
                slot[swapped], slot[parent], order[last_slot] = (
                    slot[parent],
                    last_slot,
                    parent,
                )
            for parent in parents:
                group[parent] += group_size[group[parent]]
            for parent in parents:
                group_size[group[parent]] += 1
    return np.fromiter(context_end, np.int64, count), np.fromiter(
        group, np.int64, count
    )


def _find_runs_in_batch(texts: pa.Array, min_repeats: int, min_words: int) -> pa.Array:
    """Return each text's runs and its collapsed form, which is null if the text has no runs."""
    data, text_offsets = flatten_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    word_starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    word_ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_offsets = np.searchsorted(word_starts, text_offsets)

    word_ids = (
        to_binary_array(data[is_word_byte], lengths_to_offsets(word_ends - word_starts))
        .dictionary_encode()
        .indices.to_numpy()
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    repetitions = _find_repetitions(word_ids, text_indices)
    starts, periods, lengths = repetitions[
        repetitions[:, 2] >= np.maximum(min_words, min_repeats * repetitions[:, 1])
    ].T
    run_offsets = np.searchsorted(starts, word_offsets)
    runs = pa.StructArray.from_arrays(
        [starts - word_offsets[text_indices[starts]], lengths, periods],
        ["start", "length", "period"],
    )

    collapsed = pa.nulls(len(texts), pa.string())
    if len(starts):
        without_repeats = _remove_byte_ranges(
            data,
            text_offsets,
            word_ends[starts + periods - 1],
            word_ends[starts + lengths - 1],
        )
        collapsed = pc.if_else(np.diff(run_offsets) > 0, without_repeats, collapsed)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(run_offsets, runs), collapsed], ["runs", "collapsed"]
    )


def _find_repetitions(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return sorted (start, period, length) rows for all runs that contain their Lyndon root at least twice."""
    # Shift each text's symbols below the previous text's, so no Lyndon word or extension crosses a text boundary.
    symbol_offsets = -(2 * len(word_ids) + 1) * text_indices
    repetitions = []
    for direction in (1, -1):
        word_symbols = symbol_offsets + direction * word_ids
        min_symbol = word_symbols.min(initial=0)
        symbols = np.concatenate(([min_symbol - 2], word_symbols, [min_symbol - 1]))
        ends, groups = group_suffixes(symbols)
        repeated_roots = np.flatnonzero(groups[1:-1] == groups[ends[1:-1]]) + 1
        roots = np.setdiff1d(repeated_roots, ends[repeated_roots], assume_unique=True)
        periods = ends[roots] - roots
        backward_lce = _longest_common_extensions(
            symbols, roots - 1, roots + periods - 1, -1
        )
        forward_lce = _longest_common_extensions(symbols, roots, roots + periods, 1)
        repetitions.append(
            np.column_stack(
                [
                    roots - 1 - backward_lce,
                    periods,
                    backward_lce + periods + forward_lce,
                ]
            )
        )
    # Deduplicate, since a run that reaches the end of its text is found under both orders.
    return np.unique(np.concatenate(repetitions), axis=0)


def _longest_common_extensions(
    symbols: np.ndarray,
    left_positions: np.ndarray,
    right_positions: np.ndarray,
    step: int,
) -> np.ndarray:
    """Return the match length for each pair of positions in direction ``step``. The scan width doubles each pass."""
    lengths, active, width = (
        np.zeros(len(left_positions), np.int64),
        np.arange(len(left_positions)),
        4,
    )
    while len(active):
        offsets = (lengths[active, None] + np.arange(width)) * step
        left, right = (
            symbols.take(positions[active, None] + offsets, mode="clip")
            for positions in (left_positions, right_positions)
        )
        match_lengths = np.logical_and.accumulate(left == right, axis=1).sum(axis=1)
        lengths[active] += match_lengths
        active, width = active[match_lengths == width], 2 * width
    return lengths


def _remove_byte_ranges(
    data: np.ndarray, text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte ranges removed. Ranges may overlap."""
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(data) + 1) for positions in (starts, ends)
    )
    retained_indices = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
    return to_binary_array(
        data[retained_indices], np.searchsorted(retained_indices, text_offsets)
    ).cast(pa.string())
