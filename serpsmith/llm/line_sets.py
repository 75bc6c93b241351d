"""Vectorised task-side steps of the line similarity join: word hashing, line signatures and candidate filtering.

A line is identified by (``number``, ``place``). ``number`` is the document number. ``place`` is a 64-bit integer
with the document variant in the high 32 bits and the line number in the low 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from serpsmith.llm.batches import (
    to_binary_array,
    rebatch_by_text_size,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_mix,
    slice_by_size,
)
from serpsmith.llm.documents import WORD_SEPARATORS

SIGNATURE = (
    "number bigint, place bigint, digest bigint, size int, bitmap binary, prefix binary"
)

# Slot count of the token hash tables, which bounds the data collected and broadcast. Tokens may collide.
TOKEN_SLOTS = 1 << 22

# Packed 64-bit keys let one sort order a batch's tokens by line (16 bits), rarity (8) and truncated hash (40).
_HASH_BITS, _LINE_SHIFT = 40, 48
_BATCH_BYTES = 1 << 20
_LINE_OVERHEAD = _BATCH_BYTES >> (64 - _LINE_SHIFT)
# Supported bitmap widths, in 64-bit words. A bitmap has roughly one bit per token in its line.
_BITMAP_WIDTHS = 2 ** np.arange(6)
_PAIRS_PER_STEP = 1 << 19
_FOLDED = bytes(
    32 if chr(code) in WORD_SEPARATORS else code for code in range(256)
).lower()


def word_set(line: bytes) -> set[bytes]:
    return set(line.translate(_FOLDED).split())


def iter_hashed_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of lines: each line's ``number`` and ``place``, and each word's line index and 64-bit hash."""
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES * 3 // 4):
        split_texts = pc.split_pattern(batch["text"].fill_null(""), "\n")
        line_counts = split_texts.value_lengths().to_numpy()
        lines = split_texts.flatten()
        number = np.repeat(batch["number"].to_numpy(), line_counts)
        place = concat_ranges(
            batch["variant"].to_numpy().astype(np.int64) << 32, line_counts
        )
        for chunk in slice_by_size(byte_lengths(lines) + _LINE_OVERHEAD, _BATCH_BYTES):
            yield number[chunk], place[chunk], *_hash_words(lines[chunk])


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the top 40 bits, used to count, order and filter words. Distinct words may collide at this width."""
    return hashes >> (64 - _HASH_BITS)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize token counts to one byte on a log scale."""
    return np.minimum(np.log2(counts + 1, dtype=np.float32) * 5, 255).astype(np.uint8)


def compute_line_signatures(
    number: np.ndarray,
    place: np.ndarray,
    line: np.ndarray,
    hashes: np.ndarray,
    rarity: np.ndarray,
    threshold: Fraction,
) -> pa.RecordBatch:
    """Return one :data:`SIGNATURE` row for each line that contains words.

    ``digest`` and ``size`` are the hash and cardinality of the line's token set. ``prefix`` holds enough of the
    rarest tokens to guarantee an overlap with the prefix of any similar set. ``bitmap`` toggles one bit per token,
    so the Hamming distance of two bitmaps is a lower bound on the size of their sets' symmetric difference.
    Everything except the prefix is computed from the full 64-bit ``hashes``.
    """
    tokens = truncate_hashes(hashes)
    keys = line.astype(np.uint64) << _LINE_SHIFT | tokens
    keys |= (
        rarity[tokens.astype(np.int32) & (TOKEN_SLOTS - 1)].astype(np.uint64)
        << _HASH_BITS
    )
    keys, hashes = _sort_unique_pairs(keys, hashes)
    starts = _find_run_starts(keys >> _LINE_SHIFT)
    nonempty_lines = keys[starts] >> _LINE_SHIFT
    size = np.diff(starts, append=len(keys))
    mixed_hashes = splitmix64_mix(hashes)

    num_bits = _bitmap_width(size) * 64
    bit_offsets = lengths_to_offsets(num_bits)
    bit_indices = np.repeat(bit_offsets[:-1], size) + (
        mixed_hashes.view(np.int64) & np.repeat(num_bits - 1, size)
    )
    bitmap = np.packbits(
        np.bincount(bit_indices, minlength=bit_offsets[-1]).astype(np.uint8) & 1
    )
    prefix_size = size - _min_candidate_size(size, threshold) + 1
    return pa.record_batch(
        {
            "number": number[nonempty_lines],
            "place": place[nonempty_lines],
            "digest": np.add.reduceat(mixed_hashes, starts).view(np.int64),
            "size": size.astype(np.int32),
            "bitmap": to_binary_array(bitmap, bit_offsets // 8),
            "prefix": to_binary_array(
                keys[concat_ranges(starts, prefix_size)].astype(np.uint32),
                lengths_to_offsets(prefix_size),
            ),
        }
    )


def prefix_tokens(signatures: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened prefix tokens and the prefix length of each line."""
    data, offsets = flatten_bytes(signatures["prefix"])
    return data.view(np.uint32), np.diff(offsets) // 4


def posting_dtype(width: int) -> np.dtype:
    """Return the dtype of a posting, the inverted index entry for one prefix token of one line.

    ``largest`` is the maximum size of a similar set whose first shared token is this one.
    """
    return np.dtype(
        [
            ("token", "u4"),
            ("size", "i4"),
            ("largest", "i4"),
            ("probes", "?"),
            ("number", "i8"),
            ("place", "i8"),
            ("bitmap", "u8", (width,)),
        ]
    )


def postings(
    signatures: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield postings grouped by bitmap width. Two lines are compared at the width of the smaller one."""
    tokens, counts = prefix_tokens(signatures)
    line = np.repeat(np.arange(len(counts)), counts)
    size = signatures["size"].to_numpy().astype(np.int64)[line]
    # Positional filter: the tokens from this position on must cover the overlap required by the two set sizes.
    max_size = (size - concat_ranges(0, counts)) * (
        threshold.numerator + threshold.denominator
    ) // threshold.numerator - size
    min_width = _bitmap_width(_min_candidate_size(size, threshold))
    max_width = _bitmap_width(np.minimum(size, max_size))

    data, offsets = flatten_bytes(signatures["bitmap"])
    stored_width = np.diff(offsets) // 8
    bitmap_line = np.repeat(np.arange(len(counts)), stored_width)
    bitmap_word = concat_ranges(0, stored_width)
    for width in _BITMAP_WIDTHS.tolist():
        selected = np.flatnonzero((min_width <= width) & (width <= max_width))
        if not len(selected):
            continue
        folded_bitmaps = np.zeros(len(counts) * width, np.uint64)
        np.bitwise_xor.at(
            folded_bitmaps,
            bitmap_line * width + bitmap_word % width,
            data.view(np.uint64),
        )
        entries = np.empty(len(selected), posting_dtype(width))
        entries["token"], entries["size"], entries["largest"] = (
            tokens[selected],
            size[selected],
            max_size[selected],
        )
        entries["bitmap"] = folded_bitmaps.reshape(-1, width)[line[selected]]
        for name in ("number", "place", "probes"):
            entries[name] = signatures[name].to_numpy(zero_copy_only=False)[
                line[selected]
            ]
        yield width, entries


def find_candidate_pairs(
    entries: np.ndarray, threshold: Fraction, max_candidates: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each probe posting with up to ``max_candidates`` earlier postings of its token that pass all filters.

    Returns the probes, the candidates, and a per-pair flag that is true if the probe's candidates were truncated.
    """
    key = entries["token"].astype(np.int64) << 31
    order = np.lexsort((entries["place"], entries["number"], key + entries["size"]))
    entries, key = entries[order], key[order]
    size, max_size, number, place = (
        entries[name].astype(np.int64)
        for name in ("size", "largest", "number", "place")
    )
    bitmaps = np.ascontiguousarray(entries["bitmap"].T)
    # Length filter: postings are sorted by size, so each one's candidates form a contiguous range.
    cursor = np.searchsorted(key + size, key + _min_candidate_size(size, threshold))
    end = np.searchsorted(key + size, key + max_size, "right")
    bound_numerator = threshold.denominator - threshold.numerator
    bound_denominator = threshold.denominator + threshold.numerator

    match_counts = np.zeros(len(entries), np.int64)
    pairs = [np.zeros((2, 0), np.int64)]
    active = np.flatnonzero(entries["probes"])
    while len(
        active := active[
            (cursor[active] < end[active]) & (match_counts[active] <= max_candidates)
        ]
    ):
        step = np.minimum(
            end[active] - cursor[active], max(1, _PAIRS_PER_STEP // len(active))
        )
        probe, candidate = np.repeat(active, step), concat_ranges(cursor[active], step)
        cursor[active] += step
        hamming_distance = sum(
            np.bitwise_count(word[probe] ^ word[candidate]).astype(np.int64)
            for word in bitmaps
        )
        within_bound = np.flatnonzero(
            hamming_distance * bound_denominator
            <= (size[probe] + size[candidate]) * bound_numerator
        )
        probe, candidate, hamming_distance = (
            probe[within_bound],
            candidate[within_bound],
            hamming_distance[within_bound],
        )
        same_document = number[candidate] == number[probe]
        is_earlier = np.where(
            same_document,
            place[candidate] < place[probe],
            number[candidate] < number[probe],
        )
        passed = np.flatnonzero(is_earlier & (size[probe] <= max_size[candidate]))
        passed = passed[np.lexsort((hamming_distance[passed], probe[passed]))]
        probe, candidate = probe[passed], candidate[passed]
        starts = _find_run_starts(probe)
        counts = np.diff(starts, append=len(probe))
        pairs.append(
            np.stack([probe, candidate])[
                :, concat_ranges(match_counts[probe[starts]], counts) < max_candidates
            ]
        )
        match_counts[probe[starts]] += counts
    probe, candidate = np.concatenate(pairs, axis=1)
    return entries[probe], entries[candidate], match_counts[probe] > max_candidates


def _hash_words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's line index and hash. Words are read in 8-byte blocks, so most need only one read."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(lines.cast(pa.string()), "", " ")
    )
    text = b" " + data.tobytes().translate(_FOLDED) + b" " * 8
    in_word = np.frombuffer(text, np.uint8) != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

    values = blocks[starts] & masks[np.minimum(lengths, 8)]
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    tail_offsets = concat_ranges(1, tail_counts) * 8
    tail_blocks = blocks[np.repeat(starts[long_words], tail_counts) + tail_offsets]
    tail_blocks &= masks[
        np.minimum(np.repeat(lengths[long_words], tail_counts) - tail_offsets, 8)
    ]
    values[long_words] += np.add.reduceat(
        splitmix64_mix(tail_blocks ^ splitmix64_mix(tail_offsets)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    line = np.repeat(
        np.arange(len(lines)), np.diff(np.searchsorted(starts, offsets, "right"))
    )
    return line, splitmix64_mix(values)


def _sort_unique_pairs(
    keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (key, hash) pairs. The slower two-column sort runs only on a key collision."""
    order = np.argsort(keys)
    keys, hashes = keys[order], hashes[order]
    is_new = np.ones(len(keys), bool)
    is_new[1:] = keys[1:] != keys[:-1]
    if np.any(~is_new[1:] & (hashes[1:] != hashes[:-1])):
        hashes = hashes[np.lexsort((hashes, keys))]
        is_new[1:] |= hashes[1:] != hashes[:-1]
    return keys[is_new], hashes[is_new]


def _min_candidate_size(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-size * threshold.numerator // threshold.denominator)


def _bitmap_width(size: np.ndarray) -> np.ndarray:
    return _BITMAP_WIDTHS[np.searchsorted(_BITMAP_WIDTHS[:-1] * 64, size)]


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
