"""Count byte-level BPE tokens with merges vectorised across all pre-tokens in a batch.

Pre-tokens are concatenated into one symbol array. On each pass, every pre-token merges its lowest-ranked pair; once
it has no mergeable pairs, its remaining symbols give its token count. Token ids are never materialised per text.
A very long pre-token could need thousands of passes, one per rank, so it is split at boundaries that no later merge
can cross, and the pieces are processed as independent sequences.

Pre-tokenization uses the tokenizer's own normaliser and pre-tokenizer, so Unicode handling matches ``tokenizers``.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import sys
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from serpsmith.llm.batches import (
    to_binary_array,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_size,
)
from serpsmith.llm.tokens import read_vocabulary

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Words are deduplicated before merging within each batch of this size.
_BATCH_BYTES = 8 << 20
# Number of symbols merged at a time, chosen so that the arrays fit in the CPU cache.
_MERGE_SYMBOLS = 1 << 16
# Typical words finish within this many passes. Sequences are then split if the remaining symbols exceed the threshold.
_PASSES_PER_CUT = 32
_SYMBOLS_WORTH_CUTTING = 1 << 13
_NO_RANK = np.iinfo(np.int32).max

# Tokenizer pipeline steps that process each word independently of its context, as serialised in the tokenizer JSON.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
)
_WORD_LEVEL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    *_WORD_SPLITTERS,
)
# With those steps, a pre-token ends before a space that follows non-whitespace, or punctuation that follows a letter.
_SPACES, _PUNCTUATION = " \n", ".,;:!?"
# Latin, Greek and Cyrillic letters that remain letters when lowercased. None composes with the preceding letter.
_LETTERS = [
    char
    for char in map(chr, range(0x500))
    if char.lower().isalpha() and char.lower() != char.upper()
]


def count_tokens(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of token ids that the ``tokenizers`` library produces for each ``text``.

    No BOS/EOS tokens, truncation or padding are applied, and a special token in the text counts as one token. The
    vocabulary is read on the driver, by default from the ``TOKENIZER_DIR`` directory.

    No shuffle is needed, and duplicate rows get the same count. Null and empty texts have 0 tokens. There is no limit
    on text or word length. When overlapping pairs have the same rank, the leftmost is merged. An existing ``n_tokens``
    column is replaced; other columns pass through unchanged, including nulls. Empty input returns no rows.
    """
    path = vocabulary_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    counter = TokenCounter(read_vocabulary(path))

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    counter(texts[span])
                    for span in slice_by_size(byte_lengths(texts), _BATCH_BYTES)
                ]
            )
        )

    return documents.withColumn("n_tokens", count_tokens_udf("text"))


class PairRanks:
    """Vectorised lookup from symbol pair to rank, returning ``default_rank`` for unknown pairs."""

    def __init__(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        ranks: np.ndarray,
        default_rank: int,
    ) -> None:
        keys = left_ids << 32 | right_ids
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], default_rank).astype(np.int32)

    def __call__(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids.astype(np.int64) << 32 | right_ids
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], self._ranks[-1]
        )


class MergeTable:
    """The ranked merges of a byte-level BPE model."""

    def __init__(self, model: dict) -> None:
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("Only plain BPE vocabularies can be counted")
        token_ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._inner = np.array(
            [token_ids[char] for char in _build_byte_alphabet()], np.int32
        )
        self._final = np.array(
            [token_ids[char + word_suffix] for char in _build_byte_alphabet()], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [
                (token_ids[left], token_ids[right], token_ids[left + right])
                for left, right in pairs
            ],
            np.int64,
        )
        self._merges = merges.reshape(-1, 3)
        left_ids, right_ids, self._products = self._merges.T

        last_merge_rank = np.full(max(token_ids.values()) + 1, -1)
        np.maximum.at(last_merge_rank, self._products, np.arange(len(merges)))
        if np.any(
            np.maximum(last_merge_rank[left_ids], last_merge_rank[right_ids])
            >= np.arange(len(merges))
        ):
            raise ValueError(
                "A merge must rank after the merges that make its parts, as it does after training"
            )
        self._rank_of = PairRanks(left_ids, right_ids, np.arange(len(merges)), _NO_RANK)

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of symbols in each pre-token after merging. Pre-tokens must be non-empty."""
        counts = np.empty(len(pre_tokens), np.int64)
        for span in slice_by_size(byte_lengths(pre_tokens), _MERGE_SYMBOLS):
            data, offsets = flatten_bytes(pre_tokens[span])
            symbols = self._inner[data]
            symbols[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
            counts[span] = self._merge(symbols, np.diff(offsets))
        return counts

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        counts = lengths.copy()
        pre_token_indices = np.arange(len(lengths))
        pass_counter = itertools.count(1)
        # The rank of each adjacent symbol pair, and the positions whose rank needs to be recomputed.
        ranks = np.empty(len(symbols), np.int32)
        stale_positions = np.arange(len(symbols))
        while len(pre_token_indices):
            offsets = lengths_to_offsets(lengths)
            ranks[stale_positions] = self._rank_of(
                symbols[stale_positions], symbols.take(stale_positions + 1, mode="clip")
            )
            ranks[offsets[1:] - 1] = _NO_RANK
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = min_ranks != _NO_RANK
            keep_mask = np.repeat(is_active, lengths)
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[merge_positions] = self._products[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            merge_counts = np.diff(np.searchsorted(merge_positions, offsets))
            np.subtract.at(counts, pre_token_indices, merge_counts)
            ranks[merge_positions] = -1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            pre_token_indices = pre_token_indices[is_active]
            lengths = (lengths - merge_counts)[is_active]
            merge_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate([merge_positions, merge_positions - 1])
            if (
                next(pass_counter) % _PASSES_PER_CUT == 0
                and len(symbols) > _SYMBOLS_WORTH_CUTTING
            ):
                source_indices, lengths = self._cut(
                    symbols, lengths, min_ranks[is_active]
                )
                pre_token_indices = pre_token_indices[source_indices]
        return counts

    def _cut(
        self, symbols: np.ndarray, lengths: np.ndarray, current_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split where no merge at or after ``current_ranks`` can cross; return each piece's source index and length."""
        offsets = lengths_to_offsets(lengths)
        can_split = (
            self._last_crossing(symbols[:-1], symbols[1:])
            < np.repeat(current_ranks, lengths)[:-1]
        )
        boundaries = np.union1d(offsets, np.flatnonzero(can_split) + 1)
        return np.searchsorted(offsets, boundaries[:-1], "right") - 1, np.diff(
            boundaries
        )

    @cached_property
    def _last_crossing(self) -> PairRanks:
        """The highest rank of any merge across the boundary of two adjacent symbols, even after each merges outwards."""
        prefixes, suffixes, crossing_ranks = {}, {}, {}
        for rank, (left, right, merged_id) in enumerate(self._merges.tolist()):
            crossing_ranks |= dict.fromkeys(
                itertools.product(
                    suffixes.get(left, [left]), prefixes.get(right, [right])
                ),
                rank,
            )
            prefixes.setdefault(merged_id, {merged_id}).update(
                prefixes.get(left, [left])
            )
            suffixes.setdefault(merged_id, {merged_id}).update(
                suffixes.get(right, [right])
            )
        return PairRanks(
            *np.array(list(crossing_ranks), np.int64).T,
            np.fromiter(crossing_ranks.values(), np.int32),
            -1,
        )


class TokenCounter:
    """Counts the tokens of a batch of texts, given the JSON of a ``tokenizers`` vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        tokenizer = Tokenizer.from_str(vocabulary)
        steps = _get_pipeline_steps(spec["normalizer"]) + _get_pipeline_steps(
            spec["pre_tokenizer"]
        )
        if not steps or steps[-1]["type"] != "ByteLevel":
            raise ValueError("Only byte-level vocabularies can be counted")
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_options
        ):
            raise ValueError(
                "Only added tokens that match their exact text can be counted"
            )
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._merges = MergeTable(spec["model"])
        self._byte_of = np.zeros(512, np.uint8)
        self._byte_of[list(map(ord, _build_byte_alphabet()))] = range(256)

        self._by_word = (
            all(_matches_known_step(step, _WORD_LEVEL_NORMALISERS) for step in steps)
            and any(_matches_known_step(step, _WORD_SPLITTERS) for step in steps)
            and not set("".join(added_tokens)) & set(_SPACES + _PUNCTUATION)
        )
        unchanged_letters = "".join(
            letter for letter in _LETTERS if self._normalized(letter) == letter
        )
        self._plain_word = f"^ ?[{unchanged_letters}]+$"
        self._drops_space = self._pre_tokens(" a") == ["a"]
        self._after_visible, self._after_letter = _build_char_ending_tables()

    def __call__(self, texts: pa.Array) -> np.ndarray:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[
                _find_delimiter_positions(data, _SPACES, self._after_visible)
            ] = True
            is_boundary[
                _find_delimiter_positions(data, _PUNCTUATION, self._after_letter)
            ] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        cumulative_counts = lengths_to_offsets(
            self._count_chunks(chunks.dictionary.cast(pa.string()))[
                chunks.indices.to_numpy()
            ]
        )
        return np.diff(cumulative_counts[np.searchsorted(chunk_offsets, text_offsets)])

    def _count_chunks(self, chunks: pa.Array) -> np.ndarray:
        # Fast path: most chunks are a single word that normalisation leaves unchanged, so they are already pre-tokens.
        is_plain = (
            pc.match_substring_regex(chunks, self._plain_word).to_numpy(
                zero_copy_only=False
            )
            & self._by_word
        )
        words = chunks.filter(is_plain)
        counts = np.zeros(len(chunks), np.int64)
        counts[is_plain] = self._merges.count(
            pc.ascii_ltrim(words, " ") if self._drops_space else words
        )

        pre_token_strings = []
        pre_token_offsets = [0]
        added_token_counts = []
        for chunk in chunks.filter(~is_plain).to_pylist():
            segments = self._added.split(chunk)
            for segment in segments:
                pre_token_strings += self._pre_tokens(segment)
            pre_token_offsets.append(len(pre_token_strings))
            added_token_counts.append(len(segments) - 1)
        data = self._byte_of[
            np.frombuffer("".join(pre_token_strings).encode("utf-16-le"), "<u2")
        ]
        pre_tokens = to_binary_array(
            data, lengths_to_offsets(np.fromiter(map(len, pre_token_strings), np.int64))
        )
        counts[~is_plain] = (
            np.diff(
                lengths_to_offsets(self._merges.count(pre_tokens))[pre_token_offsets]
            )
            + added_token_counts
        )
        return counts

    def _normalized(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _pre_tokens(self, text: str) -> list[str]:
        return (
            [
                pre_token
                for pre_token, _ in self._splitter.pre_tokenize_str(
                    self._normalized(text)
                )
            ]
            if text
            else []
        )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position, from the left, in each run of consecutive positions (e.g. the pairs in ``aaaa``)."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _find_delimiter_positions(
    data: np.ndarray, delimiters: str, allowed_after: np.ndarray
) -> np.ndarray:
    """Return the positions of ASCII delimiters whose two preceding bytes are accepted by ``allowed_after``."""
    positions = np.flatnonzero(
        np.logical_or.reduce(
            [data[2:] == delimiter for delimiter in delimiters.encode()]
        )
    )
    return positions[allowed_after[data[positions], data[positions + 1]]] + 2


def _build_char_ending_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables over UTF-8 byte pairs: cannot end a whitespace character, and definitely ends a letter."""
    ends_space, ends_letter = np.zeros((2, 256, 256), bool)
    for table, characters in (
        ends_space,
        filter(str.isspace, map(chr, range(sys.maxunicode))),
    ), (ends_letter, _LETTERS):
        for *leading_bytes, last_byte in map(str.encode, characters):
            table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return ~ends_space, ends_letter


def _build_byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping of byte-level BPE: Latin-1 for visible bytes, U+0100 onwards for the rest."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


def _get_pipeline_steps(config: dict | None) -> list[dict]:
    """Flatten a normaliser or pre-tokenizer config, which may be ``None`` or a ``Sequence``, into a list of steps."""
    if config and config["type"] == "Sequence":
        return [
            step
            for child in config.get("normalizers") or config.get("pretokenizers", [])
            for step in _get_pipeline_steps(child)
        ]
    return [config] if config else []


def _matches_known_step(step: dict, known_steps: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in known_step.items())
        for known_step in known_steps
    )
