"""Encode batches of text as token ids using a ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from serpsmith.llm.batches import (
    to_binary_array,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_size,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# When its word cache exceeds this size, an encoder evicts the most recently added half, which holds the rarer words.
_CACHE_BYTES = 16 << 20
_CALL_BYTES = 4 << 10

# Maps a batch of texts to a flat array of token ids and each text's offset into that array.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer's JSON file, by default from the ``TOKENIZER_DIR`` directory."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
        encoding="utf-8",
    ) as file:
        return file.read()


def splits_at_spaces(vocabulary: str) -> bool:
    """Return whether this is a plain byte-level tokenizer that encodes each word independently of its context."""
    spec = json.loads(vocabulary)
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or spec.get("normalizer"))
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in spec["added_tokens"]
        )
    )


def create_encoder(vocabulary: str, by_word: bool) -> Encoder:
    """Create an encoder for one worker. It adds no special tokens, never truncates, and treats null as empty text.

    ``by_word`` produces the same ids several times faster, provided :func:`splits_at_spaces` is true.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        )

    return _WordEncoder(tokenizer) if by_word else encode_full_texts


class _WordEncoder:
    """Caches token ids per word, so only distinct words (a small fraction of the total) are tokenized."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(self._words[num_cached:])]
        )
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode(self, words: pa.Array) -> pa.Array:
        word_lengths = byte_lengths(words)
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        id_batches = (
            self._tokenizer.encode_batch_fast(
                [word_strings[span]], is_pretokenized=True, add_special_tokens=False
            )[0].ids
            for span in slice_by_size(word_lengths, _CALL_BYTES)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), lengths_to_offsets(word_lengths)
        )
        return pa.LargeListArray.from_arrays(offsets, ids)


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets at text boundaries and at each space or line feed after a known non-whitespace character."""
    ends_non_whitespace = (data > 0x20) & (data < 0x7F)
    # There are no whitespace characters between U+00C0 and U+07FF.
    ends_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_whitespace[:-1] & (
        (data[1:] == 0x20) | (data[1:] == 0x0A)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
