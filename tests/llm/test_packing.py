from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from serpsmith.llm import jobs, tokens
from serpsmith.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_patterns,
)
from tests.helpers import assert_rows, load, records
from tests.llm.corpus import prose, table

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　aZ9é.ж漢😀'",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(tokens.read_vocabulary())


@pytest.fixture(scope="module")
def encode_by_word() -> tokens.Encoder:
    assert tokens.splits_at_spaces(tokens.read_vocabulary())
    return tokens.create_encoder(tokens.read_vocabulary(), by_word=True)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_by_word_matches_tokenizer(tokenizer, encode_by_word, texts):
    ids, offsets = encode_by_word(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(
    tokenizer, encode_by_word, monkeypatch
):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 500)
    for text in (prose(random.Random(seed), 200) for seed in range(20)):
        assert encode_by_word(pa.array([text]))[0].tolist() == encode_text(
            tokenizer, text
        )


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (piece,) = records(
        tokenize_and_split(table(spark, [(1, "Two  WORDS")]), path, end_id=7)
    )
    assert np.frombuffer(piece["ids"], "<u4").tolist() == [
        *encode_text(Tokenizer.from_file(path), "Two  WORDS"),
        7,
    ]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_histogram_packing_matches_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 20:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    patterns = plan_patterns(histogram, 20)
    packed_counts = Counter()
    for n_tokens, runs, count in patterns:
        assert n_tokens == sum(length * repeats for length, repeats in runs)
        packed_counts.update({length: repeats * count for length, repeats in runs})
    assert packed_counts == histogram
    assert sorted(
        pattern.tokens for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_sizes)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, no_broadcast):
    rng = random.Random(1)
    rows = [(doc_id, prose(rng, rng.randint(1, 60))) for doc_id in range(100)]
    rows += [
        (100, None),
        (101, ""),
        (None, "no id"),
        (102, prose(rng, 30_000, "cc")),
        *[(103, "a copy")] * 80,
    ]
    packed = pack_pieces(
        tokenize_and_split(table(spark, rows, extra="length ids start"), capacity=64),
        64,
    )
    sequences = {
        row["sequence_id"]: row
        for row in records(assemble_sequences(packed, 64, pad_id=3))
    }
    assert sorted(sequences) == list(range(len(sequences)))

    reconstructed = defaultdict(list)
    for piece in records(packed.orderBy("start")):
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")
        reconstructed[piece["doc_id"]] += ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
    assert reconstructed == {
        doc_id: [*encode_text(tokenizer, text), 1] * rows.count((doc_id, text))
        for doc_id, text in rows
    }
    assert sum(row["n_tokens"] for row in sequences.values()) == sum(
        map(len, reconstructed.values())
    )


@pytest.mark.parametrize(
    ("text", "ids"),
    [("a b c", [64, 275, 269, 1]), ("a b", [64, 275, 1, 3, 3, 3, 3, 3])],
)
def test_pads_sequence_unless_length_is_power_of_two(spark, text, ids):
    packed = pack_pieces(tokenize_and_split(table(spark, [(1, text)]), capacity=8), 8)
    assert_rows(
        assemble_sequences(packed, 8, pad_id=3).select("ids"),
        [(np.array(ids, "<u4").tobytes(),)],
    )


def test_packing_preserves_columns_and_rejects_oversized_pieces(spark):
    pieces = table(spark, [(5,), (3,)], "length bigint", extra="rank lane offset")
    assert_rows(
        pack_pieces(pieces, 8), [(5, "rank", "lane", 0, 0), (3, "rank", "lane", 5, 0)]
    )
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(pieces, 4)


def test_empty_table(spark):
    assert not records(
        assemble_sequences(pack_pieces(tokenize_and_split(table(spark, []))))
    )


def test_job_achieves_high_packing_efficiency(spark, data_dir, tokenizer):
    ids_by_doc = {
        row["doc_id"]: np.array([*encode_text(tokenizer, row["text"]), 1], "<u4")
        for row in load(data_dir, "documents")
    }
    lengths = defaultdict(list)
    offsets = defaultdict(list)
    for piece in records(jobs.packed_pieces(spark, data_dir).orderBy("offset")):
        assert piece["ids_crc32"] == zlib.crc32(
            ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
        assert piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]])
        lengths[piece["sequence_id"]].append(piece["length"])
        offsets[piece["sequence_id"]].append(piece["offset"])
    assert all(
        offsets[seq_id] == [0, *accumulate(sizes[:-1])] and sum(sizes) <= 2048
        for seq_id, sizes in lengths.items()
    )
    assert (
        sum(map(sum, lengths.values()))
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 2048 * len(lengths)
    )
