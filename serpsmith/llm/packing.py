"""Pack tokenised documents into fixed-length sequences with shortest-pack-first packing (Krell et al., 2021).

Planning uses only the histogram of piece lengths, so its cost is independent of corpus size. The plan is a list
of patterns with counts. Pieces are then ranked within each length, and the rank determines a piece's pattern and
its position in that pattern.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serpsmith.llm.batches import (
    to_binary_array,
    rebatch_by_text_size,
    lengths_to_offsets,
    concat_ranges,
)
from serpsmith.llm.tokens import create_encoder, read_vocabulary, splits_at_spaces
from serpsmith.workspace import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1

_BATCH_BYTES = 2 << 20
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences of ``tokens`` tokens, encoded as ``runs`` of (piece length, repeats)."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    count: int


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenise each row's full ``text``, append ``end_id``, and split into pieces every ``capacity`` tokens.

    Returns ``doc_id``, the piece's ``start`` in its document, its ``length``, the document's ``doc_tokens``, and
    the ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields the single token ``end_id``.
    Every row is treated as a document: null ids are preserved, and duplicate rows produce duplicate pieces.
    Long texts are never truncated, and empty input returns no rows. Other columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    encode_by_word = splits_at_spaces(vocabulary)
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"vocabulary": vocabulary}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encode" not in broadcast_state.value:
            broadcast_state.value["encode"] = create_encoder(
                broadcast_state.value["vocabulary"], encode_by_word
            )
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            ids, offsets = broadcast_state.value["encode"](batch["text"])
            ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // capacity)
            row_index = np.repeat(np.arange(len(batch)), piece_counts)
            start = concat_ranges(0, piece_counts) * capacity
            length = np.minimum(doc_tokens[row_index] - start, capacity)
            columns = [
                batch["doc_id"].take(row_index),
                start,
                length,
                doc_tokens[row_index],
                to_binary_array(ids, lengths_to_offsets(length)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    texts_df = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts_df.mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to each piece. ``length`` must be from 1 to ``capacity``.

    Pieces within a sequence are contiguous. Pieces of equal length are ranked by a hash of their columns, which
    randomises the corpus order and makes the result independent of input order. Existing ``sequence_id`` and
    ``offset`` columns are overwritten. Empty input returns no rows.
    """
    hashed_df = materialize(
        pieces.select(
            F.struct("*").alias("piece"), "length", F.xxhash64("*").alias("draw")
        ),
        "pieces",
    )
    histogram = dict(hashed_df.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}")

    # Safe to broadcast: each length adds at most three patterns, each with at most sqrt(2 * capacity) runs.
    placements_df = _create_broadcast_table(
        pieces,
        _PLACEMENT_COLUMNS,
        list(_iter_placements(plan_patterns(histogram, capacity))),
    )
    assigned_df = (
        _add_rank_within_length(hashed_df, histogram)
        .join(placements_df, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV repeats")
    offset = F.expr("first_offset + (rank - first_rank) % repeats * length")
    packed_piece = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned_df.select(packed_piece.alias("piece")).select("piece.*")


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks.

    ``n_tokens`` excludes padding. ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two.
    """
    padding = F.lit(pad_id.to_bytes(4, "little"))
    padded_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
        * 4
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
            ).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(concatenated_ids, padded_bytes, padding).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order to the currently shortest packs, opening new packs when none has room."""
    packs: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0].tokens + length <= capacity:
            tokens, runs, count = heapq.heappop(packs)
            if count > remaining:
                heapq.heappush(packs, PackingPattern(tokens, runs, count - remaining))
            extended_runs = (
                (*runs[:-1], (length, runs[-1][1] + 1))
                if runs[-1][0] == length
                else (*runs, (length, 1))
            )
            heapq.heappush(
                packs,
                PackingPattern(tokens + length, extended_runs, min(count, remaining)),
            )
            remaining -= min(count, remaining)
        # No existing pack has room, so fill each new pack with as many pieces of this length as fit.
        full_packs, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, full_packs), (remainder, 1)):
            if repeats and count:
                heapq.heappush(
                    packs, PackingPattern(length * repeats, ((length, repeats),), count)
                )
    return sorted(packs, reverse=True)


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per run of each pattern, mapping a range of ranks to its first sequence and offset."""
    next_rank, first_sequence = Counter(), 0
    for _, runs, count in patterns:
        offset = 0
        for length, repeats in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * count, repeats, first_sequence, offset
            next_rank[length] += repeats * count
            offset += length * repeats
        first_sequence += count


def _add_rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based ``rank`` within each length.

    A length's n pieces are hashed into sqrt(n) buckets (``lane``), keeping window partitions at about sqrt(n) rows.
    """
    bucket_counts_df = _create_broadcast_table(
        pieces,
        ("length", "lanes"),
        [(length, math.isqrt(n)) for length, n in histogram.items()],
    )
    bucketed_df = pieces.join(bucket_counts_df, "length").withColumn(
        "lane", F.pmod("draw", "lanes")
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets_df = (
        bucketed_df.groupBy("length", "lane")
        .count()
        .withColumn("before", cumulative_count - F.col("count"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw")
    )
    return bucketed_df.join(bucket_offsets_df, ["length", "lane"]).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )


def _create_broadcast_table(
    df: DataFrame, column_names: tuple[str, ...], rows: list[tuple[int, ...]]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return F.broadcast(
        df.sparkSession.createDataFrame(pa.table(dict(zip(column_names, columns))))
    )
