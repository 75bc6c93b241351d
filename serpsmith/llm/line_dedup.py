"""Removes duplicate and near-duplicate lines from a corpus with an exact set-similarity join.

The join follows PPJoin (Xiao et al., 2008), with the bitmap filter of Sandes et al. (2020):

1. Count tokens over all documents and order each line's tokens from rarest to most frequent.
2. Deduplicate lines with identical token sets, keeping the first as a signature of a few tens of bytes.
3. Group lines by prefix token and prune nearly all pairs with the length, position and bitmap filters.
4. Re-read only the lines in the remaining candidate pairs and verify their Jaccard similarity on the actual words.

One earlier match is enough to remove a line, so the first pass generates only a few candidates per line. Only lines
that have further candidates and no match yet are retried with a much higher limit. This avoids generating all pairs
for a large cluster of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.llm.batches import (
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    splitmix64_mix,
)
from serpsmith.llm.documents import document_key, add_document_key
from serpsmith.llm.line_sets import (
    SIGNATURE,
    TOKEN_SLOTS,
    find_candidate_pairs,
    iter_hashed_lines,
    posting_dtype,
    postings,
    prefix_tokens,
    quantize_counts,
    truncate_hashes,
    compute_line_signatures,
    word_set,
)
from serpsmith.operators.ordering import top_k_per_group
from serpsmith.operators.pruning import apply_bloom_filter
from serpsmith.workspace import (
    dropping_shuffle_files,
    materialize,
    materialize_with_metrics,
    release_materialized,
)

SIMILARITY = 0.8
POSTINGS_PER_CELL = 100_000

_FIRST_PARTNERS, _PARTNER_GROWTH = 3, 100
_FEWEST_COUNT_BLOCKS = 64
# Caps the broadcast at 12 MB. Any token beyond the cap has under a millionth of the postings and stays in one cell.
_MAX_SPLIT_TOKENS = 1 << 20
_LINE = ["number", "place"]
_PARTNER = ["partner_number", "partner_place"]
_Batches = Iterator[pa.RecordBatch]


class _PostingCounts(NamedTuple):
    """Posting counts per hash slot, plus the sorted hot tokens that overflow a cell and their exact split counts."""

    by_slot: np.ndarray
    hot_tokens: np.ndarray
    shares: np.ndarray

    def shares_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the number of splits for each token's postings: 0 if its slot is empty, else 1 unless it is hot."""
        num_splits = (self.by_slot[tokens & (TOKEN_SLOTS - 1)] > 0).astype(np.int64)
        indices = np.searchsorted(self.hot_tokens, tokens)
        is_hot = np.searchsorted(self.hot_tokens, tokens, "right") > indices
        num_splits[is_hot] = self.shares[indices[is_hot]]
        return num_splits


def dedupe_lines(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    with_counts: bool = False,
    postings_per_cell: int = POSTINGS_PER_CELL,
) -> DataFrame:
    """Remove from ``text`` every line that is a duplicate or near-duplicate of an earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. Two lines match if their word sets
    have a Jaccard similarity of at least ``similarity``, whether or not the earlier line is itself kept.
    Tokenisation ignores ASCII case and ASCII punctuation. ``postings_per_cell`` bounds task memory and does not
    affect the result. ``with_counts`` adds ``n_lines`` and ``n_removed``, replacing existing columns of those names.

    All rows, all other columns and lines without words are preserved. A null text stays null and has no lines; a
    text with every line removed becomes empty. Null ids sort last. Different texts with the same id are ordered by
    hash, and rows with the same id and text are treated as one document and get the same result. An empty text
    stays empty, texts and lines are never truncated, and empty input returns no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = documents.select(document_key(), "text")
    with dropping_shuffle_files(documents.sparkSession):
        signatures = materialize(
            _deduplicate_token_sets(texts.select("doc.*", "text"), threshold),
            "signatures",
        )
        match_results = _find_matches_iteratively(
            texts, signatures, threshold, postings_per_cell
        )
        unmatched_lines = signatures.select(*_LINE)
        for match_result in match_results:
            unmatched_lines = unmatched_lines.join(
                match_result.filter("matched"), _LINE, "left_anti"
            )
        retained_lines = materialize(
            _group_lines_by_document(unmatched_lines), "kept-lines"
        )
    release_materialized(signatures, *match_results)
    return _remove_matched_lines(
        add_document_key(documents).join(retained_lines, "doc", "left"), with_counts
    )


def _deduplicate_token_sets(texts: DataFrame, threshold: Fraction) -> DataFrame:
    counts = _count_slots(
        texts,
        lambda batches: (
            truncate_hashes(hashes) for *_, hashes in iter_hashed_lines(batches)
        ),
    )
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        quantize_counts(counts)
    )

    def compute_signatures(batches: _Batches) -> _Batches:
        return (
            compute_line_signatures(*lines, broadcast_counts.value, threshold)
            for lines in iter_hashed_lines(batches)
        )

    return top_k_per_group(
        texts.mapInArrow(compute_signatures, SIGNATURE), ["digest", "bitmap"], _LINE, 1
    ).drop("digest", "rank_no")


def _find_matches_iteratively(
    texts: DataFrame, lines: DataFrame, threshold: Fraction, cell_size: int
) -> list[DataFrame]:
    """Return one DataFrame per pass. Together they flag every line with an earlier match as ``matched``."""
    index_counts = _count_postings(lines, cell_size)
    match_results = []
    probe_lines = None
    max_candidates = _FIRST_PARTNERS
    while True:
        candidates = _generate_candidates(
            lines, probe_lines, index_counts, threshold, max_candidates, cell_size
        )
        pairs = materialize(
            candidates.groupBy(*_LINE, *_PARTNER).agg(
                F.bool_or("unseen").alias("unseen")
            ),
            "pairs",
        )
        requested_lines = _group_lines_by_document(
            pairs.select(*_LINE).union(pairs.select(*_PARTNER))
        )
        line_texts = materialize(_fetch_lines(texts, requested_lines), "lines")
        match_result, metrics = materialize_with_metrics(
            _verify(pairs, line_texts, threshold),
            "verdicts",
            unsettled=F.expr("count_if(unseen AND NOT matched)"),
        )
        release_materialized(pairs, line_texts)
        match_results.append(match_result)
        if not metrics["unsettled"]:
            return match_results
        probe_lines = lines.join(
            match_result.filter("unseen AND NOT matched"), _LINE, "left_semi"
        )
        max_candidates = max_candidates * _PARTNER_GROWTH


def _generate_candidates(
    lines: DataFrame,
    probe_lines: DataFrame | None,
    index_counts: _PostingCounts,
    threshold: Fraction,
    max_candidates: int,
    cell_size: int,
) -> DataFrame:
    """Pair each probe line with earlier candidate lines, setting ``unseen`` if it has unchecked candidates left.

    Postings are packed by cell for the shuffle, and a hot token that overflows a cell is salted into several splits.
    On the first pass (``probe_lines`` is None) every line probes only its own split, which resolves near-duplicates.
    On later passes the unresolved lines probe every split.
    """
    spark = lines.sparkSession
    first_pass = probe_lines is None
    probe_counts = (
        index_counts if first_pass else _count_postings(probe_lines, cell_size)
    )
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        min_buckets,
        math.ceil(index_counts.by_slot[probe_counts.by_slot > 0].sum() / cell_size),
    )
    # Broadcast plain tuples, since a custom class would have to be installed on the executors.
    broadcast_grid = spark.sparkContext.broadcast(
        [
            (by_slot > 0, *hot_fields)
            for by_slot, *hot_fields in (index_counts, probe_counts)
        ]
    )

    def partition_postings(batches: _Batches) -> _Batches:
        grid = [_PostingCounts(*side) for side in broadcast_grid.value]
        for batch in batches:
            for width, entries in postings(batch, threshold):
                yield _pack_cells(entries, width, grid, num_buckets, first_pass)

    def find_pairs_in_cell(cell: pa.Table) -> pa.Table:
        entries = flatten_bytes(cell["postings"].combine_chunks())[0].view(
            posting_dtype(cell["width"][0].as_py())
        )
        probe, partner, has_unchecked = find_candidate_pairs(
            entries, threshold, max_candidates
        )
        if first_pass and cell["cell"][0].as_py() < 0:
            # These lines probed only one split of a hot token, so emit self-pairs to mark them as unresolved.
            probe, partner = np.concatenate([probe, entries]), np.concatenate(
                [partner, entries]
            )
            has_unchecked = np.ones(len(probe), bool)
        columns = [
            np.ascontiguousarray(side[name])
            for side in (probe, partner)
            for name in _LINE
        ]
        return pa.table([*columns, has_unchecked], [*_LINE, *_PARTNER, "unseen"])

    tagged_lines = lines.withColumn("probes", F.lit(first_pass))
    if not first_pass:
        tagged_lines = tagged_lines.unionByName(
            probe_lines.withColumn("probes", F.lit(True))
        )
    return (
        tagged_lines.mapInArrow(
            partition_postings, "cell bigint, width int, postings binary"
        )
        .groupBy("cell", "width")
        .applyInArrow(
            find_pairs_in_cell,
            "number long, place long, partner_number long, partner_place long, unseen boolean",
        )
    )


def _pack_cells(
    entries: np.ndarray,
    width: int,
    grid: list[_PostingCounts],
    num_buckets: int,
    first_pass: bool,
) -> pa.RecordBatch:
    """Pack postings into one row per cell. Unsplit tokens share non-negative cell ids; split tokens get negative ids.

    A split token's cells form a grid, with one column per split of indexed lines and one row per split of probe lines.
    """
    index_counts, probe_counts = grid
    num_cols = index_counts.shares_of(entries["token"])
    num_rows = (
        np.ones_like(num_cols)
        if first_pass
        else probe_counts.shares_of(entries["token"])
    )
    probes_all_cols = entries["probes"] & (not first_pass)
    num_replicas = np.where(probes_all_cols, num_cols, num_rows)
    source_idx = np.repeat(np.arange(len(entries)), num_replicas)
    replica_idx = concat_ranges(0, num_replicas)
    num_cols = num_cols[source_idx]
    num_rows = num_rows[source_idx]
    token = entries["token"][source_idx].astype(np.int64)
    salt = (splitmix64_mix(entries["number"] + entries["place"]) >> 1).view(np.int64)[
        source_idx
    ]
    grid_idx = np.where(
        probes_all_cols[source_idx],
        salt % num_rows * num_cols + replica_idx,
        replica_idx * num_cols + salt % num_cols,
    )
    cell_ids = np.where(
        num_cols * num_rows > 1, ~(grid_idx << 32 | token), token % num_buckets
    )
    order = np.argsort(cell_ids)
    unique_cells, starts = np.unique(cell_ids[order], return_index=True)
    packed = to_binary_array(
        entries.take(source_idx[order]), np.append(starts, len(order))
    )
    return pa.record_batch(
        {
            "cell": unique_cells,
            "width": np.full(len(unique_cells), width, np.int32),
            "postings": packed,
        }
    )


def _count_postings(lines: DataFrame, cell_size: int) -> _PostingCounts:
    """Count postings per slot, then per token in slots that exceed ``cell_size``, as only those tokens can be hot."""
    prefixes = lines.select("prefix")
    by_slot = _count_slots(
        prefixes, lambda batches: (prefix_tokens(batch)[0] for batch in batches)
    )
    if by_slot.max() <= cell_size:
        return _PostingCounts(by_slot, np.zeros(0, np.uint32), np.zeros(0, np.int64))
    hot_slot_mask = lines.sparkSession.sparkContext.broadcast(by_slot > cell_size)

    def count_hot_slot_tokens(batches: _Batches) -> _Batches:
        for tokens, _ in map(prefix_tokens, batches):
            tokens, counts = np.unique(
                tokens[hot_slot_mask.value[tokens & (TOKEN_SLOTS - 1)]],
                return_counts=True,
            )
            yield pa.record_batch(
                {"token": tokens.astype(np.int64), "postings": counts}
            )

    partial_counts = prefixes.mapInArrow(
        count_hot_slot_tokens, "token bigint, postings bigint"
    )
    split_counts = partial_counts.groupBy("token").agg(
        F.ceil(F.sum("postings") / cell_size).alias("shares")
    )
    hot_tokens = (
        split_counts.filter("shares > 1")
        .orderBy(F.desc("shares"))
        .limit(_MAX_SPLIT_TOKENS)
        .toArrow()
        .sort_by("token")
    )
    return _PostingCounts(
        by_slot,
        hot_tokens["token"].to_numpy().astype(np.uint32),
        hot_tokens["shares"].to_numpy(),
    )


def _count_slots(
    rows: DataFrame, extract_tokens: Callable[[_Batches], Iterator[np.ndarray]]
) -> np.ndarray:
    """Count tokens per hash slot across all rows. Each task emits its partial counts split into blocks of slots."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(
        TOKEN_SLOTS, 1 << (max(num_partitions, _FEWEST_COUNT_BLOCKS) - 1).bit_length()
    )
    block_size = TOKEN_SLOTS // num_blocks

    def encode_sparse(block: int, counts: np.ndarray) -> dict[str, list]:
        slots = np.flatnonzero(counts)
        return {
            "block": [block],
            "counts": [np.stack([slots, counts[slots]]).tobytes()],
        }

    def count_partition(batches: _Batches) -> _Batches:
        counts = np.zeros(TOKEN_SLOTS, np.int64)
        for tokens in extract_tokens(batches):
            np.add.at(counts, tokens.astype(np.int64) & (TOKEN_SLOTS - 1), 1)
        return (
            pa.record_batch(encode_sparse(*block))
            for block in enumerate(counts.reshape(-1, block_size))
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block_size, np.int64)
        for batch in batches:
            for packed in batch["counts"]:
                slots, counts = np.frombuffer(packed.as_buffer(), np.int64).reshape(
                    2, -1
                )
                total[slots] += counts
        yield pa.record_batch(encode_sparse(batch["block"][0].as_py(), total))

    # The counts are only used to order tokens and size cells, so float32 precision (seven digits) is enough.
    schema = "block bigint, counts binary"
    slot_counts = np.zeros((num_blocks, block_size), np.float32)
    for block, packed in (
        rows.mapInArrow(count_partition, schema)
        .groupBy("block")
        .applyInArrow(merge_counts, schema)
        .collect()
    ):
        slots, counts = np.frombuffer(packed, np.int64).reshape(2, -1)
        slot_counts[block, slots] = counts
    return slot_counts.ravel()


def _group_lines_by_document(lines: DataFrame) -> DataFrame:
    doc_key = F.struct("number", F.shiftright("place", 32).cast("int").alias("variant"))
    line_no = F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")
    return lines.groupBy(doc_key.alias("doc")).agg(
        F.collect_set(line_no).alias("line_nos")
    )


def _fetch_lines(texts: DataFrame, requested_lines: DataFrame) -> DataFrame:
    lines_expr = "transform(line_nos, n -> named_struct('place', shiftleft(bigint(doc.variant), 32) + n, 'line', lines[n]))"
    return (
        apply_bloom_filter(texts, requested_lines, ["doc"])
        .join(requested_lines, "doc")
        # Wrap the split in a generator so that it runs once per text instead of once per requested line.
        .select(
            "doc", "line_nos", F.explode(F.array(F.split("text", "\n"))).alias("lines")
        )
        .selectExpr("doc.number", f"inline({lines_expr})")
    )


def _verify(pairs: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    def meets_jaccard_threshold(
        left_lines: pa.Array, right_lines: pa.Array
    ) -> pa.Array:
        word_set_pairs = zip(
            *(
                map(word_set, side.cast(pa.large_binary()).to_pylist())
                for side in (left_lines, right_lines)
            )
        )
        sizes = (
            (len(left & right), len(left) + len(right))
            for left, right in word_set_pairs
        )
        numerator, denominator = threshold.as_integer_ratio()
        return pa.array(
            [
                overlap * denominator >= (total - overlap) * numerator
                for overlap, total in sizes
            ],
            pa.bool_(),
        )

    pairs_with_text = pairs.join(lines.toDF(*_PARTNER, "partner_line"), _PARTNER).join(
        lines, _LINE
    )
    is_not_self_pair = F.expr("number != partner_number OR place != partner_place")
    matched = is_not_self_pair & F.arrow_udf(meets_jaccard_threshold, "boolean")(
        "line", "partner_line"
    )
    return pairs_with_text.groupBy(*_LINE).agg(
        F.bool_or(matched).alias("matched"), F.bool_or("unseen").alias("unseen")
    )


def _remove_matched_lines(rows: DataFrame, with_counts: bool) -> DataFrame:
    def has_no_word(line: Column) -> Column:
        return ~line.rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")

    wordless_line_nos = F.array_compact(
        F.transform("lines", lambda line, line_no: F.when(has_no_word(line), line_no))
    )
    retained_line_nos = F.sort_array(
        F.concat(F.coalesce("line_nos", F.array()), wordless_line_nos)
    )
    row = F.col("row").withField(
        "text", F.array_join(F.transform("staying", lambda n: F.get("lines", n)), "\n")
    )
    if with_counts:
        num_lines, num_retained = (
            F.zeroifnull(F.array_size(name)).cast("bigint")
            for name in ("lines", "staying")
        )
        row = row.withField("n_lines", num_lines).withField(
            "n_removed", num_lines - num_retained
        )
    rows_with_lines = rows.withColumn("lines", F.split("row.text", "\n")).withColumn(
        "staying", retained_line_nos
    )
    return rows_with_lines.select(row.alias("row")).select("row.*")
