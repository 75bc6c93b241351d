"""Group near-duplicate documents using SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into segments, and each segment is the key of one hash table. Two fingerprints within a
small Hamming distance are even closer in at least one segment, so probing a small Hamming ball around each segment
finds all neighbours. With 32-bit segments, the buckets stay sparse for up to billions of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.llm.components import connected_components
from serpsmith.llm.documents import document_key, deduplicate_documents
from serpsmith.operators.skew import join_lookup
from serpsmith.workspace import (
    dropping_shuffle_files,
    materialize,
    release_materialized,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENTS = 2
HASH_SEED = 42

_BLOCK_BYTES = 1 << 20
_WHITESPACE = re.compile(rb"\s|\Z")


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in
    the connected component. ``segments`` only affects performance.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Every row gets a result based on
    its own text, including duplicate rows and rows with a null id; a component with only null ids has a null id.
    Other columns are ignored. Texts are never truncated, tied bits are set to 0, and empty input returns no rows.
    """
    doc_fingerprints, clusters = _fingerprint_and_cluster(
        documents, shingle_words, max_distance, segments
    )
    component_ids = clusters.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = join_lookup(
        clusters.select("fingerprint", "root"),
        component_ids,
        ["root"],
        "inner",
        spread_by=["fingerprint"],
    )
    components = materialize(components.drop("root"), "components")
    release_materialized(clusters)
    joined = join_lookup(
        doc_fingerprints, components, ["fingerprint"], "inner", spread_by=["doc"]
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Keep exactly one unmodified row with the smallest id from each :func:`group_near_duplicates` group."""
    doc_fingerprints, clusters = _fingerprint_and_cluster(
        documents, shingle_words, max_distance, segments
    )
    release_materialized(doc_fingerprints)
    representatives = clusters.groupBy("root").agg(F.min("first_doc").alias("doc"))
    return (
        deduplicate_documents(documents)
        .join(representatives, "doc", "left_semi")
        .select("row.*")
    )


def compute_simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a signed integer, with the bits set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``shingle_words`` consecutive words
    joined by spaces, or all the words if there are fewer. Every occurrence of a repeated shingle counts.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        values = (
            _simhash_text(value.as_py() or b"", shingle_words)
            for value in texts.cast(pa.large_binary())
        )
        return pa.array(values, pa.int64(), size=len(texts))

    return F.arrow_udf(simhash, "bigint")(text)


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS
) -> DataFrame:
    """Return one (``node``, ``target``) row per pair of distinct ``fingerprint`` values within ``max_distance`` bits."""
    if not 2 <= segments <= 64 or max_distance < 0:
        raise ValueError("segments must be from 2 to 64, and max_distance at least 0")
    hamming_balls = _build_hamming_balls(max_distance, segments)
    fingerprint = F.col("fingerprint")

    def build_segment_keys(flips_per_table: list[list[int]]) -> Column:
        return F.array(
            *(
                F.struct(
                    F.lit(table).alias("table"),
                    fingerprint.bitwiseAND(_signed_long_literal(mask)).alias("own"),
                    _signed_long_literal(flip).alias("flip"),
                )
                for table, ((mask, _, _), flips) in enumerate(
                    zip(hamming_balls, flips_per_table)
                )
                for flip in flips
            )
        )

    index_entries = fingerprints.select(
        fingerprint.alias("target"),
        F.inline(build_segment_keys([[0]] * len(hamming_balls))),
    )
    probes = fingerprints.select(
        fingerprint.alias("node"),
        F.inline(build_segment_keys([flips for _, _, flips in hamming_balls])),
    )
    # Matching is symmetric, so only probe from the side with the larger segment value.
    probes = probes.selectExpr(
        "node", "table", "flip", "own", "own ^ flip AS key"
    ).filter("key <= own")
    candidates = probes.join(
        index_entries.selectExpr("target", "table", "own AS key"), ["table", "key"]
    )

    differing_bits = F.col("node").bitwiseXOR(F.col("target"))
    first_matching_table = F.coalesce(
        *(
            F.when(
                F.bit_count(differing_bits.bitwiseAND(_signed_long_literal(mask)))
                <= radius,
                table,
            )
            for table, (mask, radius, _) in enumerate(hamming_balls)
        )
    )
    is_match = (F.bit_count(differing_bits) <= max_distance) & (
        F.col("table") == first_matching_table
    )
    return candidates.filter(is_match & F.expr("flip != 0 OR node > target")).select(
        "node", "target"
    )


def _fingerprint_and_cluster(
    documents: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and each distinct fingerprint's component, deduplicating before matching."""
    with dropping_shuffle_files(documents.sparkSession):
        hashed = documents.select(
            document_key(),
            "doc_id",
            compute_simhash("text", shingle_words).alias("fingerprint"),
        )
        doc_fingerprints = materialize(hashed, "fingerprints")
        min_aggs = F.min("doc_id").alias("first_id"), F.min("doc").alias("first_doc")
        distinct_fingerprints = materialize(
            doc_fingerprints.groupBy("fingerprint").agg(*min_aggs), "fingerprints"
        )
        roots = connected_components(
            find_similar_fingerprint_pairs(
                distinct_fingerprints, max_distance, segments
            )
        )
        with_roots = distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        clusters = materialize(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "classes"
        )
    release_materialized(distinct_fingerprints)
    return doc_fingerprints, clusters


def _build_hamming_balls(
    max_distance: int, segments: int
) -> list[tuple[int, int, list[int]]]:
    """Return each table's segment mask, search radius, and all bit-flip masks within that radius.

    By the pigeonhole principle no match is lost: a pair missed by every table differs in at least radius + 1 bits
    of each segment, which sums to ``max_distance + 1``.
    """
    hamming_balls = []
    for segment in range(min(segments, max_distance + 1)):
        bits = [
            1 << bit
            for bit in range(64 * segment // segments, 64 * (segment + 1) // segments)
        ]
        radius = (max_distance - segment) // segments
        flips = [
            sum(flipped_bits)
            for count in range(radius + 1)
            for flipped_bits in combinations(bits, count)
        ]
        hamming_balls.append((sum(bits), radius, flips))
    return hamming_balls


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("bigint")


def _simhash_text(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_blocks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _iter_shingle_blocks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one block of text at a time to keep memory usage bounded on long texts."""
    words, start, has_shingles = [], 0, False
    while start < len(text):
        stop = _WHITESPACE.search(text, start + _BLOCK_BYTES).start()
        words, start = words + text[start:stop].lower().split(), stop
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, has_shingles = words[len(words) - shingle_words + 1 :], True
    if words and not has_shingles:
        yield iter([b" ".join(words)])
