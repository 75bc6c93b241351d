"""Finds benchmark passages in training documents by winnowing, with built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every run of ``gram`` words and keeps the smallest hash
of each sliding window. Equal windows have equal smallest hashes, so joining these fingerprints finds every
shared window, though only about two in seven positions have one. Each hit is then extended to its whole
window and compared word by word, so that no hash decides a result.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.llm.documents import document_key, add_document_key, words
from serpsmith.operators.pruning import flag_bloom_matches, apply_bloom_filter
from serpsmith.operators.skew import join_lookup
from serpsmith.workspace import (
    dropping_shuffle_files,
    materialize,
    materialize_with_metrics,
    release_materialized,
)

WINDOW_WORDS = 10
GRAM_WORDS = 5

_MINIMUM_CHANGES = "NOT get(minima, i) <=> get(minima, i - 1)"


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Per document row, what it shares with the benchmark's items (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole of a shorter item. The result has
    ``doc_id``, ``n_words``, the ``spans`` (``start``, ``end``, in words from 0, without the end) that occurrences
    of windows cover, their ``n_hit`` words, and the sorted ``item_ids`` of those windows. ``gram`` affects only
    the cost.

    A null or empty text has no words and no hits, in either table. Null and repeated document ids stay as they
    are, and every row is judged by its own text. Items with a null id hit words but are not listed, and an id
    is listed once however often it is repeated. Texts of any length are read whole. Other columns are ignored.
    No documents give no rows, and an empty benchmark gives no hits.
    """
    sizes, overlaps = _compute_overlaps(documents, benchmark, window, gram)
    return sizes.join(overlaps, "doc", "left").select(
        "doc_id",
        F.col("n_words").cast("bigint"),
        F.zeroifnull("n_hit").cast("bigint").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """The rows in which :func:`find_overlaps` finds no hit, with all their columns."""
    # Without their ids, all items that share a window are matched as one.
    _, overlaps = _compute_overlaps(
        documents, benchmark.select(F.lit(0).alias("item_id"), "text"), window, gram
    )
    return (
        add_document_key(documents)
        .join(overlaps.select("doc"), "doc", "left_anti")
        .select("row.*")
    )


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """The number of words of every row, and the overlaps of the documents that have any."""
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    with dropping_shuffle_files(documents.sparkSession):
        windows, seen = materialize_with_metrics(
            _build_benchmark_windows(benchmark, window),
            "windows",
            all=F.collect_set("length"),
        )
        reach = _compute_winnowing_spans(seen["all"] or [window], window, gram)
        sought = materialize(_fingerprint_windows(windows, reach, gram), "fingerprints")

        texts = documents.select(document_key(), "doc_id", words("text").alias("words"))
        fingerprints = _winnow(
            texts.withColumn("n_words", F.size("words")), set(reach.values()), gram
        )
        # A row's first fingerprint is kept in any case, so that this one pass also counts the words.
        marked = flag_bloom_matches(fingerprints, sought, ["fingerprint"], "possible")
        screened = materialize(marked.filter("possible OR is_first"), "screened")

        # A passage may stand in a large share of all documents, so both joins split their hot keys.
        hits = join_lookup(
            screened.filter("possible"),
            sought,
            ["fingerprint"],
            "inner",
            spread_by=["doc", "first"],
        )
        starts = hits.select(
            "doc", "length", F.explode(F.sequence("first", "last")).alias("start")
        )
        places = materialize(
            starts.groupBy("doc").agg(
                F.expr("collect_set(struct(start, length)) AS places")
            ),
            "hits",
        )
        passages = materialize(
            apply_bloom_filter(
                _extract_candidate_passages(documents, places), windows, ["passage"]
            ),
            "passages",
        )
        occurrences = join_lookup(
            passages,
            windows,
            ["passage", "length"],
            "inner",
            spread_by=["doc", "start"],
        )
        overlaps = materialize(_aggregate_overlaps(occurrences), "overlaps")
    release_materialized(windows, sought, places, passages)
    return screened.filter("is_first").select("doc", "doc_id", "n_words"), overlaps


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", words("text").alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    passages = F.transform(
        F.sequence(F.lit(0), F.size("words") - length),
        lambda start: _slice_passage(start, length),
    )
    return (
        items.select(
            "item_id",
            length.alias("length"),
            F.explode_outer(passages).alias("passage"),
        )
        .filter("passage != ''")
        .distinct()
    )


def _compute_winnowing_spans(
    lengths: Collection[int], window: int, gram: int
) -> dict[int, int]:
    """For each window length, the number of leading words that its fingerprint is taken from.

    Every distinct value costs one winnowing of the corpus, so all short items that hold a gram share one. Full
    windows have their own, or a single short item would make every gram of the benchmark a fingerprint.
    """
    shared = min((length for length in lengths if length >= gram), default=gram)
    return {
        length: window if length == window else min(length, shared)
        for length in lengths
    }


def _fingerprint_windows(
    windows: DataFrame, reach: dict[int, int], gram: int
) -> DataFrame:
    def within(span: int) -> DataFrame:
        fitting = windows.filter(
            F.col("length").isin([length for length in reach if reach[length] == span])
        )
        return _winnow(
            fitting.select(
                "length", F.slice(F.split("passage", " "), 1, span).alias("words")
            ),
            [span],
            gram,
        )

    return (
        reduce(DataFrame.union, map(within, set(reach.values())))
        .select("fingerprint", "length")
        .distinct()
    )


def _winnow(texts: DataFrame, spans: Collection[int], gram: int) -> DataFrame:
    """Replace ``words`` by one row per ``fingerprint``, for sliding windows of each of the ``spans`` in words.

    A fingerprint is the smallest hash of all windows that start from word ``first`` to word ``last``, marked
    with their span so that it meets none of another. Every text has one row that ``is_first``, even if it is too
    short for a fingerprint.
    """
    kept = [name for name in texts.columns if name != "words"]
    runs = []
    for span in sorted(spans):
        width = min(span, gram)
        gram_words = ", ".join(
            ["word", *(f"get(words, i + {step})" for step in range(1, width))]
        )
        later_hashes = [
            f"get(hashes, i + {step})" for step in range(1, span - width + 1)
        ]
        smallest = f"least(hash, {', '.join(later_hashes)})" if later_hashes else "hash"
        texts = (
            texts.withColumn(
                "hashes",
                F.expr(f"transform(words, (word, i) -> xxhash64({gram_words}))"),
            )
            .withColumn("starts", F.expr(f"greatest(size(words) - {span - 1}, 0)"))
            .withColumn(
                "minima",
                F.expr(f"transform(slice(hashes, 1, starts), (hash, i) -> {smallest})"),
            )
            .withColumn(
                "changes",
                F.expr(f"filter(sequence(0, starts), i -> {_MINIMUM_CHANGES})"),
            )
            .withColumn(
                f"runs_{span}",
                F.expr(
                    f"""transform(slice(changes, 2, size(changes)), (next, i) ->
                    named_struct('fingerprint', minima[next - 1] ^ {span}, 'first', changes[i], 'last', next - 1))"""
                ),
            )
        )
        runs.append(f"runs_{span}")
    exploded = texts.select(
        *kept, F.posexplode_outer(F.concat(*runs)).alias("run_no", "run")
    )
    return exploded.select(
        *kept, "run.*", (F.zeroifnull("run_no") == 0).alias("is_first")
    )


def _extract_candidate_passages(documents: DataFrame, places: DataFrame) -> DataFrame:
    """The words at every place where a fingerprint says that a window may start."""
    texts = apply_bloom_filter(
        documents.select(document_key(), "text"), places, ["doc"]
    ).join(places, "doc")
    passages = F.transform(
        "places",
        lambda at: at.withField("passage", _slice_passage(at["start"], at["length"])),
    )
    return texts.select("doc", "places", words("text").alias("words")).select(
        "doc", F.inline(passages)
    )


def _slice_passage(start: Column, length: Column) -> Column:
    return F.array_join(
        F.transform(F.sequence(start, start + length - 1), lambda i: F.get("words", i)),
        " ",
    )


def _aggregate_overlaps(occurrences: DataFrame) -> DataFrame:
    covered = (
        "flatten(transform(places, at -> sequence(at.start, at.start + at.length - 1)))"
    )
    return (
        occurrences.groupBy("doc")
        .agg(
            F.expr("collect_set(struct(start, length)) AS places"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .selectExpr(
            "doc", "item_ids", f"sort_array(array_distinct({covered})) AS covered"
        )
        .selectExpr(
            "doc",
            "size(covered) AS n_hit",
            """zip_with(filter(covered, (word, i) -> NOT get(covered, i - 1) <=> word - 1),
                        filter(covered, (word, i) -> NOT get(covered, i + 1) <=> word + 1),
                        (first, last) -> named_struct('start', first, 'end', last + 1)) AS spans""",
            "sort_array(item_ids) AS item_ids",
        )
    )
