"""Extracts the main text of web pages using a wrapper (page template) inferred from all pages of each host."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serpsmith.llm.articles import PageLayout, main_text
from serpsmith.llm.element_names import vocabulary_entries
from serpsmith.llm.html_stream import OPEN, iter_block_events
from serpsmith.llm.url_rules import url_host
from serpsmith.llm.wrappers import (
    Term,
    align,
    dumps,
    generalise,
    prune_to_size,
    loads,
    parse,
    to_pattern,
)
from serpsmith.operators.skew import join_lookup
from serpsmith.workspace import materialize

# Minimum count and fraction of a host's pages for a recurring name. Other elements are aligned by tag and order.
_RECURRING_PAGES, _RECURRING_SHARE = 3, 1 / 100
# Sentinel name counted once for every page, so its count is the host's total number of pages.
_FALLBACK_WRAPPER = ""

_MERGE_BUCKETS = 32
_PAGES_PER_FLUSH = 2_000
_WRAPPER_CACHE_SIZE = 100


def infer_wrappers(pages: DataFrame, max_terms: int | None = None) -> DataFrame:
    """Infer a serialized ``wrapper`` and its readable ``pattern`` for each ``host`` from ``url`` and ``html``.

    Page-specific names are excluded from the keys, so elements that differ only in those merge into one term.
    Each task aligns the pages it reads, and no HTML is shuffled as long as the host vocabularies can be broadcast.
    The partial wrappers are then merged in two stages, first per hash bucket and then per host, so a large host
    cannot overload a single task. Wrappers are pruned only if ``max_terms`` is set.
    """

    def prune_wrappers(serialized: pa.Array) -> pa.Array:
        return pa.array(
            [
                dumps(prune_to_size(loads(wrapper), max_terms))
                for wrapper in serialized.to_pylist()
            ],
            pa.string(),
        )

    def render_patterns(serialized: pa.Array) -> pa.Array:
        return pa.array(
            [to_pattern(loads(wrapper)) for wrapper in serialized.to_pylist()],
            pa.string(),
        )

    schema = "host string, wrapper string"
    rows = pages.select(
        url_host("url").alias("host"), "html", F.xxhash64("url", "html").alias("draw")
    )
    rows = join_lookup(
        rows, _build_host_vocabularies(rows), ["host"], "left", spread_by=["draw"]
    )
    wrappers = rows.select("host", "html", "vocabulary").mapInArrow(
        _align_pages, schema
    )
    for partition_key in (
        ["host", F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_BUCKETS))],
        ["host"],
    ):
        wrappers = (
            wrappers.repartition(*partition_key)
            .sortWithinPartitions("host", "wrapper")
            .mapInArrow(_merge_serialized_wrappers, schema)
        )
    if max_terms is not None:
        wrappers = wrappers.withColumn(
            "wrapper", F.arrow_udf(prune_wrappers, "string")("wrapper")
        )
    return wrappers.withColumn(
        "pattern", F.arrow_udf(render_patterns, "string")("wrapper")
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Replace ``html`` with ``text``: the article's blocks in document order, separated by blank lines.

    ``wrappers`` defaults to those inferred from ``pages``. A page or fragment that matches no wrapper is classified
    on its own. Null HTML and HTML without an article produce empty text. Malformed HTML is parsed on a best-effort
    basis, with no limit on page size or nesting depth. URLs that are null or have no host are grouped as one host.
    Duplicate rows are preserved, and the article is still extracted if all of a host's pages are identical. An
    existing ``text`` column is overwritten, and all other columns are preserved. Empty input returns no rows.
    """
    if wrappers is None:
        wrappers = materialize(infer_wrappers(pages).drop("pattern"), "wrappers")

    def extract_texts(html_batch: pa.Array, serialized: pa.Array) -> pa.Array:
        layout_cache, texts = {}, []
        for html, wrapper in zip(html_batch, serialized):
            if (wrapper := wrapper.as_py()) and wrapper not in layout_cache:
                layout_cache = (
                    layout_cache if len(layout_cache) < _WRAPPER_CACHE_SIZE else {}
                )
                layout_cache[wrapper] = PageLayout(loads(wrapper))
            texts.append(main_text(html.as_py() or "", layout_cache.get(wrapper)))
        return pa.array(texts, pa.string())

    rows = pages.select(
        F.struct("*").alias("page"),
        url_host("url").alias("host"),
        F.xxhash64("html").alias("draw"),
    )
    joined = join_lookup(
        rows,
        wrappers.select("host", "wrapper"),
        ["host"],
        "left",
        spread_by=["page.url", "draw"],
    )
    page = (
        F.col("page")
        .withField("text", F.arrow_udf(extract_texts, "string")("page.html", "wrapper"))
        .dropFields("html")
    )
    return joined.select(page.alias("page")).select("page.*")


def _build_host_vocabularies(pages: DataFrame) -> DataFrame:
    """Build a JSON ``vocabulary`` for each ``host`` with enough pages to have recurring names."""
    partial_counts = pages.select("host", "html").mapInArrow(
        _count_names, "host string, name string, pages bigint"
    )
    counts = partial_counts.groupBy("host", "name").agg(F.sum("pages").alias("pages"))
    counts = materialize(counts.filter(F.col("pages") >= _RECURRING_PAGES), "names")
    totals = counts.filter(F.col("name") == _FALLBACK_WRAPPER).select(
        "host", F.col("pages").alias("total")
    )
    page_fraction = F.col("pages") / F.col("total")
    recurring = join_lookup(
        counts, totals, ["host"], "left", spread_by=["name"]
    ).filter(page_fraction >= _RECURRING_SHARE)
    vocabulary = F.to_json(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("name", page_fraction)))
        )
    )
    return materialize(
        recurring.groupBy("host").agg(vocabulary.alias("vocabulary")), "vocabularies"
    )


def _count_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial page counts per host and name, flushing every ``_PAGES_PER_FLUSH`` pages."""
    rows = _iter_rows(batches)
    while True:
        counts = Counter()
        for host, html in islice(rows, _PAGES_PER_FLUSH):
            name_lists = {
                names
                for kind, _, names in iter_block_events(html or "")
                if kind == OPEN
            }
            counts.update(
                (host, name)
                for name in {_FALLBACK_WRAPPER}.union(
                    *map(vocabulary_entries, name_lists)
                )
            )
        if not counts:
            return
        key_columns = [pa.array(values, pa.string()) for values in zip(*counts)]
        yield pa.record_batch(
            [*key_columns, pa.array(counts.values(), pa.int64())],
            ["host", "name", "pages"],
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Create the cache inside the task: a module-level one could not be shipped to executors that lack this package.
    load_vocabulary = lru_cache(_WRAPPER_CACHE_SIZE)(json.loads)

    def parse_page(html: str | None, vocabulary: str | None) -> Term:
        return generalise(parse(html or "", load_vocabulary(vocabulary or "null")))

    return _align_by_host(batches, parse_page, sorted_by_host=False)


def _merge_serialized_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _align_by_host(batches, loads, sorted_by_host=True)


def _align_by_host(
    batches: Iterator[pa.RecordBatch],
    parse_term: Callable[..., Term],
    sorted_by_host: bool,
) -> Iterator[pa.RecordBatch]:
    """Parse rows of ``(host, *values)`` with ``parse_term`` and align the resulting terms by host.

    Sorted input yields one wrapper per host. Unsorted input yields partial wrappers every ``_PAGES_PER_FLUSH`` rows.
    """
    wrappers: dict[str, Term] = {}

    def flush() -> pa.RecordBatch:
        serialized = [dumps(wrapper) for wrapper in wrappers.values()]
        columns = [
            pa.array(values, pa.string()) for values in (list(wrappers), serialized)
        ]
        wrappers.clear()
        return pa.record_batch(columns, ["host", "wrapper"])

    for row_index, (host, *values) in enumerate(_iter_rows(batches)):
        if wrappers and (
            host not in wrappers
            if sorted_by_host
            else row_index % _PAGES_PER_FLUSH == 0
        ):
            yield flush()
        term = parse_term(*values)
        wrappers[host] = align(wrappers[host], term) if host in wrappers else term
    if wrappers:
        yield flush()
