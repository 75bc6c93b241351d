"""Link graph analysis: click depth, PageRank, redirect chains and broken links."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.functions import html_tags
from serpsmith.functions.text import strip
from serpsmith.operators.chains import resolve_chains
from serpsmith.operators.ordering import latest_per_key
from serpsmith.operators.pages import FETCH_ORDER, IS_SERVED_SQL, get_current_pages
from serpsmith.operators.skew import join_lookup
from serpsmith.settings import Shop
from serpsmith.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

_LINKS_PER_BUNDLE = 1_000
_CHECKPOINT_INTERVAL = 5
_LEVELS_PER_COMPACTION = 16


@dataclass(frozen=True)
class LinkGraph:
    """Materialized ``pages`` (``page``, ``url``) and the distinct ``links`` between them (``page``, ``target``).

    Pages have numeric IDs so that the iterative algorithms shuffle integers instead of URLs.
    """

    pages: DataFrame
    links: DataFrame
    page_count: int


def build_link_graph(fetches: DataFrame, shop: Shop) -> LinkGraph:
    """Build the graph of all pages that were ever served, using the links from all of their fetches."""
    anchors = _extract_link_targets(
        fetches.filter(IS_SERVED_SQL).select(
            "url", _anchor_tags(F.col("html")).alias("anchors")
        ),
        shop,
    )
    anchors = materialize(anchors.distinct(), "anchors")
    pages = (
        anchors.select("url")
        .distinct()
        .withColumn("page", F.monotonically_increasing_id())
    )
    pages, metrics = materialize_with_metrics(pages, "pages", pages=F.count("*"))
    targets = pages.selectExpr("url AS target_url", "page AS target")
    internal_links = join_lookup(
        anchors.filter("url != target_url"),
        targets,
        ["target_url"],
        "inner",
        spread_by=["url"],
    )
    links = join_lookup(internal_links, pages, ["url"], "inner", spread_by=["target"])
    links = materialize(links.select("page", "target"), "links")
    release_materialized(anchors)
    return LinkGraph(pages, links, metrics["pages"])


def _anchor_tags(document: Column) -> Column:
    return html_tags.extract_tags(document, "a")


def _extract_link_targets(pages: DataFrame, shop: Shop) -> DataFrame:
    """Explode ``anchors`` into ``target_url`` rows with fragments removed. Pages without anchors get a null."""
    href = F.substring_index(strip(html_tags.decode_entities("href")), "#", 1)
    url_prefix = F.when(F.col("address").rlike(r"\A/(?!/)"), shop.base_url).otherwise(
        ""
    )
    return (
        pages.select("url", F.explode_outer("anchors").alias("tag"))
        .select(
            "url",
            html_tags.attribute(html_tags.attributes("tag"), "href").alias("href"),
        )
        .select("url", href.alias("address"))
        .select("url", F.concat(url_prefix, "address").alias("target_url"))
    )


def compute_click_depth(graph: LinkGraph, start_urls: Sequence[str]) -> DataFrame:
    """Compute each page's minimum clicks from a start page (null if unreachable), in-degree and out-degree."""
    endpoints = graph.links.selectExpr(
        "stack(2, page, false, target, true) AS (page, incoming)"
    )
    degrees = endpoints.groupBy("page").agg(
        F.expr("count_if(incoming) AS inlinks"),
        F.expr("count_if(NOT incoming) AS outlinks"),
    )
    return (
        graph.pages.join(_breadth_first_search(graph, start_urls), "page", "left")
        .join(degrees, "page", "left")
        .select("url", "click_depth", "inlinks", "outlinks")
        .fillna(0, ["inlinks", "outlinks"])
    )


def _breadth_first_search(graph: LinkGraph, start_urls: Sequence[str]) -> DataFrame:
    """Return the reachable pages with their ``click_depth``. Each level materializes only its new frontier."""
    links = graph.links
    frontier = graph.pages.filter(F.col("url").isin(*start_urls)).selectExpr(
        "page", "0 AS click_depth"
    )
    # Links into compacted pages have been pruned; links into recently visited pages may remain.
    compacted, recent = frontier.limit(0), frontier
    remaining_count = graph.page_count
    recent_count = 0
    temp_tables = []
    for depth in itertools.count(1):
        frontier_links = join_lookup(
            links, frontier, ["page"], "left_semi", spread_by=["target"]
        )
        min_depths = (
            recent.union(frontier_links.select("target", F.lit(depth)))
            .groupBy("page")
            .agg(F.min("click_depth").alias("click_depth"))
        )
        frontier, metrics = materialize_with_metrics(
            min_depths.filter(F.col("click_depth") == depth),
            "frontier",
            pages=F.count("*"),
        )
        if not metrics["pages"]:
            return compacted.union(recent)
        recent = recent.union(frontier)
        recent_count = recent_count + metrics["pages"]
        if 2 * recent_count > remaining_count or depth % _LEVELS_PER_COMPACTION == 0:
            # Once most pages are visited, only long chains such as pagination remain. Pruning all links
            # into visited pages lets the remaining levels scan those chains instead of the whole graph.
            visited = recent.selectExpr("page AS target")
            links = materialize(
                join_lookup(
                    links, visited, ["target"], "left_anti", spread_by=["page"]
                ),
                "links",
            )
            compacted = materialize(compacted.union(recent), "depths")
            recent = frontier.limit(0)
            release_materialized(*temp_tables)
            remaining_count = remaining_count - recent_count
            recent_count = 0
            temp_tables = [links, compacted]
        temp_tables.append(frontier)


def compute_pagerank(
    graph: LinkGraph, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank, normalized to a mean of 1, with each value's relative error within ``tolerance``.

    Dangling pages (those without outlinks) distribute their rank across all pages. Outlinks are split
    into bundles of bounded size and contributions are pre-aggregated per target before the shuffle,
    so pages with a high out-degree or in-degree do not cause task skew.
    """
    outlinks = graph.links.groupBy("page").agg(F.count("*").alias("outlinks"))
    metric_exprs = {
        "pages": F.count("*"),
        "total": F.sum("rank"),
        "unlinked": F.expr("sum(if(outlinks IS NULL, rank, 0))"),
    }
    state, metrics = materialize_with_metrics(
        graph.pages.join(outlinks, "page", "left").selectExpr(
            "page", "outlinks", "1D AS rank"
        ),
        "ranks",
        **metric_exprs,
    )
    if not metrics["pages"]:
        return graph.pages.selectExpr("url", "1D AS link_rank")

    bundle_count = f"ceil(outlinks / {_LINKS_PER_BUNDLE})"
    bundles = materialize(
        join_lookup(graph.links, state, ["page"], "inner", spread_by=["target"])
        .groupBy("page", F.expr(f"pmod(xxhash64(target), {bundle_count}) AS bundle"))
        .agg(F.collect_list("target").alias("targets")),
        "link-bundles",
    )
    while True:
        scale = metrics["pages"] / metrics["total"]
        min_rank = 1 - damping + damping * metrics["unlinked"] / metrics["total"]
        ranks = state.select("page", "outlinks", (F.col("rank") * scale).alias("rank"))
        base_ranks = ranks.select(
            "page",
            "outlinks",
            F.col("rank").alias("before"),
            F.lit(min_rank).alias("rank"),
        )
        for _ in range(_CHECKPOINT_INTERVAL):
            contributions = (
                ranks.selectExpr(
                    "page",
                    f"{damping}D * rank / outlinks AS rank",
                    f"explode(sequence(0, {bundle_count} - 1)) AS bundle",
                )
                .join(bundles, ["page", "bundle"])
                .selectExpr("explode(targets) AS page", "rank")
            )
            ranks = (
                base_ranks.unionByName(contributions, allowMissingColumns=True)
                .groupBy("page")
                .agg(
                    F.expr("max(outlinks) AS outlinks"),
                    F.expr("max(before) AS before"),
                    F.expr("sum(rank) AS rank"),
                )
            )
        previous_state = state
        state, metrics = materialize_with_metrics(
            ranks,
            "ranks",
            largest_change=F.expr("max(abs(rank - before) / least(rank, before))"),
            summed_change=F.expr("sum(abs(rank - before))"),
            **metric_exprs,
        )
        release_materialized(previous_state)
        if (
            _pagerank_error_bound(metrics, min_rank, damping**_CHECKPOINT_INTERVAL)
            <= tolerance
        ):
            link_rank = F.greatest(
                F.col("rank") * (metrics["pages"] / metrics["total"]),
                F.lit(1 - damping),
            )
            return graph.pages.join(state, "page").select(
                "url", link_rank.alias("link_rank")
            )


def _pagerank_error_bound(
    metrics: dict[str, float], min_rank: float, decay: float
) -> float:
    """Return an upper bound on any page's relative error, given the rank changes since the last checkpoint.

    The error is the sum of all future changes. No future relative change exceeds the largest one just
    observed. The total change across all pages shrinks by a factor of ``decay`` per checkpoint, and no
    rank is below ``min_rank``. Normalizing to a mean of 1 adds the error of the total rank.
    """
    error = metrics["summed_change"] * decay / (1 - decay) / metrics["total"]
    change_bound = metrics["summed_change"] * decay / min_rank
    while change_bound > metrics["largest_change"]:
        error += metrics["largest_change"]
        change_bound *= decay
    return error + change_bound / (1 - decay)


def resolve_redirects(fetches: DataFrame) -> DataFrame:
    """Return the final URL, hop count and outcome for each URL whose latest fetch is a redirect."""
    return _follow_redirects(_get_latest_responses(fetches))


def find_broken_links(fetches: DataFrame, shop: Shop) -> DataFrame:
    """Find and classify internal links on current pages whose target's latest response is not HTTP 200."""
    responses = _get_latest_responses(fetches)
    targets = responses.join(_follow_redirects(responses), "url", "left").selectExpr(
        "url AS target_url",
        "CASE WHEN outcome = 'ok' THEN 'redirected' WHEN outcome != 'ok' THEN 'bad_redirect' ELSE 'error' END AS fault",
        "http_status",
        "if(outcome = 'ok', final_url, NULL) AS replacement_url",
    )
    links = (
        _extract_link_targets(get_current_pages(fetches, anchors=_anchor_tags), shop)
        .filter(F.col("target_url").startswith(f"{shop.base_url}/"))
        .groupBy("url", "target_url")
        .agg(F.count("*").alias("link_count"))
    )
    link_statuses = join_lookup(
        materialize(links, "links"), targets, ["target_url"], "left", spread_by=["url"]
    )
    return link_statuses.filter("http_status IS DISTINCT FROM 200").selectExpr(
        "url",
        "target_url",
        "link_count",
        "coalesce(fault, 'not_crawled') AS problem",
        "http_status",
        "replacement_url",
    )


def _get_latest_responses(fetches: DataFrame) -> DataFrame:
    responses = fetches.select("url", *FETCH_ORDER, "http_status", "redirect_url")
    return materialize(latest_per_key(responses, ["url"], FETCH_ORDER), "answers")


def _follow_redirects(responses: DataFrame) -> DataFrame:
    redirects = responses.filter(
        "http_status BETWEEN 300 AND 399 AND redirect_url IS NOT NULL"
    )
    chains = resolve_chains(
        redirects.selectExpr("url AS node", "redirect_url AS target")
    )
    targets = responses.selectExpr(
        "url AS target", "if(http_status = 200, 'ok', 'error') AS answer"
    )
    return join_lookup(
        chains, targets, ["target"], "left", spread_by=["node"]
    ).selectExpr(
        "node AS url",
        "if(ends, target, NULL) AS final_url",
        "CAST(if(ends, hops, NULL) AS int) AS hop_count",
        "if(ends, coalesce(answer, 'not_crawled'), 'loop') AS outcome",
    )
