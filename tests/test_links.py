from __future__ import annotations

import re

import numpy as np
import pytest

from serpsmith.plans import pages, pages_sql
from tests.brute_force import crawl, dom
from tests.helpers import (
    SITE_URL,
    assert_matches_sql,
    assert_rows,
    make_fetch,
    load,
    records,
    write_tables,
)


def build_link_graph(data_dir: str) -> dict[str, set[str]]:
    fetches = list(filter(crawl.served, load(data_dir, "site_pages")))
    graph = {row["url"]: set() for row in fetches}
    for row in fetches:
        for anchor in dom.parse_html(row["html"]).below("a"):
            target = re.sub(
                "^/(?!/)",
                f"{SITE_URL}/",
                anchor.attrs.get("href", "").strip().split("#")[0],
            )
            if target in graph and target != row["url"]:
                graph[row["url"]].add(target)
    return graph


def assert_click_depths(spark, data_dir: str) -> None:
    graph = build_link_graph(data_dir)
    queue = [
        home_url
        for home_url in (f"{SITE_URL}/es/", f"{SITE_URL}/ca/")
        if home_url in graph
    ]
    depths = dict.fromkeys(queue, 0)
    for url in queue:
        for target in graph[url] - depths.keys():
            depths[target] = depths[url] + 1
            queue.append(target)
    expected = [
        (
            url,
            depths.get(url),
            sum(url in targets for targets in graph.values()),
            len(graph[url]),
        )
        for url in graph
    ]
    assert_rows(pages.click_depth(spark, data_dir), expected)


def assert_page_ranks(spark, data_dir: str) -> None:
    graph = build_link_graph(data_dir)
    url_to_index = {url: i for i, url in enumerate(graph)}
    transition_matrix = np.zeros((len(graph), len(graph)))
    for url, targets in graph.items():
        target_indices = [url_to_index[target] for target in targets or graph]
        transition_matrix[target_indices, url_to_index[url]] = 1 / len(target_indices)
    exact_ranks = np.linalg.solve(
        np.eye(len(graph)) - 0.85 * transition_matrix, np.full(len(graph), 0.15)
    )
    ranks = {
        row["url"]: row["link_rank"]
        for row in records(pages.internal_link_rank(spark, data_dir))
    }
    assert ranks == pytest.approx(dict(zip(graph, exact_ranks)), rel=0.01)


def make_linked_pages(links: dict[str, list[str]]) -> list[dict]:
    return [
        make_fetch(
            i, path, body="".join(f'<a href="{target}">x</a>' for target in targets)
        )
        for i, (path, targets) in enumerate(links.items())
    ]


def test_click_depths_match_brute_force(spark, data_dir):
    assert_click_depths(spark, data_dir)


def test_page_ranks_match_exact_solution(spark, data_dir):
    assert_page_ranks(spark, data_dir)


def test_click_depth_handles_deep_pagination_and_edge_case_links(spark, tmp_path):
    links = {
        f"/p/{page}": [f"/p/{page - 1}", f" /p/{page + 1}#top", "/es/"]
        for page in range(1, 21)
    }
    links |= {
        "/es/": ["/p/1", "/p/1", "/es/", "//shop.example/p/9", "p/9"],
        "/orphan": ["/p/20"],
    }
    older_fetch = make_fetch(
        99,
        "/es/",
        body="<!-- <a href='/p/9'> --><A HREF=/old><a name=x>",
        fetched_at=None,
    )
    fetches = [
        *make_linked_pages(links | {"/old": []}),
        older_fetch | {"fetched_at": make_fetch(0, "/")["fetched_at"]},
    ]
    assert_click_depths(spark, write_tables(tmp_path, site_pages=fetches))


@pytest.mark.usefixtures("no_broadcast")
def test_page_rank_handles_large_hub_dangling_nodes_and_rank_sink(spark, tmp_path):
    leaves = {f"/{i}": ["/es/"] * (i % 2) for i in range(2_500)}
    links = {"/es/": [*leaves, "/a"], "/a": ["/b"], "/b": ["/a"]} | leaves
    assert_page_ranks(
        spark, write_tables(tmp_path, site_pages=make_linked_pages(links))
    )


def test_redirect_resolution_handles_long_chains_and_loops(spark, tmp_path):
    redirects = {f"/{i}": f"/{i + 1}" for i in range(70)}
    redirects |= {
        "/self": "/self",
        "/in": "/a",
        "/a": "/b",
        "/b": "/c",
        "/c": "/a",
        "/out": "/nowhere",
        "/x": "/y",
    }
    fetches = [
        make_fetch(i, path, http_status=301, redirect_url=SITE_URL + target)
        for i, (path, target) in enumerate(redirects.items())
    ]
    fetches += [
        make_fetch(100, "/70"),
        make_fetch(101, "/y", http_status=302),
        make_fetch(102, "/3", http_status=None),
    ]
    input_dir = write_tables(tmp_path, site_pages=fetches)
    result = pages.redirect_resolution(spark, input_dir)
    assert_matches_sql(result, pages_sql.REDIRECT_RESOLUTION_SQL, input_dir)
    assert_rows(
        result.filter(result.url == f"{SITE_URL}/4").drop("url"),
        [(f"{SITE_URL}/70", 66, "ok")],
    )
