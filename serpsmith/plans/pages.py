"""Audits of crawled pages: metadata, hreflang alternates, links and redirects.

A URL's current page is its latest fetch, provided that fetch returned HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serpsmith.operators import links, pages
from serpsmith.settings import DEFAULT_SETTINGS, Settings
from serpsmith.sources.tables import read_fetches, read_table


def page_metadata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the title, description, type and language of every current page."""
    return pages.extract_metadata(read_fetches(spark, data_dir), settings.shop)


def page_issue_detection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect the six metadata issues from page HTML rather than from crawler exports."""
    return pages.detect_issues(page_metadata(spark, data_dir, settings), settings.shop)


def duplicate_metadata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find pages with a duplicate title or description."""
    return pages.find_duplicates(page_metadata(spark, data_dir, settings))


def hreflang_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that each hreflang alternate exists, matches its declared language and has a return link."""
    return pages.audit_alternates(read_fetches(spark, data_dir), settings.shop)


def publish_verification(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Verify that titles and descriptions marked as written are live on the site."""
    master = read_table(spark, data_dir, "master_urls")
    return pages.verify_published(master, read_fetches(spark, data_dir))


def click_depth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each page's click depth from a home page; null for unreachable pages."""
    return links.compute_click_depth(
        _load_link_graph(spark, data_dir, settings), settings.shop.home_urls
    )


def internal_link_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute PageRank over the internal link graph, normalised to a mean of 1."""
    return links.compute_pagerank(_load_link_graph(spark, data_dir, settings))


def redirect_resolution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resolve each redirect to its final URL to identify long chains, broken targets and loops."""
    return links.resolve_redirects(read_table(spark, data_dir, "site_pages"))


def broken_link_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List internal links that point to an error, a redirect or an uncrawled URL, by source page."""
    return links.find_broken_links(read_fetches(spark, data_dir), settings.shop)


def _load_link_graph(
    spark: SparkSession, data_dir: str, settings: Settings
) -> links.LinkGraph:
    return links.build_link_graph(
        read_fetches(spark, data_dir, all_fetches=True), settings.shop
    )
