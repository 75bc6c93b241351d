"""Extract and audit titles, meta descriptions and hreflang links from crawled HTML."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.functions import html_tags, urls
from serpsmith.functions.issues import description_issue, title_issue
from serpsmith.functions.text import null_to_empty, normalize_whitespace, strip
from serpsmith.operators.ordering import latest_per_key
from serpsmith.operators.pruning import filter_by_keys
from serpsmith.operators.skew import join_lookup
from serpsmith.settings import Shop
from serpsmith.workspace import materialize

FETCH_ORDER = ("fetched_at", "fetch_id")
IS_SERVED_SQL = "coalesce(http_status = 200 AND html IS NOT NULL, false)"

# A function that derives a column from a page's HTML.
HtmlExtractor = Callable[[Column], Column]


def get_current_pages(fetches: DataFrame, **extractors: HtmlExtractor) -> DataFrame:
    """Return each URL's latest fetch if it succeeded, with one column per extractor.

    There is no fallback to an older successful fetch. Extractors run before the shuffle, so the raw
    HTML is never shuffled.
    """
    return latest_per_key(
        _apply_extractors(fetches, extractors), ["url"], FETCH_ORDER
    ).filter("served")


def extract_fetch_metadata(
    fetches: DataFrame, **extractors: HtmlExtractor
) -> DataFrame:
    """Extract ``title``, ``meta_description`` and any extractor columns from every fetch.

    Both fields are decoded and normalized as in a browser. They are '' if missing from the page, and
    null if ``served`` is false. Supports streaming DataFrames.
    """

    def extract_description(head: Column) -> Column:
        candidates = F.filter(
            F.transform(html_tags.extract_tags(head, "meta"), html_tags.attributes),
            lambda meta: html_tags.attribute(meta, "name").rlike(
                r"(?i)\Adescription\z"
            ),
        )
        return F.get(
            F.transform(candidates, lambda meta: html_tags.attribute(meta, "content")),
            0,
        )

    fields = {
        "title": html_tags.extract_title("head"),
        "meta_description": extract_description(F.col("head")),
    }
    return (
        _apply_extractors(fetches, extractors | {"head": html_tags.head})
        .withColumns(fields)
        .withColumns(
            {
                field: F.when(
                    F.col("served"),
                    normalize_whitespace(
                        null_to_empty(html_tags.decode_entities(field))
                    ),
                )
                for field in fields
            }
        )
        .drop("head")
    )


def get_latest_metadata(fetches: DataFrame, **extractors: HtmlExtractor) -> DataFrame:
    """Return the :func:`extract_fetch_metadata` row for each URL's latest fetch, even if it failed."""
    return latest_per_key(
        extract_fetch_metadata(fetches, **extractors), ["url"], FETCH_ORDER
    )


def extract_metadata(
    fetches: DataFrame, shop: Shop, **extractors: HtmlExtractor
) -> DataFrame:
    """Return one row per current page with its type, language, title, description and any extractor columns."""
    path = urls.url_path("url")
    return (
        get_latest_metadata(fetches, **extractors)
        .filter("served")
        .select(
            "url",
            "fetch_id",
            urls.page_type(path, shop).alias("page_type"),
            urls.extract_language(path, shop).alias("lang"),
            "title",
            "meta_description",
            *extractors,
        )
    )


def detect_issues(metadata: DataFrame, shop: Shop) -> DataFrame:
    """Return one row for each title or description that is missing, too short or too long."""
    issue_structs = [
        F.struct(issue.alias("issue"), F.length(field).alias("text_length"))
        for field, issue in (
            ("title", title_issue(shop)),
            ("meta_description", description_issue(shop)),
        )
    ]
    return metadata.select("url", F.inline(F.array(*issue_structs))).filter(
        "issue IS NOT NULL"
    )


def find_duplicates(metadata: DataFrame) -> DataFrame:
    """Return pages with a duplicate title or description, along with the size of each duplicate group."""
    texts = metadata.unpivot(
        "url", ["title", "meta_description"], "field_name", "shared_text"
    )
    texts = materialize(texts, "page-texts").filter("shared_text != ''")
    key = ["field_name", "shared_text"]
    duplicate_groups = (
        texts.groupBy(*key)
        .agg(F.count("*").alias("page_count"), F.min("url").alias("first_url"))
        .filter("page_count > 1")
    )
    return join_lookup(texts, duplicate_groups, key, "inner", spread_by=["url"]).select(
        "field_name", "url", "shared_text", "page_count", "first_url"
    )


def alternate_links(document: Column) -> Column:
    """Extract the attributes of each ``hreflang`` alternate link in the document."""

    def is_alternate(link: Column) -> Column:
        has_required_attrs = html_tags.has_attribute(
            link, "hreflang"
        ) & html_tags.has_attribute(link, "href")
        return has_required_attrs & html_tags.attribute(link, "rel").rlike(
            r"(?i)\A\s*alternate\s*\z"
        )

    candidates = F.filter(
        html_tags.extract_tags(document, "link"), lambda tag: tag.rlike("(?i)hreflang")
    )
    return F.filter(F.transform(candidates, html_tags.attributes), is_alternate)


def audit_alternates(fetches: DataFrame, shop: Shop) -> DataFrame:
    """Check that each ``hreflang`` target exists, matches the declared language and has a return link."""
    return check_alternates(get_current_pages(fetches, links=alternate_links), shop)


def check_alternates(pages: DataFrame, shop: Shop) -> DataFrame:
    """Run the :func:`audit_alternates` checks on current pages with :func:`alternate_links` in a ``links`` column."""
    # Use explode_outer to keep pages without alternates, since they may be another page's target.
    links = (
        pages.select("url", F.explode_outer("links").alias("link"))
        .withColumns(
            {
                name: html_tags.attribute(F.col("link"), name)
                for name in ("hreflang", "href")
            }
        )
        .select(
            "url",
            F.lower(strip(html_tags.decode_entities("hreflang"))).alias("hreflang"),
            strip(html_tags.decode_entities("href")).alias("target_url"),
        )
    )
    links = materialize(links.distinct(), "alternates")
    alternates = links.filter("target_url IS NOT NULL")
    targets = links.selectExpr("url AS target_url", "true AS available").distinct()
    return_links = alternates.selectExpr(
        "target_url AS url", "url AS target_url", "true AS returned"
    )
    declared_lang = F.substring_index("hreflang", "-", 1)
    target_lang = urls.extract_language(urls.url_path("target_url"), shop)
    verdict = (
        F.when(F.col("available").isNull(), "target_unavailable")
        .when(
            (F.col("hreflang") != "x-default") & (declared_lang != target_lang),
            "wrong_language",
        )
        .when(F.col("returned").isNull(), "no_return_link")
        .otherwise("ok")
    )
    return (
        join_lookup(alternates, targets, ["target_url"], "left", spread_by=["url"])
        .join(return_links.distinct(), ["url", "target_url"], "left")
        .select("url", "hreflang", "target_url", verdict.alias("verdict"))
    )


def verify_published(master: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compare each published title and description with the live value from a later crawl."""
    published = master.filter("status = 'written'")
    crawled = get_latest_metadata(
        filter_by_keys(fetches, published.select("url"))
    ).selectExpr(
        "url", "served", "title AS live_title", "meta_description AS live_description"
    )
    unpivot_sql = """stack(2,
        'title', new_title, title, live_title,
        'meta_description', new_meta, meta_description, live_description
    ) AS (field_name, published_text, earlier_text, live_text)"""
    verdict = (
        F.when(F.col("served").isNull(), "not_crawled")
        .when(~F.col("served"), "unavailable")
        .when(F.col("live_text") == normalize_whitespace("published_text"), "live")
        .when(F.col("live_text") == normalize_whitespace("earlier_text"), "unchanged")
        .otherwise("different")
    )
    return (
        published.join(crawled, "url", "left")
        .selectExpr("url", "served", unpivot_sql)
        .filter("published_text != ''")
        .select(
            "url", "field_name", "published_text", "live_text", verdict.alias("verdict")
        )
    )


def _apply_extractors(
    fetches: DataFrame, extractors: dict[str, HtmlExtractor]
) -> DataFrame:
    served_html = F.expr("if(http_status = 200, html, NULL)")
    return fetches.select(
        "url",
        *FETCH_ORDER,
        "http_status",
        F.expr(IS_SERVED_SQL).alias("served"),
        *(extractor(served_html).alias(name) for name, extractor in extractors.items()),
    )
