"""Extract scripts, stylesheets and images from stored HTML and audit them for performance issues."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serpsmith.functions import html_tags
from serpsmith.functions.text import (
    WHITESPACE_PATTERN,
    WHITESPACE,
    build_alternation_pattern,
    strip,
)
from serpsmith.functions.urls import url_host, url_key
from serpsmith.operators.pages import get_current_pages
from serpsmith.operators.skew import join_lookup
from serpsmith.settings import Shop
from serpsmith.workspace import materialize

_ASSET_TAGS = ("script", "link", "img")
_SECTION_TAGS = ("head", "/head", "body")


def extract_assets(fetches: DataFrame, keep_bare_pages: bool = False) -> DataFrame:
    """Return one row per script, link and image on each current page, numbered in document order.

    With ``keep_bare_pages``, every page also gets a null placeholder row, so pages without assets appear in totals.
    """
    return list_assets(get_current_pages(fetches, tags=asset_tags), keep_bare_pages)


def list_assets(pages: DataFrame, keep_bare_pages: bool = False) -> DataFrame:
    """Like :func:`extract_assets`, for current pages that already have a ``tags`` column from :func:`asset_tags`."""
    pages = pages.withColumn("written", F.col("tags.written"))
    tag_name = F.col("tag_name")
    is_asset = tag_name.isin(*_ASSET_TAGS)
    # Each window partition is a single document, and the input is already partitioned by URL.
    running_window = (
        Window.partitionBy("url")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # If a minifier removed the <head> tag, the head starts at the beginning of the document.
    page_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_section = F.first(
        F.when(tag_name.isin("head", "body"), tag_name), ignorenulls=True
    ).over(page_window)
    # Prepend a null tag to each page as the placeholder row for pages without assets.
    numbered_assets = (
        pages.withColumn("plain", html_tags.decode_nested_entities("written"))
        .selectExpr(
            "url",
            "posexplode(array_prepend(arrays_zip(tags, plain), NULL)) AS (position, tag)",
        )
        .select("url", "position", "tag.tags.tag_name", "tag.tags.names", "tag.plain")
        .withColumns(
            {
                "asset_no": F.count_if(is_asset).over(running_window).cast("int"),
                "section": F.last(F.when(~is_asset, tag_name), ignorenulls=True).over(
                    running_window
                ),
                "first_part": first_section,
            }
        )
        .filter(is_asset | tag_name.isNull() if keep_bare_pages else is_asset)
    )

    has_attribute = partial(F.array_contains, "names")
    asset_url, rel, media, type_attr, style = (
        F.col("plain")[index] for index in range(5)
    )
    css_urls = F.regexp_extract_all(
        style, F.lit(r"""(?i)url\((\s*"[^"]*"\s*|\s*'[^']*'\s*|[^)]*)\)"""), 1
    )
    return numbered_assets.select(
        "url",
        "asset_no",
        "tag_name",
        F.expr(
            "coalesce(section = 'head', first_part IS DISTINCT FROM 'head') AS in_head"
        ),
        strip(asset_url).alias("asset_url"),
        F.lower(strip(rel)).alias("rel"),
        F.lower(strip(media)).alias("media"),
        F.lower(strip(type_attr)).alias("type_attr"),
        (has_attribute("async") | has_attribute("defer")).alias("is_deferred"),
        (has_attribute("width") & has_attribute("height")).alias("has_dimensions"),
        has_attribute("srcset").alias("has_srcset"),
        F.btrim(F.get(css_urls, 0), F.lit(f"{WHITESPACE}\"'")).alias("background_url"),
    )


def add_asset_findings(assets: DataFrame) -> DataFrame:
    """Add a ``findings`` array and ``real_url``: the background URL for placeholder images, else the asset URL."""
    is_image = F.col("tag_name") == "img"
    is_placeholder = F.col("_placeholder")
    host = F.when(F.col("tag_name") == "link", url_host("asset_url"))
    is_font = _has_link_rel("stylesheet") & F.col("_host").startswith("fonts.")
    # Each window partition is bounded by the size of a single document.
    preceding_window = (
        Window.partitionBy("url", "_host")
        .orderBy("asset_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rules = {
        "placeholder_background": is_placeholder,
        "no_dimensions": is_image & ~F.col("has_dimensions"),
        "no_srcset": is_image
        & ~F.col("has_srcset")
        & ~_has_extension("real_url", ".svg"),
        "not_webp": is_image & _has_extension("real_url", ".jpg", ".jpeg", ".png"),
        "font_no_swap": is_font & ~F.col("asset_url").contains("display=swap"),
        "font_no_preconnect": is_font & (F.col("_preconnects") == 0),
    }
    is_gif_with_background = (
        is_image
        & _has_extension("asset_url", ".gif")
        & F.col("background_url").isNotNull()
    )
    findings = F.array(
        *(F.when(condition, finding) for finding, condition in rules.items())
    )
    return (
        assets.withColumns({"_placeholder": is_gif_with_background, "_host": host})
        .withColumns(
            {
                "real_url": F.expr("if(_placeholder, background_url, asset_url)"),
                "_preconnects": F.count_if(_has_link_rel("preconnect")).over(
                    preceding_window
                ),
            }
        )
        .withColumn("findings", F.array_compact(findings))
        .drop("_placeholder", "_host", "_preconnects")
    )


def audit_assets(assets: DataFrame) -> DataFrame:
    """Return one row per finding for each image or web font."""
    return add_asset_findings(assets).select(
        "url", "asset_no", F.explode("findings").alias("finding"), "real_url"
    )


def count_render_blocking_assets(
    assets: DataFrame, *extra_aggregations: Column
) -> DataFrame:
    """Count render-blocking stylesheets and scripts per page."""
    is_blocking_style, is_blocking_script = _render_blocking_conditions()
    return assets.groupBy("url").agg(
        F.count_if(is_blocking_style).alias("blocking_styles"),
        F.count_if(is_blocking_script).alias("blocking_scripts"),
        (F.count_if(is_blocking_style) + F.count_if(is_blocking_script)).alias(
            "blocking_total"
        ),
        *extra_aggregations,
    )


def count_performance_issues(assets: DataFrame) -> DataFrame:
    """Count render-blocking assets, placeholder images and web font findings per page."""
    return count_render_blocking_assets(
        add_asset_findings(assets),
        F.expr(
            "count_if(array_contains(findings, 'placeholder_background')) AS placeholder_images"
        ),
        F.expr(
            "sum(size(filter(findings, name -> startswith(name, 'font_')))) AS font_findings"
        ),
    )


def compute_asset_usage(
    assets: DataFrame, page_views: DataFrame, shop: Shop
) -> DataFrame:
    """Count referencing pages, blocked pages and page views per absolute stylesheet, script or image URL.

    ``page_views`` has one ``page_url`` row per view. Variants of a page share views, counted once per asset URL.
    Partial aggregation limits the shuffle to one row per task for an asset that every page uses.
    """
    real_url, (is_blocking_style, is_blocking_script) = (
        F.col("real_url"),
        _render_blocking_conditions(),
    )
    scheme = shop.base_url.partition("//")[0]
    prefix = (
        F.when(real_url.startswith("//"), scheme)
        .when(real_url.startswith("/"), shop.base_url)
        .otherwise("")
    )
    asset_usage = materialize(
        add_asset_findings(assets)
        .filter(
            (real_url != "")
            & ((F.col("tag_name") != "link") | _has_link_rel("stylesheet"))
        )
        .groupBy("url", F.concat(prefix, real_url).alias("asset_url"))
        .agg(F.bool_or(is_blocking_style | is_blocking_script).alias("blocks"))
        .groupBy(url_key("url", shop).alias("url_key"), "asset_url")
        .agg(
            F.count("*").alias("page_count"),
            F.count_if("blocks").alias("blocking_pages"),
        ),
        "asset-uses",
    )
    views = page_views.groupBy(url_key("page_url", shop).alias("url_key")).agg(
        F.count("*").alias("page_views")
    )
    return (
        join_lookup(asset_usage, views, ["url_key"], "left", spread_by=["asset_url"])
        .groupBy("asset_url")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("page_count", "blocking_pages", "page_views")
            )
        )
    )


def asset_tags(document: Column) -> Column:
    """Extract each asset or section tag's name, attribute names, and raw URL, rel, media, type and style values."""

    def parse_tag(tag: Column) -> Column:
        return html_tags.attributes(tag).withField("tag_name", html_tags.tag_name(tag))

    def select_attributes(tag: Column) -> Column:
        get_attribute = partial(html_tags.attribute, tag)
        asset_url = F.when(tag["tag_name"] == "link", get_attribute("href")).otherwise(
            get_attribute("src")
        )
        raw_values = F.array(
            asset_url, *map(get_attribute, ("rel", "media", "type", "style"))
        )
        return tag.withField("written", raw_values).dropFields("values")

    return F.transform(
        F.transform(
            html_tags.extract_tags(document, *_ASSET_TAGS, *_SECTION_TAGS), parse_tag
        ),
        select_attributes,
    )


def _render_blocking_conditions() -> tuple[Column, Column]:
    is_sync_in_head = F.expr("in_head AND asset_url != '' AND NOT is_deferred")
    is_blocking_style = (
        is_sync_in_head
        & _has_link_rel("stylesheet")
        & F.expr("media IS DISTINCT FROM 'print'")
    )
    return is_blocking_style, is_sync_in_head & F.expr(
        "tag_name = 'script' AND type_attr IS DISTINCT FROM 'module'"
    )


def _has_link_rel(relation: str) -> Column:
    pattern = rf"(?:\A|{WHITESPACE_PATTERN}){relation}(?:{WHITESPACE_PATTERN}|\z)"
    return (F.col("tag_name") == "link") & F.col("rel").rlike(pattern)


def _has_extension(url_col: str, *extensions: str) -> Column:
    """Check whether the URL ends with one of the extensions, ignoring case, query string and fragment."""
    pattern = rf"(?i)\A[^?#]*{build_alternation_pattern(extensions)}(?:[?#]|\z)"
    return F.coalesce(F.col(url_col).rlike(pattern), F.lit(False))
