"""Build missing structured data from the catalog and insert it into the HTML of product pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.functions import html_tags, urls
from serpsmith.operators import jsonld
from serpsmith.operators.catalog import resolve_category_lineage
from serpsmith.operators.skew import join_lookup
from serpsmith.settings import Shop
from serpsmith.workspace import materialize


def plan_markup_additions(
    pages: DataFrame, catalog: DataFrame, reviews: DataFrame, shop: Shop
) -> DataFrame:
    """Return the ``book`` and ``breadcrumb`` JSON-LD blocks to add to each product page, or null if there are none.

    ``pages`` needs an ``entities`` column and ``catalog`` must be flattened. Both should be materialized tables.
    Pages whose product has no name get no blocks. ``breadcrumb`` and its ``trail_names`` are only set if the
    product's category resolves to a root category.
    """
    join_keys = ["resource_id", "lang"]
    path = urls.url_path("url")
    products = catalog.filter("resource_type = 'product' AND resource_name != ''")
    books = jsonld.book_blocks(
        products, reviews, shop, keep=["resource_name", "parent_id"]
    )
    breadcrumbs = materialize(_build_category_breadcrumbs(catalog, shop), "trails")
    product_markup = materialize(
        join_lookup(
            books, breadcrumbs, ["parent_id", "lang"], "left", spread_by=join_keys
        ).drop("url"),
        "books",
    )
    page_flags = pages.select(
        "url",
        "fetch_id",
        urls.resource_id(path, F.lit("product")).alias("resource_id"),
        urls.extract_language(path, shop).alias("lang"),
        F.expr(
            "exists(entities, each -> each.markup_format = 'jsonld' AND each.entity_type = 'Book') AS has_book"
        ),
        F.expr(
            "array_contains(entities.entity_type, 'BreadcrumbList') AS has_breadcrumb"
        ),
    )
    product_level = F.struct(
        F.col("resource_name").alias("name"), F.col("url").alias("item")
    )
    levels = F.concat(
        F.array(jsonld.home_level(shop)), "categories", F.array(product_level)
    )
    return (
        join_lookup(page_flags, product_markup, join_keys, "left", spread_by=["url"])
        .withColumn("levels", F.when(~F.col("has_breadcrumb"), levels))
        .select(
            "url",
            "fetch_id",
            F.when(~F.col("has_book"), F.col("jsonld")).alias("book"),
            F.array_join("levels.name", jsonld.TRAIL_SEPARATOR).alias("trail_names"),
            F.when(
                F.col("levels").isNotNull(), jsonld.breadcrumb_block("levels")
            ).alias("breadcrumb"),
        )
    )


def apply_markup_additions(fetches: DataFrame, additions: DataFrame) -> DataFrame:
    """Return the fetches listed in ``additions`` with its blocks appended to ``<head>``. Other HTML is unchanged."""

    def build_script_tag(block_col: str) -> Column:
        return F.concat(
            F.lit('<script type="application/ld+json">'), block_col, F.lit("</script>")
        )

    scripts = additions.select(
        "fetch_id",
        F.concat_ws("", build_script_tag("book"), build_script_tag("breadcrumb")).alias(
            "scripts"
        ),
    )
    return (
        fetches.join(scripts, "fetch_id")
        .withColumn("kept", html_tags.find_head_end("html"))
        .withColumn(
            "html", F.expr("left(html, kept) || scripts || substring(html, kept + 1)")
        )
        .select(*fetches.columns)
    )


def _build_category_breadcrumbs(catalog: DataFrame, shop: Shop) -> DataFrame:
    """Return the breadcrumb path of each category that resolves to a root, keyed by ``parent_id`` and ``lang``.

    ``categories`` runs from the root (exclusive) down to the category itself, whose ID is ``parent_id``.
    """
    categories = catalog.filter("resource_type = 'category' AND read_state = 'ok'")
    tree = resolve_category_lineage(
        categories.filter(F.col("lang") == shop.default_language.code)
    )
    ancestors = tree.selectExpr(
        "resource_id AS parent_id", "posexplode(lineage) AS (depth, resource_id)"
    )
    category_links = categories.select(
        "resource_id",
        "lang",
        F.expr("coalesce(nullif(resource_name, ''), slug) AS name"),
        F.format_string(
            "%s/%s/%d-%s", F.lit(shop.base_url), "lang", "resource_id", "slug"
        ).alias("item"),
    )
    return (
        join_lookup(
            ancestors, category_links, ["resource_id"], "inner", spread_by=["parent_id"]
        )
        .groupBy("parent_id", "lang")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(depth, name, item)) FILTER (WHERE depth > 0)) AS categories"
            )
        )
        .withColumn(
            "categories",
            F.transform("categories", lambda level: level.dropFields("depth")),
        )
    )
