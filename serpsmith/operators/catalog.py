"""Catalog snapshot transformations: flattening to typed rows, title backfill and category tree resolution.

XML bodies are parsed in the scan stage, so only the requested fields are passed downstream.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.functions import urls
from serpsmith.functions.resource_xml import read_fields, get_translation
from serpsmith.functions.text import recode, strip
from serpsmith.operators.chains import resolve_chains
from serpsmith.operators.master import replace_rows
from serpsmith.operators.pruning import filter_by_keys
from serpsmith.operators.skew import join_lookup
from serpsmith.settings import Shop
from serpsmith.sources.schemas import MASTER_COLUMNS
from serpsmith.workspace import materialize

# Maps each output column to its translated XML field.
_TRANSLATED_COLUMNS = {
    "resource_name": "name",
    "description": "description",
    "meta_title": "meta_title",
    "meta_description": "meta_description",
}
# Maps each resource type to the XML field holding its parent category ID.
_PARENT_FIELDS = {"category": "id_parent", "product": "id_category_default"}
_PLAIN_FIELDS = ("author", "image", "price", "quantity", *_PARENT_FIELDS.values())


def language_id(lang_col: str, shop: Shop) -> Column:
    """Map a language code to its CMS ID, falling back to the default language for unknown codes."""
    cms_ids = {language.code: language.cms_id for language in shop.languages}
    return recode(lang_col, cms_ids, shop.default_language.cms_id)


def parse_resource_fields(
    translated: Sequence[str], plain: Sequence[str] = ()
) -> Column:
    """Parse the given XML fields of a resource. Return null for non-200 responses or malformed XML."""
    return read_fields(F.expr("if(get_status = 200, body, NULL)"), translated, plain)


def flatten_catalog(resources: DataFrame, shop: Shop) -> DataFrame:
    """Return one typed row per resource and language. ``read_state`` flags fetch and parse failures."""
    languages = [
        F.struct(
            F.lit(language.code).alias("lang"), F.lit(language.cms_id).alias("lang_id")
        )
        for language in shop.languages
    ]
    read_state = (
        F.when(F.col("fields").isNotNull(), "ok")
        .when(F.col("get_status") == 200, "bad_xml")
        .otherwise("not_fetched")
    )
    fields = parse_resource_fields(list(_TRANSLATED_COLUMNS.values()), _PLAIN_FIELDS)
    return (
        resources.withColumn("fields", fields)
        .select("*", F.inline(F.array(*languages)))
        .select(
            "resource_type",
            "resource_id",
            "lang",
            "slug",
            read_state.alias("read_state"),
            *(
                strip(get_translation(f"fields.{field}", F.col("lang_id"))).alias(
                    column
                )
                for column, field in _TRANSLATED_COLUMNS.items()
            ),
            strip("fields.author").alias("author"),
            strip("fields.image").alias("image_url"),
            _parent_id(),
            strip("fields.price").try_cast("decimal(18,2)").alias("price"),
            _quantity(),
        )
    )


def get_named_products(resources: DataFrame, shop: Shop) -> DataFrame:
    """Return one flattened row per product and language with a non-empty name."""
    products = resources.filter("resource_type = 'product' AND get_status = 200")
    return flatten_catalog(products, shop).filter("resource_name != ''")


def needs_backfill() -> Column:
    """Match pending products with an empty title. Whitespace-only titles are not considered empty."""
    return F.expr("title = '' AND url_type = 'product' AND status = 'pending'")


def backfill_titles(
    master: DataFrame, resources: DataFrame, shop: Shop, pilot_rows: int | None = None
) -> DataFrame:
    """Backfill empty product titles from the catalog, or set an error status if no name is found.

    If a product has no name in the row's language, fall back to its first name in any language.
    ``pilot_rows`` limits a trial run to the first N eligible rows.
    """
    is_eligible = needs_backfill()
    if pilot_rows is not None:
        pilot_batch = master.filter(is_eligible).orderBy("seq").limit(pilot_rows)
        is_eligible &= (
            F.col("seq") <= pilot_batch.agg(F.zeroifnull(F.max("seq"))).first()[0]
        )

    product_id = urls.resource_id(urls.url_path("url"), F.col("url_type"))
    untitled = materialize(
        master.filter(is_eligible).withColumn("resource_id", product_id), "untitled"
    )
    listed_products = resources.filter(
        "resource_type = 'product' AND get_status IS DISTINCT FROM 404"
    )
    product_names = filter_by_keys(
        listed_products, untitled.select("resource_id")
    ).select(
        "resource_id",
        F.lit(True).alias("listed"),
        parse_resource_fields(["name"])["name"].alias("names"),
    )
    name = F.coalesce(
        get_translation("names", language_id("lang", shop)), F.get("names", 0)["text"]
    )
    outcome = (
        F.when(F.col("name").isNotNull(), "fetched")
        .when(F.col("resource_id").isNotNull() & F.col("listed").isNull(), "not_found")
        .otherwise("error")
    )
    status_by_outcome = {
        "fetched": "pending",
        "not_found": "title_fetch_404",
        "error": "title_fetch_error",
    }
    updates = (
        join_lookup(untitled, product_names, ["resource_id"], "left", spread_by=["seq"])
        .withColumn("name", strip(name))
        .withColumn("outcome", outcome)
        .withColumns(
            {
                "title": F.coalesce("name", "title"),
                "status": recode("outcome", status_by_outcome),
            }
        )
        .select(*MASTER_COLUMNS, "outcome")
    )
    return replace_rows(master, is_eligible, updates)


def resolve_category_tree(resources: DataFrame) -> DataFrame:
    """Resolve each parseable category's position in the hierarchy by following parent IDs.

    ``tree_state`` is ``rooted``, ``broken`` (missing ancestor) or ``loop`` (cycle). Rooted categories
    also get their depth, ID path from the root, and subtree product count.
    """
    members = materialize_tree_members(resources)
    tree = resolve_category_lineage(members.filter("resource_type = 'category'"))
    counts = (
        members.filter("resource_type = 'product'")
        .groupBy(F.col("parent_id").alias("resource_id"))
        .count()
    )
    return tree.join(roll_up_tree(counts, tree), "resource_id", "left").selectExpr(
        "resource_id",
        "tree_state",
        "array_size(lineage) - 1 AS tree_depth",
        "array_join(CAST(lineage AS array<string>), '/') AS id_path",
        "if(tree_state = 'rooted', coalesce(count, 0), NULL) AS product_count",
    )


def materialize_tree_members(resources: DataFrame) -> DataFrame:
    """Materialize resources with their ``parent_id`` and ``quantity``, and return those that parsed successfully."""
    parsed = resources.withColumn(
        "fields", parse_resource_fields((), ["quantity", *_PARENT_FIELDS.values()])
    )
    is_readable = F.expr("fields IS NOT NULL AS readable")
    members = parsed.select(
        "resource_type", "resource_id", _parent_id(), _quantity(), is_readable
    )
    return materialize(members, "parents").filter("readable")


def resolve_category_lineage(categories: DataFrame) -> DataFrame:
    """Return each materialized category's ``tree_state`` and, if ``rooted``, its root-first ``lineage`` of IDs."""
    roots = categories.filter("parent_id = 0")
    edges = categories.filter("parent_id IS DISTINCT FROM 0").selectExpr(
        "resource_id AS node", "parent_id AS target"
    )
    non_roots = join_lookup(
        resolve_chains(edges, with_path=True),
        roots.selectExpr("resource_id AS target", "true AS at_root"),
        ["target"],
        "left",
        spread_by=["node"],
    ).selectExpr(
        "node AS resource_id",
        "CASE WHEN at_root THEN 'rooted' WHEN ends THEN 'broken' ELSE 'loop' END AS tree_state",
        "if(at_root, reverse(array_append(path, target)), NULL) AS lineage",
    )
    return non_roots.union(
        roots.selectExpr("resource_id", "'rooted'", "array(resource_id)")
    )


def roll_up_tree(
    metrics: DataFrame, tree: DataFrame, own_only: Collection[str] = ()
) -> DataFrame:
    """Roll up metrics (one row per category) to all ancestors of rooted categories, except ``own_only`` columns."""
    is_self = F.col("resource_id") == F.col("ancestor")
    aggregations = [
        F.zeroifnull(
            F.sum(F.when(is_self, F.col(name)) if name in own_only else name)
        ).alias(name)
        for name in metrics.drop("resource_id").columns
    ]
    exploded = metrics.join(tree, "resource_id").withColumn(
        "ancestor", F.explode("lineage")
    )
    return (
        exploded.groupBy("ancestor")
        .agg(*aggregations)
        .withColumnRenamed("ancestor", "resource_id")
    )


def _quantity() -> Column:
    return strip("fields.quantity").try_cast("bigint").alias("quantity")


def _parent_id() -> Column:
    parent_by_type = {
        resource_type: F.col(f"fields.{field}")
        for resource_type, field in _PARENT_FIELDS.items()
    }
    return (
        strip(recode("resource_type", parent_by_type))
        .try_cast("bigint")
        .alias("parent_id")
    )
