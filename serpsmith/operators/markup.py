"""Audits of the structured data in stored HTML.

:func:`extract_markup` returns one row per current page with an array of its entities. Audits that
group by page preserve its partitioning, so each needs at most that one shuffle of extracted values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serpsmith.functions import urls
from serpsmith.functions.structured_data import (
    any_value,
    entities,
    filled_paths,
    first_value,
    reaches,
)
from serpsmith.functions.text import empty_to_null, recode
from serpsmith.operators.catalog import flatten_catalog
from serpsmith.operators.pages import get_current_pages
from serpsmith.operators.pruning import filter_by_keys
from serpsmith.operators.skew import join_lookup
from serpsmith.settings import Shop
from serpsmith.workspace import materialize

PRODUCT_TYPES = ("Product", "Book")
ORGANISATION_TYPES = ("Organization", "LocalBusiness", "BookStore")

# Expected product properties and entity types for each page type.
_PRODUCT_PROPERTIES = (
    "name",
    "image",
    "description",
    "author",
    "offers.price",
    "offers.priceCurrency",
    "offers.availability",
    "offers.itemCondition",
)
EXPECTED_PROPERTIES = {
    "home": (*_PRODUCT_PROPERTIES, "url"),
    "category": (*_PRODUCT_PROPERTIES, "url"),
    "product": (*_PRODUCT_PROPERTIES, "sku", "aggregateRating"),
}
EXPECTED_TYPES = {
    "home": (*PRODUCT_TYPES, "BreadcrumbList", "Organization", "WebSite"),
    "category": (*PRODUCT_TYPES, "BreadcrumbList"),
    "product": (*PRODUCT_TYPES, "BreadcrumbList"),
}
# Rich results that each page type can qualify for.
RICH_RESULTS = {
    "home": ("search_box", "knowledge_panel"),
    "category": ("breadcrumbs", "used_label"),
    "product": ("breadcrumbs", "used_label", "review_stars"),
}
# Severity of each finding. A missing author is escalated to high on product pages.
SEVERITIES = {
    "bad_price": "high",
    "no_condition": "high",
    "generic_type": "high",
    "no_site_markup": "high",
    "http_image": "medium",
    "http_availability": "medium",
    "no_availability": "medium",
    "duplicate_product": "medium",
    "no_author": "medium",
    "no_description": "low",
    "microdata_only": "low",
}


def extract_markup(fetches: DataFrame, shop: Shop) -> DataFrame:
    """Return one row per current page with its ``url``, ``page_type`` and array of ``entities``."""
    page_type = urls.page_type(urls.url_path("url"), shop).alias("page_type")
    return get_current_pages(fetches, entities=entities).select(
        "url", page_type, "entities"
    )


def explode_property_values(pages: DataFrame) -> DataFrame:
    """Return one row per entity property value. An entity without properties gets an empty path and value."""
    entity_columns = ("url", "markup_format", "entity_no", "entity_type")
    return (
        pages.select("url", F.inline("entities"))
        .selectExpr(*entity_columns, "explode_outer(properties) AS (path, texts)")
        .selectExpr(
            *entity_columns,
            "path",
            "posexplode(coalesce(texts, array(''))) AS (position, text)",
        )
        .selectExpr(
            *entity_columns,
            "coalesce(path, '') AS property_path",
            "position + 1 AS value_no",
            "text AS property_value",
        )
    )


def build_entity_inventory(pages: DataFrame) -> DataFrame:
    """Count entities and the pages that contain them, by page type, markup format and entity type."""
    group_keys = ["page_type", "markup_format", "entity_type"]
    per_page = (
        pages.selectExpr(
            "url", "page_type", "posexplode_outer(entities) AS (position, entity)"
        )
        .select(
            "url", "page_type", "position", "entity.markup_format", "entity.entity_type"
        )
        .fillna("none", ["markup_format", "entity_type"])
        .groupBy("url", *group_keys)
        .agg(
            F.count("position").alias("entities"),
            F.expr("coalesce(min(position), 0) = 0 AS opens_page"),
        )
    )
    # opens_page is true for exactly one row per page, so counting it gives the total pages per page type.
    return (
        per_page.groupBy(*group_keys)
        .agg(
            F.sum("entities").alias("entity_count"),
            F.count("*").alias("page_count"),
            F.count_if("opens_page").alias("opened"),
        )
        .withColumn(
            "page_share",
            F.expr("page_count / sum(opened) OVER (PARTITION BY page_type)"),
        )
        .drop("opened")
    )


def compute_markup_coverage(pages: DataFrame) -> DataFrame:
    """Count how often each expected item is present, empty or absent for each page type.

    Properties are counted per product entity and types per page. Pages rendered from the same template
    have the same paths, so identical path sets are aggregated before comparison with the expected items.
    """
    organisation_types_sql = ", ".join(f"'{name}'" for name in ORGANISATION_TYPES)
    entity_types = F.expr(
        f"""array_distinct(transform(
            entities.entity_type, name -> if(name IN ({organisation_types_sql}), 'Organization', name)))"""
    )
    # The prepended null entity is a sentinel for the page-level row.
    is_page = F.col("entity_no").isNull()
    path_set_counts = (
        pages.filter(F.col("page_type").isin(*EXPECTED_TYPES))
        .select("page_type", entity_types.alias("types"), "entities")
        .selectExpr("page_type", "types", "inline(array_prepend(entities, NULL))")
        .filter(is_page | _is_product())
        .groupBy(
            "page_type",
            F.when(is_page, "type").otherwise("property").alias("subject"),
            F.when(is_page, F.col("types")).otherwise(filled_paths()).alias("filled"),
            F.when(is_page, F.col("types"))
            .otherwise(F.map_keys("properties"))
            .alias("stated"),
        )
        .count()
    )
    expected_items = F.create_map(
        F.lit("property"),
        _lookup_by_page_type(EXPECTED_PROPERTIES),
        F.lit("type"),
        _lookup_by_page_type(EXPECTED_TYPES),
    )
    is_populated, is_declared = (
        reaches(paths, F.col("expected_item")) for paths in ("filled", "stated")
    )

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.expr("subject = item_kind") & condition, F.col("count")))
        )

    return (
        path_set_counts.select(
            "*", F.explode(expected_items).alias("item_kind", "items")
        )
        .withColumn("expected_item", F.explode("items"))
        .groupBy("page_type", "item_kind", "expected_item")
        .agg(
            count_where(is_populated).alias("present_count"),
            count_where(is_declared & ~is_populated).alias("empty_count"),
            count_where(~is_declared).alias("absent_count"),
        )
    )


def check_rich_results(pages: DataFrame) -> DataFrame:
    """Check each page's eligibility for its type's rich results. A single entity must meet all requirements."""
    entity_type = F.col("entity_type")
    is_used = any_value(
        "offers.itemCondition", lambda value: value.endswith("UsedCondition")
    )
    has_rating = any_value("aggregateRating.ratingValue") & any_value(
        "aggregateRating.reviewCount"
    )
    eligibility_rules = {
        "search_box": (entity_type == "WebSite")
        & reaches(filled_paths(), "potentialAction.target"),
        "knowledge_panel": entity_type.isin(*ORGANISATION_TYPES) & any_value("name"),
        "breadcrumbs": (entity_type == "BreadcrumbList")
        & any_value("itemListElement.name"),
        "used_label": _is_product() & is_used,
        "review_stars": _is_product() & has_rating,
    }
    is_eligible = recode(
        "rich_result", {name: F.col(name) for name in eligibility_rules}, False
    )
    return (
        _explode_entities(pages.filter(F.col("page_type").isin(*RICH_RESULTS)))
        .groupBy("url", "page_type")
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in eligibility_rules.items()
            )
        )
        .withColumn("rich_result", F.explode(_lookup_by_page_type(RICH_RESULTS)))
        .select("url", "rich_result", "page_type", is_eligible.alias("eligible"))
    )


def dedupe_products(pages: DataFrame) -> DataFrame:
    """Deduplicate products per page and markup format, returning the number of copies and the one to keep.

    Listings often contain each product twice, once per layout. The first copy with a description is preferred.
    """
    has_description = any_value("description")
    first_with_description = F.min(F.when(has_description, F.col("entity_no")))
    return (
        _explode_entities(pages)
        .filter(_is_product())
        .groupBy("url", "markup_format", _product_url().alias("product_url"))
        .agg(
            F.count("*").alias("copies"),
            F.coalesce(first_with_description, F.min("entity_no")).alias(
                "kept_entity_no"
            ),
            first_with_description.isNotNull().alias("has_description"),
        )
    )


def audit_markup(pages: DataFrame) -> DataFrame:
    """Return one row per page and finding, with its severity and the number of affected products."""

    def is_missing(path: str) -> Column:
        return ~reaches("filled", path)

    def uses_http(path: str) -> Column:
        return any_value(path, lambda value: value.startswith("http://"))

    def has_any(condition: Column) -> Column:
        return F.count_if(condition) > 0

    entity_type = F.col("entity_type")
    markup_format = F.col("markup_format")
    product_rules = {
        "bad_price": any_value(
            "offers.price", lambda price: ~price.rlike(r"\A[0-9]+(\.[0-9]+)?\z")
        ),
        "no_condition": is_missing("offers.itemCondition"),
        "generic_type": entity_type == "Product",
        "http_image": uses_http("image"),
        "http_availability": uses_http("offers.availability"),
        "no_availability": is_missing("offers.availability"),
        "duplicate_product": F.col("copy_no") > 1,
        "no_author": is_missing("author"),
        "no_description": is_missing("description"),
    }
    has_site_markup = has_any(entity_type == "WebSite") & has_any(
        entity_type.isin(*ORGANISATION_TYPES)
    )
    page_rules = {
        "microdata_only": has_any(markup_format == "microdata")
        & ~has_any(markup_format == "jsonld"),
        "no_site_markup": (F.col("page_type") == "home") & ~has_site_markup,
    }
    # Each window partition is bounded by the entities of a single page.
    product_window = Window.partitionBy(
        "url", "markup_format", F.when(_is_product(), _product_url())
    )
    severity = F.when(
        F.expr("finding = 'no_author' AND page_type = 'product'"), "high"
    ).otherwise(recode("finding", SEVERITIES))
    return (
        _explode_entities(pages)
        .withColumns(
            {
                "filled": filled_paths(),
                "copy_no": F.row_number().over(product_window.orderBy("entity_no")),
            }
        )
        .groupBy("url", "page_type")
        .agg(
            *(
                F.count_if(_is_product() & rule).alias(name)
                for name, rule in product_rules.items()
            ),
            *(rule.cast("bigint").alias(name) for name, rule in page_rules.items()),
        )
        .unpivot(["url", "page_type"], list(SEVERITIES), "finding", "hits")
        .filter("hits > 0")
        .select(
            "url",
            "finding",
            "page_type",
            severity.alias("severity"),
            F.when(F.col("finding").isin(*product_rules), F.col("hits")).alias(
                "entity_count"
            ),
        )
    )


def normalise_offers(pages: DataFrame, shop: Shop, *extra_columns: Column) -> DataFrame:
    """Return each marked-up product's offer with a numeric price, a currency code and an HTTPS image URL.

    Missing condition and availability values default to used and in stock.
    """

    def extract_enum_value(path: str, default: str) -> Column:
        return F.coalesce(
            F.substring_index(empty_to_null(first_value(path)), "/", -1), F.lit(default)
        )

    raw_price = F.col("raw_price")
    stripped_price = F.translate(raw_price, "€$ ", "")
    # If the price has a decimal comma, any dots are thousands separators.
    price_text = F.when(
        stripped_price.contains(","), F.translate(stripped_price, ",.", ".")
    ).otherwise(stripped_price)
    price = F.regexp_substr(
        price_text, F.lit(r"\A[0-9]{1,16}(?:\.[0-9]{1,2})?\z")
    ).cast("decimal(18,2)")
    currency = F.coalesce(
        F.upper(empty_to_null(first_value("offers.priceCurrency"))),
        F.when(raw_price.contains("$"), "USD").otherwise(shop.currency),
    )
    return (
        _explode_entities(pages)
        .withColumn("raw_price", first_value("offers.price"))
        .filter(_is_product() & raw_price.isNotNull())
        .select(
            "url",
            "markup_format",
            "entity_no",
            "raw_price",
            price.alias("price"),
            currency.alias("currency"),
            extract_enum_value("offers.availability", "InStock").alias("availability"),
            extract_enum_value("offers.itemCondition", "UsedCondition").alias(
                "item_condition"
            ),
            urls.to_https(empty_to_null(first_value("image"))).alias("image_url"),
            *extra_columns,
        )
    )


def check_offers(pages: DataFrame, resources: DataFrame, shop: Shop) -> DataFrame:
    """Compare each marked-up offer's price and stock with the catalog.

    ``catalog_state`` gives the reason when an offer cannot be compared.
    """
    path = urls.url_path(_product_url())
    product_id = F.when(
        urls.url_type(path, shop) == "product", urls.resource_id(path, F.lit("product"))
    )
    in_stock = empty_to_null(first_value("offers.availability")).endswith("InStock")
    offers = normalise_offers(
        pages, shop, product_id.alias("resource_id"), in_stock.alias("in_stock")
    )
    offers = materialize(offers, "offers")
    product_resources = resources.filter(
        "resource_type = 'product' AND get_status IS DISTINCT FROM 404"
    )
    products = (
        flatten_catalog(
            filter_by_keys(product_resources, offers.select("resource_id").distinct()),
            shop,
        )
        .filter(F.col("lang") == shop.default_language.code)
        .selectExpr("resource_id", "read_state", "price AS catalog_price", "quantity")
    )
    price_matches = (F.col("price") == F.col("catalog_price")) & (
        F.col("currency") == shop.currency
    )
    return join_lookup(
        offers, products, ["resource_id"], "left", spread_by=["url", "entity_no"]
    ).select(
        "url",
        "markup_format",
        "entity_no",
        "resource_id",
        F.expr(
            """CASE WHEN resource_id IS NULL THEN 'no_id' WHEN read_state IS NULL THEN 'deleted'
                       WHEN read_state != 'ok' THEN 'unreadable' ELSE 'ok' END AS catalog_state"""
        ),
        F.col("price").alias("marked_price"),
        "catalog_price",
        F.when(
            F.expr("price IS NOT NULL AND catalog_price IS NOT NULL"), price_matches
        ).alias("price_matches"),
        F.expr("in_stock = (quantity > 0) AS stock_matches"),
    )


def _explode_entities(pages: DataFrame) -> DataFrame:
    """Return one row per entity. A page without entities gets one row with null entity fields."""
    return pages.select("url", "page_type", F.inline_outer("entities"))


def _is_product() -> Column:
    return F.col("entity_type").isin(*PRODUCT_TYPES)


def _product_url() -> Column:
    """Return the URL that identifies a product: its ``url`` property, falling back to the page URL."""
    return F.expr(
        "coalesce(get(array_remove(try_element_at(properties, 'url'), ''), 0), url)"
    )


def _lookup_by_page_type(mapping: dict[str, Sequence[str]]) -> Column:
    return recode(
        "page_type",
        {page_type: F.lit(list(values)) for page_type, values in mapping.items()},
    )
