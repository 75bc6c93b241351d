"""Search visibility and shopper engagement metrics, rolled up over the category tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from serpsmith.operators.catalog import resolve_category_lineage, roll_up_tree
from serpsmith.operators.master import classify_urls
from serpsmith.settings import Shop

# Maps each output count column to its product engagement event.
INTEREST_EVENTS = {"item_views": "view_item", "cart_additions": "add_to_cart"}
_RESOURCE_KEY = ["resource_type", "resource_id"]


def compute_category_metrics(
    members: DataFrame, facts: DataFrame, events: DataFrame, shop: Shop
) -> DataFrame:
    """Compute each rooted category's own clicks and impressions, plus product totals for its subtree.

    ``members`` comes from :func:`~serpsmith.operators.catalog.materialize_tree_members`. All languages and variants
    of a URL are attributed to the same resource. ``unseen_products`` counts in-stock products with no search
    impressions. Metrics are pre-aggregated by product and then by category, so the rollup reads one row per category.
    """
    search_totals = _group_by_resource(facts, shop).agg(
        F.sum("url_clicks").alias("clicks"), F.sum("impressions").alias("impressions")
    )
    event_counts = _group_by_resource(
        events.withColumnRenamed("page_url", "url"), shop
    ).agg(
        *(
            F.count_if(F.col("event_name") == event).alias(name)
            for name, event in INTEREST_EVENTS.items()
        )
    )
    is_product = F.col("resource_type") == "product"
    product_metrics = {
        "product_count": F.lit(1),
        "unseen_products": F.expr("int(quantity > 0 AND coalesce(impressions, 0) = 0)"),
        "product_clicks": F.col("clicks"),
        "product_impressions": F.col("impressions"),
    } | {name: F.col(name) for name in INTEREST_EVENTS}
    own_metrics = {
        "own_clicks": F.col("clicks"),
        "own_impressions": F.col("impressions"),
    }
    category_totals = (
        members.filter("resource_type IN ('product', 'category')")
        .join(search_totals, _RESOURCE_KEY, "left")
        .join(event_counts, _RESOURCE_KEY, "left")
        .groupBy(
            F.when(is_product, F.col("parent_id"))
            .otherwise(F.col("resource_id"))
            .alias("resource_id")
        )
        .agg(
            *(
                F.sum(F.when(is_product, metric)).alias(name)
                for name, metric in product_metrics.items()
            ),
            *(
                F.sum(F.when(~is_product, metric)).alias(name)
                for name, metric in own_metrics.items()
            ),
        )
    )
    tree = resolve_category_lineage(members.filter("resource_type = 'category'"))
    return roll_up_tree(category_totals, tree, own_only=own_metrics).selectExpr(
        "resource_id",
        "product_count",
        "unseen_products",
        *own_metrics,
        "product_clicks",
        "product_impressions",
        *INTEREST_EVENTS,
        "try_divide(cart_additions, item_views) AS cart_per_view",
    )


def _group_by_resource(df: DataFrame, shop: Shop) -> GroupedData:
    classified = classify_urls(df, shop).withColumnRenamed("url_type", "resource_type")
    return classified.groupBy(*_RESOURCE_KEY)
