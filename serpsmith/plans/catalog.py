"""Reports on the CMS catalog snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serpsmith.functions.dates import day_in, instant_in
from serpsmith.operators import branches, catalog, repair, search, sessions
from serpsmith.settings import DEFAULT_SETTINGS, Settings
from serpsmith.sources.tables import read_resources, read_table


def catalog_flatten(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten the XML resources into typed rows per language, flagging those that cannot be parsed."""
    return catalog.flatten_catalog(read_resources(spark, data_dir), settings.shop)


def catalog_text_proposals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propose a rule-based title and description for every named product, whether or not a crawl flagged it."""
    products = catalog.get_named_products(
        read_resources(spark, data_dir), settings.shop
    )
    proposals = repair.propose_product_texts(products, settings.shop)
    return proposals.select("resource_id", "lang", "new_title", "new_meta")


def category_ancestry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each category's path from the root and the products in its subtree, or the reason it has no path."""
    return catalog.resolve_category_tree(read_resources(spark, data_dir))


def category_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report search visibility, product views, cart additions and products never shown in search, per subtree."""
    period = settings.calendar.current_search
    shop = settings.shop
    facts = search.get_shop_facts(
        read_table(spark, data_dir, "search_daily"), shop
    ).filter(day_in("search_date", period))
    events = sessions.filter_events_with_margin(
        read_table(spark, data_dir, "web_events"), period, settings.sessions
    )
    is_interest_event = F.col("event_name").isin(
        *branches.INTEREST_EVENTS.values()
    ) & instant_in("event_ts", period)
    interest_events = sessions.exclude_blog_events(events, is_interest_event, settings)
    return branches.compute_category_metrics(
        catalog.materialize_tree_members(read_resources(spark, data_dir)),
        facts,
        interest_events,
        shop,
    )
