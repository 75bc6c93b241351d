"""Builds the label lookup for categories and places from saved navigation menus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.functions import snippets
from serpsmith.functions.arrow import set_default_batch_size
from serpsmith.functions.html_tree import extract_menu_paths
from serpsmith.functions.text import normalize_whitespace
from serpsmith.functions.urls import url_key
from serpsmith.operators.ordering import latest_per_key
from serpsmith.settings import Shop

LOOKUP_SCHEMA = "menu_id bigint, entry_no int, lang string, entry_type string, url string, label string"


def parse_menus(menus: DataFrame, shop: Shop) -> DataFrame:
    """Extract ``categories`` and ``places`` from each menu whose language the shop supports."""
    set_default_batch_size(menus.sparkSession)
    return (
        menus.filter(F.col("lang").isin(shop.language_codes))
        # Repartition for parallelism: menus compress so well that one input split can hold all of them.
        .repartition(menus.sparkSession.sparkContext.defaultParallelism, "menu_id")
        .select("menu_id", "lang", extract_menu_paths("html", shop).alias("lists"))
        .select("menu_id", "lang", "lists.*")
    )


def explode_menu_entries(parsed_menus: DataFrame) -> DataFrame:
    """Return one row per link, categories before places, with its path from the top level in ``trail``."""
    return parsed_menus.selectExpr(
        "menu_id",
        "lang",
        "array_size(categories) AS category_count",
        "posexplode(flatten(array_compact(array(categories, places)))) AS (position, trail)",
    ).selectExpr(
        "menu_id",
        "position + 1 AS entry_no",
        "lang",
        "if(position < category_count, 'category', 'geo') AS entry_type",
        "element_at(trail, -1).url AS url",
        "trail",
    )


def format_level_names(trail_column: str) -> Column:
    """Convert the link texts of a menu path, which are usually uppercase, to title case."""

    def capitalise(word: Column) -> Column:
        return F.concat(F.upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2)))

    def format_link_text(link: Column) -> Column:
        words = F.split(F.lower(normalize_whitespace(link["text"])), " ")
        return F.array_join(F.transform(words, capitalise), " ")

    return F.transform(trail_column, format_link_text)


def build_label_lookup(entries: DataFrame) -> DataFrame:
    """Build the label lookup, using the link text for places and the concatenated level names for categories.

    The parent's name is omitted when the category's own name starts with it ("Arte", "Arte Moderno").
    """
    category_label_sql = """
        array_join(
            if(startswith(lower(element_at(names, -1)), lower(try_element_at(names, -2))),
               filter(names, (name, level) -> level != size(names) - 2),
               names),
            ' ')"""
    return entries.withColumn("names", format_level_names("trail")).selectExpr(
        "menu_id",
        "entry_no",
        "lang",
        "entry_type",
        "url",
        f"if(entry_type = 'geo', trail[0].text, {category_label_sql}) AS label",
    )


def dedupe_menu_entries(entries: DataFrame, shop: Shop) -> DataFrame:
    """Deduplicate entries by ``lang`` and ``url_key``, keeping the last by ``menu_id`` and ``entry_no``."""
    keyed_entries = entries.withColumn("url_key", url_key("url", shop))
    return latest_per_key(keyed_entries, ["lang", "url_key"], ["menu_id", "entry_no"])


def render_label_templates(label_lookup: DataFrame, shop: Shop) -> DataFrame:
    """Render the title and description templates for each labelled page."""
    label = F.col("label")
    subject = F.col("subject")
    lang = F.col("lang")
    place_label = snippets.format_place_label(label, shop)
    return (
        dedupe_menu_entries(label_lookup, shop)
        .filter(label != "")
        .withColumn(
            "subject",
            F.when(F.col("entry_type") == "geo", place_label).otherwise(label),
        )
        .select(
            "lang",
            "url_key",
            "entry_type",
            "label",
            snippets.build_template_title(subject, lang, shop).alias("new_title"),
            snippets.label_description(subject, lang, shop).alias("new_meta"),
        )
    )
