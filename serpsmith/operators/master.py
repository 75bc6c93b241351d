"""The master table: one row per URL with metadata issues, read and returned by every downstream stage.

Each stage returns the master columns plus ``outcome``, which records the action taken on the row and
is null for rows that the stage did not process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.functions import urls
from serpsmith.functions.issues import format_issue_codes, detect_issues
from serpsmith.functions.text import null_to_empty, recode, normalize_whitespace, strip
from serpsmith.operators.menus import dedupe_menu_entries
from serpsmith.operators.ordering import add_global_rank
from serpsmith.operators.skew import join_lookup
from serpsmith.settings import Shop
from serpsmith.sources.schemas import (
    ALL_LABEL,
    EXPORT_ISSUES,
    MASTER_COLUMNS,
    MASTER_TEXT_COLUMNS,
)

# Default values of the working columns for a row that no stage has processed yet.
UNPROCESSED_DEFAULTS = {
    "new_title": "",
    "new_meta": "",
    "title_action": "",
    "meta_action": "",
    "status": "pending",
}


def issue_rows(crawl_lines: DataFrame) -> DataFrame:
    """Return the rows of the six known exports, each tagged with its export's issue code and rank."""
    export_ranks = {name: rank for rank, name in enumerate(EXPORT_ISSUES, 1)}
    return crawl_lines.filter(F.col("export_name").isin(*EXPORT_ISSUES)).select(
        recode("export_name", EXPORT_ISSUES).alias("issue"),
        "line_no",
        recode("export_name", export_ranks).alias("export_rank"),
        null_to_empty("address").alias("url"),
        null_to_empty("title").alias("title"),
        null_to_empty("meta_description").alias("meta_description"),
    )


def classify_urls(pages: DataFrame, shop: Shop) -> DataFrame:
    """Add the columns derived from ``url``: ``url_type``, ``lang``, ``slug``, ``resource_id`` and ``url_key``."""
    path = F.col("_path")
    return (
        pages.withColumn("_path", urls.url_path("url"))
        .withColumn("url_type", urls.url_type(path, shop))
        .withColumns(
            {
                "lang": urls.extract_language(path, shop),
                "slug": urls.extract_slug(path),
                "resource_id": urls.resource_id(path, F.col("url_type")),
                "url_key": urls.url_key("url", shop),
            }
        )
        .drop("_path")
    )


def merge_issue_rows(issue_rows: DataFrame) -> DataFrame:
    """Aggregate to one row per exact URL with its ``first_line``, issues, and first non-blank title and description."""
    sort_key = F.struct("export_rank", "line_no")

    def first_non_blank(column: str) -> Column:
        return null_to_empty(
            F.min_by(column, F.when(strip(column) != "", sort_key))
        ).alias(column)

    return issue_rows.groupBy("url").agg(
        F.min(sort_key).alias("first_line"),
        # The collected set is bounded by the six issue codes.
        format_issue_codes(F.collect_set("issue")).alias("issue"),
        first_non_blank("title"),
        first_non_blank("meta_description"),
    )


def attach_labels(pages: DataFrame, label_lookup: DataFrame, shop: Shop) -> DataFrame:
    """Add ``category_label`` from the menus to classified pages, or '' for pages that no menu links to."""
    labels = dedupe_menu_entries(label_lookup, shop).select("lang", "url_key", "label")
    labelled = join_lookup(
        pages, labels, ["lang", "url_key"], "left", spread_by=["url"]
    )
    return labelled.withColumn("category_label", null_to_empty("label")).drop("label")


def build_master(
    issue_rows: DataFrame, label_lookup: DataFrame, shop: Shop
) -> DataFrame:
    """Build a new master table from issue rows and the label lookup, numbered in order of first appearance."""
    ranked = add_global_rank(merge_issue_rows(issue_rows), ["first_line", "url"], "seq")
    pages = attach_labels(classify_urls(ranked, shop), label_lookup, shop)
    default_columns = {
        name: F.lit(value) for name, value in UNPROCESSED_DEFAULTS.items()
    }
    return pages.withColumns(default_columns).select(*MASTER_COLUMNS)


def count_issues(master: DataFrame) -> DataFrame:
    """Count URLs by ``url_type`` and issue, with ``(all)`` rows for the subtotals and the grand total.

    URLs are pre-aggregated by issue combination, and the totals are summed from that small result.
    """
    issue_codes = F.array_remove(
        F.array_distinct(F.transform(F.split("issue", ","), strip)), ""
    )
    # Ensures that the grand total row exists even when the master table is empty.
    zero_total = master.sparkSession.sql(
        "SELECT :all AS url_type, :all AS issue, 0L AS count", {"all": ALL_LABEL}
    )
    return (
        master.groupBy("url_type", "issue")
        .count()
        .withColumn("url_type", F.explode(F.array("url_type", F.lit(ALL_LABEL))))
        .withColumn("issue", F.explode(F.array_append(issue_codes, ALL_LABEL)))
        .unionByName(zero_total)
        .groupBy("url_type", "issue")
        .agg(F.sum("count").alias("url_count"))
    )


def has_proposal() -> Column:
    """Return whether the row has a proposed title or meta description."""
    return F.expr("new_title != '' OR new_meta != ''")


def replace_rows(
    master: DataFrame, condition: Column, replacements: DataFrame
) -> DataFrame:
    """Replace the master rows that match ``condition`` with ``replacements``.

    This lets a stage join only the rows it processes, while the rest pass through without a shuffle.
    """
    unchanged = master.filter(~condition).select(*MASTER_COLUMNS)
    return unchanged.unionByName(replacements, allowMissingColumns=True)


def compare_with_recrawl(master: DataFrame, pages: DataFrame, shop: Shop) -> DataFrame:
    """Join the master table with the current pages of a later crawl and classify each row in ``change_kind``.

    A page with issues is ``inserted`` if it is new or ``reopened`` if its title or description changed; both
    start unprocessed. A page without issues is ``resolved``. All other rows are ``kept`` with their progress.
    """
    crawled = pages.select(
        "url",
        F.struct(detect_issues(shop).alias("issue"), "title", "meta_description").alias(
            "page"
        ),
    )
    metadata_unchanged = (normalize_whitespace("title") == F.col("page.title")) & (
        normalize_whitespace("meta_description") == F.col("page.meta_description")
    )
    change_kind = (
        F.when(F.col("seq").isNull(), "inserted")
        .when(F.col("page.issue") == "", "resolved")
        .when(F.col("page").isNull() | metadata_unchanged, "kept")
        .otherwise("reopened")
    )
    needs_reset = F.col("change_kind").isin("inserted", "reopened")
    crawled_values = {
        name: F.col(f"page.{name}") for name in ("issue", "title", "meta_description")
    }
    path = urls.url_path("url")
    return (
        master.join(crawled, "url", "full")
        .filter("seq IS NOT NULL OR page.issue != ''")
        .withColumn("change_kind", change_kind)
        .withColumns(
            {
                name: F.when(needs_reset, value).otherwise(F.col(name))
                for name, value in (crawled_values | UNPROCESSED_DEFAULTS).items()
            }
            | {
                "lang": F.coalesce("lang", urls.extract_language(path, shop)),
                "url_type": F.coalesce("url_type", urls.url_type(path, shop)),
                "category_label": null_to_empty("category_label"),
            }
        )
        .select(*MASTER_COLUMNS, "change_kind")
    )


def merge_recrawl(changes: DataFrame) -> DataFrame:
    """Build the next master table from :func:`compare_with_recrawl`, dropping resolved rows and appending new ones."""
    max_seq = changes.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    inserted = add_global_rank(changes.filter("change_kind = 'inserted'"), ["url"])
    retained = changes.filter("change_kind IN ('kept', 'reopened')")
    return retained.select(*MASTER_COLUMNS).unionByName(
        inserted.select((F.col("rank_no") + max_seq).alias("seq"), *MASTER_TEXT_COLUMNS)
    )
