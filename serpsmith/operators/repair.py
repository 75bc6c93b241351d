"""Rule-based stages of the metadata job, implemented as projections with no shuffles or Python UDFs.

Each stage is idempotent because it only updates fields whose action is still empty. Stages rely on
the issue codes reported by the crawler rather than recomputing them from text lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.functions import snippets
from serpsmith.functions.issues import TITLE_ISSUES, has_issue
from serpsmith.functions.text import empty_to_null, recode, strip
from serpsmith.settings import Shop

# Categories are excluded because the LLM generates both their title and description.
_IS_REPAIRABLE_SQL = (
    "status IN ('pending', 'title_fetch_404') AND url_type != 'category'"
)
_IS_LABELLED_PLACE_SQL = "url_type = 'geo' AND category_label != ''"


def needs_title_repair() -> Column:
    """Match repairable rows with a title issue and no ``title_action`` yet."""
    return F.expr(f"{_IS_REPAIRABLE_SQL} AND title_action = ''") & has_issue(
        *TITLE_ISSUES
    )


def needs_description_repair() -> Column:
    """Match repairable rows with a description length issue and no ``meta_action`` yet."""
    has_length_issue = has_issue("meta_too_long", "meta_too_short")
    return F.expr(f"{_IS_REPAIRABLE_SQL} AND meta_action = ''") & has_length_issue


def needs_description() -> Column:
    """Match non-category rows of any status with a missing description and no ``meta_action`` yet."""
    return F.expr(
        "contains(issue, 'missing_meta') AND meta_action = '' AND url_type != 'category'"
    )


def repair_titles(master: DataFrame, shop: Shop) -> DataFrame:
    """Trim or extend product titles and rebuild place page titles.

    Product titles that cannot be trimmed are marked ``needs_ai``; other unresolved titles get ``manual_review``.
    """
    title = F.col("title")
    lang = F.col("lang")
    is_product = F.col("url_type") == "product"
    place_label = snippets.format_place_label(F.col("category_label"), shop)
    shortened = F.col("_shortened")
    action = (
        F.when(
            is_product & has_issue("title_too_long"),
            F.when(shortened.isNull(), "needs_ai").otherwise("trimmed"),
        )
        .when(
            is_product & has_issue("title_too_short") & (strip(title) != ""), "extended"
        )
        .when(F.expr(_IS_LABELLED_PLACE_SQL), "rebuilt")
        .otherwise("manual_review")
    )
    drafts_by_outcome = {
        "trimmed": shortened,
        "extended": snippets.extended_title(title, lang, shop),
        "rebuilt": snippets.build_template_title(place_label, lang, shop),
        "needs_ai": "",
        "manual_review": "",
    }
    with_shortened = master.withColumn(
        "_shortened", snippets.shortened_title(title, lang, shop)
    )
    outcome = F.when(needs_title_repair(), action)
    return _record(
        with_shortened, outcome, drafts_by_outcome, "new_title", "title_action"
    ).drop("_shortened")


def repair_descriptions(master: DataFrame, shop: Shop) -> DataFrame:
    """Shorten long descriptions. Extend short ones for products and rebuild them for place pages."""
    description = F.col("meta_description")
    lang = F.col("lang")
    place_label = snippets.format_place_label(F.col("category_label"), shop)
    max_length = shop.description_length.longest
    shortened = snippets.truncate_to_segments(description, max_length)
    action = (
        F.when(
            has_issue("meta_too_long"),
            F.when(shortened != "", "trimmed").otherwise("truncated"),
        )
        .when(F.col("url_type") == "product", "extended")
        .when(F.expr(_IS_LABELLED_PLACE_SQL), "rebuilt")
        .otherwise("manual_review")
    )
    drafts_by_outcome = {
        "trimmed": shortened,
        "truncated": snippets.truncate_with_ellipsis(description, max_length),
        "extended": snippets.extend_description(description, lang, shop),
        "rebuilt": snippets.label_description(place_label, lang, shop),
        "manual_review": "",
    }
    outcome = F.when(needs_description_repair(), action)
    return _record(master, outcome, drafts_by_outcome, "new_meta", "meta_action")


def fill_descriptions(master: DataFrame, shop: Shop) -> DataFrame:
    """Generate missing descriptions from the title for products and from the label for place pages."""
    lang = F.col("lang")
    is_product = F.col("url_type") == "product"
    product_name = F.coalesce(empty_to_null("title"), "new_title")
    place_label = snippets.format_place_label(F.col("category_label"), shop)
    has_source = (is_product & (product_name != "")) | F.expr(_IS_LABELLED_PLACE_SQL)
    outcome = F.when(
        needs_description(), F.when(has_source, "generated").otherwise("manual_review")
    )
    description = F.when(
        is_product, snippets.product_description(product_name, lang, shop)
    ).otherwise(snippets.label_description(place_label, lang, shop))
    return _record(
        master, outcome, {"generated": description}, "new_meta", "meta_action"
    )


def propose_product_texts(products: DataFrame, shop: Shop) -> DataFrame:
    """Derive ``new_title`` and ``new_meta`` from ``resource_name``. The title is null if it cannot be shortened."""
    product_name = F.col("resource_name")
    lang = F.col("lang")
    return products.withColumns(
        {
            "new_title": snippets.shortened_title(product_name, lang, shop),
            "new_meta": snippets.product_description(product_name, lang, shop),
        }
    )


def _record(
    master: DataFrame,
    outcome: Column,
    drafts_by_outcome: dict[str, Column | str],
    draft_col: str,
    action_col: str,
) -> DataFrame:
    """Set ``action_col`` to the outcome if it is not null, and ``draft_col`` to that outcome's draft, if any."""
    return master.withColumn("outcome", outcome).withColumns(
        {
            draft_col: recode("outcome", drafts_by_outcome, F.col(draft_col)),
            action_col: F.coalesce("outcome", action_col),
        }
    )
