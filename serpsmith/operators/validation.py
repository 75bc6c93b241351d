"""Validation of proposed titles and descriptions before they are published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.operators.master import has_proposal
from serpsmith.settings import LengthRange, Shop

# Validation messages, in the wording editors are used to. The first two are formatted with the field name and length.
_TOO_SHORT = "{} too short (%dc)"
_TOO_LONG = "{} too long (%dc)"
_GENERATION_FAILED = "AI title generation failed — manual fix needed"
_TITLE_MISSING = "title_action set but new_title is empty"
_DESCRIPTION_MISSING = "meta_action set but new_meta is empty"
_LABEL_MISSING = "category_label missing for category/geo page"


def validation_notes(shop: Shop) -> Column:
    """Return the validation errors for a master row's proposal, joined by '; ', or an empty string if it is valid."""
    is_title_missing = (
        "new_title = '' AND title_action NOT IN ('', 'manual_review', 'ai_failed')"
    )
    is_description_missing = (
        "new_meta = '' AND meta_action NOT IN ('', 'manual_review')"
    )
    return F.concat_ws(
        "; ",
        _length_note("new_title", "title", shop.title_length),
        F.when(F.expr("title_action = 'ai_failed'"), _GENERATION_FAILED),
        F.when(F.expr(is_title_missing), _TITLE_MISSING),
        _length_note("new_meta", "meta", shop.description_length),
        F.when(F.expr(is_description_missing), _DESCRIPTION_MISSING),
        F.when(
            F.expr("url_type IN ('category', 'geo') AND category_label = ''"),
            _LABEL_MISSING,
        ),
    )


def validate(master: DataFrame, shop: Shop) -> DataFrame:
    """Add ``validation_notes`` and ``validation_ok``. Both are null for rows without a proposal."""
    with_notes = master.withColumn(
        "validation_notes", F.when(has_proposal(), validation_notes(shop))
    )
    return with_notes.withColumn("validation_ok", F.col("validation_notes") == "")


def count_actions(validated: DataFrame) -> DataFrame:
    """Count the total, passed and failed validated rows for each title and description action."""
    return (
        validated.filter("validation_ok IS NOT NULL")
        .unpivot(
            "validation_ok", ["title_action", "meta_action"], "field_name", "action"
        )
        .groupBy("field_name", "action")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(validation_ok) AS passed_count"),
            F.expr("count_if(NOT validation_ok) AS failed_count"),
        )
    )


def get_first_rows(master: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` master rows in ``seq`` order, for manual review."""
    return master.orderBy("seq").limit(count)


def _length_note(text_col: str, field_name: str, length_range: LengthRange) -> Column:
    length = F.length(text_col)
    return F.when(
        length.between(1, length_range.shortest - 1),
        F.format_string(_TOO_SHORT.format(field_name), length),
    ).when(
        length > length_range.longest,
        F.format_string(_TOO_LONG.format(field_name), length),
    )
