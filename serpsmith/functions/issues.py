"""Column expressions to detect, format and check for the six metadata issue codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from serpsmith.functions.text import WHITESPACE_PATTERN, build_alternation_pattern
from serpsmith.settings import LengthRange, Shop

TITLE_ISSUES = ("missing_title", "title_too_short", "title_too_long")
DESCRIPTION_ISSUES = ("missing_meta", "meta_too_short", "meta_too_long")


def has_issue(*codes: str) -> Column:
    """Check whether the comma-separated ``issue`` column contains any of the codes, ignoring editor-added padding."""
    padding = f"{WHITESPACE_PATTERN}*"
    return F.col("issue").rlike(
        rf"(?:\A|,){padding}{build_alternation_pattern(codes)}{padding}(?:,|\z)"
    )


def title_issue(shop: Shop) -> Column:
    """Return the issue code for the ``title`` column, or null if there is no issue."""
    return _length_issue("title", shop.title_length, *TITLE_ISSUES)


def description_issue(shop: Shop) -> Column:
    """Return the issue code for the ``meta_description`` column, or null if there is no issue."""
    return _length_issue(
        "meta_description", shop.description_length, *DESCRIPTION_ISSUES
    )


def detect_issues(shop: Shop) -> Column:
    """Return the title and description issue codes in the master table's format, or '' if there are none."""
    return format_issue_codes(F.array(title_issue(shop), description_issue(shop)))


def format_issue_codes(codes: Column) -> Column:
    """Format an array of codes as the sorted, comma-separated string used in the master table."""
    return F.array_join(F.sort_array(codes), ",")


def _length_issue(
    column: str,
    length_range: LengthRange,
    missing_code: str,
    short_code: str,
    long_code: str,
) -> Column:
    length = F.length(column)
    return (
        F.when(length == 0, missing_code)
        .when(length < length_range.shortest, short_code)
        .when(length > length_range.longest, long_code)
    )
