"""Native column expressions that fit titles and descriptions to search snippet length limits.

Catalog names consist of segments, most important first: ``Title - City 1938 - 2 vol.``. Text is
therefore truncated at segment boundaries, and extended with either the long or the short brand suffix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from serpsmith.functions.text import (
    build_alternation_pattern,
    empty_to_null,
    recode,
    strip,
)
from serpsmith.settings import Shop

SEPARATOR = " - "
ELLIPSIS = "..."


def truncate_to_segments(text: Column, max_length: Column | int) -> Column:
    """Keep as many whole leading segments as fit in ``max_length``, or return null if the first is too long."""
    # Only a separator that starts within the length limit is a valid truncation point.
    prefix = F.left(text, F.lit(max_length + len(SEPARATOR)))
    complete_segments = F.regexp_substr(prefix, F.lit(rf"(?s)\A(?:.*?{SEPARATOR})++"))
    truncated = F.regexp_replace(complete_segments, rf"{SEPARATOR}\z", "")
    return F.when(F.length(text) <= max_length, text).otherwise(truncated)


def truncate_with_ellipsis(text: Column, max_length: int) -> Column:
    """Truncate the text to fit ``max_length`` with an ellipsis, which is appended even if nothing was removed."""
    return F.concat(F.substring(text, 1, max_length - len(ELLIPSIS)), F.lit(ELLIPSIS))


def long_suffix(lang: Column, shop: Shop) -> Column:
    """Return the language's long brand suffix, falling back to the short suffix."""
    return recode(
        lang,
        {language.code: language.long_suffix for language in shop.languages},
        shop.short_suffix,
    )


def strip_brand_suffix(title: Column, shop: Shop) -> Column:
    """Remove one trailing brand suffix, in any language, from the title."""
    suffixes = [
        language.long_suffix for language in shop.languages if language.long_suffix
    ]
    return F.regexp_replace(
        title, rf"{build_alternation_pattern([*suffixes, shop.short_suffix])}\z", ""
    )


def add_brand_suffix(base_title: Column, lang: Column, shop: Shop) -> Column:
    """Append the long suffix, the short suffix or neither, to bring the title length into range."""
    length_range = shop.title_length
    branded_length = F.length(base_title) + len(shop.short_suffix)
    with_long_suffix = F.substring(
        F.concat(base_title, long_suffix(lang, shop)), 1, length_range.longest
    )
    return (
        F.when(branded_length > length_range.longest, base_title)
        .when(branded_length < length_range.shortest, with_long_suffix)
        .otherwise(F.concat(base_title, F.lit(shop.short_suffix)))
    )


def shortened_title(title: Column, lang: Column, shop: Shop) -> Column:
    """Truncate a title to whole segments and reapply the brand suffix. Return null if no segment fits."""
    base_title = truncate_to_segments(
        strip_brand_suffix(title, shop), shop.title_length.longest
    )
    return add_brand_suffix(base_title, lang, shop)


def extended_title(title: Column, lang: Column, shop: Shop) -> Column:
    """Trim whitespace from a short title and reapply the brand suffix."""
    return add_brand_suffix(strip_brand_suffix(strip(title), shop), lang, shop)


def format_place_label(label: Column, shop: Shop) -> Column:
    """Prepend the shop's place prefix, since a place name alone does not describe the page."""
    return F.concat(F.lit(shop.place_prefix), label)


def build_template_title(label: Column, lang: Column, shop: Shop) -> Column:
    """Build a template title by truncating the label, mid-word if necessary, and adding the brand suffix."""
    return add_brand_suffix(
        F.substring(label, 1, shop.title_length.longest), lang, shop
    )


def label_description(label: Column, lang: Column, shop: Shop) -> Column:
    """Fill the language's description template with the label and append the longest suffix that fits."""

    def get_template_part(name: str) -> Column:
        parts_by_lang = {
            language.code: getattr(language, name) for language in shop.languages
        }
        return recode(lang, parts_by_lang, getattr(shop.default_language, name) or "")

    max_length = shop.description_length.longest
    sentence = F.concat(
        get_template_part("description_prefix"),
        label,
        get_template_part("description_infix"),
    )
    remaining_length = max_length - F.length(sentence)
    suffix = F.coalesce(
        *(
            F.when(F.length(candidate) <= remaining_length, candidate)
            for candidate in _get_brand_suffixes(lang, shop)
        ),
        F.lit(""),
    )
    return F.substring(F.concat(sentence, suffix), 1, max_length)


def product_description(name: Column, lang: Column, shop: Shop) -> Column:
    """Build a description from the product name and the longest suffix that fits with at least one name segment."""
    max_length = shop.description_length.longest
    candidates = [
        F.concat(
            empty_to_null(truncate_to_segments(name, max_length - F.length(suffix))),
            suffix,
        )
        for suffix in _get_brand_suffixes(lang, shop)
    ]
    return F.coalesce(*candidates, truncate_with_ellipsis(name, max_length))


def extend_description(description: Column, lang: Column, shop: Shop) -> Column:
    """Append the long suffix if it fits, otherwise append the short suffix and truncate to the length limit."""
    max_length = shop.description_length.longest
    long_brand_suffix, short_brand_suffix = _get_brand_suffixes(lang, shop)
    suffix = F.when(
        F.length(description) + F.length(long_brand_suffix) <= max_length,
        long_brand_suffix,
    ).otherwise(short_brand_suffix)
    return F.substring(F.concat(description, suffix), 1, max_length)


def _get_brand_suffixes(lang: Column, shop: Shop) -> tuple[Column, Column]:
    return long_suffix(lang, shop), F.lit(shop.short_suffix)
