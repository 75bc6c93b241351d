"""Build LLM requests from the master table and the shop settings.

Every prompt starts with instructions shared by all pages and ends with the page-specific text, so the
LLM provider can cache the common prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.functions.text import recode
from serpsmith.operators.replies import (
    PAIR_TASK,
    TITLE_TASK,
    get_attempts_per_url,
    needs_generated_pair,
    needs_generated_title,
)
from serpsmith.settings import LengthRange, Shop

MAX_TOKENS = {TITLE_TASK: 100, PAIR_TASK: 200}


def title_requests(master: DataFrame, replies: DataFrame, shop: Shop) -> DataFrame:
    """Build requests for product titles that rule-based repair could not shorten."""
    instructions = (
        f"{shop.name} is {shop.business}. The catalog entry below is too long for a search result. "
        f"Condense it into a page title of {_format_length_range(shop.title_length)}. Keep what identifies the item, "
        "the work and its author before place and year, and invent nothing. "
        "Reply with the bare title only: one line, no quotation marks, no comment."
    )
    retry_hint = f"The title must have {_format_length_range(shop.title_length)}."
    subject = F.concat(F.lit("Catalog entry: "), "title")
    pages = master.filter(needs_generated_title())
    return _build_requests(
        pages, replies, TITLE_TASK, shop, instructions, subject, retry_hint
    )


def pair_requests(master: DataFrame, replies: DataFrame, shop: Shop) -> DataFrame:
    """Build title and description requests for labelled pages of type ``shop.generated_page_type``."""
    brand_rule = (
        f"It may name {shop.name} if there is room."
        if shop.brand_in_description
        else "Never put the brand name in the description."
    )
    instructions = "\n".join(
        [
            f"{shop.name} is {shop.business}. Draft the search result for the "
            f"{shop.generated_page_type} page named below, in the language given.",
            "Reply with one JSON object and nothing around it. It has two string members, "
            "neither of which ends in punctuation:",
            f'"meta_title": {_format_length_range(shop.title_length)}. Start with the subject. End with '
            f'"{shop.short_suffix}", untranslated, if all of it fits; otherwise leave it out.',
            f'"meta_description": {_format_length_range(shop.description_length)}. Start with the subject, then '
            f"work in one or two keywords and one call to action. {brand_rule}",
            *(
                f"For {language.name} pages, keywords: {'; '.join(language.keywords)}. "
                f"Calls to action: {'; '.join(language.calls_to_action)}."
                for language in shop.languages
            ),
        ]
    )
    retry_hint = (
        f"meta_title must have {_format_length_range(shop.title_length)}, "
        f"and meta_description {_format_length_range(shop.description_length)}."
    )
    subject = F.concat(F.lit("Subject of the page: "), "category_label")
    pages = master.filter(needs_generated_pair(shop))
    return _build_requests(
        pages, replies, PAIR_TASK, shop, instructions, subject, retry_hint
    )


def _format_length_range(length_range: LengthRange) -> str:
    return (
        f"{length_range.shortest} to {length_range.longest} characters, counting spaces"
    )


def _build_requests(
    pages: DataFrame,
    replies: DataFrame,
    task: str,
    shop: Shop,
    instructions: str,
    subject: Column,
    retry_hint: str,
) -> DataFrame:
    """Build attempt 1 for every page, plus a retry (attempt 2) where the stored first reply is invalid.

    ``answered`` is true for requests with a stored reply and false for those still to be sent.
    """
    language_name = recode(
        "lang",
        {language.code: language.name for language in shop.languages},
        F.col("lang"),
    )
    retry_note = F.when(
        F.col("attempt") == 2, f"\nThe first reply could not be used. {retry_hint}"
    )
    prompt = F.concat_ws(
        "\n",
        F.concat(F.lit(f"{instructions}\n\nWrite in "), language_name),
        subject,
        retry_note,
    )
    attempts = F.expr(
        "explode(if(attempt_1.verdict != 'valid', array(1, 2), array(1)))"
    )
    return (
        pages.join(get_attempts_per_url(replies, task, shop), "url", "left")
        .withColumn("attempt", attempts)
        .select(
            "url",
            "attempt",
            F.expr("if(attempt = 1, attempt_1, attempt_2) IS NOT NULL AS answered"),
            language_name.alias("language_name"),
            F.lit(MAX_TOKENS[task]).alias("max_tokens"),
            prompt.alias("prompt"),
        )
    )
