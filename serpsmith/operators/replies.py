"""Validate stored LLM replies and merge the valid ones into the master table.

There are two tasks: ``title`` asks for a product title as plain text, and ``pair`` for a title and a
description as JSON. A page gets two attempts per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.functions import snippets
from serpsmith.functions.text import is_length_in_range, strip
from serpsmith.operators.master import replace_rows
from serpsmith.settings import Shop
from serpsmith.sources.schemas import MASTER_COLUMNS

TITLE_TASK = "title"
PAIR_TASK = "pair"

# Variant columns preserve the JSON type; a string column would silently coerce numbers to text.
_PAIR_SCHEMA = "meta_title variant, meta_description variant, _unparsed string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}


def validate_replies(replies: DataFrame, shop: Shop) -> DataFrame:
    """Add ``parsed_title``, ``parsed_meta`` and ``verdict`` columns to the replies of both tasks.

    The verdict is ``error`` for a failed call, ``malformed`` for a pair that is not a single bare JSON
    object with string values, and otherwise ``valid`` or ``out_of_range`` depending on the length limits.
    """
    text = F.col("_text")
    is_title = F.col("task") == TITLE_TASK
    unquoted = F.btrim(F.btrim(text, F.lit('"')), F.lit("'"))
    # from_json ignores trailing content. If dropping the last character breaks parsing, there was none.
    truncated_json = F.from_json(
        F.left(text, F.length(text) - 1), _PAIR_SCHEMA, _STRICT_JSON_OPTIONS
    )
    is_pair = truncated_json["_unparsed"].isNotNull() & F.expr(
        """_pair._unparsed IS NULL
        AND coalesce(schema_of_variant(_pair.meta_title), 'STRING') = 'STRING'
        AND coalesce(schema_of_variant(_pair.meta_description), 'STRING') = 'STRING'"""
    )

    def extract_field(name: str) -> Column:
        return strip(
            F.expr(f"if(_is_pair, coalesce(CAST(_pair.{name} AS string), ''), NULL)")
        )

    in_range = is_length_in_range("parsed_title", shop.title_length) & (
        is_title | is_length_in_range("parsed_meta", shop.description_length)
    )
    verdict = (
        F.when(F.col("reply_text").isNull(), "error")
        .when(F.col("parsed_title").isNull(), "malformed")
        .when(in_range, "valid")
        .otherwise("out_of_range")
    )
    return (
        replies.filter(F.col("task").isin(TITLE_TASK, PAIR_TASK))
        .withColumn("_text", strip("reply_text"))
        .withColumn(
            "_pair",
            F.from_json(F.when(~is_title, text), _PAIR_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumn("_is_pair", ~is_title & is_pair)
        .withColumns(
            {
                "parsed_title": F.when(is_title, unquoted).otherwise(
                    extract_field("meta_title")
                ),
                "parsed_meta": extract_field("meta_description"),
            }
        )
        .withColumn("verdict", verdict)
        .drop("_text", "_pair", "_is_pair")
    )


def get_attempts_per_url(replies: DataFrame, task: str, shop: Shop) -> DataFrame:
    """Return each URL's earliest stored reply per attempt, with its verdict, as ``attempt_1`` and ``attempt_2``."""
    task_replies = replies.filter((F.col("task") == task) & F.col("attempt").isin(1, 2))
    reply_struct = "struct(reply_id, attempt, verdict, parsed_title, parsed_meta)"
    return (
        validate_replies(task_replies, shop)
        .groupBy("url")
        .agg(
            *(
                F.expr(f"min(if(attempt = {n}, {reply_struct}, NULL)) AS attempt_{n}")
                for n in (1, 2)
            )
        )
    )


def needs_generated_title() -> Column:
    """Match rows whose title the rules deferred to the LLM, regardless of status."""
    return F.col("title_action") == "needs_ai"


def needs_generated_pair(shop: Shop) -> Column:
    """Match labelled pages of the generated page type, regardless of issues, actions or status."""
    return (F.col("url_type") == shop.generated_page_type) & (
        F.col("category_label") != ""
    )


def apply_generated_titles(
    master: DataFrame, replies: DataFrame, shop: Shop
) -> DataFrame:
    """Replace titles the rules could not shorten with the first valid reply, or mark them ``ai_failed``."""
    needs_title = needs_generated_title()
    outcome = F.expr("if(attempt_used IS NULL, 'ai_failed', 'ai_generated')")
    updates = _join_first_valid_reply(
        master.filter(needs_title), replies, TITLE_TASK, shop
    ).withColumns(
        {
            "new_title": F.coalesce("reply.parsed_title", "new_title"),
            "title_action": outcome,
            "outcome": outcome,
        }
    )
    return replace_rows(master, needs_title, updates.drop("reply"))


def apply_generated_pairs(
    master: DataFrame, replies: DataFrame, shop: Shop
) -> DataFrame:
    """Overwrite the draft title and description of labelled pages of the generated type with the first valid reply.

    Pages without a valid reply fall back to the label templates, so none is left without metadata.
    """
    label = F.col("category_label")
    lang = F.col("lang")
    action = F.expr("if(attempt_used IS NULL, 'ai_seo_fallback', 'ai_seo')")
    labelled_pages = master.filter(needs_generated_pair(shop))
    updates = _join_first_valid_reply(
        labelled_pages, replies, PAIR_TASK, shop
    ).withColumns(
        {
            "new_title": F.coalesce(
                "reply.parsed_title", snippets.build_template_title(label, lang, shop)
            ),
            "new_meta": F.coalesce(
                "reply.parsed_meta", snippets.label_description(label, lang, shop)
            ),
            "title_action": action,
            "meta_action": action,
            "outcome": action,
        }
    )
    no_label_outcome = F.when(F.col("url_type") == shop.generated_page_type, "no_label")
    return replace_rows(
        master, needs_generated_pair(shop), updates.drop("reply")
    ).withColumn("outcome", F.coalesce("outcome", no_label_outcome))


def _join_first_valid_reply(
    df: DataFrame, replies: DataFrame, task: str, shop: Shop
) -> DataFrame:
    first_valid = get_attempts_per_url(replies, task, shop).selectExpr(
        "url",
        """CASE WHEN attempt_1.verdict = 'valid' THEN attempt_1
                WHEN attempt_2.verdict = 'valid' THEN attempt_2 END AS reply""",
    )
    return df.join(first_valid, "url", "left").select(
        *MASTER_COLUMNS, "reply", F.col("reply.attempt").alias("attempt_used")
    )
