"""Shared helpers for document operators. A document is a row with an integer ``doc_id`` and a ``text``."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serpsmith.operators.ordering import top_k_per_group

# A word is a run of ASCII letters, digits and non-ASCII characters. Every other character is a separator.
WORD_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def document_key() -> Column:
    """Build the composite key ``doc``, which identifies and orders documents even with null or duplicate ids.

    ``number`` is the id or, if that is null, a surrogate hashed from the text into a range above typical ids.
    ``variant`` distinguishes different texts with the same id. Rows with the same id and text are one document.
    """
    surrogate_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62)
    number = F.coalesce(F.col("doc_id").cast("bigint"), surrogate_id)
    return F.struct(number.alias("number"), F.hash("text").alias("variant")).alias(
        "doc"
    )


def add_document_key(documents: DataFrame) -> DataFrame:
    """Return the ``doc`` key and the input row, nested as ``row`` to avoid name collisions with internal columns."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Apply :func:`add_document_key` and keep one row per key."""
    return top_k_per_group(add_document_key(documents), ["doc"], ["doc"], 1).drop(
        "rank_no"
    )


def words(text: Column | str) -> Column:
    """Tokenize text into words, lowercasing only ASCII letters. Null text returns an empty array."""
    normalised = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + WORD_SEPARATORS,
        string.ascii_lowercase + " " * len(WORD_SEPARATORS),
    )
    # Splitting on a single literal character is many times faster than matching each word with a regex.
    return F.array_remove(F.split(normalised, " "), "")
