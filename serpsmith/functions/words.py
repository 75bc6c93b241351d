"""Case- and accent-insensitive tokenization, mirroring how search engines match words."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from serpsmith.functions.arrow import apply_rowwise_udf


def distinct_words(column: str) -> Column:
    """Split the text into distinct lowercase alphanumeric tokens, with combining marks removed.

    Spark has no built-in Unicode decomposition, so non-ASCII text is normalized in a Python UDF.
    """
    text = F.col(column)
    unaccented = F.coalesce(
        apply_rowwise_udf(
            _strip_combining_marks,
            pa.string(),
            F.when(text.rlike(r"[^\x00-\x7F]"), text),
        ),
        text,
    )
    return F.array_remove(
        F.array_distinct(F.split(F.lower(unaccented), r"[^\p{L}\p{Nd}]+")), ""
    )


def _strip_combining_marks(text: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char)[0] != "M"
    )
