"""Whitespace and length helpers for string columns. Lengths are measured in Unicode code points."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from serpsmith.settings import LengthRange

# Unicode whitespace, including the no-break space. Spark's trim only removes ASCII spaces by default.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse runs of whitespace to a single space and trim both ends, as a browser does."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return F.coalesce(text, F.lit(""))


def is_length_in_range(text: Column | str, length_range: LengthRange) -> Column:
    return F.length(text).between(length_range.shortest, length_range.longest)


def build_alternation_pattern(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the literal strings."""
    return f"(?:{'|'.join(map(re.escape, literals))})"


def recode(
    key: Column | str, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up ``key`` in a small mapping of literals or columns, falling back to ``default``."""
    key = F.col(key) if isinstance(key, str) else key
    cases = [F.when(key == map_key, value) for map_key, value in mapping.items()]
    return F.coalesce(*cases, F.lit(default))
