"""Extract tags and attributes from stored HTML using Spark's regex functions, which run in the JVM.

Each pattern scans the document token by token from the start, so tag-like text in comments, scripts
and attribute values is never matched as an element. Tokens use atomic groups, so matching takes
linear time and constant stack space, even on very large or malformed pages.
"""

from __future__ import annotations

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from serpsmith.functions.arrow import apply_rowwise_udf

# Elements whose content is parsed as text even if it looks like markup.
RAW_TEXT_ELEMENTS = ("script", "style", "title", "textarea")

TAG_NAME_END = r"(?=[\s/>])"
ATTRIBUTE_VALUE = r"""(?>"[^"]*"|'[^']*'|[^\s>]*)"""
# Matches up to the closing ">". Quotes only delimit a value after "=", and a quoted ">" does not end the tag.
TAG_ATTRIBUTES = rf"(?>[^>=]*(?:=\s*{ATTRIBUTE_VALUE}[^>=]*)*+)"
ATTRIBUTE_NAME = r"[^\s/>][^\s/=>]*"
COMMENT = r"<!--[^-]*(?:-(?!->)[^-]*)*+(?:-->)?"

_ENTITY = re.compile(
    r"&(?:#[0-9]{1,32};?|#[xX][0-9a-fA-F]+;?|([A-Za-z][A-Za-z0-9]*[;=]?))"
)


def _raw_text_pattern(name: str) -> str:
    """Build a regex that matches everything before the element's end tag."""
    return rf"(?>[^<]*(?:<(?!/{name}{TAG_NAME_END})[^<]*)*+)"


_RAW_TEXT_ELEMENT = "|".join(
    rf"{name}{TAG_NAME_END}{TAG_ATTRIBUTES}(?<!/)>{_raw_text_pattern(name)}"
    for name in RAW_TEXT_ELEMENTS
)
# Matches one comment or tag plus the text that follows it.
_TOKEN = rf"(?>(?:{COMMENT}|<(?:{_RAW_TEXT_ELEMENT}|/?[a-z]{TAG_ATTRIBUTES})?)[^<]*)"


def _skip_to_tag_pattern(name_pattern: str) -> str:
    """Build a regex that matches everything before the next tag whose name matches ``name_pattern``."""
    return rf"(?>[^<]*)(?:(?!<(?:{name_pattern}){TAG_NAME_END}){_TOKEN})*+"


def extract_tags(document: Column | str, *tag_names: str) -> Column:
    """Extract the raw tags with the given names, in document order. Use a leading slash for end tags (``/head``)."""
    # Each match is anchored to the end of the previous one (\G), captures the tag, then consumes it and its text.
    pattern = rf"(?is)\G{_skip_to_tag_pattern('|'.join(tag_names))}(?=(<{TAG_ATTRIBUTES}>)){_TOKEN}"
    return F.regexp_extract_all(document, F.lit(pattern), 1)


def extract_scripts(document: Column | str) -> Column:
    """Extract all script elements, each as its start tag followed by its content."""
    script_pattern = (
        rf"<script{TAG_ATTRIBUTES}(?:(?<=/)>|>{_raw_text_pattern('script')})"
    )
    return F.regexp_extract_all(
        document,
        F.lit(rf"(?is)\G{_skip_to_tag_pattern('script')}({script_pattern})"),
        1,
    )


def extract_script_text(script: Column) -> Column:
    """Extract the content of a script returned by :func:`extract_scripts`."""
    return F.regexp_replace(script, rf"\A<{TAG_ATTRIBUTES}>", "")


def head(document: Column | str) -> Column:
    """Extract the content of the ``head`` element, or everything before the body if a minifier removed the tag."""
    pattern = rf"(?is)\A(?:{_skip_to_tag_pattern('head|body')}<head{TAG_ATTRIBUTES}>)?({_skip_to_tag_pattern('/head|body')})"
    return F.regexp_extract(document, pattern, 1)


def find_head_end(document: Column | str) -> Column:
    """Return the character offset at which an element can be inserted into the head.

    The offset is just before ``</head>`` or ``<body>``. A document with neither may be truncated inside a comment or
    script, so the offset falls back to just after the document's opening tags.
    """
    head_end_pattern = rf"{_skip_to_tag_pattern('/head|body')}(?=<)"
    preamble_pattern = rf"(?:[\s\uFEFF]*+(?:<!--.*?-->|<(?:!doctype|\?xml|html|head){TAG_NAME_END}{TAG_ATTRIBUTES}>))*+"
    return F.length(
        F.regexp_extract(
            document, rf"(?is)\A(?:{head_end_pattern}|{preamble_pattern})", 0
        )
    )


def extract_title(document: Column | str) -> Column:
    """Extract the undecoded text of the first ``title`` element, or '' if there is none."""
    pattern = rf"(?is)\A{_skip_to_tag_pattern('title')}<title{TAG_ATTRIBUTES}(?<!/)>({_raw_text_pattern('title')})"
    return F.regexp_extract(document, pattern, 1)


def tag_name(tag: Column | str) -> Column:
    """Extract the lowercase tag name, with a leading slash for end tags."""
    return F.lower(F.regexp_extract(tag, r"\A<(/?[^\s/>]+)", 1))


def attributes(tag: Column | str) -> Column:
    """Parse a start tag into a struct of lowercase attribute ``names`` and undecoded ``values``."""
    # A lookbehind on the opening quote lets one group capture double-quoted, single-quoted and unquoted values.
    value_pattern = r"""(?:\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|[^\s>]*)["']?)?"""
    pattern = F.lit(rf"\G(?>\A<[^\s/>]+|)[\s/]*({ATTRIBUTE_NAME}){value_pattern}")
    return F.struct(
        F.regexp_extract_all(F.lower(tag), pattern, 1).alias("names"),
        F.regexp_extract_all(tag, pattern, 2).alias("values"),
    )


def has_attribute(of_tag: Column, name: str) -> Column:
    """Check whether a struct returned by :func:`attributes` contains the attribute."""
    return F.array_contains(of_tag["names"], name)


def attribute(of_tag: Column, name: str) -> Column:
    """Look up a value in an :func:`attributes` struct. Return '' if the attribute has no value, null if absent."""
    return F.get(
        of_tag["values"], F.array_position(of_tag["names"], name).cast("int") - 1
    )


def decode_entities(column: str) -> Column:
    """Decode the HTML entities in a string column.

    Spark has no built-in HTML entity decoder, so the few values that contain an ampersand go through a Python UDF.
    """
    text = F.col(column)
    return F.coalesce(
        apply_rowwise_udf(unescape, pa.string(), F.when(text.contains("&"), text)), text
    )


def decode_nested_entities(column: str) -> Column:
    """Like :func:`decode_entities`, but for an ``array<array<string>>`` column, with at most one call per page."""
    rows = F.col(column)
    rows_with_entities = F.when(F.array_join(F.flatten(rows), "").contains("&"), rows)
    return F.coalesce(
        apply_rowwise_udf(
            _unescape_rows, pa.list_(pa.list_(pa.string())), rows_with_entities
        ),
        rows,
    )


def unescape(text: str) -> str:
    """Decode complete entities, leaving query strings like ``?a=1&copy=2`` unchanged."""
    return _ENTITY.sub(_decode_entity, text) if "&" in text else text


def _unescape_rows(rows: list[list[str | None]]) -> list[list[str | None]]:
    return [[text and unescape(text) for text in row] for row in rows]


def _decode_entity(found: re.Match[str]) -> str:
    return (
        html.unescape(found[0]) if found[1] is None or found[1] in html5 else found[0]
    )
