"""Read and patch CMS resource XML of the form ``<shop><product><field><language id=...>``.

Spark's ``from_xml`` accepts trailing text after the root element and drops whitespace-only values.
Both affect what gets published, so the standard library's strict parser is used instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from serpsmith.functions.arrow import apply_rowwise_udf

_TRANSLATIONS_TYPE = pa.list_(
    pa.struct([("lang_id", pa.int32()), ("text", pa.string())])
)
_LANGUAGE_ID = re.compile(r"0*([0-9]{1,10})")
# Characters that are invalid in XML 1.0, even when escaped.
_INVALID_XML_CHARS = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")


def read_fields(
    body: Column, translated: Sequence[str], plain: Sequence[str] = ()
) -> Column:
    """Parse the named fields into a struct, or return null if the XML is malformed.

    Translated fields are arrays of (``lang_id``, ``text``) in document order, plain fields are
    strings, and missing fields are null.
    """
    struct_fields = [(name, _TRANSLATIONS_TYPE) for name in translated]
    struct_fields += [(name, pa.string()) for name in plain]
    read_resource = partial(_read_resource, translated=translated, plain=plain)
    return apply_rowwise_udf(read_resource, pa.struct(struct_fields), body)


def get_translation(field: Column | str, lang_id: Column) -> Column:
    """Return the text of the field's first translation for ``lang_id``, or null if there is none."""
    return F.get(F.filter(field, lambda entry: entry["lang_id"] == lang_id), 0)["text"]


def with_translations(body: Column, updates: Column) -> Column:
    """Upsert each (``field_name``, ``lang_id``, ``text``) into the XML body, or return null if it is malformed.

    Missing languages are added to their field, but missing fields are not created. Invalid XML
    characters are replaced with spaces.
    """
    return apply_rowwise_udf(_patch_resource, pa.string(), body, updates)


def _parse_language_id(element: ElementTree.Element) -> int | None:
    match = _LANGUAGE_ID.fullmatch(element.get("id", ""))
    return int(match[1]) if match and int(match[1]) < 2**31 else None


def _index_fields(root: ElementTree.Element) -> dict[str, ElementTree.Element]:
    return {
        field.tag: field for resource in reversed(root) for field in reversed(resource)
    }


def _read_resource(
    body: str, translated: Sequence[str], plain: Sequence[str]
) -> dict | None:
    try:
        fields = _index_fields(ElementTree.fromstring(body))
    except ElementTree.ParseError:
        return None
    values = {
        name: "".join(fields[name].itertext()) for name in plain if name in fields
    }
    for name in fields.keys() & translated:
        entries = fields[name].findall("language")
        values[name] = [
            (_parse_language_id(entry), "".join(entry.itertext())) for entry in entries
        ]
    return values


def _patch_resource(body: str, updates: list[dict]) -> str | None:
    tree_builder = ElementTree.TreeBuilder(insert_comments=True, insert_pis=True)
    try:
        root = ElementTree.fromstring(body, ElementTree.XMLParser(target=tree_builder))
    except ElementTree.ParseError:
        return None
    fields = _index_fields(root)
    for update in updates:
        if (field := fields.get(update["field_name"])) is None:
            continue
        entries_by_lang_id = {
            _parse_language_id(entry): entry
            for entry in reversed(field.findall("language"))
        }
        if (entry := entries_by_lang_id.get(update["lang_id"])) is None:
            entry = ElementTree.SubElement(field, "language", id=str(update["lang_id"]))
        entry[:], entry.text = [], _INVALID_XML_CHARS.sub(" ", update["text"])
    # Escape carriage returns, which XML parsers would otherwise normalize to line feeds.
    document = ElementTree.tostring(root, "unicode").replace("\r", "&#13;")
    return f'<?xml version="1.0" encoding="UTF-8"?>\n{document}'
