"""Parse the HTML structures that depend on element nesting: navigation menus and Microdata.

Regular expressions cannot track nesting, so these helpers build an element tree for each document.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import partial
from xml.etree.ElementTree import Element, TreeBuilder

import pyarrow as pa
from pyspark.sql import Column

from serpsmith.functions.arrow import apply_rowwise_udf
from serpsmith.functions.html_tags import (
    ATTRIBUTE_NAME,
    COMMENT,
    TAG_ATTRIBUTES,
    TAG_NAME_END,
    RAW_TEXT_ELEMENTS,
    ATTRIBUTE_VALUE,
    unescape,
)
from serpsmith.settings import Shop

# HTML void elements (no content or end tag), plus the empty tag name used as a placeholder for comments.
_VOID_TAGS = {
    *"area base br col embed hr img input link meta source track wbr".split(),
    "",
}
_MARKUP = re.compile(
    rf"{COMMENT}"
    rf"|<({'|'.join(RAW_TEXT_ELEMENTS)}){TAG_NAME_END}({TAG_ATTRIBUTES})(?<!/)>(.*?)(?=</\1{TAG_NAME_END}|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({TAG_ATTRIBUTES})>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(rf"({ATTRIBUTE_NAME})(?:\s*=\s*({ATTRIBUTE_VALUE}))?", re.ASCII)
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")

# Optional end tag rules: (elements, start tags that implicitly close them, nested scope boundaries that prevent it).
_SCOPE_BOUNDARY_TAGS = "applet caption marquee object table td template th"
_BLOCK_TAGS = """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul"""
_OPTIONAL_END_TAG_RULES = (
    ("head", "body", ""),
    ("li", "li", f"menu ol ul {_SCOPE_BOUNDARY_TAGS}"),
    ("dd dt", "dd dt", f"dl {_SCOPE_BOUNDARY_TAGS}"),
    ("p", _BLOCK_TAGS, f"button {_SCOPE_BOUNDARY_TAGS}"),
    ("rp rt", "rp rt", "ruby"),
    ("option", "optgroup option", "datalist select"),
    ("optgroup", "optgroup", "select"),
    ("caption colgroup td th", "colgroup tbody td tfoot th thead tr", "table template"),
    ("tr", "tbody tfoot thead tr", "table template"),
    ("tbody tfoot thead", "tbody tfoot thead", "table template"),
)
_IMPLIED_END_TAGS = {
    tag: [
        (to_close.split(), boundaries.split())
        for to_close, triggers, boundaries in _OPTIONAL_END_TAG_RULES
        if tag in triggers.split()
    ]
    for _, tags, _ in _OPTIONAL_END_TAG_RULES
    for tag in tags.split()
}

_LINK_TYPE = pa.struct([("text", pa.string()), ("url", pa.string())])
_MENU_PATHS_TYPE = pa.list_(pa.list_(_LINK_TYPE))


def parse_html(document: str) -> Element:
    """Parse an HTML document into an element tree.

    An end tag also closes any unclosed descendants. Elements with optional end tags, such as paragraphs,
    list items and table cells, are closed implicitly where a browser would close them.
    """
    builder = TreeBuilder()
    open_tags = []
    depths_by_tag = defaultdict(list)
    position = 0

    def find_innermost_depth(tags: list[str]) -> int:
        return max(
            [depths_by_tag[tag][-1] for tag in tags if depths_by_tag[tag]], default=-1
        )

    def close_to_depth(depth: int) -> None:
        while len(open_tags) > depth:
            depths_by_tag[open_tags[-1]].pop()
            builder.end(open_tags.pop())

    root = builder.start("", {})
    for token in _MARKUP.finditer(document):
        builder.data(document[position : token.start()])
        position = token.end()
        raw_text_tag, raw_text_attr_source, raw_text, end_slash, tag, attr_source = (
            token.groups()
        )
        # Represent a comment as an empty element so that adjacent text nodes are not merged.
        tag, attr_source = (
            tag or raw_text_tag or ""
        ).lower(), attr_source or raw_text_attr_source or ""
        if end_slash:
            if depths_by_tag[tag]:
                close_to_depth(depths_by_tag[tag][-1])
            continue
        for to_close, boundaries in _IMPLIED_END_TAGS.get(tag, ()):
            if (
                depth := find_innermost_depth(to_close)
            ) >= 0 and depth > find_innermost_depth(boundaries):
                close_to_depth(depth)
        builder.start(tag, {"source": attr_source})
        if (
            tag in _VOID_TAGS
            or attr_source.endswith("/")
            and _SELF_CLOSING.search(attr_source)
        ):
            builder.end(tag)
        else:
            builder.data(raw_text or "")
            depths_by_tag[tag].append(len(open_tags))
            open_tags.append(tag)
    builder.data(document[position:])
    builder.end("")
    return root


def parse_attributes(element: Element) -> dict[str, str]:
    """Return an element's decoded attributes keyed by lowercase name, keeping the first of any duplicates."""
    return {
        name.lower(): unescape(value[1:-1] if value[:1] in ('"', "'") else value)
        for name, value in reversed(_ATTRIBUTE.findall(element.get("source", "")))
    }


def extract_menu_paths(document: Column | str, shop: Shop) -> Column:
    """Extract a struct of the menu's ``categories`` and ``places``, each null if that list is missing.

    Each entry is the path of links (``text``, ``url``) from the top level down to that menu item.
    """
    parse_menu = partial(
        _parse_menu,
        category_id=shop.category_menu_id,
        place_id=shop.place_menu_id,
        skipped=shop.menu_skip_patterns,
    )
    return apply_rowwise_udf(
        parse_menu,
        pa.struct([("categories", _MENU_PATHS_TYPE), ("places", _MENU_PATHS_TYPE)]),
        document,
    )


def _parse_menu(
    document: str, category_id: str, place_id: str, skipped: tuple[str, ...]
) -> dict:
    lists_by_id = {
        parse_attributes(ul).get("id"): ul
        for ul in reversed(list(parse_html(document).iter("ul")))
    }
    menu = {}
    if category_id in lists_by_id:
        menu["categories"] = _collect_menu_paths(lists_by_id[category_id], skipped)
    if place_id and place_id in lists_by_id:
        menu["places"] = [
            path
            for path in _collect_menu_paths(lists_by_id[place_id], ())
            if len(path) == 1
        ]
    return menu


def _collect_menu_paths(
    root_list: Element, skipped: tuple[str, ...]
) -> list[list[tuple[str, str]]]:
    paths = []
    stack = [(item, []) for item in reversed(root_list.findall("li"))]
    while stack:
        item, parent_path = stack.pop()
        link, sublist = item.find("a"), item.find("ul")
        url = None if link is None else parse_attributes(link).get("href", "").strip()
        if url is None or any(pattern in url for pattern in skipped):
            continue
        paths.append(
            [
                *parent_path,
                (
                    "".join(unescape(fragment).strip() for fragment in link.itertext()),
                    url,
                ),
            ]
        )
        if sublist is not None:
            stack.extend(
                (child, paths[-1]) for child in reversed(sublist.findall("li"))
            )
    return paths


def extract_microdata(document: str) -> list[tuple[str, dict[str, list[str]]]]:
    """Return (type, properties) for each top-level Microdata item, with properties keyed by dotted path."""
    items = []
    stack = [(parse_html(document), None, "")]
    while stack:
        element, properties, prefix = stack.pop()
        attrs = (
            parse_attributes(element)
            if "item" in element.get("source", "").lower()
            else {}
        )
        if "itemscope" in attrs and "itemprop" not in attrs:
            properties, prefix = {}, ""
            items.append((attrs.get("itemtype", "").strip(), properties))
        elif "itemscope" in attrs:
            prefix = f"{prefix}{attrs['itemprop'].strip()}."
        elif "itemprop" in attrs and properties is not None:
            attr_values = [
                attrs[name] for name in ("content", "href", "src") if name in attrs
            ]
            value = (
                attr_values[0]
                if attr_values
                else "".join(map(unescape, element.itertext()))
            )
            for name in attrs["itemprop"].split():
                properties.setdefault(prefix + name, []).append(value)
        stack.extend([(child, properties, prefix) for child in reversed(element)])
    return items
