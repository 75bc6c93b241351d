"""Parses HTML into a balanced stream of block tag and text events, used to learn page templates."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

from serpsmith.llm.element_names import (
    ADVERT_WORDS,
    HIDDEN_MARKER,
    find_boilerplate_words,
)

OPEN, TEXT, CLOSE = range(3)

# Block-level elements, split into prose and layout tags. All other tags are treated as inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address summary".split()
)
LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset dialog menu details hgroup center "
    "table tr td th".split()
)
# Elements whose content is not rendered as page text.
_HIDDEN_TAGS = (
    "script style title textarea noscript template svg iframe select button".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements that cannot contain an inline advert: void elements and those that wrap the whole page.
_NEVER_SKIPPED_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
_SKIP_WORDS = ADVERT_WORDS | {HIDDEN_MARKER}
_SKIP_ATTRIBUTE_HINT = re.compile("id|class|role|style", re.IGNORECASE)

_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
_CLOSED_BY_ANY_BLOCK = HEADINGS | {"p"}
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(_HIDDEN_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    rf"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Match a hash as a single word, so that `3ad5f` does not produce a false match for `ad`.
_HASH = r"(?<![A-Za-z0-9])(?:[a-f]*+[0-9]++[a-f][0-9a-f]*+|(?:[a-z]*+[0-9]++){2}[a-z][a-z0-9]*+)(?![A-Za-z0-9])"
# Trailing digits are part of a word (`col2`). Standalone numbers (`post-17`) vary by page and are dropped.
_NAME_WORD = re.compile(rf"{_HASH}|(?:[A-Z]?[a-z]+|[A-Z]+(?![a-z]))[0-9]*")
# Python refuses to parse integers with thousands of digits. Eight significant digits already exceed any code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def iter_block_events(markup: str) -> Iterator[tuple[int, str, object]]:
    """Yield properly nested (OPEN, tag, names), (TEXT, text, link text length) and (CLOSE, tag, None) events.

    ``names`` holds the element's id, classes and roles, each normalised to space-separated words. Each TEXT event is
    one block, unescaped and trimmed, with whitespace and line breaks collapsed to single spaces. Missing end tags are
    inferred and unmatched ones are ignored, so any string is valid input. Inline adverts and hidden inline elements
    are excluded from the text.
    """
    parts = _MARKUP.split(markup)
    stack = []
    text_parts = []
    link_parts = []
    in_link = False
    open_counts = dict.fromkeys(_BLOCK_TAGS, 0)
    # The element being skipped: its tag, the nesting level of that tag, and the stack depth where it started.
    skip_tag, skip_level, skip_stack_depth = "", 0, 0

    def close_element() -> tuple[int, str, None]:
        open_counts[stack[-1]] -= 1
        return CLOSE, stack.pop(), None

    tags = zip([*parts[2::5], "/"], [*parts[3::5], "hr"], [*parts[4::5], ""])
    for text, (closing, tag, attributes) in zip(parts[::5], tags):
        skip_level = skip_level if len(stack) >= skip_stack_depth else 0
        if text and not skip_level:
            text_parts.append(
                html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if in_link:
                link_parts.append(text_parts[-1])
        tag = (tag or "").lower()
        if skip_level:
            skip_level += (tag == skip_tag) * (-1 if closing else 1)
        elif (
            attributes
            and tag not in _BLOCK_TAGS
            and not closing
            and _should_skip_element(tag, attributes)
        ):
            skip_tag = tag
            skip_level = 1
            skip_stack_depth = len(stack)
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag == "br":
            text_parts.append(" ")
        elif tag in _BLOCK_TAGS or tag == "hr":
            if block := " ".join("".join(text_parts).split()):
                yield TEXT, block, min(
                    len(block), len(" ".join(" ".join(link_parts).split()))
                )
            text_parts = []
            link_parts = []
            in_link = in_link and not closing
            if tag == "hr":
                continue
            if closing:
                initial_count = open_counts[tag]
                while initial_count and open_counts[tag] == initial_count:
                    yield close_element()
                continue
            while stack and (
                stack[-1] in _CLOSED_BY_ANY_BLOCK
                or stack[-1] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                yield close_element()
            skip_level = skip_level if len(stack) >= skip_stack_depth else 0
            stack.append(tag)
            open_counts[tag] += 1
            yield OPEN, tag, _extract_element_names(attributes) if attributes else ()
    while stack:
        yield close_element()


def _should_skip_element(tag: str, attributes: str) -> bool:
    if (
        tag in _NEVER_SKIPPED_TAGS
        or attributes.endswith("/")
        or not _SKIP_ATTRIBUTE_HINT.search(attributes)
    ):
        return False
    return not _SKIP_WORDS.isdisjoint(
        find_boilerplate_words(_extract_element_names(attributes))
    )


def _extract_element_names(attributes: str) -> tuple[str, ...]:
    names = []
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("id", "class", "role"):
            names += (
                " ".join(_NAME_WORD.findall(token)).lower() for token in value.split()
            )
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "").lower()
        ):
            names.insert(0, HIDDEN_MARKER)
    return tuple(dict.fromkeys(filter(None, names)))
