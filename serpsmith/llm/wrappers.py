"""Wrapper induction with union-free regular expressions over block tags and text slots (RoadRunner, Crescenzi et al.).

A page is parsed into an expression that matches only that page. Aligning two expressions produces one that matches
both inputs: differing texts become a variable slot, a part found in only one becomes optional, and a recurring part
becomes a repeated group. Because tags are balanced, an expression is stored as a tree. Each term also aggregates
statistics on the text it has matched, which are independent of page alignment order. All traversals are iterative,
so nesting depth is not bound by the recursion limit.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterator
from difflib import SequenceMatcher

from serpsmith.llm.element_names import Vocabulary, filter_template_names
from serpsmith.llm.html_stream import CLOSE, LAYOUT_TAGS, OPEN, iter_block_events

TEXT_SLOT = "#text"
# Tags indicating that an enclosing element may be the main content container.
TITLE_TAGS = frozenset({"h1", "main"})
# Maximum number of distinct text checksums stored per slot. The smallest are kept.
MAX_TEXT_CHECKSUMS = 4


class Term:
    """A node in a wrapper tree: either an element with child terms or a text slot.

    ``key`` distinguishes the term from its siblings. ``group`` is 0 if the term occurs at most once, 1 if it starts
    a repeated group, and 2 if it continues one. ``seen`` is the match count, ``length`` the total characters matched,
    and ``linked`` the characters inside links. A pruned (``cut``) term matches any content and aggregates text
    statistics like a slot. The root term holds the ``vocabulary`` used to build the keys.
    """

    vocabulary: Vocabulary | None = None

    def __init__(self, key: str, text: str = "", linked: int = 0) -> None:
        self.key, self.text, self.children = key, text, []
        self.optional = False
        self.group = 0
        self.cut = False
        self.seen = 1
        self.length = len(text)
        self.linked = linked
        self.checksums = [zlib.crc32(text.encode())] if text else []

    @property
    def tag(self) -> str:
        return self.key.partition(" ")[0]

    @property
    def names(self) -> list[str]:
        return self.key.split(" ")[1:]


_TermPairQueue = deque[tuple[Term, Term]]


def parse(markup: str, vocabulary: Vocabulary | None = None) -> Term:
    """Parse a page into a term tree with no optional or repeated parts, keyed by tag and template names."""
    stack = [Term("page")]
    stack[0].vocabulary = vocabulary
    for event_type, value, detail in iter_block_events(markup):
        if event_type == OPEN:
            names = (
                dict.fromkeys(
                    " ".join(filter_template_names(detail, vocabulary)).split()
                )
                if detail
                else ()
            )
            stack.append(Term(" ".join((value, *names))))
        elif event_type != CLOSE:
            stack[-1].children.append(Term(TEXT_SLOT, value, detail))
        elif (element := stack.pop()).children:
            stack[-1].children.append(_number_anonymous_containers(element))
    return _number_anonymous_containers(stack[0])


def generalise(term: Term) -> Term:
    """Collapse recurring terms within a page into repeated groups, in place."""
    pending: _TermPairQueue = deque()
    for node in reversed(_flatten_terms(term)):
        if len(node.children) > 1:
            node.children = _collapse_repeats(node.children, pending)
            _align_pending_pairs(pending)
    return term


def align(wrapper: Term, other: Term) -> Term:
    """Extend ``wrapper`` in place to also match ``other``, reusing its subtrees. Both must have the same key."""
    _align_pending_pairs(deque([(wrapper, other)]))
    return wrapper


def prune_to_size(wrapper: Term, max_terms: int) -> Term:
    """Prune subtrees without a title tag, largest first, until at most ``max_terms`` remain or none can be pruned."""
    terms = _flatten_terms(wrapper)
    protected = {wrapper}
    sizes = {}
    for term in reversed(terms):
        sizes[term] = 1 + sum(map(sizes.get, term.children))
        if term.tag in TITLE_TAGS or not protected.isdisjoint(term.children):
            protected.add(term)
    excess = len(terms) - max_terms
    subtrees = [
        child
        for term in terms
        if term in protected
        for child in term.children
        if child not in protected
    ]
    for subtree in sorted(subtrees, key=sizes.get, reverse=True):
        if excess > 0 and subtree.children:
            excess -= sizes[subtree] - 1
            _cut(subtree)
    return wrapper


def to_pattern(wrapper: Term) -> str:
    """Render the wrapper in regex notation, with ``#text`` for slots and ``.*`` for pruned subtrees."""
    output, stack = [], [wrapper]
    while stack:
        term = stack.pop()
        if isinstance(term, str) or term.key == TEXT_SLOT:
            output.append(term if isinstance(term, str) else TEXT_SLOT)
            continue
        tokens = [f"<{term.key}>" + ".*" * term.cut]
        for child, next_child in zip(term.children, [*term.children[1:], None]):
            ends_group = child.group > 0 and (
                next_child is None or next_child.group < 2
            )
            tokens += [
                "(" * ((child.group == 1) + child.optional),
                child,
                ")?" * child.optional + ")+" * ends_group,
            ]
        stack += [f"</{term.tag}>", *reversed(tokens)]
    return "".join(output)


def dumps(wrapper: Term) -> str:
    """Serialize the wrapper to JSON, listing terms in breadth-first order with their child counts."""

    def serialize_term(term: Term) -> list:
        numeric_fields = (
            term.optional,
            term.group,
            term.cut,
            term.seen,
            term.length,
            term.linked,
        )
        return [term.key, *map(int, numeric_fields), term.checksums, len(term.children)]

    terms = list(map(serialize_term, _flatten_terms(wrapper)))
    return json.dumps(
        {"terms": terms, "vocabulary": wrapper.vocabulary}, separators=(",", ":")
    )


def loads(stored: str) -> Term:
    payload, child_offset = json.loads(stored), 1
    terms = [Term(fields[0]) for fields in payload["terms"]]
    for term, (_, *values, child_count) in zip(terms, payload["terms"]):
        (
            term.optional,
            term.group,
            term.cut,
            term.seen,
            term.length,
            term.linked,
            term.checksums,
        ) = values
        term.children, child_offset = (
            terms[child_offset : child_offset + child_count],
            child_offset + child_count,
        )
    terms[0].vocabulary = payload["vocabulary"]
    return terms[0]


def _flatten_terms(root: Term) -> list[Term]:
    """Return ``root`` and its descendants in breadth-first order."""
    terms = [root]
    for term in terms:
        terms += term.children
    return terms


def _align_pending_pairs(pending: _TermPairQueue) -> None:
    """Align queued pairs in FIFO order. Child pairs are deferred so a term is complete before it is moved."""
    while pending:
        wrapper, other = pending.popleft()
        if wrapper.cut or other.cut:
            wrapper, other = _cut(wrapper), _cut(other)
        _merge_term_stats(wrapper, other)
        wrapper.seen += other.seen
        left, right = wrapper.children, other.children
        left_keys = [term.key for term in left]
        right_keys = [term.key for term in right]
        if left_keys == right_keys:
            for pair in zip(left, right):
                _align_siblings(*pair, pending)
            continue

        merged = []
        matcher = SequenceMatcher(None, left_keys, right_keys, autojunk=False)
        for (
            opcode,
            left_start,
            left_stop,
            right_start,
            right_stop,
        ) in matcher.get_opcodes():
            left_slice, right_slice = (
                left[left_start:left_stop],
                right[right_start:right_stop],
            )
            if opcode == "equal":
                merged += [
                    _align_siblings(*pair, pending)
                    for pair in zip(left_slice, right_slice)
                ]
            else:
                for term in left_slice + right_slice:
                    term.optional = True
                    merged.append(term)
        wrapper.children = _collapse_repeats(_make_groups_contiguous(merged), pending)


def _number_anonymous_containers(element: Term) -> Term:
    """Disambiguate unnamed layout containers by their first child's tag and an ordinal, capped at 6."""
    counts = {}
    for child in element.children:
        if child.key in LAYOUT_TAGS and child.key != "section":
            key_prefix = f"{child.key} :{child.children[0].tag}"
            counts[key_prefix] = counts.get(key_prefix, 0) + 1
            child.key = f"{key_prefix}:{min(counts[key_prefix], 6)}"
    return element


def _align_siblings(target: Term, other: Term, pending: _TermPairQueue) -> Term:
    target.optional, target.group = target.optional or other.optional, max(
        target.group, other.group
    )
    pending.append((target, other))
    return target


def _make_groups_contiguous(terms: list[Term]) -> list[Term]:
    """Add terms inserted between the members of a repeated group to that group."""
    member_indices = [index for index, term in enumerate(terms) if term.group]
    if continuation_indices := [
        index for index in member_indices if terms[index].group == 2
    ]:
        for term in terms[member_indices[0] + 1 : continuation_indices[-1]]:
            term.optional, term.group = True, 2
        terms[member_indices[0]].optional = terms[continuation_indices[-1]].optional = (
            True
        )
    return terms


def _collapse_repeats(terms: list[Term], pending: _TermPairQueue) -> list[Term]:
    """Collapse each range from a key's first to last occurrence into a repeated group, deduplicated by key."""
    last_index = {term.key: index for index, term in enumerate(terms)}
    if len(last_index) == len(terms):
        return terms
    collapsed, start = [], 0
    while start < len(terms):
        stop = start + 1
        max_index = last_index[terms[start].key]
        while stop <= max_index or stop < len(terms) and terms[stop].group == 2:
            stop, max_index = stop + 1, max(max_index, last_index[terms[stop].key])
        segment, start, members = terms[start:stop], stop, {}
        for term in segment:
            members[term.key] = (
                _align_siblings(members[term.key], term, pending)
                if term.key in members
                else term
            )
        if len(members) < len(segment):
            is_periodic = [term.key for term in segment] == list(members) * (
                len(segment) // len(members)
            )
            for index, member in enumerate(members.values()):
                member.optional, member.group = member.optional or not is_periodic, (
                    2 if index else 1
                )
        collapsed += members.values()
    return collapsed


def _merge_term_stats(target: Term, source: Term) -> None:
    target.length, target.linked = (
        target.length + source.length,
        target.linked + source.linked,
    )
    if target.checksums != source.checksums:
        target.checksums = sorted({*target.checksums, *source.checksums})[
            :MAX_TEXT_CHECKSUMS
        ]


def _cut(term: Term) -> Term:
    for descendant in _flatten_terms(term)[1:]:
        _merge_term_stats(term, descendant)
    term.children, term.cut = [], True
    return term
