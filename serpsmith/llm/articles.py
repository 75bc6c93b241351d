"""Extracts a page's main content using the wrapper (page template) induced for its host.

A wrapper provides cross-page statistics that a single page cannot: which slots hold constant text, which hold links,
and which hold long prose that varies between pages. The article is the template region that contains that prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import digits
from typing import NamedTuple

from serpsmith.llm.element_names import (
    ADVERT_WORDS,
    COMMENT_WORDS,
    BOILERPLATE_TAGS,
    HIDDEN_MARKER,
    find_boilerplate_words,
)
from serpsmith.llm.html_stream import HEADINGS, LAYOUT_TAGS, PROSE_TAGS
from serpsmith.llm.wrappers import (
    TEXT_SLOT,
    MAX_TEXT_CHECKSUMS,
    TITLE_TAGS,
    Term,
    dumps,
    generalise,
    loads,
    parse,
)

# Minimum share of its parent's prose for a region to count as the article. The lower one applies if it has the headline.
_MAIN_SHARE, _HEADLINE_SHARE = 2 / 3, 1 / 5
_LINK_DENSITY_THRESHOLD = 0.8
_MIN_PAGES_FOR_CONSTANT = 3
# Longer headings are informative on their own, even if all content under them is dropped.
_MAX_LABEL_LENGTH = 40


class _Block(NamedTuple):
    """A text block. For headings, ``rank`` is the level and ``in_doubt`` flags possible template text."""

    text: str
    rank: int = 0
    in_doubt: bool = False


class Region:
    """A wrapper term with content features derived from the text it matched across all pages."""

    def __init__(self, term: Term, parent: Region | None) -> None:
        self.term = term
        self.tag = term.tag
        self.parts = {}
        self.words = set(find_boilerplate_words(term.names))
        self.in_article = self.tag == "article" or bool(parent and parent.in_article)
        self.in_margin = self.tag in BOILERPLATE_TAGS - {"form"} or bool(
            parent and parent.in_margin
        )
        self.is_links = (
            not term.children and term.linked >= _LINK_DENSITY_THRESHOLD * term.length
        )
        self.is_constant = (
            len(term.checksums) == 1 and term.seen >= _MIN_PAGES_FOR_CONSTANT
        )
        self.is_furniture = self.leads = False

    def of_children(self, element: Term) -> list[tuple[Term, Region]]:
        """Pair each child of a page element with its region."""
        parent = self
        if not all(child.key in self.parts for child in element.children):
            parent = PageLayout(generalise(loads(dumps(element))))
        return [(child, parent.parts[child.key]) for child in element.children]

    def add_up(self) -> None:
        """Aggregate statistics from the subregions, excluding known boilerplate from the content metrics."""
        term, subregions = self.term, self.parts.values()
        content = [part for part in subregions if not part.is_furniture]
        self.length = term.length + sum(part.length for part in subregions)
        self.leads = self.leads or any(part.leads for part in subregions)
        self.has_title = self.tag in TITLE_TAGS or any(
            part.has_title for part in subregions
        )
        self.variety = max([len(term.checksums), *(part.variety for part in content)])
        is_headline = self.tag == "h1" and not all(
            part.is_constant for part in subregions
        )
        self.has_headline = is_headline or any(part.has_headline for part in content)
        # Body text shows up as repeated elements, which a region with only a headline and teaser lacks.
        self.has_body = any(part.term.group or part.has_body for part in content)

        # Count text that is duplicated across pages only once.
        distinct_ratio = (
            1
            if len(term.checksums) == MAX_TEXT_CHECKSUMS
            else min(1, len(term.checksums) / term.seen)
        )
        self.prose = (term.length - term.linked) * distinct_ratio + sum(
            part.prose for part in content
        )
        self.unlinked = (
            term.length - term.linked + sum(part.unlinked for part in content)
        )
        is_heading = self.tag in HEADINGS
        is_paragraph = self.tag in PROSE_TAGS - HEADINGS
        self.in_headings = (
            self.length if is_heading else sum(part.in_headings for part in subregions)
        )
        self.in_paragraphs = (
            self.unlinked
            if is_paragraph
            else sum(part.in_paragraphs for part in content)
        )
        self.in_repeated_boxes = sum(
            (
                part.length
                if part.term.group and part.tag in LAYOUT_TAGS - {"section"}
                else part.in_repeated_boxes
            )
            for part in subregions
        )


class PageLayout(Region):
    """The root region of a page, which classifies its descendants as boilerplate or content.

    Tags such as ``nav`` identify boilerplate directly. Ads and user comments vary between pages just like articles, so
    they are detected by element name. Any other name is only a hint that the wrapper's statistics must confirm. The
    article's container is never boilerplate, regardless of its name.
    """

    def __init__(self, term: Term) -> None:
        super().__init__(term, None)
        regions: list[Region] = [self]
        stack: list[tuple[Region, Term]] = [
            (self, child) for child in reversed(term.children)
        ]
        while stack:
            parent, child = stack.pop()
            regions.append(parent.parts.setdefault(child.key, Region(child, parent)))
            stack += [
                (regions[-1], grandchild) for grandchild in reversed(child.children)
            ]
        # Every heading up to and including the first one present on all pages may be some page's leading heading.
        for heading in (
            region
            for region in regions
            if region.tag in HEADINGS and not region.in_margin
        ):
            heading.leads = True
            if heading.term.seen >= term.seen:
                break

        for is_boilerplate in (
            (lambda region: False),
            self._is_marked,
            self._is_borne_out,
        ):
            for region in reversed(regions):
                region.add_up()
                region.is_furniture = region.is_furniture or is_boilerplate(region)

    def _is_marked(self, region: Region) -> bool:
        is_thread = (
            2 * region.in_repeated_boxes > region.length
            or sum(" :" in key for key in region.parts) > 1
        )
        is_comments = (
            bool(region.words & COMMENT_WORDS)
            or is_thread
            and "discussion" in region.words
        )
        is_ad_or_comments = region.tag not in HEADINGS and (
            is_comments or bool(region.words & ADVERT_WORDS)
        )
        is_container = self._is_frame(
            region,
            by_any_heading=not (is_comments and (is_thread or region.tag == "article")),
        )
        return (
            HIDDEN_MARKER in region.words
            or (region.tag in BOILERPLATE_TAGS or is_ad_or_comments)
            and not is_container
        )

    def _is_borne_out(self, region: Region) -> bool:
        """Confirm a boilerplate hint, unless the region has most of the prose or is a section with its own paragraphs."""
        if (
            not region.words
            or region.tag in HEADINGS
            or self._is_frame(region)
            or self._holds_most(region, "prose")
        ):
            return False
        is_static = (
            region.variety == 1
            and min(region.term.seen, self.variety) >= _MIN_PAGES_FOR_CONSTANT
        )
        is_section = region.tag == "section" or region.in_headings > 0
        return (
            is_static
            or not is_section
            or 2 * region.in_paragraphs <= region.length - region.in_headings
        )

    def _is_frame(self, region: Region, by_any_heading: bool = True) -> bool:
        """Check whether the region is an article's own header, or a container with the title and most of the text."""
        has_most_text = self._holds_most(region, "length")
        if region.has_title and (region.in_article or has_most_text):
            return True
        return by_any_heading and (
            region.leads
            and has_most_text
            or region.tag == "article"
            and region.in_headings > 0
        )

    def _holds_most(self, region: Region, metric: str) -> bool:
        page_count = self.term.seen
        return (
            2 * getattr(region, metric) / min(region.term.seen, page_count)
            > getattr(self, metric) / page_count
        )


def main_text(markup: str, layout: PageLayout | None = None) -> str:
    """Return the article's text blocks joined by blank lines. Without a host layout, only the page itself is used."""
    page = parse(markup, layout.term.vocabulary if layout else None)
    parts = _find_article_parts(page, layout or PageLayout(Term(page.key)))
    # If a host has too few distinct articles, the article itself would be mistaken for template text.
    has_enough_variety = (
        max(part.variety for _, part in parts) >= _MIN_PAGES_FOR_CONSTANT
    )
    return "\n\n".join(
        _drop_orphan_headings(
            list(
                _iter_text_blocks(
                    parts, layout.term.seen if layout and has_enough_variety else None
                )
            )
        )
    )


def _find_article_parts(element: Term, region: Region) -> list[tuple[Term, Region]]:
    """Descend while one child region has most of the prose, keeping everything between the headline and that region."""
    before, after = [], []
    while region.tag != "article":
        children = [
            (child, part)
            for child, part in region.of_children(element)
            if not part.is_furniture
        ]
        parts = [part for _, part in children]
        headline_indices = [i for i, part in enumerate(parts) if part.has_headline]
        headline_indices += [
            i for i, part in enumerate(parts) if part.leads and part.tag in HEADINGS
        ]
        main_index = _find_main_part_index(
            parts, headline_indices[0] if headline_indices else None
        )
        if main_index is None:
            break
        if headline_indices:
            before += children[headline_indices[0] : main_index]
            after = (
                children[main_index + 1 : headline_indices[0] + 1] + after
                if parts[main_index].words
                else after
            )
        element, region = children[main_index]
    return [*before, (element, region), *after]


def _find_main_part_index(
    parts: list[Region], headline_index: int | None
) -> int | None:
    """Return the index of the region that contains the article, or None if the article spans several parts."""
    weights = [part.prose / part.term.seen for part in parts]
    total = sum(weights)
    candidates = [
        i
        for i, part in enumerate(parts)
        if part.tag != TEXT_SLOT and part.tag not in PROSE_TAGS and weights[i]
    ]
    semantic_candidates = [i for i in candidates if parts[i].tag in ("article", "main")]
    if headline_index in semantic_candidates:
        return headline_index
    if (
        semantic_candidates
        and weights[best_index := max(semantic_candidates, key=weights.__getitem__)]
        >= _HEADLINE_SHARE * total
    ):
        return best_index
    if (
        headline_index in candidates
        and weights[headline_index] >= _HEADLINE_SHARE * total
        and parts[headline_index].has_body
    ):
        main_index = headline_index
    else:
        main_index = next(
            (i for i in candidates if weights[i] >= _MAIN_SHARE * total), None
        )
    spans_siblings = main_index is None or any(
        _is_continuation(parts[main_index], part)
        for i, part in enumerate(parts)
        if i != main_index
    )
    return None if spans_siblings else main_index


def _is_continuation(main: Region, sibling: Region) -> bool:
    """Check whether the article continues in the sibling, as either a similar region or a plain paragraph."""
    if sibling.term.key == "p":
        return not all(part.is_constant for part in sibling.parts.values())
    if sibling.tag == main.tag == "section" and not main.has_headline:
        return sibling.in_paragraphs > 0
    # Regions whose keys differ only by a numeric suffix are ambiguous without several pages or a headline.
    is_ambiguous = main.term.seen < _MIN_PAGES_FOR_CONSTANT and not main.has_headline
    return (
        sibling is main
        or is_ambiguous
        and sibling.term.key.rstrip(digits) == main.term.key.rstrip(digits)
    )


def _iter_text_blocks(
    parts: list[tuple[Term, Region]], page_count: int | None
) -> Iterator[_Block]:
    """Yield the text blocks in the parts, with empty placeholders for boilerplate, link lists and template text.

    Template text is detected only if the host's ``page_count`` is given.
    """
    stack = [(element, region, region, False) for element, region in reversed(parts)]
    while stack:
        element, region, parent, in_named_element = stack.pop()
        if region.is_furniture:
            yield _Block("")
        elif element.key == TEXT_SLOT:
            is_boilerplate = region.is_links or bool(
                page_count
                and region.is_constant
                and (in_named_element or 2 * region.term.seen > page_count)
            )
            if parent.tag in HEADINGS:
                yield _Block(
                    element.text,
                    int(parent.tag[1]),
                    is_boilerplate or bool(parent.words),
                )
            else:
                yield _Block("" if is_boilerplate else element.text)
        else:
            children = reversed(region.of_children(element))
            stack += [
                (child, part, region, in_named_element or bool(child.names))
                for child, part in children
            ]


def _drop_orphan_headings(blocks: list[_Block]) -> list[str]:
    """Return the block texts, omitting headings of dropped content. Ambiguous headings need text right after them."""
    texts, next_is_kept = [], False
    # Per heading level, the outcomes of the blocks under a heading at this position: kept (True) or dropped (False).
    outcomes_by_rank: dict[int, set[bool]] = {rank: set() for rank in range(1, 7)}
    for i, (text, rank, is_ambiguous) in reversed(list(enumerate(blocks))):
        labels_dropped_content = (
            rank
            and outcomes_by_rank[rank] == {False}
            and len(text) <= _MAX_LABEL_LENGTH
        )
        is_orphan = rank > 1 and (
            not next_is_kept if is_ambiguous else labels_dropped_content
        )
        if next_is_kept := bool(text) and not (
            is_orphan and (i > 0 or is_ambiguous and not texts)
        ):
            texts.append(text)
        for level, outcomes in outcomes_by_rank.items():
            outcomes_by_rank[level] = (
                set() if 0 < rank <= level else outcomes | {next_is_kept}
            )
    return texts[::-1]
