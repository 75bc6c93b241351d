"""Distinguishes the ids, classes and roles of a host's templates from page-specific ones.

A name is a single id, class or role, normalised to space-separated words. A host's vocabulary maps each recurring
name, and each recurring full list of an element's names, to the fraction of the host's pages that contain it.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import digits

Vocabulary = dict[str, float]

# Tags that templates use for non-article content, and the marker name assigned to hidden elements.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
HIDDEN_MARKER = "!unseen"
# Keywords in ids, classes and roles that indicate adverts, user comments and other likely boilerplate.
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo".split()
)
COMMENT_WORDS = frozenset("comment comments reply replies".split())
_BOILERPLATE_HINTS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar header masthead topbar footer "
    "contentinfo sidebar aside complementary widget related recommended share sharing social banner notice cookie "
    "cookies consent alert popup modal dialog newsletter subscribe signup login discussion hidden".split()
)
_BOILERPLATE_WORDS = ADVERT_WORDS | COMMENT_WORDS | _BOILERPLATE_HINTS | {HIDDEN_MARKER}


def find_boilerplate_words(names: Iterable[str]) -> list[str]:
    return [
        stem
        for name in names
        for word in name.split()
        if (stem := word.rstrip(digits)) in _BOILERPLATE_WORDS
    ]


def vocabulary_entries(names: tuple[str, ...]) -> tuple[str, ...]:
    """Return an element's vocabulary entries: its comma-joined name list, followed by each individual name."""
    return ",".join(names), *names


def filter_template_names(
    names: tuple[str, ...], vocabulary: Vocabulary | None
) -> tuple[str, ...]:
    """Drop an element's page-specific names, such as numbered ids, tag slugs and hashed classes.

    A recurring name list is returned unchanged. Otherwise, keep the names found on more than half of the pages,
    falling back to the most frequent recurring name, and preserve a boilerplate keyword if the element had one.
    Without a vocabulary, all names are kept.
    """
    if vocabulary is None or ",".join(names) in vocabulary:
        return names
    recurring = [name for name in names if name in vocabulary]
    template_names = [name for name in recurring if 2 * vocabulary[name] > 1]
    if recurring and not template_names:
        template_names = [max(recurring, key=vocabulary.get)]
    return tuple(
        template_names
        if find_boilerplate_words(template_names)
        else template_names + find_boilerplate_words(names)[:1]
    )
