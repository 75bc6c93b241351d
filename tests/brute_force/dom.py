"""A minimal DOM tree built with the standard library's HTML parser."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"meta", "link", "img", "br", "hr", "input", "source"}


@dataclass(eq=False)
class Node:
    name: str
    attrs: dict[str, str]
    parent: Node | None
    content: list[Node | str] = field(default_factory=list)

    def children(self, name: str | None = None) -> list[Node]:
        return [
            child
            for child in self.content
            if isinstance(child, Node) and name in (None, child.name)
        ]

    def below(self, *names: str) -> Iterator[Node]:
        for child in self.children():
            if not names or child.name in names:
                yield child
            yield from child.below(*names)

    def above(self) -> list[Node]:
        return [self.parent, *self.parent.above()] if self.parent else []

    def texts(self) -> list[str]:
        return [
            text
            for child in self.content
            for text in ([child] if isinstance(child, str) else child.texts())
        ]

    @property
    def in_head(self) -> bool:
        return any(node.name == "head" for node in self.above())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        node = Node(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        self.current.content.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_endtag(self, tag):
        matching_nodes = [
            node for node in [self.current, *self.current.above()] if node.name == tag
        ]
        if matching_nodes:
            self.current = matching_nodes[0].parent

    def handle_data(self, data):
        self.current.content.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def normalize_whitespace(text: str) -> str:
    return " ".join(text.split())
