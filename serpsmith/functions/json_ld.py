"""Extract entities from a JSON-LD block. Traversals use an explicit stack, so nesting depth is unlimited."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

# Keep numbers as their original strings. ``int`` rejects NaN and Infinity, which are not valid JSON.
_DECODER_OPTIONS = {"parse_int": str, "parse_float": str, "parse_constant": int}
_STRUCTURAL_TOKEN = re.compile(r"[ \t\n\r]*([\[\]{}:,]?)")


def extract_json_ld_items(json_text: str) -> list[tuple[str, dict[str, list[str]]]]:
    """Return (first type, properties by dotted path) for each top-level object, or an empty list for invalid JSON."""
    try:
        parsed = _parse_json(json_text)
    except ValueError:
        return []
    items = []
    for node in _iter_top_level_objects(parsed):
        properties: dict[str, list[str]] = {}
        for path, text in _iter_leaf_values(node):
            properties.setdefault(".".join(path), []).append(text)
        items.append(
            (
                next(
                    (
                        text
                        for path, text in _iter_leaf_values(node.get("@type"))
                        if not path
                    ),
                    "",
                ),
                properties,
            )
        )
    return items


def parse_json_iteratively(json_text: str) -> object:
    """Parse JSON like the standard decoder, but with no depth limit. Only scalars are delegated to that decoder."""
    decode_scalar = json.JSONDecoder(**_DECODER_OPTIONS).raw_decode
    root = []
    # Parallel stacks of the open arrays and objects, and the pending key for each.
    containers = [root]
    keys = [None]
    position = 0
    expected = {"value"}
    while len(containers) > 1 or not root:
        match = _STRUCTURAL_TOKEN.match(json_text, position)
        container = containers[-1]
        token, position = match[1], match.end()
        if not token and "key" in expected and json_text.startswith('"', position):
            keys[-1], position = decode_scalar(json_text, position)
            expected = {":"}
            continue
        if token in ("", "[", "{") and "value" in expected:
            value, position = (
                ({"[": [], "{": {}}[token], position)
                if token
                else decode_scalar(json_text, position)
            )
            if isinstance(container, dict):
                container[keys[-1]] = value
            else:
                container.append(value)
            if token:
                containers.append(value)
                keys.append(None)
        elif token not in expected:
            raise ValueError(f"Invalid JSON before character {position}")
        elif token in "]}":
            del containers[-1], keys[-1]
        member_token, close_token = (
            ("key", "}") if isinstance(containers[-1], dict) else ("value", "]")
        )
        transitions = {
            "[": {member_token, close_token},
            "{": {member_token, close_token},
            ",": {member_token},
            ":": {"value"},
        }
        expected = transitions.get(token, {",", close_token})
    if json_text[position:].strip(" \t\n\r"):
        raise ValueError(f"Text follows the JSON at character {position}")
    return root[0]


def _parse_json(json_text: str) -> object:
    try:
        return json.loads(json_text, **_DECODER_OPTIONS)
    except RecursionError:
        return parse_json_iteratively(json_text)


def _iter_top_level_objects(parsed: object) -> Iterator[dict]:
    stack = [parsed]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack.extend(reversed(node))
        elif isinstance(node, dict) and "@graph" in node:
            stack.append(node["@graph"])
        elif isinstance(node, dict):
            yield node


def _iter_leaf_values(root: object) -> Iterator[tuple[list[str], str]]:
    """Yield (key path, string value) for each leaf in document order. The path list is mutated between yields."""
    path: list[str] = []
    stack: list[tuple[object, int, tuple[str, ...]]] = [(root, 0, ())]
    while stack:
        node, depth, path_suffix = stack.pop()
        path[depth:] = path_suffix
        if isinstance(node, dict):
            stack += [
                (node[key], len(path), (key,))
                for key in reversed(node)
                if not key.startswith("@")
            ]
        elif isinstance(node, list):
            stack += [(element, len(path), ()) for element in reversed(node)]
        elif node is not None:
            yield path, node if isinstance(node, str) else json.dumps(node)
