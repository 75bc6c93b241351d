"""Reference extraction of metadata, assets and entities from the full DOM tree of each current page."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from tests.brute_force import addresses, dom
from tests.helpers import load


@dataclass
class Entity:
    markup_format: str
    number: int
    kind: str
    values: list[tuple[str, str]]

    def at(self, path: str) -> list[str]:
        return [value for value_path, value in self.values if value_path == path]

    def under(self, path: str) -> list[str]:
        return [
            value
            for value_path, value in self.values
            if f"{value_path}.".startswith(f"{path}.")
        ]


class Page:
    def __init__(self, row: dict):
        self.url = row["url"]
        self.fetch_id = row["fetch_id"]
        self.root = dom.parse_html(row["html"])
        self.page_type, self.lang = addresses.page_type(
            self.url
        ), addresses.detect_language(self.url)
        titles = [
            "".join(node.texts()) for node in self.root.below("title") if node.in_head
        ]
        descriptions = [
            node.attrs.get("content", "")
            for node in self.root.below("meta")
            if node.in_head and node.attrs.get("name", "").lower() == "description"
        ]
        self.texts = {
            "title": dom.normalize_whitespace([*titles, ""][0]),
            "meta_description": dom.normalize_whitespace([*descriptions, ""][0]),
        }

    def issues(self) -> dict[str, int]:
        title_length, meta_length = map(len, self.texts.values())
        checks = {
            "missing_title": title_length == 0,
            "title_too_short": 0 < title_length < 30,
            "title_too_long": title_length > 60,
            "missing_meta": meta_length == 0,
            "meta_too_short": 0 < meta_length < 70,
            "meta_too_long": meta_length > 155,
        }
        return {
            code: title_length if "title" in code else meta_length
            for code in sorted(checks)
            if checks[code]
        }

    def assets(self) -> list[dict]:
        records = []
        for asset_no, node in enumerate(self.root.below("script", "link", "img"), 1):
            attrs = {name: value.strip() for name, value in node.attrs.items()}
            background_match = re.search(r"url\((.*?)\)", attrs.get("style", ""))
            lowercase_attrs = {name: value.lower() for name, value in attrs.items()}
            records.append(
                {
                    "url": self.url,
                    "asset_no": asset_no,
                    "tag_name": node.name,
                    "in_head": node.in_head,
                    "asset_url": attrs.get("href" if node.name == "link" else "src"),
                    "rel": lowercase_attrs.get("rel"),
                    "media": lowercase_attrs.get("media"),
                    "type_attr": lowercase_attrs.get("type"),
                    "is_deferred": "async" in attrs or "defer" in attrs,
                    "has_dimensions": "width" in attrs and "height" in attrs,
                    "has_srcset": "srcset" in attrs,
                    "background_url": background_match
                    and background_match[1].strip(" '\""),
                }
            )
        return records

    def entities(self) -> list[Entity]:
        scopes = [node for node in self.root.below() if "itemscope" in node.attrs]
        top_level_scopes = [node for node in scopes if "itemprop" not in node.attrs]
        entities = [
            Entity(
                "microdata",
                number,
                scope.attrs.get("itemtype", "").split("/")[-1],
                _flatten_microdata(scope, ""),
            )
            for number, scope in enumerate(top_level_scopes, 1)
        ]
        jsonld_objects = []
        for script in self.root.below("script"):
            if script.attrs.get("type", "").lower() == "application/ld+json":
                jsonld_objects += _parse_json_objects("".join(script.texts()))
        for number, item in enumerate(jsonld_objects, 1):
            entity_type = [
                value for _, value in _flatten_json(item.get("@type", ""), "")
            ][0]
            entities.append(
                Entity(
                    "jsonld",
                    number,
                    entity_type.split("/")[-1],
                    _flatten_json(item, ""),
                )
            )
        return entities

    def products(self) -> list[Entity]:
        return [
            entity for entity in self.entities() if entity.kind in ("Product", "Book")
        ]

    def copies(self) -> dict[tuple[str, str], list[Entity]]:
        groups = {}
        for product in self.products():
            product_url = next(filter(None, product.at("url")), self.url)
            groups.setdefault((product.markup_format, product_url), []).append(product)
        return groups


def _flatten_microdata(node: dom.Node, prefix: str) -> list[tuple[str, str]]:
    values = []
    for child in node.children():
        name = child.attrs.get("itemprop")
        if "itemscope" in child.attrs:
            values += _flatten_microdata(child, f"{prefix}{name}.") if name else []
            continue
        if name:
            attr_values = [
                child.attrs[attr]
                for attr in ("content", "href", "src")
                if attr in child.attrs
            ]
            values.append(
                (
                    prefix + name,
                    dom.normalize_whitespace([*attr_values, "".join(child.texts())][0]),
                )
            )
        values += _flatten_microdata(child, prefix)
    return values


def _parse_json_objects(text: str) -> list[dict]:
    try:
        parsed = json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return []
    members = parsed.get("@graph", [parsed]) if isinstance(parsed, dict) else parsed
    return [member for member in members if isinstance(member, dict)]


def _flatten_json(node: object, path: str) -> list[tuple[str, str]]:
    if isinstance(node, dict):
        members = [
            (value, f"{path}.{key}".lstrip("."))
            for key, value in node.items()
            if key[0] != "@"
        ]
    elif isinstance(node, list):
        members = [(value, path) for value in node]
    elif node is None:
        members = []
    else:
        return [
            (
                path,
                (
                    dom.normalize_whitespace(node)
                    if isinstance(node, str)
                    else str(node).lower()
                ),
            )
        ]
    return [pair for member in members for pair in _flatten_json(*member)]


def load_latest_fetches(data_dir: str) -> dict[str, dict]:
    fetches = sorted(
        load(data_dir, "site_pages"),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    )
    return {row["url"]: row for row in fetches}


def served(row: dict) -> bool:
    return row["http_status"] == 200 and row["html"] is not None


def load_current_pages(data_dir: str) -> dict[str, Page]:
    return {
        url: Page(row)
        for url, row in load_latest_fetches(data_dir).items()
        if served(row)
    }
