"""Reference implementation of the URL rules, using the standard library's URL parser."""

from __future__ import annotations

import re
from urllib.parse import urlparse

from tests.helpers import SITE_URL


def split_path_segments(url: str) -> list[str]:
    return urlparse(url).path.rstrip("/").split("/")


def key(url: str) -> str:
    return re.sub("^/", f"{SITE_URL}/", url.strip()).partition("?")[0].rstrip("/")


def detect_language(url: str) -> str:
    return next(
        (segment for segment in split_path_segments(url) if segment in ("es", "ca")),
        "es",
    )


def url_type(url: str) -> str:
    *folders, slug = split_path_segments(url)
    type_matches = {
        "geo": "geo" in folders[1:],
        "product": re.fullmatch(r"[0-9]+-.*\.html", slug),
        "category": re.match("[0-9]+-", slug),
    }
    return next(
        (url_type for url_type, matched in type_matches.items() if matched), "cms"
    )


def page_type(url: str) -> str:
    return (
        "home"
        if split_path_segments(url) in ([""], ["", "es"], ["", "ca"])
        else url_type(url)
    )


def resource_id(url: str, url_type: str) -> int | None:
    slug_id_pattern = r"(?:^|/)([0-9]+)-[^/]*$"
    pattern = {
        "product": slug_id_pattern,
        "category": slug_id_pattern,
        "cms": "/content/([0-9]+)",
    }.get(url_type)
    match = pattern and re.search(pattern, "/".join(split_path_segments(url)))
    return int(match[1]) if match and int(match[1]) < 2**63 else None
