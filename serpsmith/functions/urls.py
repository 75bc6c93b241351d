"""Column functions that parse and classify URLs. Malformed URLs never raise an error.

Functions that take a ``path`` expect the result of :func:`url_path`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from serpsmith.functions.text import build_alternation_pattern, empty_to_null, strip
from serpsmith.settings import Shop

BLOG = "Blog"
ECOMMERCE = "Ecommerce"

_SCHEME = r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?"
_NUMBERED_SLUG = r"\A([0-9]+)-"
_CONTENT_ID = r"/content/([0-9]+)"


def url_path(url: Column | str) -> Column:
    """Extract the path, removing the last segment's ``;`` parameters and any trailing slashes."""
    path = F.regexp_extract(url, rf"{_SCHEME}(?://[^/?#]*)?([^?#]*)", 1)
    return F.rtrim(F.regexp_replace(path, r";[^/]*+\z", ""), F.lit("/"))


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host, or '' if the URL has none."""
    return F.lower(F.regexp_extract(url, rf"{_SCHEME}//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def url_key(url: Column | str, shop: Shop) -> Column:
    """Return the absolute URL without its query string or trailing slashes, so variants of a page match."""
    trimmed = strip(url)
    prefix = F.when(trimmed.startswith("/"), shop.base_url).otherwise("")
    return F.rtrim(F.concat(prefix, F.substring_index(trimmed, "?", 1)), F.lit("/"))


def to_https(url: Column | str) -> Column:
    return F.regexp_replace(url, r"\Ahttp://", "https://")


def classify_content_segment(url: str, shop: Shop) -> Column:
    """Classify the URL as ``Blog`` if it contains the shop's blog marker, otherwise as ``Ecommerce``."""
    return F.when(F.col(url).contains(shop.blog_marker), BLOG).otherwise(ECOMMERCE)


def extract_slug(path: Column) -> Column:
    """Extract the last path segment, which may be empty."""
    return F.substring_index(path, "/", -1)


def url_type(path: Column, shop: Shop) -> Column:
    """Classify the path as ``geo``, ``product``, ``category`` or ``cms`` based on its pattern."""
    url_type = F.when(path.contains("/geo/"), "geo")
    if shop.content_first:
        url_type = url_type.when(path.rlike(_CONTENT_ID), "cms")
    return (
        url_type.when(~extract_slug(path).rlike(_NUMBERED_SLUG), "cms")
        .when(path.endswith(".html"), "product")
        .otherwise("category")
    )


def page_type(path: Column, shop: Shop) -> Column:
    """Classify the path like :func:`url_type`, but label the site and language roots as ``home``."""
    home_paths = ["", *(f"/{code}" for code in shop.language_codes)]
    return F.when(path.isin(home_paths), "home").otherwise(url_type(path, shop))


def extract_language(path: Column, shop: Shop) -> Column:
    """Extract the first path segment that is one of the shop's language codes, falling back to the default."""
    language_code = F.regexp_extract(
        path, rf"(?:\A|/)({build_alternation_pattern(shop.language_codes)})(?:/|\z)", 1
    )
    return F.coalesce(empty_to_null(language_code), F.lit(shop.default_language.code))


def resource_id(path: Column, url_type: Column) -> Column:
    """Extract the catalog id from a path of the given type, or null if it is missing or overflows a bigint."""
    digits = F.when(
        url_type.isin("product", "category"),
        F.regexp_extract(extract_slug(path), _NUMBERED_SLUG, 1),
    ).when(url_type == "cms", F.regexp_extract(path, _CONTENT_ID, 1))
    return digits.try_cast("bigint")
