from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from serpsmith.functions import html_tags
from serpsmith.sources.schemas import TABLE_SCHEMAS
from serpsmith.sources.versioned import VersionedTable
from tests.brute_force import crawl, shop
from tests.helpers import assert_rows, records, make_resource

INJECTED_JSON_LD_PATTERN = re.compile(
    r'<script type="application/ld\+json">(\{"@context":"https://schema.org",[^<]*)</script>'
)


def make_named_resource(
    resource_id: int, name: str, parent_id: int, kind: str = "product"
) -> dict:
    parent_field = "id_parent" if kind == "category" else "id_category_default"
    name_field = f'<name><language id="1"><![CDATA[{name}]]></language></name>'
    return make_resource(
        resource_id,
        f"{name_field}<price>5</price><{parent_field}>{parent_id}</{parent_field}>",
        kind,
    )


def read_written_pages(spark, work_dir) -> list[dict]:
    return records(
        VersionedTable(
            spark, f"{work_dir}/product_pages", TABLE_SCHEMAS["site_pages"]
        ).read()
    )


def count_rich_results(page: crawl.Page) -> int:
    breadcrumbs = [
        entity for entity in page.entities() if entity.kind == "BreadcrumbList"
    ]
    conditions = [
        value
        for product in page.products()
        for value in product.at("offers.itemCondition")
    ]
    rating_paths = "aggregateRating.ratingValue", "aggregateRating.reviewCount"
    return (
        any(any(breadcrumb.at("itemListElement.name")) for breadcrumb in breadcrumbs)
        + any(value.endswith("UsedCondition") for value in conditions)
        + any(
            all(any(product.at(path)) for path in rating_paths)
            for product in page.products()
        )
    )


def test_find_head_end_matches_browser_parsing(spark):
    html_splits = [
        (
            "<html><head><title>📚 </head></title><!-- </head> --><script>'</head>'</script>",
            "</HEAD><body>",
        ),
        ("<!doctype html><title>minified</title>", "<body>text"),
        ("<!DOCTYPE html>\n<!-- cut --><html lang='es'><head>", "<script>never closed"),
        ("", "<header>a fragment"),
        ("", ""),
    ]
    documents_df = spark.createDataFrame(
        [("".join(pair),) for pair in html_splits], "html string"
    )
    assert_rows(
        documents_df.select(F.left("html", html_tags.find_head_end("html"))),
        [pair[:1] for pair in html_splits],
    )
