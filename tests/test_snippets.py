from __future__ import annotations

from dataclasses import replace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from serpsmith.functions import snippets
from serpsmith.operators import master, repair
from serpsmith.plans import metadata_sql
from serpsmith.settings import LengthRange, Shop
from serpsmith.sources.schemas import EXPORT_ISSUES
from tests.helpers import (
    LONG_SUFFIXES,
    SHORT_SUFFIX,
    SITE_URL,
    assert_rows,
    column,
    make_df,
    make_master_row,
    records,
    run_sql,
)

ES = LONG_SUFFIXES["es"]
DESCRIPTION_TEMPLATE = "Descubre nuestros ejemplares de {} con entrega en tu casa"

EXAMPLES = {
    snippets.extended_title: {
        "a" * 5: "a" * 5 + ES,
        "📚" * 8: ("📚" * 8 + ES)[:60],
        f"\xa0{'a' * 9}{LONG_SUFFIXES['ca']}\n": "a" * 9 + SHORT_SUFFIX,
    },
    snippets.shortened_title: {
        f"{'a' * 39} - {'b' * 30}": "a" * 39 + SHORT_SUFFIX,
        "a" * 40 + SHORT_SUFFIX: "a" * 40,
        f"{'a' * 30} - {'b' * 27} - ccccc": f"{'a' * 30} - {'b' * 27}",
        f"{'a' * 45} - - {'b' * 30}": "a" * 45,
        "a" * 61: None,
        f" - {'a' * 70}": ES,
    },
    snippets.product_description: {
        "a" * 100: "a" * 100 + ES,
        f"{'a' * 60} - {'b' * 60}": "a" * 60 + ES,
        "a" * 101: "a" * 101 + SHORT_SUFFIX,
        "a" * 135: "a" * 135 + "...",
        f" - {'a' * 200}": f" - {'a' * 149}...",
    },
    snippets.label_description: {
        "a" * 45: DESCRIPTION_TEMPLATE.format("a" * 45) + ES,
        "a" * 46: DESCRIPTION_TEMPLATE.format("a" * 46) + SHORT_SUFFIX,
        "a" * 80: DESCRIPTION_TEMPLATE.format("a" * 80),
        "a" * 120: DESCRIPTION_TEMPLATE.format("a" * 120)[:155],
    },
}
SQL_BY_STAGE = {
    repair.repair_titles: metadata_sql.TITLE_LENGTH_REPAIR_SQL,
    repair.repair_descriptions: metadata_sql.DESCRIPTION_LENGTH_REPAIR_SQL,
    repair.fill_descriptions: metadata_sql.MISSING_DESCRIPTION_FILL_SQL,
}
TEXT_FRAGMENTS = [
    " - ",
    " -",
    "- ",
    " ",
    "\n",
    "\xa0",
    "📚",
    "e\N{COMBINING ACUTE ACCENT}",
    "x" * 7,
    "y" * 29,
    SHORT_SUFFIX,
    ES,
]


@pytest.mark.parametrize("build", EXAMPLES, ids=lambda build: build.__name__)
def test_texts_at_the_limits(spark, build):
    texts = spark.createDataFrame([(text,) for text in EXAMPLES[build]], "text string")
    result = texts.withColumn("built", build(F.col("text"), F.lit("es"), Shop()))
    assert_rows(result, EXAMPLES[build].items())


@pytest.mark.parametrize("stage", SQL_BY_STAGE, ids=lambda stage: stage.__name__)
@settings(
    max_examples=3,
    derandomize=True,
    deadline=None,
    suppress_health_check=list(HealthCheck),
)
@given(random=st.randoms(use_true_random=True))
def test_rules_on_random_rows_match_sql_and_settle_at_once(spark, stage, random):
    def text() -> str:
        return "".join(random.choices(TEXT_FRAGMENTS, k=random.randrange(16)))

    rows = [
        make_master_row(
            seq,
            lang=random.choice(["es", "ca", "fr"]),
            url_type=random.choice(["product", "product", "geo", "category", "cms"]),
            issue=" ,\t".join(random.sample([*EXPORT_ISSUES.values(), ""], 3)),
            status=random.choice(["pending", "pending", "title_fetch_404", "written"]),
            **{
                name: text()
                for name in ("title", "meta_description", "category_label", "new_title")
            },
        )
        for seq in range(500)
    ]
    expected = run_sql(SQL_BY_STAGE[stage], "", master_urls=rows)
    once = stage(make_df(spark, "master_urls", rows), Shop())
    assert_rows(once.select(expected.column_names), expected.to_pylist())
    saved = records(once)
    assert_rows(
        stage(make_df(spark, "master_urls", saved), Shop()),
        [row | {"outcome": None} for row in saved],
    )


def test_limits_suffixes_and_prefix_are_settings(spark):
    shop = replace(
        Shop(),
        short_suffix=" | (A+B)",
        place_prefix="From ",
        title_length=LengthRange(5, 20),
    )
    rows = [
        make_master_row(
            1, title="Short - and far too long | (A+B)", issue="title_too_long"
        ),
        make_master_row(
            2, url_type="geo", category_label="Reus", issue="missing_title"
        ),
    ]
    repaired = repair.repair_titles(make_df(spark, "master_urls", rows), shop)
    assert column(repaired, "new_title") == ["Short | (A+B)", "From Reus | (A+B)"]


def test_odd_addresses(spark):
    expected = [
        (
            f"{SITE_URL}/x/ca/12-mar.html;s=1?a=/es/",
            "product",
            "ca",
            "12-mar.html",
            12,
            f"{SITE_URL}/x/ca/12-mar.html;s=1",
        ),
        (
            " /ca/007-poesia//?p=2",
            "category",
            "ca",
            "007-poesia",
            7,
            f"{SITE_URL}/ca/007-poesia",
        ),
        (
            "//ca/CA/geo/3-reus#x",
            "geo",
            "es",
            "3-reus",
            None,
            f"{SITE_URL}//ca/CA/geo/3-reus#x",
        ),
        (f"{SITE_URL}/es/geo/", "cms", "es", "geo", None, f"{SITE_URL}/es/geo"),
        (
            "/ca/content/8-botiga",
            "category",
            "ca",
            "8-botiga",
            8,
            f"{SITE_URL}/ca/content/8-botiga",
        ),
        (
            "/content/x/content/8/a b",
            "cms",
            "es",
            "a b",
            8,
            f"{SITE_URL}/content/x/content/8/a b",
        ),
        (
            f"/{2**63}-a.html",
            "product",
            "es",
            f"{2**63}-a.html",
            None,
            f"{SITE_URL}/{2**63}-a.html",
        ),
        ("http://[bad/١٢-a", "cms", "es", "١٢-a", None, "http://[bad/١٢-a"),
        ("", "cms", "es", "", None, ""),
    ]
    addresses = spark.createDataFrame([row[:1] for row in expected], "url string")
    assert_rows(master.classify_urls(addresses, Shop()), expected)
    content = master.classify_urls(
        addresses, replace(Shop(), content_first=True)
    ).filter("slug = '8-botiga'")
    assert_rows(content.select("url_type", "resource_id"), [("cms", 8)])
