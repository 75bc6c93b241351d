"""Test the reports on small boundary-case datasets against hand-calculated results."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from serpsmith.plans import monitoring, pages, search, speed, traffic
from serpsmith.settings import DEFAULT_SETTINGS, Calendar, Period, VitalThreshold
from tests.helpers import (
    SITE_URL,
    assert_rows,
    at,
    make_event,
    make_fetch,
    make_master_row,
    make_resource,
    make_search_row,
    write_tables,
)

A, B, C, D = (f"{SITE_URL}/es/{number}-libro.html" for number in range(1, 5))
NOT_SET = "(not set)"


def vitals_samples() -> list[dict]:
    """Build 20 valid LCP samples for page A and 19 for B. The p75 is 2500 for A (15th of 20) and overall (30th of 39)."""
    readings = (
        [(A, "LCP", 1000)] * 10
        + [(A, "LCP", 2500)] * 5
        + [(A, "LCP", 9000)] * 5
        + [(B, "LCP", 500)] * 19
    )
    readings += [(None, "INP", 200), (None, "CLS", 0.25), (A, "LCP", -1)]
    defaults = {"sampled_at": at(86_399), "origin": SITE_URL, "device": "mobile"}
    rows = [
        defaults | dict(zip(("sample_id", "url", "metric", "reading"), (n, *row)))
        for n, row in enumerate(readings)
    ]
    return [*rows, rows[20], rows[20] | {"sample_id": 99, "sampled_at": at(86_400)}]


def lab_runs() -> list[dict]:
    def make_run(
        run_id: int, device: str, lcp: float | None, *transfers: tuple
    ) -> dict:
        fields = ("asset_url", "mime", "size_bytes", "cache_control", "blocking_ms")
        defaults = {
            "origin": SITE_URL,
            "url": A,
            "page_type": "product",
            "run_at": at(run_id),
            "score": 10 * run_id,
        }
        measurements = {
            "timings": lcp and {"lcp": lcp},
            "transfers": [dict(zip(fields, transfer)) for transfer in transfers],
        }
        return defaults | measurements | {"run_id": run_id, "device": device}

    asset_transfers = [
        ("a.png", "IMAGE/PNG", 100, "s-maxage=600", 0),
        ("b.webp", "image/webp", 20, "public, Max-Age=60", None),
        ("c.js", "text/javascript", 4, "max-age=0", 30),
        ("c.js", "text/javascript", 4, "max-age=60, no-cache", 30),
        ("d.css", "text/css", 2, None, 5),
    ]
    bundle_transfer = ("all", None, 130, "max-age=1", None)
    mobile_runs = [
        make_run(1, "mobile", 1000),
        make_run(2, "mobile", 4000, *asset_transfers),
        make_run(3, "mobile", None),
    ]
    return [*mobile_runs, make_run(4, "desktop", 1200, bundle_transfer)]


def search_daily() -> list[dict]:
    raw_rows = [
        (A, "mar", "2026-05-04", 0, 60, 2.0),
        (A, None, "2026-05-28", 0, 40, 7.0),
        (B, "mar", "2026-05-10", 20, 99, 4.0),
        (C, "sol", "2026-05-10", 0, 1, 50.5),
        (D, "sol", "2026-05-10", 0, 99, 50.0),
        (A, "mar", "2026-05-29", 5, 5, 1.0),
        (A, "mar", "2026-03-31", 10, 100, 3.0),
        (B, "luz", "2026-03-01", 5, 50, 9.0),
        (f"{SITE_URL}/es/blog/a", "mar", "2026-05-10", 900, 900, 1.0),
    ]
    columns = (
        "url",
        "search_query",
        "search_date",
        "url_clicks",
        "impressions",
        "avg_position",
    )
    parsed_rows = [
        (url, query, date.fromisoformat(day), *metrics)
        for url, query, day, *metrics in raw_rows
    ]
    return [
        make_search_row(row_id, **dict(zip(columns, row)))
        for row_id, row in enumerate(parsed_rows)
    ]


def web_events() -> list[dict]:
    """Build web events for five users.

    User 1 purchases without a checkout event and returns later, user 2 empties the cart,
    user 3 is a bot, user 4 visits the blog, and user 5 visits on an earlier date.
    """
    bot_fields = {
        "user_id": 3,
        "device": "desktop",
        "traffic_source": "(direct)",
        "browser": "Chrome",
        "country": "SG",
    }
    return [
        make_event(1, at(0), "first_visit", page_url=f"{A}?from=mail"),
        make_event(2, at(5), "view_item"),
        make_event(3, at(6), "add_to_cart"),
        make_event(4, at(9), "purchase", quantity=3, revenue=Decimal(30)),
        make_event(
            5, at(7200), "view_item", page_url=B, received_at=at(0, "2026-05-18")
        ),
        make_event(6, at(0), "view_item", user_id=2, page_url=A),
        make_event(7, at(1), "add_to_cart", user_id=2),
        make_event(8, at(10), "remove_from_cart", user_id=2),
        make_event(9, at(0), "first_visit", **bot_fields),
        make_event(10, at(0), "view_item", user_id=4, page_url=f"{SITE_URL}/es/blog/a"),
        make_event(11, at(86_399, "2026-05-03"), "view_item", user_id=5),
    ]


def site_pages() -> list[dict]:
    def make_offer_markup(url: str, price: str, **offer_fields: str) -> str:
        product = {
            "@type": "Product",
            "url": url,
            "offers": {"@type": "Offer", "price": price} | offer_fields,
        }
        return f'<script type="application/ld+json">{json.dumps(product)}</script>'

    offers = make_offer_markup(
        A, "12,50 \u20ac", availability="https://schema.example/InStock"
    ) + make_offer_markup(A, "$12.50")
    offers += (
        make_offer_markup(B, "1")
        + make_offer_markup(C, "free")
        + make_offer_markup(f"{SITE_URL}/es/1-arte", "2")
    )
    targets = [
        "/old",
        "/old#top",
        "/loop",
        "/gone",
        "/never",
        B,
        "https://elsewhere.example/",
    ]
    links = "".join(f"<a href={target}>" for target in targets)
    return [
        make_fetch(1, "/es/1-libro.html", "<script src=a.js></script>", offers + links),
        make_fetch(2, "/es/2-libro.html", body="<a href=/never>"),
        make_fetch(
            3,
            "/es/2-libro.html",
            "<title>Poes\u00eda \u00c9PICA</title><meta name=description content='de ocasi\u00f3n'>",
        ),
        make_fetch(4, "/old", http_status=301, redirect_url=B),
        make_fetch(5, "/loop", http_status=302, redirect_url=f"{SITE_URL}/loop"),
        make_fetch(6, "/gone", http_status=None),
    ]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    issues = [
        ("page_titles_missing", A),
        ("meta_description_missing", f"{A}?p=2"),
        ("page_titles_missing", C),
    ]
    watchlist_entries = [("url", A), ("url", A), ("query", "mar"), ("query", "nada")]
    return write_tables(
        tmp_path_factory.mktemp("examples"),
        vitals_samples=vitals_samples(),
        lab_runs=lab_runs(),
        search_daily=search_daily(),
        web_events=web_events(),
        site_pages=site_pages(),
        cms_resources=[
            make_resource(1, "<price>12.5</price><quantity>0</quantity>"),
            make_resource(2, "", get_status=500),
        ],
        watchlist=[
            {"kind": kind, "watched": value} for kind, value in watchlist_entries
        ],
        master_urls=[
            make_master_row(1, status="written"),
            make_master_row(2),
            make_master_row(3),
        ],
        crawl_issues=[
            {"export_name": name, "line_no": n, "address": url}
            for n, (name, url) in enumerate(issues)
        ],
    )


def test_vitals_thresholds_and_inclusivity_are_configurable(spark, data):
    thresholds = VitalThreshold("LCP", 2500, 4000, core=True), VitalThreshold(
        "CLS", 0.1, 0.25, poor_inclusive=True
    )
    assessment_df = speed.vitals_assessment(
        spark, data, replace(DEFAULT_SETTINGS, vitals=thresholds)
    )
    assert_rows(
        assessment_df.select("metric", "rating", "passed"),
        [("LCP", "good", True), ("CLS", "poor", True)],
    )


def test_overlapping_dates_count_in_both_periods(spark, data):
    settings = replace(
        DEFAULT_SETTINGS, calendar=Calendar(url_baseline=Period.month(2026, 5))
    )
    assert_rows(
        search.tracked_url_report(spark, data, settings),
        [(A, 0, 100, 0, 4, 5, 105, 5 / 105, 405 / 105)],
    )


def test_anomaly_profile_breaks_down_spike_by_device(spark, data):
    settings = replace(
        DEFAULT_SETTINGS,
        calendar=Calendar(spike=Period(date(2026, 5, 10), date(2026, 5, 10))),
    )
    assert_rows(
        traffic.traffic_anomaly_profile(spark, data, settings).filter(
            "dimension = 'device'"
        ),
        [
            ("device", "mobile", 3, 1, 0.75, 1, 19 / 3, 1),
            ("device", "desktop", 1, 0, 0.25, 0, 0, 0),
        ],
    )


def test_keywords_match_whole_words_ignoring_accents(spark, tmp_path):
    impressions_by_query = {
        "la poesia": 1,
        "\u00e9pica ocasion": 2,
        "poes\u00edas raras": 4,
        "RARAS raras": 8,
        "antigua": 12,
        "el mar": 99,
    }
    search_rows = [
        make_search_row(
            n, url=B, search_query=query, impressions=impressions_by_query[query]
        )
        for n, query in enumerate(impressions_by_query)
    ]
    data_dir = write_tables(
        tmp_path,
        site_pages=site_pages(),
        search_daily=[*search_rows, make_search_row(9, "/not-crawled")],
    )
    assert_rows(
        search.keyword_gap_audit(spark, data_dir), [(B, 27, 1, 3, "antigua", 12)]
    )


def test_site_audit_returns_scorecard_and_writes_findings(spark, data, tmp_path):
    scorecard_df = monitoring.site_audit_scorecard(spark, data, work_dir=str(tmp_path))
    expected = [(A, "product", 2, 0, 0, 7, 0, 1, 2500, 0, 100, 4, True)]
    expected += [(B, "product", 2, 0, 0, 0, 0, 0, 2500, 20, 99, 4, True)]
    assert_rows(scorecard_df.drop("high_markup_findings"), expected)
    assert spark.read.parquet(f"{tmp_path}/site_audit/version=*/metadata").count() == 4


def test_late_arriving_event_only_affects_later_reports(spark, data, tmp_path):
    first_date = date(2026, 5, 17)
    second_date = date(2026, 5, 31)
    for _ in range(2):
        reports_df = monitoring.dashboard_refresh(
            spark, data, work_dir=str(tmp_path), report_dates=[first_date, second_date]
        )
    assert reports_df.count() == 2 * (9 + 7 + 4 * 3)
    assert_rows(
        reports_df.filter(
            "metric IN ('sessions', 'item_views') OR section = 'urls' AND metric = 'impressions'"
        ),
        [
            (first_date, "overview", "", "sessions", 4, 0),
            (first_date, "conversion", "", "item_views", 3, 0),
            (first_date, "urls", A, "impressions", 60, 0),
            (second_date, "overview", "", "sessions", 4, 1),
            (second_date, "conversion", "", "item_views", 3, 1),
            (second_date, "urls", A, "impressions", 100, 0),
        ],
    )
