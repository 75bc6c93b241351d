from __future__ import annotations

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from serpsmith.operators import funnel, sessions
from serpsmith.plans import traffic, traffic_sql
from serpsmith.settings import DEFAULT_SETTINGS, Calendar, SessionRules
from serpsmith.sources.tables import read_table
from tests.helpers import (
    SITE_URL,
    assert_matches_sql,
    assert_rows,
    at,
    make_event,
    make_df,
    records,
    write_tables,
)

EVENT_NAMES = [
    "first_visit",
    "page_view",
    "view_item",
    "add_to_cart",
    "remove_from_cart",
    "begin_checkout",
    "purchase",
]


def make_edge_case_events() -> list[dict]:
    """Generate dense events with duplicates, tied timestamps, gaps equal to the timeout and sessions that cross midnight."""
    rng, events = random.Random(7), []
    for event_id in rng.sample(range(-5_000, 5_000), 3_000):
        event_ts = at(86_400 + 300 * rng.randrange(-25, 25), "2026-05-03")
        overrides = {
            "user_id": rng.choice([None, *range(120)]),
            "page_url": rng.choice(
                [None, f"{SITE_URL}/es/", f"{SITE_URL}/es/7-a", f"{SITE_URL}/es/blog/a"]
            ),
            "device": rng.choice([None, "mobile", "desktop"]),
            "traffic_source": rng.choice(["(direct)", "search.example"]),
            "quantity": rng.choice([None, -1, 2]),
            "revenue": rng.choice([None, Decimal("-3.50"), Decimal("10.25")]),
        }
        events += [
            make_event(
                event_id, event_ts, rng.choice([*EVENT_NAMES, "", None]), **overrides
            )
        ] * rng.choice([1, 1, 3])
    return events


@pytest.fixture(scope="module")
def tangled(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tangled"), web_events=make_edge_case_events()
    )


@pytest.fixture(
    params=[10**9, 42, 0],
    ids=["no user is busy", "some users are busy", "all users are busy"],
)
def any_load(request, monkeypatch) -> None:
    monkeypatch.setattr(sessions, "BUSY_USER_EVENTS", request.param)


@pytest.mark.usefixtures("any_load")
@pytest.mark.parametrize(
    "name",
    ["web_sessions", "ecommerce_kpis", "traffic_breakdown", "checkout_abandonment"],
)
def test_preaggregating_hot_users_does_not_change_reports(spark, tangled, name):
    sql = getattr(traffic_sql, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(traffic, name)(spark, tangled), sql, tangled)


@pytest.mark.usefixtures("any_load")
def test_checkout_features_do_not_leak_later_events(spark, tangled):
    spans_df = sessions.build_session_spans(
        read_table(spark, tangled, "web_events"),
        DEFAULT_SETTINGS,
        [],
        funnel_order=True,
    )
    checkouts_df = funnel.get_started_checkouts(
        sessions.exclude_blog_sessions(spans_df), []
    )
    sql = f"""{traffic_sql.SESSIONS}
        SELECT user_id, session_start, bool_or(event_name = 'purchase' AND place > begun) AS completed,
               count(*) FILTER (event_name = 'view_item' AND place < begun) AS item_views,
               greatest(max(quantity) FILTER (place = begun), 0) AS units
        FROM (SELECT *, min(place) FILTER (event_name = 'begin_checkout')
                        OVER (PARTITION BY user_id, session_no) AS begun FROM shop_events)
        WHERE begun IS NOT NULL GROUP BY user_id, session_start"""
    features_df = checkouts_df.select(
        *sessions.SESSION_KEY, "completed", "item_views", "units"
    )
    assert_matches_sql(features_df, sql, tangled)


@pytest.mark.usefixtures("any_load")
@pytest.mark.parametrize("gap", [1800, 7 * 60])
def test_session_gap_and_engagement_have_microsecond_precision(spark, gap):
    offsets_by_user = {1: [0, gap], 2: [0, gap + 1e-6], 3: [0, 10], 4: [0, 10.000001]}
    events = [
        make_event(
            10 * user_id + index,
            at(seconds - 5, "1970-01-01"),
            "scroll",
            user_id=user_id,
        )
        for user_id, offsets in offsets_by_user.items()
        for index, seconds in enumerate(offsets)
    ]
    settings = replace(DEFAULT_SETTINGS, sessions=SessionRules(gap_seconds=gap))
    result_df = sessions.sessionize(make_df(spark, "web_events", events), settings, [])
    expected = [
        (1, gap, True),
        (2, 0, False),
        (2, 0, False),
        (3, 10, False),
        (4, 10.000001, True),
    ]
    assert_rows(result_df.select("user_id", "duration_s", "engaged"), expected)


@pytest.mark.parametrize(
    "name",
    ["overview_report", "conversion_report", "funnel_steps", "traffic_breakdown"],
)
def test_period_reports_account_for_sessions_and_first_visits_far_outside_period(
    spark, tmp_path, name
):
    def make_long_session(
        user_id: int, start_date: str, days: int, landing_path: str
    ) -> list[dict]:
        page_urls = [SITE_URL + landing_path] + [f"{SITE_URL}/es/"] * (48 * days)
        return [
            make_event(
                10_000 * user_id + step,
                at(1800 * step, start_date),
                "view_item",
                user_id=user_id,
                page_url=page_url,
            )
            for step, page_url in enumerate(page_urls)
        ]

    events = make_long_session(1, "2026-04-01", 40, "/es/blog/a") + make_long_session(
        2, "2026-05-01", 5, "/es/"
    )
    events += make_long_session(3, "2026-05-30", 6, "/ca/")
    events += [
        make_event(n, at(0, day), "first_visit", user_id=4)
        for n, day in enumerate(["2026-01-01", "2026-05-10"])
    ]
    data_dir = write_tables(tmp_path, web_events=events)
    assert_matches_sql(
        getattr(traffic, name)(spark, data_dir),
        getattr(traffic_sql, f"{name.upper()}_SQL"),
        data_dir,
    )


def test_funnel_rates(spark, tmp_path):
    counts = {
        "view_item": 3027,
        "add_to_cart": 385,
        "begin_checkout": 362,
        "purchase": 100,
        "remove_from_cart": 54,
    }
    event_names = [name for name, count in counts.items() for _ in range(count)]
    data_dir = write_tables(
        tmp_path,
        web_events=[
            make_event(event_id, at(), name)
            for event_id, name in enumerate(event_names)
        ],
    )
    steps = records(traffic.funnel_steps(spark, data_dir).orderBy("step_no"))
    assert [step["event_count"] for step in steps] == list(counts.values())
    assert [step["step_rate"] for step in steps] == pytest.approx(
        [None, 0.1272, 0.9403, 0.2762, 0.1403], abs=1e-4
    )


def test_report_date_and_period_are_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        web_events=[make_event(1, at(0, "2020-02-29"), "purchase", quantity=2)],
    )
    settings = replace(
        DEFAULT_SETTINGS, calendar=Calendar(report_date=date(2020, 3, 7), period_days=7)
    )
    rows = records(traffic.conversion_report(spark, data_dir, settings))
    report = {row.pop("metric"): tuple(row.values()) for row in rows}
    assert report["units_purchased"] == (0, 2, -1)
    assert report["item_views"] == (0, 0, None)
    assert report["purchase_per_view"] == (None, None, None)


def test_spike_detection_handles_days_without_events(spark, tmp_path):
    new_users_by_day = {0: 50, 20: 1, 28: 4, 29: 9, 30: 9, 31: 3, 60: 4}
    events = [
        make_event(
            100 * day + n, at(86_400 * day), "first_visit", user_id=100 * day + n
        )
        for day, count in new_users_by_day.items()
        for n in range(count)
    ]
    events += [
        make_event(-day, at(86_400 * day), "purchase", user_id=-1, revenue=Decimal(7))
        for day in (20, 29)
    ]
    data_dir = write_tables(tmp_path, web_events=events)
    episodes_df = traffic.traffic_spike_episodes(spark, data_dir)
    assert_matches_sql(episodes_df, traffic_sql.TRAFFIC_SPIKE_EPISODES_SQL, data_dir)
    assert_rows(
        episodes_df.select("day_count", "new_users", "revenue_ratio"),
        [(3, 22, 28 / 3), (1, 4, None)],
    )
