"""Test that streaming tables and incremental loads are unaffected by batching, arrival order, replays and interruptions."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from serpsmith.plans import search_sql, streams, streams_sql
from serpsmith.settings import DEFAULT_SETTINGS, Shop
from serpsmith.sources import filesystem
from serpsmith.sources.event_store import EventStore
from serpsmith.sources.search_store import SearchStore
from serpsmith.sources.tables import stream_table
from serpsmith.streaming.events import LiveFunnel, LiveSessions
from serpsmith.streaming.pages import LivePageIssues
from tests.helpers import (
    SITE_URL,
    assert_matches_sql,
    assert_rows,
    at,
    make_event,
    make_fetch,
    make_df,
    load,
    records,
    make_search_row,
    write_tables,
)

STREAM_SOURCE_TABLES = {
    "stream_sessions": "web_events",
    "stream_daily_funnel": "web_events",
    "stream_bot_alerts": "web_events",
    "stream_search_totals": "search_daily",
    "stream_page_issues": "site_pages",
}


def make_shuffled_batches(rows: list[dict], num_batches: int) -> list[list[dict]]:
    rows = random.Random(3).sample(rows, len(rows))
    return [rows[index::num_batches] for index in range(num_batches)]


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_output_is_unaffected_by_batching_and_restarts(
    spark, data_root, tmp_path, monkeypatch, name
):
    source_dir = str(data_root / "sf0.01")
    table_name = STREAM_SOURCE_TABLES[name]
    job = getattr(streams, name)
    first_batch, second_batch, third_batch = make_shuffled_batches(
        load(source_dir, table_name), 3
    )
    commit = filesystem.create_text
    work_dir = str(tmp_path / "work")

    def fail_before_commit(*args):
        raise InterruptedError

    def fail_after_commit(*args):
        commit(*args)
        raise InterruptedError

    job(spark, write_tables(tmp_path, **{table_name: first_batch}), work_dir=work_dir)
    for batch, failing_commit in (
        (second_batch, fail_before_commit),
        (third_batch, fail_after_commit),
    ):
        write_tables(tmp_path, **{table_name: batch})
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(filesystem, "create_text", failing_commit)
            job(spark, str(tmp_path), work_dir=work_dir)
    assert_rows(
        job(spark, str(tmp_path), work_dir=work_dir), records(job(spark, source_dir))
    )


@pytest.mark.parametrize(
    ("live", "sql"),
    [
        (LiveSessions, streams_sql.STREAM_SESSIONS_SQL),
        (LiveFunnel, streams_sql.STREAM_DAILY_FUNNEL_SQL),
    ],
    ids=["sessions", "funnel"],
)
def test_watermark_drops_no_events_in_arrival_order(
    spark, data_root, tmp_path, live, sql
):
    events = sorted(
        load(str(data_root / "sf0.001"), "web_events"),
        key=lambda row: row["received_at"],
    )
    max_received_at = max(row["received_at"] for row in events)
    on_time_event = make_event(-1, max_received_at, "view_item")
    boundary_event = make_event(
        -2,
        max_received_at - timedelta(hours=72),
        "view_item",
        received_at=max_received_at,
    )
    table = live(spark, str(tmp_path / "work"), DEFAULT_SETTINGS, in_arrival_order=True)
    for batch in (
        events[:1000],
        [*events[900:], on_time_event],
        [boundary_event, *events[:50]],
    ):
        data_dir = write_tables(tmp_path, web_events=batch)
        result_df = table.catch_up(stream_table(spark, data_dir, "web_events"))
    assert_matches_sql(result_df, sql, data_dir)


def test_late_event_merges_sessions_across_week_boundary(spark, tmp_path):
    def ingest_and_get_sessions(*events: dict):
        data_dir = write_tables(tmp_path, web_events=events)
        return streams.stream_sessions(
            spark, data_dir, work_dir=str(tmp_path / "work")
        ).drop("user_id")

    sunday, midnight, monday = (
        at(seconds, "2026-05-11") for seconds in (-1800, 0, 1800)
    )
    assert (
        ingest_and_get_sessions(make_event(1, sunday), make_event(2, monday)).count()
        == 2
    )
    too_late_event = make_event(
        3, midnight, received_at=midnight + timedelta(hours=72, microseconds=1)
    )
    assert ingest_and_get_sessions(too_late_event, make_event(1, sunday)).count() == 2
    assert_rows(
        ingest_and_get_sessions(make_event(4, midnight, "scroll")),
        [(sunday, monday, 3, 2, True)],
    )


def test_late_events_retract_bot_alert(spark, tmp_path):
    bot_attributes = {
        "traffic_source": "(direct)",
        "device": "desktop",
        "browser": "Chrome",
        "country": "SG",
    }
    work_dir = str(tmp_path / "work")
    data_dir = write_tables(
        tmp_path,
        web_events=[
            make_event(n, at(n), "first_visit", **bot_attributes) for n in range(5)
        ],
    )
    assert_rows(
        streams.stream_bot_alerts(spark, data_dir, work_dir=work_dir), [(at(), 5, 5, 1)]
    )
    write_tables(
        tmp_path, web_events=[make_event(n, at(n), "first_visit") for n in range(5, 10)]
    )
    assert streams.stream_bot_alerts(spark, data_dir, work_dir=work_dir).isEmpty()


def test_older_fetch_does_not_overwrite_latest(spark, tmp_path):
    valid_html = f"<title>{'t' * 30}</title><meta name=description content={'d' * 70}>"
    for fetches in (
        [make_fetch(2, "/a", valid_html), make_fetch(3, "/b")],
        [make_fetch(1, "/a"), make_fetch(4, "/b", http_status=500)],
    ):
        data_dir = write_tables(tmp_path, site_pages=fetches)
        result_df = streams.stream_page_issues(
            spark, data_dir, work_dir=str(tmp_path / "work")
        )
    assert_rows(
        result_df,
        [(f"{SITE_URL}/a", 2, 2, 200, ""), (f"{SITE_URL}/b", 2, 4, 500, None)],
    )


def test_event_load_is_idempotent(spark, tmp_path):
    late_event = make_event(2, at(-1), received_at=at(86_400))
    events = [
        make_event(1, at()),
        late_event,
        late_event,
        make_event(3, at(), "", user_id=None),
        make_event(4, at(), None),
    ]
    store = EventStore(spark, str(tmp_path))
    for batch in (events[2:4], events, events):
        report_df = store.load(make_df(spark, "web_events", batch))
    today, yesterday = at().date(), at(-1).date()
    assert_rows(
        store.events.read().select("event_id", "event_date"),
        [(1, today), (2, yesterday)],
    )
    assert_rows(
        store.quarantine.read().select("event_id", "verdict"),
        [(3, "no_user"), (4, "no_name")],
    )
    assert (tmp_path / "events" / f"event_date={yesterday}").is_dir()
    expected_today = [
        (today, verdict, 1, 0, 0) for verdict in ("loaded", "no_user", "no_name")
    ]
    assert_rows(report_df, [*expected_today, (yesterday, "loaded", 1, 1, 1)])


def test_search_load_is_order_independent_and_idempotent(spark, tmp_path):
    invalid_overrides = [
        {"url_clicks": 11},
        {"impressions": None},
        {"avg_position": float("nan")},
        {"avg_position": 0.9},
    ]
    rows = [
        make_search_row(1, exported_at=at(9)),
        make_search_row(2),
        make_search_row(3, search_type="image", exported_at=at(99)),
    ]
    rows += [
        make_search_row(row_id, search_query=None, url_clicks=0, impressions=0)
        for row_id in (4, 5)
    ]
    rows += [make_search_row(6, "/es/blog/a", search_date=at(-1).date())]
    rows += [
        make_search_row(row_id, exported_at=at(99), **overrides)
        for row_id, overrides in enumerate(invalid_overrides, 7)
    ]
    store = SearchStore(spark, str(tmp_path / "store"), Shop())
    for batch in [*make_shuffled_batches(rows, 3), rows]:
        store.load(make_df(spark, "search_daily", batch))
    facts_df = store.facts.read().drop("exported_at")
    assert_matches_sql(
        facts_df,
        search_sql.SEARCH_FACT_LOAD_SQL,
        write_tables(tmp_path, search_daily=rows),
    )
    assert_rows(facts_df.select("row_id"), [(1,), (5,), (6,)])
    assert_rows(store.quarantine.read().select("row_id"), [(7,), (8,), (9,), (10,)])


def test_literal_not_set_country_is_suspicious_but_null_is_not(spark, tmp_path):
    bot_attributes = {
        "traffic_source": "(direct)",
        "device": "desktop",
        "browser": "Chrome",
    }
    visits = [
        make_event(
            n,
            at(n),
            "first_visit",
            country="(not set)" if n else None,
            **bot_attributes,
        )
        for n in range(6)
    ]
    assert_rows(
        streams.stream_bot_alerts(spark, write_tables(tmp_path, web_events=visits)),
        [(at(), 6, 5, 5 / 6)],
    )


def test_small_fetch_batch_avoids_full_table_rewrite(spark, tmp_path):
    table = LivePageIssues(spark, str(tmp_path), DEFAULT_SETTINGS)
    written_row_counts = []
    for batch_id, size in enumerate([5_000, 150, 150]):
        fetches_df = make_df(
            spark,
            "site_pages",
            [make_fetch(10_000 * batch_id + n, f"/{n}") for n in range(size)],
        )
        table.apply_batch(table.prepare(fetches_df), batch_id)
        written_row_counts.append(spark.read.parquet(table.table.path()).count())
    assert (
        written_row_counts == [5_000, 150, 150] and len(table.table.partitions()) == 2
    )
    assert_rows(table.read().groupBy("fetch_count").count(), [(1, 4_850), (3, 150)])


def test_single_day_batch_does_not_read_other_partitions(spark, tmp_path):
    sessions = LiveSessions(spark, str(tmp_path), DEFAULT_SETTINGS)
    store = SearchStore(spark, str(tmp_path), Shop())
    timestamps = [at(43_200, day) for day in ("2026-05-12", "2026-05-13", "2026-05-14")]
    sessions.apply_batch(
        make_df(
            spark, "web_events", [make_event(n, ts) for n, ts in enumerate(timestamps)]
        ),
        0,
    )
    invalid_rows = [
        make_search_row(n, search_date=ts.date(), impressions=None)
        for n, ts in enumerate(timestamps)
    ]
    store.load(make_df(spark, "search_daily", invalid_rows))

    # Temporarily corrupt the other date partitions so that reading any of their files would fail.
    file_backups = {
        file: file.read_bytes() for file in tmp_path.rglob("*=2026-05-1[24]*/*.parquet")
    }
    assert len(file_backups) == 6
    for file in file_backups:
        file.write_bytes(b"spoiled")
    sessions.apply_batch(
        make_df(
            spark,
            "web_events",
            [make_event(1, timestamps[1]), make_event(9, timestamps[1])],
        ),
        1,
    )
    store.load(make_df(spark, "search_daily", invalid_rows[1:2]))
    for file, content in file_backups.items():
        file.write_bytes(content)
    assert_rows(
        sessions.read().select("session_start", "event_count"),
        zip(timestamps, [1, 2, 1]),
    )
    assert store.quarantine.read().count() == 3
