"""Tests that long-running jobs avoid redundant scans and recomputation, including on edge-case input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from serpsmith.operators import catalog, publishing, sessions, traffic
from serpsmith.operators.generation import LanguageModel, generate_replies
from serpsmith.plans.monitoring import Dashboard
from serpsmith.settings import DEFAULT_SETTINGS, Shop
from serpsmith.sources import csv_files
from serpsmith.sources.csv_purge import purge_csv_files
from serpsmith.sources.event_store import EventStore
from serpsmith.sources.search_store import SearchStore
from serpsmith.sources.tables import read_table
from tests.helpers import (
    SITE_URL,
    assert_rows,
    at,
    make_event,
    make_df,
    make_master_row,
    records,
    make_resource,
    make_search_row,
    session_settings,
    write_tables,
)


@contextmanager
def scans_of(spark, folder: object) -> Iterator[list[str | None]]:
    """Yield a list that is populated on exit with Spark's output row count for each scan of the folder."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_execution_id = get_latest_execution_id()
    scans = []
    yield scans
    for execution_id in range(previous_execution_id + 1, get_latest_execution_id() + 1):
        metric_values = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toSeq())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan") and str(folder) in node.desc():
                metrics = {
                    metric.name(): metric_values.get(metric.accumulatorId())
                    for metric in as_java(node.metrics())
                }
                scans.append(metrics["number of output rows"])


@pytest.fixture(autouse=True)
def whole_paths_in_plans(spark) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def make_edge_case_events() -> list[dict]:
    """Build sessions spanning each boundary of both periods, plus duplicates, nulls and a continuously active user."""
    purchase_fields = {"name": "purchase", "quantity": 2, "revenue": Decimal("9.50")}
    rows = [
        make_event(1, at(0, "2026-01-05"), "first_visit"),
        make_event(2, at(), "first_visit"),
        make_event(3, at(60), **purchase_fields),
    ]
    for user_id, day in enumerate(("2026-04-06", "2026-05-04", "2026-06-01"), 2):
        rows += [make_event(10 * user_id, at(-60, day), "first_visit", user_id=user_id)]
        rows += [
            make_event(10 * user_id + 1, at(-30, day), "view_item", user_id=user_id)
        ]
        rows += [
            make_event(
                10 * user_id + 2, at(60, day), user_id=user_id, **purchase_fields
            )
        ]
    rows += [
        make_event(60, at(), user_id=6, page_url=f"{SITE_URL}/blog/"),
        make_event(61, at(5), user_id=6, **purchase_fields),
    ]
    rows += [make_event(70, at(), "purchase", user_id=7, page_url=None)]
    rows += [make_event(71, at(), None), make_event(72, at(), user_id=None)]
    rows += [
        make_event(100 + n, at(1500 * n, "2026-04-02"), "view_item", user_id=8)
        for n in range(300)
    ]
    return rows + rows[:9]


@pytest.mark.parametrize("rows", [make_edge_case_events(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("busy_from", [sessions.BUSY_USER_EVENTS, 2])
def test_reports_from_session_days_match_reports_from_events(
    spark, tmp_path, monkeypatch, rows, busy_from
):
    events_df = make_df(spark, "web_events", rows)
    store = EventStore(spark, str(tmp_path))
    store.load(events_df)
    expected_reports = {
        compare: records(compare(events_df, DEFAULT_SETTINGS))
        for compare in (traffic.compare_audience, traffic.compare_sales)
    }
    monkeypatch.setattr(sessions, "BUSY_USER_EVENTS", busy_from)
    session_days_df = traffic.build_comparison_session_days(
        store.events.read(), DEFAULT_SETTINGS
    )
    for compare, expected in expected_reports.items():
        assert_rows(compare(session_days_df, DEFAULT_SETTINGS), expected)


def test_refresh_sessionizes_once_and_scans_only_boundary_days_for_continuously_active_users(
    spark, tmp_path
):
    days = "2026-01-05", "2026-04-05", "2026-04-20", "2026-05-20"
    events_df = make_df(
        spark, "web_events", [make_event(n, at(0, day)) for n, day in enumerate(days)]
    )
    empty_inputs = make_df(spark, "search_daily", []), make_df(spark, "watchlist", [])
    with scans_of(spark, tmp_path / "analytics" / "events") as scans:
        Dashboard(spark, str(tmp_path), DEFAULT_SETTINGS).refresh(
            date(2026, 5, 31), events_df, *empty_inputs
        )
    assert len(scans) == 3 and "1" in scans


def test_search_load_filters_invalid_rows_once(spark, tmp_path):
    rows = [
        make_search_row(1),
        make_search_row(1),
        make_search_row(2, url_clicks=None),
        make_search_row(3, search_query=None),
    ]
    search_df = read_table(
        spark, write_tables(tmp_path / "in", search_daily=rows), "search_daily"
    )
    store = SearchStore(spark, str(tmp_path / "store"), Shop())
    for _ in range(2):
        with scans_of(spark, tmp_path / "in") as scans:
            assert store.load(search_df) == [at().date()]
        assert len(scans) == 3
        assert_rows(store.facts.read().select("row_id"), [(1,), (3,)])
        assert_rows(store.quarantine.read().select("row_id"), [(2,)])


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_resolve_publish_targets_scans_master_once_when_slugs_are_broadcast(
    spark, tmp_path, broadcast_bytes
):
    about_row = make_master_row(1, "/es/content/about", url_type="cms")
    rows = [
        about_row,
        about_row,
        make_master_row(2, "/es/content/other", url_type="cms"),
        make_master_row(3),
        make_master_row(4, "/es/about"),
    ]
    rows += [
        make_master_row(5, url_type=None),
        make_master_row(6, url_type="cms", url=None),
    ]
    master_df = read_table(
        spark, write_tables(tmp_path, master_urls=rows), "master_urls"
    )
    cms_pages = [
        make_resource(n, "", "cms", slug=slug)
        for n, slug in ((8, "about"), (7, "about"), (9, None))
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        with scans_of(spark, tmp_path) as scans:
            targets_df = publishing.resolve_publish_targets(
                master_df, make_df(spark, "cms_resources", cms_pages), Shop()
            )
            assert_rows(
                targets_df.select("seq", "resource_id"),
                [(1, 7), (1, 7), (2, None), (3, 3), (4, None), (6, None)],
            )
    assert len(scans) == 1 or broadcast_bytes == "-1"


def test_backfill_filters_candidate_rows_once(spark, tmp_path, no_broadcast):
    rows = [
        make_master_row(1),
        make_master_row(1),
        make_master_row(2),
        make_master_row(3, title="Kept"),
        make_master_row(4, url=None),
    ]
    master_df = read_table(
        spark, write_tables(tmp_path, master_urls=rows), "master_urls"
    )
    products_df = make_df(
        spark,
        "cms_resources",
        [make_resource(1, '<name><language id="1">Mar</language></name>')],
    )
    with scans_of(spark, tmp_path) as scans:
        assert_rows(
            catalog.backfill_titles(master_df, products_df, Shop()).select(
                "seq", "title", "outcome"
            ),
            [
                (1, "Mar", "fetched"),
                (1, "Mar", "fetched"),
                (2, "", "not_found"),
                (3, "Kept", None),
                (4, "", "error"),
            ],
        )
    assert len(scans) == 2


@pytest.mark.parametrize("whole_file_bytes", [csv_files.WHOLE_FILE_BYTES, 30])
def test_csv_row_numbering_avoids_shuffle(
    spark, tmp_path, monkeypatch, no_broadcast, whole_file_bytes
):
    parts = [
        "a,b\n1,x\n1,x\n",
        "a,b\n",
        'b,a\r\n"two\nlines",2\r\n',
        "a,b\n,y\n\n" + "3,z\n" * 20,
        "a,b\n4,\n",
    ]
    for part_index, text in enumerate(parts):
        (tmp_path / f"part-{part_index}.csv").write_bytes(text.encode())
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", whole_file_bytes)
    table = csv_files.CsvTable(spark, str(tmp_path))
    numbered_df = table.numbered("seq").select("seq", table.column("a"))
    assert_rows(numbered_df, enumerate(["1", "1", "2", None, *["3"] * 20, "4"], 1))
    plan = numbered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("BroadcastExchange")[0]


@pytest.mark.parametrize("most_files", [csv_files.MAX_FILES_IN_TURN, 2])
def test_purge_preserves_row_order_without_sort_for_few_part_files(
    spark, tmp_path, monkeypatch, most_files
):
    parts = [
        "url,a\n/blog/,0\n",
        "url,a\n/x,1\n/x,1\n",
        "",
        "a,url\r\n2,\r\n",
        "url,a\n" + "/y,3\n/blog/,4\n" * 20,
    ]
    (source_dir := tmp_path / "pages").mkdir()
    for part_index, text in enumerate(parts):
        (source_dir / f"part-{part_index}.csv").write_bytes(text.encode())
    monkeypatch.setattr(csv_files, "MAX_FILES_IN_TURN", most_files)
    assert_rows(
        purge_csv_files(spark, [str(source_dir)], "/blog/", str(tmp_path)),
        [("pages.csv", "purged", 44, 21, 23)],
    )
    purged_table = csv_files.CsvTable(spark, str(tmp_path / "pages.csv"))
    expected_rows = [("/x", "1"), ("/x", "1"), (None, "2"), *[("/y", "3")] * 20]
    assert_rows(
        purged_table.numbered("seq").select("seq", *purged_table.cells),
        [(n, *row) for n, row in enumerate(expected_rows, 1)],
    )
    plan = (
        csv_files.CsvTable(spark, str(source_dir))
        .in_order(F.lit(True))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert ("Exchange" in plan) == (most_files < len(parts))


def test_title_generation_scans_master_once_across_both_attempts(spark, tmp_path):
    needs_ai_row = make_master_row(1, title="Mar", title_action="needs_ai")
    rows = [
        needs_ai_row,
        needs_ai_row,
        make_master_row(2, title=None, title_action="needs_ai"),
        make_master_row(3, title_action=None),
    ]
    master_df = read_table(
        spark, write_tables(tmp_path / "in", master_urls=rows), "master_urls"
    )
    # The fake model's replies are always too short, which forces a second attempt.
    model = LanguageModel(lambda *_: "No", calls_per_second=1000)
    empty_replies_df = make_df(spark, "model_replies", [])
    with scans_of(spark, tmp_path / "in") as scans:
        replies_df = generate_replies(
            master_df,
            empty_replies_df,
            ["title"],
            model,
            str(tmp_path / "store"),
            Shop(),
        )
    urls = [row["url"] for row in rows[:3]]
    assert_rows(
        replies_df.select("url", "attempt"),
        [(url, attempt) for url in urls for attempt in (1, 2)],
    )
    assert len(scans) == 1
