from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrameWriter

from serpsmith.plans.monitoring import Dashboard, site_audit_scorecard
from serpsmith.settings import DEFAULT_SETTINGS
from tests.helpers import (
    SITE_URL,
    assert_rows,
    at,
    column,
    make_event,
    make_df,
    make_search_row,
)


def test_midday_refresh_does_not_drop_late_arriving_rows(spark, tmp_path, monkeypatch):
    timestamps = [at(3600 * hour, "2026-05-24") for hour in (1, 6, 6, 7, 30)]
    events = [
        make_event(event_id, ts, "view_item") for event_id, ts in enumerate(timestamps)
    ]
    search_rows = [
        make_search_row(n, search_query=str(n), exported_at=ts)
        for n, ts in enumerate(timestamps)
    ]
    watchlist_df = make_df(
        spark, "watchlist", [{"kind": "url", "watched": f"{SITE_URL}/es/"}]
    )
    partial_inputs = make_df(spark, "web_events", events[:2]), make_df(
        spark, "search_daily", search_rows[:1]
    )
    Dashboard(spark, str(tmp_path), DEFAULT_SETTINGS).refresh(
        date(2026, 5, 24), *partial_inputs, watchlist_df
    )

    dashboard = Dashboard(spark, str(tmp_path), DEFAULT_SETTINGS)
    loaded_batches = []
    original_load = dashboard.event_store.load
    monkeypatch.setattr(
        dashboard.event_store,
        "load",
        lambda df: (loaded_batches.append(df), original_load(df)),
    )
    full_inputs = make_df(spark, "web_events", events), make_df(
        spark, "search_daily", search_rows
    )
    dashboard.refresh(date(2026, 5, 31), *full_inputs, watchlist_df)

    assert column(loaded_batches[0], "event_id", "event_id") == [1, 2, 3, 4]
    assert column(dashboard.event_store.events.read(), "event_id", "event_id") == [
        0,
        1,
        2,
        3,
        4,
    ]
    metrics_df = dashboard.reports.read().filter("metric IN ('item_views', 'clicks')")
    assert_rows(
        metrics_df.selectExpr("day(report_date)", "metric", "current_value"),
        [
            (24, "item_views", 2),
            (24, "clicks", 1),
            (31, "item_views", 5),
            (31, "clicks", 5),
        ],
    )


def test_scorecard_scans_html_column_once(spark, data_root, monkeypatch):
    scans = []
    original_parquet = DataFrameWriter.parquet

    def record_scans_and_write(writer: DataFrameWriter, path: str) -> None:
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        scans.extend(
            line for line in plan.splitlines() if "FileScan" in line and "html#" in line
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
    assert (
        site_audit_scorecard(spark, str(data_root / "sf0.001")).count() > 0
        and len(scans) == 1
    )
