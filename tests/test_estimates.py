"""Compare sketch estimates with exact results and evaluate models on held-out data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from serpsmith.plans import search, search_sql, speed, speed_sql, traffic, traffic_sql
from tests.helpers import (
    assert_rows,
    at,
    make_event,
    load,
    records,
    run_sql,
    make_search_row,
    write_tables,
)


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def pair_with_exact_rows(
    estimates_df, exact_sql: str, data_dir: str
) -> list[tuple[object, dict]]:
    """Pair each estimate (the last column) with its exact row, using all other columns as the join key."""
    *key_cols, estimate_col = estimates_df.columns
    exact_by_key = {
        tuple(row[name] for name in key_cols): row
        for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    estimates_by_key = {
        tuple(row[name] for name in key_cols): row[estimate_col]
        for row in records(estimates_df)
    }
    assert estimates_by_key.keys() == exact_by_key.keys()
    return [(estimates_by_key[key], exact_by_key[key]) for key in exact_by_key]


def test_approx_rolling_users_are_within_tolerance(spark, data_dir):
    estimates_df = traffic.rolling_users_approx(spark, data_dir)
    for estimate, exact in pair_with_exact_rows(
        estimates_df, traffic_sql.ROLLING_USERS_EXACT_SQL, data_dir
    ):
        assert estimate == pytest.approx(exact["users"], rel=0.05, abs=2)


def test_approx_rolling_percentiles_are_within_bounds(spark, data_dir):
    estimates_df = speed.rolling_vitals_approx(spark, data_dir)
    for estimate, exact in pair_with_exact_rows(
        estimates_df, speed_sql.ROLLING_VITALS_BOUNDS_SQL, data_dir
    ):
        assert exact["p73"] <= estimate <= exact["p77"]


def test_ctr_model_outperforms_overall_ctr_baseline(spark, large):
    predictions = records(search.expected_ctr_model(spark, large))
    facts_sql = (
        f"FROM {search_sql.ECOMMERCE_FACTS} WHERE impressions > 0 AND search_date"
    )
    baseline_ctr = run_sql(
        f"SELECT {search_sql.CTR_SQL} {facts_sql} < '2026-05-04'", large
    )[0][0].as_py()
    holdout_ids = run_sql(f"SELECT row_id {facts_sql} >= '2026-05-04'", large)[
        "row_id"
    ].to_pylist()
    assert sorted(row["row_id"] for row in predictions) == sorted(holdout_ids)
    clicks, impressions, expected_ctr, click_gap = (
        np.array([row[name] for row in predictions])
        for name in ("url_clicks", "impressions", "expected_ctr", "click_gap")
    )

    def log_loss(predicted_ctr) -> float:
        return -(
            clicks * np.log(predicted_ctr)
            + (impressions - clicks) * np.log1p(-predicted_ctr)
        ).sum()

    assert log_loss(expected_ctr) <= 0.95 * log_loss(baseline_ctr)
    assert click_gap == pytest.approx(clicks - expected_ctr * impressions)
    assert_rows(search.expected_ctr_model(spark, large), predictions)


def test_ctr_model_handles_empty_or_minimal_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        search_daily=[make_search_row(1, "/new", search_query=None, avg_position=1e9)],
    )
    assert search.expected_ctr_model(spark, data_dir).isEmpty()
    write_tables(
        tmp_path,
        search_daily=[
            make_search_row(2, search_date=at(0, "2026-01-01").date(), url_clicks=0)
        ],
    )
    (row,) = records(search.expected_ctr_model(spark, data_dir))
    assert 0 < row["expected_ctr"] < 0.1


def test_checkout_model_ranks_held_out_sessions(spark, large):
    predictions = records(traffic.checkout_completion_model(spark, large))
    completed_probs, abandoned_probs = (
        np.array(
            [
                row["completion_probability"]
                for row in predictions
                if row["completed"] is label
            ]
        )
        for label in (True, False)
    )
    roc_auc = (np.sign(completed_probs[:, None] - abandoned_probs).mean() + 1) / 2
    assert len(predictions) >= 1000 and roc_auc >= 0.62
    assert_rows(traffic.checkout_completion_model(spark, large), predictions)


def test_checkout_model_handles_empty_or_minimal_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        web_events=[
            make_event(1, at(), "purchase"),
            make_event(2, at(), "begin_checkout"),
        ],
    )
    assert traffic.checkout_completion_model(spark, data_dir).isEmpty()
    write_tables(
        tmp_path,
        web_events=[make_event(3, at(0, "2026-01-01"), "begin_checkout", device=None)],
    )
    (row,) = records(traffic.checkout_completion_model(spark, data_dir))
    assert not row["completed"] and 0 < row["completion_probability"] < 0.5


def test_clustering_detects_bot_missed_by_rule_based_signals(
    spark, data_root, tmp_path
):
    # This synthetic bot shares no device, browser, source or country signal with the known bot.
    bot_attrs = {
        "device": "tablet",
        "browser": "Lynx",
        "traffic_source": "spam.example",
        "country": "ES",
    }
    rng = random.Random(1)
    bot_events = [
        make_event(
            -2 * user_id - step,
            at(rng.random()),
            event_name,
            user_id=-user_id,
            **bot_attrs,
        )
        for user_id in range(1, 401)
        for step, event_name in enumerate(["first_visit", "page_view"])
    ]
    data_dir = write_tables(
        tmp_path, web_events=load(str(data_root / "sf0.01"), "web_events") + bot_events
    )
    clusters = records(traffic.traffic_clusters(spark, data_dir))
    bot_flags = run_sql(traffic_sql.BOT_SESSION_FLAGS_SQL, data_dir)[
        "is_bot"
    ].to_pylist()
    assert sum(cluster["session_count"] for cluster in clusters) == len(bot_flags)

    bot_clusters = [cluster for cluster in clusters if cluster["robot_like"]]
    (injected_cluster,) = [
        cluster for cluster in bot_clusters if cluster["browser"] == "Lynx"
    ]
    assert 400 <= injected_cluster["unflagged_sessions"] <= 440
    assert sum(
        cluster["session_count"] - cluster["unflagged_sessions"]
        for cluster in bot_clusters
    ) >= 0.95 * sum(bot_flags)
    assert all(cluster["conversion_rate"] == 0 for cluster in bot_clusters)
    assert_rows(traffic.traffic_clusters(spark, data_dir), clusters)
