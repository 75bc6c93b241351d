"""Scalability tests for skew handling, distributed ranking and query plan efficiency."""

from __future__ import annotations

import random
import re
import statistics
from itertools import accumulate
from math import ceil

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serpsmith.operators import (
    catalog,
    funnel,
    markup,
    ordering,
    publishing,
    repair,
    sessions,
    skew,
)
from serpsmith.plans import metadata, pages, search, speed, traffic
from serpsmith.settings import DEFAULT_SETTINGS, Shop
from serpsmith.sources import tables
from serpsmith.sources.tables import read_table
from tests.helpers import assert_rows, records, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
JOBS_WITH_JOINS = [
    metadata.crawl_master_build,
    metadata.title_backfill,
    metadata.publish_dry_run,
    pages.duplicate_metadata,
    pages.hreflang_audit,
    pages.redirect_resolution,
    pages.click_depth,
    search.tracked_query_report,
    speed.field_vitals_p75,
    speed.lab_matrix,
    speed.lab_field_gap,
    speed.speed_audit,
]


def get_explain_output(df: DataFrame, capsys) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        df.explain()
    return capsys.readouterr().out


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, which lists a reused shuffle only once."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_is_correct_and_balanced_with_hot_and_null_keys(spark, how):
    skewed_df = spark.range(600_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS key"
    )
    lookup_df = (
        spark.range(0, 600_000, 2).groupBy(F.col("id").cast("int").alias("key")).count()
    )

    def compute_checksum(df: DataFrame):
        return df.select(
            F.count("*"), F.bit_xor(F.xxhash64(*sorted(df.columns)))
        ).first()

    with session_settings(spark, NO_COALESCE_CONF):
        salted_df = skew.join_lookup(
            skewed_df, lookup_df, ["key"], how, spread_by=["id"]
        )
        partition_sizes = [
            row["count"]
            for row in salted_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert compute_checksum(salted_df) == compute_checksum(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize("job", JOBS_WITH_JOINS, ids=lambda job: job.__name__)
def test_large_data_code_paths_return_same_rows(spark, small, monkeypatch, job):
    expected = records(job(spark, small))
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 1)
    monkeypatch.setattr(ordering, "VALUES_PER_TASK", 2)
    monkeypatch.setattr(tables, "SPLIT_BYTES", 0)
    monkeypatch.setattr(tables, "MAX_REFETCHED_URLS", 2)
    with session_settings(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_rows(job(spark, small), expected)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name", ["backfill", "publication", "speed audit", "verification"]
)
def test_documents_are_pruned_before_parsing(spark, small, capsys, name):
    master_df = read_table(spark, small, "master_urls")
    resources_df = tables.read_resources(spark, small)
    build_df, parse_pattern = {
        "backfill": (
            lambda: catalog.backfill_titles(master_df, resources_df, Shop()),
            r"read_resource\(",
        ),
        "publication": (
            lambda: publishing.plan_publication(master_df, resources_df, Shop()),
            r"read_resource\(",
        ),
        "speed audit": (
            lambda: speed.speed_audit(spark, small),
            r"regexp_extract.*html#",
        ),
        "verification": (
            lambda: pages.publish_verification(spark, small),
            r"regexp_extract.*html#",
        ),
    }[name]
    *downstream_parts, upstream_plan = re.split(
        parse_pattern, get_explain_output(build_df(), capsys)
    )
    assert downstream_parts and "LeftSemi" in upstream_plan.split("FileScan")[0]


@pytest.mark.parametrize(
    "busy_from", [10**9, 10], ids=["no user is busy", "some users are busy"]
)
@pytest.mark.parametrize(
    "job",
    [traffic.web_sessions, traffic.ecommerce_kpis, traffic.traffic_breakdown],
    ids=lambda job: job.__name__,
)
def test_session_jobs_scan_events_once(spark, small, monkeypatch, job, busy_from):
    monkeypatch.setattr(sessions, "BUSY_USER_EVENTS", busy_from)
    assert get_executed_plan(job(spark, small)).count("FileScan") == 1


@pytest.mark.parametrize(
    "broadcast_limit", ["10MB", "-1"], ids=["small tables", "large tables"]
)
@pytest.mark.parametrize("name", ["abandonment", "checkouts"])
def test_funnel_ordering_adds_no_extra_scan(
    spark, small, monkeypatch, name, broadcast_limit
):
    monkeypatch.setattr(sessions, "BUSY_USER_EVENTS", 10)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        spans_df = sessions.build_session_spans(
            read_table(spark, small, "web_events"),
            DEFAULT_SETTINGS,
            ["device"],
            funnel_order=True,
        )
        result_df = (
            funnel.compute_session_funnel(spans_df)
            if name == "abandonment"
            else funnel.get_started_checkouts(spans_df, ["device"])
        )
        assert get_executed_plan(result_df).count("FileScan") == 1


def test_only_preaggregated_spans_are_reshuffled(spark, small, monkeypatch):
    monkeypatch.setattr(sessions, "BUSY_USER_EVENTS", 10)
    downstream_plan, upstream_plan = get_executed_plan(
        traffic.web_sessions(spark, small)
    ).split("Union")
    assert (
        "Exchange" not in downstream_plan and upstream_plan.count("ReusedExchange") == 1
    )


def test_hot_key_rows_are_spread_across_all_partitions(spark):
    events_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id + 10) AS user_id"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        regular_df, hot_df = skew.repartition_and_split_hot_keys(
            events_df, "user_id", skew.find_hot_keys(events_df, ["user_id"], 100), "id"
        )
        partition_counts = (
            hot_df.groupBy(F.spark_partition_id(), "user_id").count().collect()
        )
    assert regular_df.count() == 60_000 and {
        row["user_id"] for row in partition_counts
    } == {7}
    assert (
        sum(row["count"] for row in partition_counts) == 30_000
        and max(row["count"] for row in partition_counts) < 30_000 / 7
    )


@pytest.mark.usefixtures("no_broadcast")
def test_routed_proposals_are_materialized(spark, small, capsys):
    master_df = read_table(spark, small, "master_urls")
    resources_df = tables.read_resources(spark, small)
    plan = get_explain_output(
        publishing.plan_publication(master_df, resources_df, Shop()), capsys
    )
    assert (
        "routed-" in plan and "master_urls" not in plan and "regexp_extract" not in plan
    )


def test_running_totals_carry_across_range_partitions(spark):
    rows = [
        (group, position, position % 7)
        for group, size in (("big", 3_000), (None, 40))
        for position in range(size)
    ]
    expected = []
    for group in ("big", None):
        group_rows = [row for row in rows if row[0] == group][::-1]
        running_totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group_rows, running_totals)
        ]
    df = spark.createDataFrame(rows, "group string, place int, amount int")
    with session_settings(spark, NO_COALESCE_CONF):
        result_df = ordering.add_running_totals(
            df, [F.desc("place")], ["group"], so_far=F.col("amount")
        )
        assert_rows(result_df, expected)


@pytest.mark.parametrize("values_per_task", [10**6, 10, 0])
def test_percentiles_are_exact_on_both_code_paths(spark, monkeypatch, values_per_task):
    monkeypatch.setattr(ordering, "VALUES_PER_TASK", values_per_task)
    rng = random.Random(5)
    groups = {
        size: sorted(rng.randrange(900) / 8 for _ in range(size))
        for size in (1, 2, 3, 4, 5, 8, 2_000)
    }
    rows = [
        (size, value)
        for size, values in groups.items()
        for value in [*values, None, float("nan")]
    ]
    df = spark.createDataFrame([*rows, (None, None)], "size int, value double")
    with session_settings(spark, NO_COALESCE_CONF):
        assert_rows(
            ordering.exact_percentile(df, ["size"], "value", 0.75),
            [
                (None, 0, None),
                *(
                    (size, size, values[ceil(size * 0.75) - 1])
                    for size, values in groups.items()
                ),
            ],
        )
        assert_rows(
            ordering.exact_median(df, ["size"], "value"),
            [
                (None, 0, None),
                *(
                    (size, size, statistics.median(values))
                    for size, values in groups.items()
                ),
            ],
        )


def test_rule_stages_use_no_shuffles_or_python_udfs(spark, small, capsys):
    for stage in (
        repair.repair_titles,
        repair.repair_descriptions,
        repair.fill_descriptions,
    ):
        plan = get_explain_output(
            stage(read_table(spark, small, "master_urls"), Shop()), capsys
        )
        assert "Exchange" not in plan and "Python" not in plan


def test_html_is_parsed_once_before_single_shuffle(spark, small, capsys):
    plan = get_explain_output(
        markup.audit_markup(
            markup.extract_markup(read_table(spark, small, "site_pages"), Shop())
        ),
        capsys,
    )
    assert re.findall("Exchange|ArrowEvalPython|FileScan", plan) == [
        "Exchange",
        "ArrowEvalPython",
        "FileScan",
    ]


def test_search_filters_and_window_limits_are_pushed_down(spark, small, capsys):
    plan = get_explain_output(search.best_positions(spark, small), capsys)
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan)[1]
    assert (
        "EqualTo(search_type,web)" in pushed_filters
        and "GreaterThanOrEqual(search_date,2026-05-04)" in pushed_filters
    )
    assert "row_number(), 1, Partial" in plan and "row_number(), 100, Partial" in plan


def test_session_scan_prunes_unused_columns(spark, small, capsys):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_explain_output(traffic.funnel_steps(spark, small), capsys),
    )
    columns = {field.split(":")[0] for schema in schemas for field in schema.split(",")}
    assert columns == {"event_id", "event_ts", "user_id", "event_name", "page_url"}


@pytest.mark.parametrize(
    "job",
    [search.click_concentration, search.repair_priority],
    ids=lambda job: job.__name__,
)
def test_global_ranks_shuffle_only_range_totals_to_single_partition(
    spark, small, capsys, job
):
    lines = get_explain_output(job(spark, small), capsys).splitlines()
    exchange_inputs = [
        next_line
        for line, next_line in zip(lines, lines[1:])
        if "Exchange SinglePartition" in line
    ]
    assert exchange_inputs and all(
        "HashAggregate(keys=[_part" in line for line in exchange_inputs
    )
