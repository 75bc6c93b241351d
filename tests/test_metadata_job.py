from __future__ import annotations

import logging
from collections import Counter

import pytest
from pyspark import TaskContext

from serpsmith.plans import metadata
from serpsmith.plans.metadata_job import (
    VALIDATION_STAGES,
    LIVE_STAGES,
    REPAIR_STAGES,
    JobInputs,
    MetadataJob,
)
from serpsmith.settings import Shop
from serpsmith.sources import filesystem
from serpsmith.sources.change_sets import read_change_set
from serpsmith.sources.csv_files import read_csv, read_master_csv
from tests.brute_force import shop
from tests.helpers import assert_rows, column, make_df, load, make_master_row, records


def read_job_outputs(spark, work_dir: str) -> dict:
    job = MetadataJob(spark, work_dir, JobInputs(), Shop())
    return {
        "lookup": job.lookup.read(),
        "master": job.current_master(),
        "sample": read_csv(spark, f"{job.reviews.path()}/sample"),
        "successes": read_csv(spark, f"{job.logs.path()}/success"),
        "errors": read_csv(spark, f"{job.logs.path()}/errors"),
        "changes": read_change_set(spark, job.change_sets.path()),
        "catalog": job.current_catalog(),
        "report": job.outcome_counts(),
    }


def test_new_master_matches_brute_force(spark, data_dir, tmp_path):
    expected = shop.build_master(data_dir)
    master_df = metadata.crawl_master_build(spark, data_dir, work_dir=str(tmp_path))
    assert_rows(master_df.drop("seq"), expected)
    assert column(master_df, "url") == [row["url"] for row in expected]
    export_path = MetadataJob(
        spark, str(tmp_path), JobInputs(), Shop()
    ).master_exports.path()
    assert_rows(
        read_master_csv(spark, export_path),
        [row | {"seq": row["seq"] + 1} for row in expected],
    )


def test_full_run_matches_brute_force(spark, data_dir):
    expected, _ = shop.run_full_pipeline(shop.build_master(data_dir), data_dir)
    assert_rows(metadata.metadata_full_run(spark, data_dir, live=True), expected)


def test_resumed_run_and_report_match_brute_force(spark, data_dir, tmp_path):
    expected, counts = shop.run_full_pipeline(load(data_dir, "master_urls"), data_dir)
    report = [(*key, count) for key, count in counts.items()]
    assert_rows(
        metadata.metadata_resume_run(
            spark, data_dir, work_dir=str(tmp_path), live=True
        ),
        expected,
    )
    assert_rows(read_job_outputs(spark, str(tmp_path))["report"], report)
    assert_rows(metadata.stage_outcome_counts(spark, data_dir, live=True), report)


def test_run_interrupted_at_every_commit_matches_uninterrupted_run(
    spark, data_root, tmp_path, monkeypatch
):
    input_dir = str(data_root / "sf0.001")
    baseline_dir = str(tmp_path / "smooth")
    interrupted_dir = str(tmp_path / "broken")
    expected = records(
        metadata.metadata_full_run(spark, input_dir, work_dir=baseline_dir, live=True)
    )

    original_create_text = filesystem.create_text
    interrupted_commits = set()

    def commit_on_second_try(session, path, text):
        commit_key = (
            path.split("/_commits")[0],
            text.split('"label": ')[1].split(",")[0],
        )
        if commit_key not in interrupted_commits:
            interrupted_commits.add(commit_key)
            raise InterruptedError
        original_create_text(session, path, text)

    monkeypatch.setattr(filesystem, "create_text", commit_on_second_try)
    result = None
    while result is None:
        try:
            result = metadata.metadata_full_run(
                spark, input_dir, work_dir=interrupted_dir, live=True
            )
        except InterruptedError:
            continue
    assert len(interrupted_commits) > 12
    assert_rows(result, expected)
    baseline_outputs = read_job_outputs(spark, baseline_dir)
    for name, output_df in read_job_outputs(spark, interrupted_dir).items():
        assert_rows(output_df, records(baseline_outputs[name]))


def test_task_retries_do_not_duplicate_rows_or_counts(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("this task's executor is lost")

    master_df = make_df(
        spark,
        "master_urls",
        [
            make_master_row(seq, title="Mar", issue="title_too_short")
            for seq in range(40)
        ],
    )
    inputs = JobInputs(saved_master=master_df.mapInArrow(fail_once, master_df.schema))
    job = MetadataJob(spark, str(tmp_path), inputs, Shop())
    assert column(job.repair_titles(), "seq") == list(range(40))
    assert job.counts["title_repair"] == {
        "fixed": 40,
        "needs_ai": 0,
        "manual_review": 0,
    }


def test_rerun_on_completed_master_publishes_no_changes(spark, data_root, tmp_path):
    inputs = metadata.read_inputs(
        spark, str(data_root / "sf0.001"), "saved_master", "resources", "replies"
    )
    first_job = MetadataJob(spark, str(tmp_path / "first"), inputs, Shop())
    first_job.run()
    assert first_job.change_sets.latest() is None
    assert first_job.remaining_stages(live=True) == list(LIVE_STAGES)
    with pytest.raises(ValueError, match="live mode"):
        first_job.run("publish")
    first_job.run(live=True)

    rerun_inputs = JobInputs(
        saved_master=first_job.current_master(),
        resources=inputs.resources,
        replies=inputs.replies,
    )
    second_job = MetadataJob(spark, str(tmp_path / "second"), rerun_inputs, Shop())
    second_job.run(live=True)
    assert_rows(second_job.current_master(), records(first_job.current_master()))
    assert read_change_set(spark, second_job.change_sets.path()).isEmpty()


def test_recrawl_merge_resets_completed_stages(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.001")
    work_dir = str(tmp_path)
    job = MetadataJob(spark, work_dir, JobInputs(), Shop())
    metadata.metadata_resume_run(spark, input_dir, work_dir=work_dir, live=True)
    assert job.remaining_stages(live=True) == []
    metadata.recrawl_master_merge(spark, input_dir, work_dir=work_dir)
    assert job.remaining_stages(live=True) == [
        *REPAIR_STAGES,
        *VALIDATION_STAGES,
        *LIVE_STAGES,
    ]


def test_validation_returns_result_and_writes_review_files(spark, tmp_path, caplog):
    master_rows = [
        make_master_row(
            seq, new_title="x" * (29 + seq % 2), title_action="trimmed" * (seq < 10)
        )
        for seq in range(99, -1, -1)
    ]
    inputs = JobInputs(
        saved_master=make_df(spark, "master_urls", [make_master_row(-1), *master_rows])
    )
    job = MetadataJob(spark, str(tmp_path), inputs, Shop())
    with caplog.at_level(logging.INFO, "serpsmith"):
        result = job.validate()
    assert (result.passed, result.failed, result.ok) == (50, 50, False)
    assert "validation failed" in caplog.text
    assert job.masters.latest() is None

    sample, failures, action_counts = (
        records(read_csv(spark, f"{job.reviews.path()}/{name}"))
        for name in ("sample", "first_failures", "action_counts")
    )
    assert [int(row["seq"]) for row in sample] == list(range(50))
    assert set(sample[0]) == {*master_rows[0], "validation_ok", "validation_notes"}
    assert [int(row["seq"]) for row in failures] == list(range(0, 40, 2))
    assert Counter(row["validation_notes"] for row in failures) == {
        "title too short (29c)": 20
    }
    assert {
        (row["field_name"], row["action"] or "", row["row_count"])
        for row in action_counts
    } == {
        ("title_action", "trimmed", "10"),
        ("title_action", "", "90"),
        ("meta_action", "", "100"),
    }


def test_stage_error_names_missing_input(spark, tmp_path):
    with pytest.raises(ValueError, match="saved_master"):
        MetadataJob(spark, str(tmp_path), JobInputs(), Shop()).run("title_repair")
