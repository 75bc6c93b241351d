"""Tests for reusing a work directory: out-of-order stages, repeated publishing, purges and manual edits."""

from __future__ import annotations

from pathlib import Path

import pytest

from serpsmith import cli
from serpsmith.plans import metadata
from serpsmith.plans.metadata_job import VALIDATION_STAGES, REPAIR_STAGES, MetadataJob
from serpsmith.settings import Shop
from serpsmith.sources.change_sets import read_change_set
from serpsmith.sources.csv_files import read_csv
from tests.helpers import (
    SHORT_SUFFIX,
    assert_rows,
    column,
    make_master_row,
    make_resource,
    write_tables,
)

RESOURCE_FIELDS_XML = (
    '<name><language id="1">Nombre</language></name><meta_title/><meta_description/>'
)


@pytest.fixture
def data(spark, tmp_path) -> str:
    master_rows = [
        make_master_row(1, title="Mar adentro", issue="title_too_short"),
        make_master_row(2, title="x" * 70, issue="title_too_long"),
        make_master_row(
            3, "/es/outlet/3-libro.html", title="Tierra firme", issue="title_too_short"
        ),
        make_master_row(4, issue="missing_title"),
        make_master_row(5, "/es/5-arte", url_type="category"),
    ]
    resources = [
        make_resource(resource_id, RESOURCE_FIELDS_XML) for resource_id in range(1, 5)
    ]
    return write_tables(
        tmp_path,
        master_urls=master_rows,
        cms_resources=resources,
        model_replies=[],
        crawl_issues=[],
    )


@pytest.fixture
def job(spark, data) -> MetadataJob:
    inputs = metadata.read_inputs(spark, data, "saved_master", "resources", "replies")
    return MetadataJob(spark, f"{data}/work", inputs, Shop())


def test_out_of_order_stage_is_rerun_and_counted_once(job):
    job.generate_titles()
    job.backfill_titles(pilot=True)
    assert job.remaining_stages() == [*REPAIR_STAGES, *VALIDATION_STAGES]
    job.run()
    assert column(job.current_master(), "title_action") == [
        "extended",
        "ai_failed",
        "extended",
        "manual_review",
        "",
    ]
    job.run("category_generation")
    counts_df = job.outcome_counts().filter(
        "stage IN ('backfill', 'backfill_pilot', 'category_generation')"
    )
    assert_rows(
        counts_df, [("backfill", "fetched", 1), ("category_generation", "no_label", 1)]
    )
    job.run("title_generation")
    assert job.remaining_stages() == [
        "description_fill",
        "category_generation",
        *VALIDATION_STAGES,
    ]


def test_catalog_update_applies_all_changes_after_repeated_publish(job):
    job.repair_titles()
    job.publish(live=True)
    job.publish(live=True)
    assert job.change_sets.unused_paths() == []
    job.run("catalog_update", live=True)
    assert_rows(
        job.published_texts().select("catalog_title"),
        [(f"Mar adentro{SHORT_SUFFIX}",), (f"Tierra firme{SHORT_SUFFIX}",)],
    )


def test_publish_respects_purge_and_manual_edits(spark, data, job, tmp_path, capsys):
    dir_args = ["--data", data, "--work", job.work_dir]
    for job_name in ("metadata_resume_run", "stage_outcome_counts", "publish_live"):
        cli.main(["run", job_name, *dir_args])
    assert job.change_sets.latest() is None and set(
        column(job.current_master(), "status")
    ) == {"pending"}

    cli.main(["metadata", *dir_args, "--export"])
    (exported_csv,) = Path(capsys.readouterr().out.splitlines()[-1]).glob("*.csv")
    (tmp_path / "edited.csv").write_text(
        exported_csv.read_text().replace(f"Mar adentro{SHORT_SUFFIX}", "By an editor")
    )
    cli.main(["run", "url_pattern_purge", *dir_args, "--pattern", "/es/", "--dry-run"])
    cli.main(["run", "url_pattern_purge", *dir_args, "--pattern", "/outlet/"])
    assert column(job.current_master(), "seq") == [1, 2, 4, 5]

    cli.main(
        [
            "metadata",
            *dir_args,
            "--master-csv",
            str(tmp_path / "edited.csv"),
            "--live",
            "--sample-size",
            "0",
        ]
    )
    changes_df = read_change_set(spark, job.change_sets.path())
    assert_rows(changes_df.select("resource_id", "new_title"), [(1, "By an editor")])
    assert read_csv(spark, f"{job.reviews.path()}/sample").isEmpty()


def test_cli_rejects_unsupported_job_option(data):
    with pytest.raises(SystemExit, match="no option pilot"):
        cli.main(["run", "funnel_steps", "--data", data, "--pilot"])


def test_master_build_preserves_order_for_extreme_line_numbers(spark, tmp_path):
    issue_rows = [
        ("meta_description_missing", -(2**63), "/c"),
        ("page_titles_missing", 2**60, "/b"),
    ]
    issue_rows += [
        ("page_titles_missing", 7, "/z"),
        ("meta_description_missing", 2**63 - 1, "/a"),
    ]
    issues = [
        dict(zip(("export_name", "line_no", "address"), row)) for row in issue_rows
    ]
    master_df = metadata.crawl_master_build(
        spark, write_tables(tmp_path, crawl_issues=issues, nav_menus=[])
    )
    assert column(master_df, "url") == ["/z", "/b", "/c", "/a"]
