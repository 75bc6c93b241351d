"""Entry points that run the metadata job and its stages on a directory of tables.

Stages after the first read the saved ``master_urls`` table, or the latest master version in
``work_dir`` if one exists. See :mod:`serpsmith.plans.metadata_job` for the output layout.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serpsmith.functions import urls
from serpsmith.functions.text import null_to_empty
from serpsmith.operators import (
    master,
    menus,
    pages,
    prompts,
    publishing,
    purge,
    replies,
    validation,
)
from serpsmith.operators.worklists import filter_by_issue, build_worklist
from serpsmith.plans.metadata_job import REVIEW_SAMPLE_SIZE, JobInputs, MetadataJob
from serpsmith.settings import DEFAULT_SETTINGS, Settings
from serpsmith.sources.csv_files import read_csv, read_issue_exports, read_master_csv
from serpsmith.sources.menu_files import read_menu_files
from serpsmith.sources.schemas import MASTER_TEXT_COLUMNS, TABLE_SCHEMAS
from serpsmith.sources.tables import read_fetches, read_resources, read_table
from serpsmith.sources.versioned import VersionedTable
from serpsmith.workspace import new_temp_path

log = logging.getLogger(__name__)

INPUT_TABLES = {
    "menus": "nav_menus",
    "issue_rows": "crawl_issues",
    "saved_master": "master_urls",
    "resources": "cms_resources",
    "replies": "model_replies",
}


def read_inputs(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    menus_dir: str | None = None,
    exports_dir: str | None = None,
) -> JobInputs:
    """Read the named metadata job inputs from the tables in ``data_dir``.

    If ``menus_dir`` is given, menus are read from its ``menu_<lang>.html`` files instead. If ``exports_dir``
    is given, issue rows are read from the crawler's CSV exports instead.
    """

    def read_input(name: str) -> DataFrame:
        if name == "resources":
            return read_resources(spark, data_dir)
        df = read_table(spark, data_dir, INPUT_TABLES[name])
        return master.issue_rows(df) if name == "issue_rows" else df

    file_inputs = {}
    if menus_dir:
        file_inputs["menus"] = read_menu_files(spark, menus_dir)
    if exports_dir:
        file_inputs["issue_rows"] = read_issue_exports(spark, exports_dir)
    return JobInputs(
        **file_inputs,
        **{name: read_input(name) for name in names if name not in file_inputs},
    )


def url_classification(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each distinct crawled URL with its page type, language, and lookup and catalog join keys."""
    urls_df = read_table(spark, data_dir, "crawl_issues").select(
        null_to_empty("address").alias("url")
    )
    return master.classify_urls(urls_df.distinct(), settings.shop)


def crawl_issue_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count URLs by page type and issue, with totals, to estimate the workload."""
    merged_df = master.merge_issue_rows(
        master.issue_rows(read_table(spark, data_dir, "crawl_issues"))
    )
    url_type = urls.url_type(urls.url_path("url"), settings.shop)
    return master.count_issues(merged_df.withColumn("url_type", url_type))


def label_templates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Render the template title and description for each category and place linked from the menus."""
    parsed_df = menus.parse_menus(
        read_table(spark, data_dir, "nav_menus"), settings.shop
    )
    return menus.render_label_templates(
        menus.build_label_lookup(menus.explode_menu_entries(parsed_df)), settings.shop
    )


def menu_label_lookup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    menus_dir: str | None = None,
) -> DataFrame:
    """Write the lookup table that maps each menu link to its category or place label, per language."""
    return _create_job(
        spark, data_dir, settings, work_dir, "menus", menus_dir=menus_dir
    ).build_lookup()


def crawl_master_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    menus_dir: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Merge the crawler's exports into a new, labelled master table and export it as CSV for editors."""
    files = {"menus_dir": menus_dir, "exports_dir": exports_dir}
    job = _create_job(
        spark, data_dir, settings, work_dir, "menus", "issue_rows", **files
    )
    job.build_lookup()
    master_df = job.build_master()
    job.export_master()
    return master_df.select("url", "seq", *MASTER_TEXT_COLUMNS[1:])


def master_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Export the master table as CSV and read it back as a later stage would, numbering rows by position."""
    return read_master_csv(
        spark,
        _create_job(
            spark, data_dir, settings, work_dir, "saved_master"
        ).export_master(),
    )


def stage_worklist(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    stages: Sequence[str] = (),
    issues: Sequence[str] = (),
) -> DataFrame:
    """Return the master rows that each stage would process if run now, optionally filtered by issue."""
    master_df = _create_job(
        spark, data_dir, settings, work_dir, "saved_master"
    ).current_master()
    worklist_df = build_worklist(
        filter_by_issue(master_df, issues) if issues else master_df,
        settings.shop,
        stages,
    )
    return worklist_df.select("stage", "seq", "url", "url_type", "issue")


def url_pattern_purge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    pattern: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Remove URLs containing ``pattern`` from the master table and write a copy of the exports without them.

    Later stages in ``work_dir`` read the purged master table. ``pattern`` defaults to the shop's blog marker.
    Returns the removed row counts per file. A dry run writes nothing.
    """
    pattern = settings.shop.blog_marker if pattern is None else pattern
    job = _create_job(spark, data_dir, settings, work_dir, "saved_master")
    purged_table = VersionedTable(
        spark, f"{job.work_dir}/purged_crawl_issues", TABLE_SCHEMAS["crawl_issues"]
    )
    exports_df = (
        purged_table.read()
        if purged_table.latest()
        else read_table(spark, data_dir, "crawl_issues")
    )
    master_df = job.current_master()
    if not dry_run:
        purged_table.write(purge.purge_urls(exports_df, "address", pattern), pattern)
        job.purge(pattern)

    export_counts_df = purge.count_purged(exports_df, "address", pattern, "export_name")
    report_df = (
        purge.count_purged(master_df, "url", pattern)
        .selectExpr("'master_urls' AS source_table", "'master_urls' AS file_name", "*")
        .union(export_counts_df.selectExpr("'crawl_issues'", "*"))
    )
    rows_removed, files_affected = report_df.agg(
        F.sum("rows_removed"), F.expr("count_if(rows_removed > 0)")
    ).first()
    log.info(
        "%d rows in %d files hold %r%s",
        rows_removed,
        files_affected,
        pattern,
        " (dry run)" if dry_run else "",
    )
    return report_df


def title_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    pilot: bool = False,
) -> DataFrame:
    """Backfill missing product titles with the catalog name. A pilot run processes only the first ten."""
    job = _create_job(spark, data_dir, settings, work_dir, "saved_master", "resources")
    return job.backfill_titles(pilot).selectExpr(
        "url", "title", "status", "coalesce(outcome, 'untouched') AS outcome"
    )


def title_length_repair(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply rule-based title length fixes, and flag the rest for the language model or manual review."""
    job = _create_job(spark, data_dir, settings, work_dir, "saved_master")
    return job.repair_titles().select("url", "new_title", "title_action")


def description_length_repair(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Fix descriptions that are too long or too short, or flag them for manual review."""
    job = _create_job(spark, data_dir, settings, work_dir, "saved_master")
    return job.repair_descriptions().select("url", "new_meta", "meta_action")


def missing_description_fill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Fill missing product and place descriptions from templates."""
    job = _create_job(spark, data_dir, settings, work_dir, "saved_master")
    return job.fill_descriptions().select("url", "new_meta", "meta_action")


def title_prompts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the model requests for titles that rules cannot shorten, and whether each has a reply."""
    inputs = read_inputs(spark, data_dir, "saved_master", "replies")
    return prompts.title_requests(inputs.saved_master, inputs.replies, settings.shop)


def category_prompts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the model requests for category titles and descriptions, and whether each has a reply."""
    inputs = read_inputs(spark, data_dir, "saved_master", "replies")
    return prompts.pair_requests(inputs.saved_master, inputs.replies, settings.shop)


def reply_parsing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse and validate every stored model reply to help diagnose generation failures."""
    validated_df = replies.validate_replies(
        read_table(spark, data_dir, "model_replies"), settings.shop
    )
    return validated_df.select(
        "reply_id", "task", "verdict", "parsed_title", "parsed_meta"
    )


def generated_titles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply model-generated titles to the master table for products whose titles cannot be trimmed."""
    job = _create_job(spark, data_dir, settings, work_dir, "saved_master", "replies")
    return job.generate_titles().select(
        "url", "new_title", "title_action", "attempt_used"
    )


def generated_category_metadata(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Apply model-generated titles and descriptions to labelled categories, falling back to templates."""
    job = _create_job(spark, data_dir, settings, work_dir, "saved_master", "replies")
    return job.generate_category_texts(dry_run).select(
        "url", "new_title", "new_meta", "title_action", "meta_action", "attempt_used"
    )


def metadata_validation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    sample_size: int = REVIEW_SAMPLE_SIZE,
) -> DataFrame:
    """Validate every proposal and write the sample and summaries for editors to review."""
    result = _create_job(
        spark, data_dir, settings, work_dir, "saved_master", sample_size=sample_size
    ).validate()
    return result.rows.select("url", "url_type", "validation_ok", "validation_notes")


def validation_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count passing and failing proposals per title and description action, to show which rules need work."""
    master_df = read_table(spark, data_dir, "master_urls")
    return validation.count_actions(validation.validate(master_df, settings.shop))


def review_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    sample_size: int = REVIEW_SAMPLE_SIZE,
) -> DataFrame:
    """Return the first ``sample_size`` proposals with their validation results, for review before publishing."""
    proposals_df = read_table(spark, data_dir, "master_urls").filter(
        master.has_proposal()
    )
    return validation.get_first_rows(
        validation.validate(proposals_df, settings.shop), sample_size
    )


def duplicate_proposals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find pages with duplicate proposed text, e.g. when trimming removes the words that distinguish editions."""
    master_df = read_table(spark, data_dir, "master_urls")
    return pages.find_duplicates(
        master_df.selectExpr(
            "url", "new_title AS title", "new_meta AS meta_description"
        )
    )


def publish_dry_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Show which resource each pending proposal would update, or why it cannot be published."""
    job = _create_job(spark, data_dir, settings, work_dir, "saved_master", "resources")
    return job.publish().select(
        "url",
        "url_type",
        "lang_id",
        "resource_id",
        "outcome",
        "title_preview",
        "meta_preview",
    )


def publish_live(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Publish the pending proposals and record the CMS responses in the master table.

    Without ``live`` this is a dry run, which returns only the pending proposals and leaves statuses unchanged.
    """
    job = _create_job(spark, data_dir, settings, work_dir, "saved_master", "resources")
    return job.publish(live).select("url", "status", "outcome")


def publish_logs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Perform a dry run and return the union of its success and error logs, with one message per row."""
    job = _create_job(spark, data_dir, settings, work_dir, "saved_master", "resources")
    job.publish()
    successes_df, errors_df = (
        read_csv(spark, f"{job.logs.path()}/{name}") for name in ("success", "errors")
    )
    return successes_df.unionByName(errors_df, allowMissingColumns=True).fillna(
        "", ["url", "url_type"]
    )


def change_set_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Export the pending proposals for a loader, merged into one update per resource and language."""
    job = _create_job(spark, data_dir, settings, work_dir, "saved_master", "resources")
    return job.export_changes(job.plan_publication(), dry_run)


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert the pending proposals into the catalog and return its texts, indicating which changed."""
    job = _create_job(spark, data_dir, settings, work_dir, "saved_master", "resources")
    before_df = job.current_catalog()
    after_df = job.update_catalog(publishing.build_change_set(job.plan_publication()))
    return publishing.compare_catalogs(before_df, after_df)


def metadata_full_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Run the full job: build the master table from a crawl, repair, generate, validate and, if ``live``, publish.

    Rerunning with the same ``work_dir`` resumes after the last completed stage. Use ``MetadataJob.run``
    to run a single stage.
    """
    job = _create_job(
        spark,
        data_dir,
        settings,
        work_dir,
        "menus",
        "issue_rows",
        "resources",
        "replies",
    )
    job.run(live=live)
    return _select_final_rows(job)


def metadata_resume_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Resume an interrupted, manually edited batch and publish if ``live``. Completed work is preserved."""
    job = _create_job(
        spark, data_dir, settings, work_dir, "saved_master", "resources", "replies"
    )
    job.run(live=live)
    return _select_final_rows(job)


def stage_outcome_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Run the remaining stages of a resumed batch, then return row counts per stage and outcome."""
    job = _create_job(
        spark, data_dir, settings, work_dir, "saved_master", "resources", "replies"
    )
    job.run(live=live)
    return job.outcome_counts()


def recrawl_master_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert a recrawl into the master table, preserving the work done on unchanged pages."""
    job = _create_job(spark, data_dir, settings, work_dir, "saved_master")
    comparison_df = job.merge_recrawl(
        pages.extract_metadata(read_fetches(spark, data_dir), settings.shop)
    )
    return comparison_df.select(
        "url",
        "change_kind",
        "issue",
        "title",
        "meta_description",
        *master.UNPROCESSED_DEFAULTS,
    )


def _create_job(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    work_dir: str | None,
    *names: str,
    sample_size: int = REVIEW_SAMPLE_SIZE,
    **files: str | None,
) -> MetadataJob:
    work_dir = work_dir or new_temp_path(spark, "metadata")
    return MetadataJob(
        spark,
        work_dir,
        read_inputs(spark, data_dir, *names, **files),
        settings.shop,
        sample_size,
    )


def _select_final_rows(job: MetadataJob) -> DataFrame:
    output_columns = [
        column for column in MASTER_TEXT_COLUMNS if column != "meta_description"
    ]
    validated_df = validation.validate(job.current_master(), job.shop)
    return validated_df.select(*output_columns, "validation_ok", "validation_notes")
