"""The metadata job, which turns menus and crawl exports into published titles and descriptions.

Each stage saves its output as a new version under the work directory, and its final write marks it as
complete. A job interrupted at any point can be resumed from the same directory::

    lookup/         label lookup table, partitioned by language
    master/         master table version after each stage
    master_csv/     master table export for editors (CSV)
    model_replies/  cache of all billed language model replies, keyed by prompt
    received/       those replies by page and attempt, as last used by the generation stages
    validated/      proposals with their validation results
    review/         sample, first failures and counts per action, for editors (CSV)
    plan/           publication plan
    logs/           success and error logs of dry and live runs (CSV)
    change_set/     update records for the CMS loader (JSON)
    catalog/        catalog with the accepted changes applied
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serpsmith.functions.issues import has_issue
from serpsmith.operators import (
    catalog,
    master,
    menus,
    publishing,
    repair,
    replies,
    validation,
)
from serpsmith.operators.generation import LanguageModel, generate_replies
from serpsmith.operators.ordering import latest_per_key
from serpsmith.operators.purge import contains_pattern, purge_urls
from serpsmith.settings import Shop
from serpsmith.sources.change_sets import read_change_set, write_change_set
from serpsmith.sources.csv_files import read_master_csv, write_csv, write_master_csv
from serpsmith.sources.schemas import EXPORT_ISSUES, MASTER_COLUMNS, TABLE_SCHEMAS
from serpsmith.sources.tables import empty_table
from serpsmith.sources.versioned import (
    PartitionedTable,
    Version,
    VersionedFolder,
    VersionedTable,
)
from serpsmith.workspace import materialize, write_with_metrics, write_concurrently

log = logging.getLogger(__name__)

BUILD_STAGES = ("lookup_build", "master_build")
REPAIR_STAGES = (
    "backfill",
    "title_repair",
    "description_repair",
    "title_generation",
    "description_fill",
    "category_generation",
)
VALIDATION_STAGES = ("validation", "dry_run")
LIVE_STAGES = ("publish", "catalog_update")
STAGES = BUILD_STAGES + REPAIR_STAGES + VALIDATION_STAGES + LIVE_STAGES

PILOT_SAMPLE_SIZE = 10
REVIEW_SAMPLE_SIZE = 50
MAX_FAILURES_SHOWN = 20

# A purged master version is labelled with this prefix followed by the pattern.
_PURGE_PREFIX = "purge "


@dataclass(frozen=True)
class JobInputs:
    """Input tables for the job. Only those read by the stages being run are required.

    A new batch starts from ``menus`` and ``issue_rows``; an interrupted batch resumes from ``saved_master``.
    If ``model`` is set, the generation stages first call it for any request missing from ``replies``.
    """

    menus: DataFrame | None = None
    issue_rows: DataFrame | None = None
    saved_master: DataFrame | None = None
    resources: DataFrame | None = None
    replies: DataFrame | None = None
    model: LanguageModel | None = None


@dataclass(frozen=True)
class ValidationResult:
    """Validated proposals with their pass and fail counts."""

    rows: DataFrame
    passed: int
    failed: int

    @property
    def ok(self) -> bool:
        return self.failed == 0


class MetadataJob:
    """Runs the stages on one batch of pages, end to end or individually.

    A stage that updates the master table returns the saved rows. It logs its metrics and stores them
    in ``counts``, keyed by stage name.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        inputs: JobInputs,
        shop: Shop,
        sample_size: int = REVIEW_SAMPLE_SIZE,
    ):
        self.spark = spark
        self.work_dir = work_dir
        self.inputs = inputs
        self.shop = shop
        self.sample_size = sample_size
        outcome_schema = f"{TABLE_SCHEMAS['master_urls']}, outcome string"
        validated_schema = f"{TABLE_SCHEMAS['master_urls']}, validation_notes string, validation_ok boolean"
        self.lookup = PartitionedTable(
            spark, f"{work_dir}/lookup", menus.LOOKUP_SCHEMA, "lang"
        )
        self.masters = VersionedTable(spark, f"{work_dir}/master", outcome_schema)
        self.validated = VersionedTable(
            spark, f"{work_dir}/validated", validated_schema
        )
        self.plans = VersionedTable(spark, f"{work_dir}/plan", outcome_schema)
        self.catalogs = VersionedTable(
            spark, f"{work_dir}/catalog", TABLE_SCHEMAS["cms_resources"]
        )
        self.received = PartitionedTable(
            spark, f"{work_dir}/received", TABLE_SCHEMAS["model_replies"], "task"
        )
        self.master_exports = VersionedFolder(spark, f"{work_dir}/master_csv")
        self.reviews = VersionedFolder(spark, f"{work_dir}/review")
        self.logs = VersionedFolder(spark, f"{work_dir}/logs")
        self.change_sets = VersionedFolder(spark, f"{work_dir}/change_set")
        self.counts: dict[str, dict[str, int]] = {}
        self._saved_plans: dict[int, DataFrame] = {}

    def run(self, stage: str | None = None, live: bool = False) -> None:
        """Run all remaining stages, or only ``stage`` if given, even if it has already completed.

        Without ``live`` the job stops after the dry run.
        """
        if stage in LIVE_STAGES and not live:
            raise ValueError(
                f"The stage {stage} changes the shop and runs only in live mode"
            )
        for name in [stage] if stage else self.remaining_stages(live):
            self._stage_method(name)()

    def remaining_stages(self, live: bool = False) -> list[str]:
        """Return the stages still to run. A stage is complete only if it ran after all upstream stages.

        A new crawl therefore invalidates the repairs, and a repair invalidates everything downstream. A purge or
        an import of manual edits invalidates validation and publishing, but not the repairs.
        """
        versions = self._versions_since_crawl()
        last_run = {version.label: version.number for version in versions}
        last_edit = max(
            (version.number for version in versions if version.label != "publish"),
            default=0,
        )
        upstream = dict(zip(REPAIR_STAGES[1:], REPAIR_STAGES))
        completed = {
            stage: last_run.get(stage, 0) > last_run.get(upstream.get(stage), 0)
            for stage in REPAIR_STAGES
        }
        completed["master_build"] = (
            bool(versions) or self.inputs.saved_master is not None
        )
        completed["lookup_build"] = completed["master_build"] or bool(
            self.lookup.latest()
        )
        # These outputs are labelled with the master version number they were derived from.
        for stage, output in (("validation", self.reviews), ("dry_run", self.logs)):
            completed[stage] = (
                bool(output_version := output.latest())
                and int(output_version.label) >= last_edit
            )
        completed["publish"] = last_run.get("publish", 0) > last_edit
        completed["catalog_update"] = not self._unapplied_change_sets()
        return [
            stage
            for stage in dropwhile(completed.get, STAGES)
            if live or stage not in LIVE_STAGES
        ]

    def current_master(self) -> DataFrame:
        """Return the latest master version, falling back to the ``saved_master`` input."""
        master_df = (
            self.masters.read()
            if self.masters.latest()
            else self._input("saved_master")
        )
        return master_df.select(*MASTER_COLUMNS)

    def current_catalog(self) -> DataFrame:
        """Return the catalog with all changes this job has applied."""
        return (
            self.catalogs.read() if self.catalogs.latest() else self._input("resources")
        )

    def build_lookup(self) -> DataFrame:
        """Write the label lookup table, partitioned by language, and warn about missing menus or menu lists."""
        language_codes = self.shop.language_codes

        def write_lookup(parsed_df: DataFrame) -> None:
            lookup_df = menus.build_label_lookup(menus.explode_menu_entries(parsed_df))
            sorted_df = lookup_df.sortWithinPartitions("lang", "menu_id", "entry_no")
            self.lookup.replace(language_codes, sorted_df)

        _, metrics = write_with_metrics(
            menus.parse_menus(self._input("menus"), self.shop),
            write_lookup,
            categories=F.expr("count_if(categories IS NULL)"),
            places=F.expr("count_if(places IS NULL)"),
            **_count_by_value("lang", language_codes),
        )
        list_ids = {
            "categories": self.shop.category_menu_id,
            "places": self.shop.place_menu_id,
        }
        for name, list_id in list_ids.items():
            if list_id and metrics[name]:
                log.warning("%d menus have no list with id %s", metrics[name], list_id)
        for code in language_codes:
            if not metrics[code]:
                log.warning(
                    "There is no menu for language %s, so its pages get no labels", code
                )
        return self.lookup.read()

    def build_master(self) -> DataFrame:
        """Write a new master table and log its URL counts by type and by issue."""
        df = master.build_master(
            self._without_purged(self._input("issue_rows")),
            self.lookup.read(),
            self.shop,
        )
        type_counts = _count_by_value("url_type", ("product", "category", "geo", "cms"))
        issue_counts = {
            code: F.count_if(has_issue(code)) for code in EXPORT_ISSUES.values()
        }
        saved_df = self._save_master("master_build", df, type_counts | issue_counts)
        for export_name, code in EXPORT_ISSUES.items():
            if not self.counts["master_build"][code]:
                log.warning("The export %s is absent or empty", export_name)
        return saved_df

    def export_master(self) -> str:
        """Export the master table as CSV for editors and return the output directory."""
        with self.master_exports.next_version() as version:
            write_master_csv(self.current_master(), self.master_exports.path(version))
        return self.master_exports.path(version)

    def import_master(self, path: str) -> DataFrame:
        """Import an edited CSV export as the new master version. Rows reset to ``pending`` are republished."""
        imported_df = self._without_purged(read_master_csv(self.spark, path))
        return self._save_master("import", imported_df, {"rows": F.count("*")})

    def purge(self, pattern: str) -> DataFrame:
        """Remove URLs containing ``pattern`` from the master table. Later crawls and imports also exclude them."""
        retained_df = purge_urls(self.current_master(), "url", pattern)
        return self._save_master(
            _PURGE_PREFIX + pattern, retained_df, {"kept": F.count("*")}
        )

    def purge_if_present(self, pattern: str) -> None:
        """Purge only if the work directory already has a master table with a URL containing ``pattern``."""
        if (
            self.masters.latest()
            and not self.current_master()
            .filter(contains_pattern("url", pattern))
            .isEmpty()
        ):
            self.purge(pattern)

    def merge_recrawl(self, pages_df: DataFrame) -> DataFrame:
        """Upsert recrawled page metadata into the master table and return every row with its ``change_kind``."""
        comparison_df = master.compare_with_recrawl(
            self.current_master(), pages_df, self.shop
        )
        comparison_df = materialize(comparison_df, "recrawl")
        self.masters.write(
            self._without_purged(master.merge_recrawl(comparison_df)), "recrawl"
        )
        return comparison_df

    def backfill_titles(self, pilot: bool = False) -> DataFrame:
        """Backfill missing product titles. A pilot run processes the first few and leaves the stage incomplete."""
        backfilled_df = catalog.backfill_titles(
            self.current_master(),
            self._input("resources"),
            self.shop,
            PILOT_SAMPLE_SIZE if pilot else None,
        )
        count_exprs = _count_by_value("outcome", ("fetched", "not_found", "error"))
        return self._save_master(
            "backfill_pilot" if pilot else "backfill", backfilled_df, count_exprs
        )

    def repair_titles(self) -> DataFrame:
        """Apply rule-based title fixes, and flag the rest for the model or manual review."""
        repaired_df = repair.repair_titles(self.current_master(), self.shop)
        return self._save_master(
            "title_repair", repaired_df, _repair_counts("needs_ai", "manual_review")
        )

    def repair_descriptions(self) -> DataFrame:
        """Apply rule-based description length fixes, and flag the rest for manual review."""
        repaired_df = repair.repair_descriptions(self.current_master(), self.shop)
        return self._save_master(
            "description_repair", repaired_df, _repair_counts("manual_review")
        )

    def generate_titles(self) -> DataFrame:
        """Apply model-generated titles to the rows flagged for the model."""
        replies_df = self._replies(replies.TITLE_TASK)
        generated_df = replies.apply_generated_titles(
            self.current_master(), replies_df, self.shop
        )
        count_exprs = _count_by_value("outcome", ("ai_generated", "ai_failed"))
        return self._save_master("title_generation", generated_df, count_exprs)

    def fill_descriptions(self) -> DataFrame:
        """Fill missing descriptions. They are derived from titles, so this runs after the title stages."""
        filled_df = repair.fill_descriptions(self.current_master(), self.shop)
        count_exprs = _count_by_value("outcome", ("generated", "manual_review"))
        return self._save_master("description_fill", filled_df, count_exprs)

    def generate_category_texts(self, dry_run: bool = False) -> DataFrame:
        """Generate the title and description for the page type configured for generation.

        A dry run previews the result using existing replies, without calling the model or saving anything.
        """
        replies_df = (
            self._known_replies() if dry_run else self._replies(replies.PAIR_TASK)
        )
        generated_df = replies.apply_generated_pairs(
            self.current_master(), replies_df, self.shop
        )
        if dry_run:
            return generated_df
        count_exprs = _count_by_value(
            "outcome", ("ai_seo", "ai_seo_fallback", "no_label")
        )
        return self._save_master("category_generation", generated_df, count_exprs)

    def validate(self) -> ValidationResult:
        """Validate all proposals and write review reports for editors. The master table is not modified."""
        proposals_df = self.current_master().filter(master.has_proposal())
        validated_df, metrics = write_with_metrics(
            validation.validate(proposals_df, self.shop),
            self.validated.write,
            passed=F.expr("count_if(validation_ok)"),
            failed=F.expr("count_if(NOT validation_ok)"),
        )
        review_tables = {
            "sample": validation.get_first_rows(validated_df, self.sample_size),
            "first_failures": validation.get_first_rows(
                validated_df.filter("NOT validation_ok"), MAX_FAILURES_SHOWN
            ),
            "action_counts": validation.count_actions(validated_df),
        }
        self._write_csv_tables(self.reviews, review_tables)
        result = ValidationResult(validated_df, **metrics)
        log.log(
            logging.INFO if result.ok else logging.WARNING,
            "validation %s: %s; see %s",
            "passed" if result.ok else "failed",
            metrics,
            self.reviews.path(),
        )
        return result

    def plan_publication(self) -> DataFrame:
        """Return the pending proposals, resolved to their target resources and checked against the catalog."""
        return publishing.plan_publication(
            self.current_master(), self._input("resources"), self.shop, self._slugs
        )

    def publish(self, live: bool = False) -> DataFrame:
        """Check the pending proposals against the catalog and, in live mode, publish them.

        A dry run writes only the plan and the logs, and returns the plan. A live run also writes the
        change set, and returns the master table with updated statuses. The master table is saved last, so
        retrying an interrupted run produces the same change set, which the loader applies idempotently.
        """
        # Cache the plan per master version so a live run publishes exactly what the preceding dry run showed.
        master_version = self.masters.version_count()
        if master_version not in self._saved_plans:
            self._saved_plans[master_version] = self.plans.write(
                self.plan_publication()
            )
        plan_df = self._saved_plans[master_version]
        if not live:
            self._write_logs(plan_df, live)
            log.info("dry_run: see %s", self.logs.path())
            return plan_df

        results_df = publishing.apply_put_responses(plan_df)
        write_concurrently(
            self.spark,
            lambda: self.export_changes(plan_df, published=True),
            lambda: self._write_logs(results_df, live),
        )
        count_exprs = {
            "successes": F.expr("count_if(outcome = 'ok')"),
            "errors": F.expr("count_if(outcome != 'ok')"),
        }
        reconciled_df = publishing.reconcile_status(
            self.current_master(), results_df, self.shop
        )
        return self._save_master("publish", reconciled_df, count_exprs)

    def export_changes(
        self, plan_df: DataFrame, dry_run: bool = False, published: bool = False
    ) -> DataFrame:
        """Write the plan's change set as the latest version, then read it back and return it.

        A ``published`` change set is retained because its rows are never resent. Any other is superseded by the next.
        """
        changes_df = publishing.build_change_set(plan_df)
        if dry_run:
            return changes_df
        with self.change_sets.next_version(lasting=published) as version:
            write_change_set(changes_df, self.change_sets.path(version))
        return read_change_set(self.spark, self.change_sets.path(version))

    def update_catalog(self, changes_df: DataFrame | None = None) -> DataFrame:
        """Apply any unapplied published change sets in order, then ``changes_df``, and write the full catalog."""
        change_dfs = [
            read_change_set(self.spark, self.change_sets.path(v))
            for v in self._unapplied_change_sets()
        ]
        change_dfs += [] if changes_df is None else [changes_df]
        if not change_dfs:
            return self.current_catalog()
        merged_df = (
            publishing.merge_change_sets(change_dfs)
            if len(change_dfs) > 1
            else change_dfs[0]
        )
        # Label the catalog with the latest change set version number, which serves as a high-water mark.
        label = str(self.change_sets.version_count())
        return self.catalogs.write(
            publishing.apply_changes(self.current_catalog(), merged_df), label
        )

    def published_texts(self) -> DataFrame:
        """Return each ``url`` this job published, with its latest live run (``publication_no``) and catalog texts."""
        runs = [
            version
            for version in self._versions_since_crawl()
            if version.label == "publish"
        ]
        published_df = reduce(
            DataFrame.union,
            (
                self.masters.read(run).withColumn("publication_no", F.lit(number))
                for number, run in enumerate(runs, 1)
            ),
            self.masters.read().limit(0).withColumn("publication_no", F.lit(0)),
        ).filter("outcome = 'ok'")
        urls_df = published_df.select(
            "url", "lang", "url_type", "seq", "publication_no"
        )
        latest_df = latest_per_key(urls_df, ["url"], ["publication_no", "seq"])
        targets_df = publishing.resolve_publish_targets(
            latest_df, self._input("resources"), self.shop, self._slugs
        )
        texts_df = publishing.add_catalog_texts(
            materialize(targets_df, "published"), self.current_catalog()
        )
        return texts_df.select("url", "publication_no", "catalog_title", "catalog_meta")

    def outcome_counts(self) -> DataFrame:
        """Return row counts per stage and outcome, computed from the saved versions.

        If a stage ran more than once, each row is counted once, using its latest outcome from that stage.
        """
        outcome_dfs = [
            self.validated.read().selectExpr(
                "'validation' AS stage", "if(validation_ok, 'pass', 'fail')"
            )
        ]
        versions = self._versions_since_crawl()
        # Importing edits renumbers the rows, so identify each row by its URL and its rank within that URL.
        row_rank = F.expr("row_number() OVER (PARTITION BY url ORDER BY seq) AS place")
        for stage in (*REPAIR_STAGES, "publish"):
            run_dfs = [
                self.masters.read(version).select(
                    "url", row_rank, "outcome", F.lit(version.number).alias("run")
                )
                for version in versions
                if version.label in (stage, f"{stage}_pilot")
            ]
            if len(run_dfs) > 1:
                processed_df = reduce(DataFrame.union, run_dfs).filter(
                    "outcome IS NOT NULL"
                )
                run_dfs = [latest_per_key(processed_df, ["url", "place"], ["run"])]
            outcome_dfs += [
                run_df.select(F.lit(stage), "outcome") for run_df in run_dfs
            ]
        return (
            reduce(DataFrame.union, outcome_dfs)
            .toDF("stage", "outcome")
            .filter("outcome IS NOT NULL")
            .groupBy("stage", "outcome")
            .agg(F.count("*").alias("row_count"))
        )

    @cached_property
    def _slugs(self) -> DataFrame:
        return publishing.build_slug_lookup(self._input("resources"))

    def _stage_method(self, stage: str) -> Callable[[], object]:
        return {
            "lookup_build": self.build_lookup,
            "master_build": self.build_master,
            "backfill": self.backfill_titles,
            "title_repair": self.repair_titles,
            "description_repair": self.repair_descriptions,
            "title_generation": self.generate_titles,
            "description_fill": self.fill_descriptions,
            "category_generation": self.generate_category_texts,
            "validation": self.validate,
            "dry_run": self.publish,
            "publish": partial(self.publish, live=True),
            "catalog_update": self.update_catalog,
        }[stage]

    def _versions_since_crawl(self) -> list[Version]:
        """Return the master versions from the most recent crawl ingestion onward, inclusive."""
        history = self.masters.history()
        crawl_versions = [
            version.number
            for version in history
            if version.label in ("master_build", "recrawl")
        ]
        return history[max(crawl_versions, default=1) - 1 :]

    def _unapplied_change_sets(self) -> list[Version]:
        last_applied = (
            int(catalog_version.label)
            if (catalog_version := self.catalogs.latest())
            else 0
        )
        return [
            version
            for version in self.change_sets.history()[last_applied:]
            if version.lasting
        ]

    def _without_purged(self, df: DataFrame) -> DataFrame:
        for version in self.masters.history():
            if version.label.startswith(_PURGE_PREFIX):
                df = purge_urls(df, "url", version.label.removeprefix(_PURGE_PREFIX))
        return df

    def _input(self, name: str) -> DataFrame:
        df = getattr(self.inputs, name)
        if df is None:
            raise ValueError(f"This stage needs the input {name}")
        return df

    def _known_replies(self) -> DataFrame:
        if self.inputs.replies is None and self.inputs.model is not None:
            return empty_table(self.spark, TABLE_SCHEMAS["model_replies"])
        return self._input("replies")

    def _replies(self, task: str) -> DataFrame:
        existing_df = self._known_replies()
        model = self.inputs.model
        if model is None:
            return existing_df
        cache_path = f"{self.work_dir}/model_replies"
        received_df = generate_replies(
            self.current_master(), existing_df, [task], model, cache_path, self.shop
        )
        self.received.replace([task], received_df)
        return existing_df.union(received_df)

    def _save_master(
        self, stage: str, df: DataFrame, count_exprs: dict[str, Column]
    ) -> DataFrame:
        saved_df, self.counts[stage] = write_with_metrics(
            df, partial(self.masters.write, label=stage), **count_exprs
        )
        log.info("%s: %s", stage, self.counts[stage])
        return saved_df

    def _write_logs(self, results_df: DataFrame, live: bool) -> None:
        tables = {
            "success": publishing.build_success_log(results_df, live),
            "errors": publishing.build_error_log(results_df),
        }
        self._write_csv_tables(self.logs, tables)

    def _write_csv_tables(
        self, output: VersionedFolder, tables: dict[str, DataFrame]
    ) -> None:
        with output.next_version(str(self.masters.version_count())) as version:
            output_dir = output.path(version)
            write_tasks = [
                partial(write_csv, df, f"{output_dir}/{name}")
                for name, df in tables.items()
            ]
            write_concurrently(self.spark, *write_tasks)


def _count_by_value(column: str, values: Sequence[str]) -> dict[str, Column]:
    return {value: F.count_if(F.col(column) == value) for value in values}


def _repair_counts(*escalated: str) -> dict[str, Column]:
    return {"fixed": F.count_if(~F.col("outcome").isin(*escalated))} | _count_by_value(
        "outcome", escalated
    )
