"""Run the metadata job from a crawler's CSV exports, for a shop with no stored model responses.

In addition to the output of :mod:`serpsmith.plans.metadata_job`, the work directory contains::

    purged_exports/   the exports with the purged URLs removed, and the purge report (CSV)
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serpsmith.operators.generation import LanguageModel
from serpsmith.operators.purge import contains_pattern
from serpsmith.plans.metadata import read_inputs
from serpsmith.plans.metadata_job import MetadataJob
from serpsmith.settings import DEFAULT_SETTINGS, Settings
from serpsmith.sources.csv_files import read_issue_exports, write_csv
from serpsmith.sources.csv_purge import purge_csv_files
from serpsmith.sources.schemas import EXPORT_ISSUES
from serpsmith.sources.versioned import VersionedFolder
from serpsmith.workspace import new_temp_path


def purge_exports(
    spark: SparkSession, exports_dir: str, pattern: str, work_dir: str
) -> str:
    """Write purged copies of the exports, unless an earlier call already did, and return their directory.

    Other CSV files may be skipped, but skipping any of the six exports raises: its pages would silently go unrepaired.
    """
    output = VersionedFolder(spark, f"{work_dir}/purged_exports")
    label = f"{exports_dir} without {pattern}"
    if not (output.latest() and output.latest().label == label):
        with output.next_version(label) as version:
            report = purge_csv_files(
                spark, [exports_dir], pattern, f"{output.path(version)}/exports"
            )
            is_required = F.col("file_name").isin(
                [f"{name}.csv" for name in EXPORT_ISSUES]
            )
            if skipped := report.filter(
                is_required & (F.col("state") != "purged")
            ).first():
                raise ValueError(
                    f"The export {skipped.file_name} cannot be used: {skipped.state}"
                )
            write_csv(report.coalesce(1), f"{output.path(version)}/report")
    return f"{output.path()}/exports"


def run_from_files(
    spark: SparkSession,
    exports_dir: str,
    data_dir: str,
    model: LanguageModel,
    settings: Settings = DEFAULT_SETTINGS,
    work_dir: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Purge the exports, build and repair the master table using the model, validate, and dry-run publishing.

    ``data_dir`` holds the menus and the catalog, and ``pattern`` defaults to the blog marker. Returns one row per
    exported URL with its export line count, proposals, stored ``model_calls``, validation result, and the dry run's
    ``outcome`` or ``purged``. Rerunning with the same ``work_dir`` does not repeat any model calls.
    """
    work_dir = work_dir or new_temp_path(spark, "metadata")
    pattern = settings.shop.blog_marker if pattern is None else pattern
    purged_dir = purge_exports(spark, exports_dir, pattern, work_dir)
    inputs = replace(
        read_inputs(spark, data_dir, "menus", "resources", exports_dir=purged_dir),
        model=model,
    )
    job = MetadataJob(spark, work_dir, inputs, settings.shop)
    job.purge_if_present(pattern)
    job.run()

    proposal_cols = "new_title", "new_meta", "title_action", "meta_action"
    return (
        read_issue_exports(spark, exports_dir)
        .groupBy("url")
        .agg(F.count("*").alias("export_lines"))
        .join(job.current_master().select("url", *proposal_cols), "url", "left")
        .join(job.received.read().groupBy("url").count(), "url", "left")
        .join(job.validated.read().select("url", "validation_ok"), "url", "left")
        .join(job.plans.read().select("url", "outcome"), "url", "left")
        .select(
            "url",
            "export_lines",
            *proposal_cols,
            F.zeroifnull("count").cast("int").alias("model_calls"),
            "validation_ok",
            F.when(contains_pattern("url", pattern), "purged")
            .otherwise(F.col("outcome"))
            .alias("outcome"),
        )
    )
