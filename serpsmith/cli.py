"""Command-line interface to list jobs, run a job, purge CSV files, or run the metadata job stage by stage."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from serpsmith.operators.generation import LanguageModel
from serpsmith.plans import (
    catalog,
    markup,
    metadata,
    monitoring,
    pages,
    search,
    speed,
    streams,
    traffic,
)
from serpsmith.plans.file_run import purge_exports
from serpsmith.plans.metadata_job import (
    LIVE_STAGES,
    REVIEW_SAMPLE_SIZE,
    STAGES,
    JobInputs,
    MetadataJob,
)
from serpsmith.session import session_builder
from serpsmith.settings import DEFAULT_SETTINGS, load_settings
from serpsmith.sources.csv_purge import purge_csv_files
from serpsmith.sources.tables import has_table
from serpsmith.workspace import set_local_folder

_JOB_FLAGS = {
    "live": "publish; without it no job does",
    "dry_run": "show the result and write nothing",
    "pilot": "handle only the first few rows",
    "in_arrival_order": "event files come in order, so old ids may be forgotten",
}
_JOB_OPTIONS = (
    "work_dir",
    "pattern",
    "sample_size",
    "report_dates",
    "stages",
    "issues",
    *_JOB_FLAGS,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: function
        for module in (
            metadata,
            catalog,
            pages,
            markup,
            speed,
            traffic,
            search,
            streams,
            monitoring,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:3]
        == ["spark", "data_dir", "settings"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("serpsmith").setLevel(logging.INFO)
    if scratch_dir := getattr(options, "scratch", None):
        set_local_folder(scratch_dir)
    return options.command(options)


def _list_jobs(options: argparse.Namespace) -> int:
    for name, job in get_jobs().items():
        print(f"{name:29}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(options: argparse.Namespace) -> int:
    job = get_jobs()[options.job]
    job_kwargs = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if unknown_options := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        raise SystemExit(
            f"The job {options.job} has no option {', '.join(unknown_options)}"
        )
    result_df = job(
        session_builder().getOrCreate(), options.data, options.settings, **job_kwargs
    )
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=60)
    return 0


def _purge_files(options: argparse.Namespace) -> int:
    report_df = purge_csv_files(
        session_builder().getOrCreate(), options.paths, options.pattern, options.out
    )
    report_df.show(report_df.count(), truncate=False)
    return 0


def _run_metadata(options: argparse.Namespace) -> int:
    if options.pattern is not None and not options.exports:
        raise SystemExit(
            "--pattern purges the files of --exports; for tables, run the job url_pattern_purge"
        )
    if options.stage in LIVE_STAGES and not options.live:
        raise SystemExit(f"The stage {options.stage} changes the shop and needs --live")
    spark = session_builder().getOrCreate()
    shop = options.settings.shop
    job = MetadataJob(
        spark,
        options.work,
        _load_metadata_inputs(spark, options),
        shop,
        options.sample_size,
    )
    if options.master_csv:
        job.import_master(options.master_csv)
    if options.pattern is not None:
        job.purge_if_present(options.pattern)
    if options.export:
        print(job.export_master())
    elif options.stage == "validation":
        return 0 if job.validate().ok else 1
    else:
        job.run(options.stage, options.live)
    return 0


def _load_metadata_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> JobInputs:
    """Load the input tables found in the data directory. Files passed on the command line take precedence."""
    input_names = [
        name
        for name, table in metadata.INPUT_TABLES.items()
        if has_table(spark, options.data, table)
    ]
    exports_dir = options.exports
    if options.pattern is not None:
        exports_dir = purge_exports(spark, exports_dir, options.pattern, options.work)
    inputs = metadata.read_inputs(
        spark,
        options.data,
        *input_names,
        menus_dir=options.menus,
        exports_dir=exports_dir,
    )
    return replace(
        inputs,
        model=options.model,
        saved_master=inputs.saved_master if options.resume else None,
    )


def _load_language_model(name: str) -> LanguageModel:
    """Resolve ``module:attribute`` to a ``LanguageModel``, wrapping it if it is a prompt completion function."""
    try:
        resolved = pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(error) from error
    if not (isinstance(resolved, LanguageModel) or callable(resolved)):
        raise argparse.ArgumentTypeError(
            f"{name} is neither a LanguageModel nor a function"
        )
    return LanguageModel(resolved) if callable(resolved) else resolved


def _build_parser() -> argparse.ArgumentParser:
    scratch_parser = argparse.ArgumentParser(add_help=False)
    scratch_parser.add_argument(
        "--scratch",
        help="on one machine, a folder to use in place of spark.checkpoint.dir",
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[scratch_parser])
    common_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    common_parser.add_argument(
        "--settings",
        type=load_settings,
        default=DEFAULT_SETTINGS,
        help="TOML file of settings",
    )

    parser = argparse.ArgumentParser(prog="serpsmith", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=get_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--work", dest="work_dir", help="folder for the tables that the job maintains"
    )
    run_parser.add_argument("--pattern", help="the text whose URLs are purged")
    run_parser.add_argument(
        "--sample-size", type=int, help="rows in the sample for editors"
    )
    run_parser.add_argument(
        "--report-date",
        dest="report_dates",
        type=date.fromisoformat,
        action="append",
        help="repeatable",
    )
    run_parser.add_argument(
        "--stage",
        dest="stages",
        action="append",
        help="list only this stage's work; repeatable",
    )
    run_parser.add_argument(
        "--issue",
        dest="issues",
        action="append",
        help="list only rows with this issue; repeatable",
    )
    for flag, help_text in _JOB_FLAGS.items():
        run_parser.add_argument(
            f"--{flag.replace('_', '-')}",
            action="store_true",
            default=None,
            help=help_text,
        )
    run_parser.add_argument(
        "--out", help="new folder for the result; without it, the first rows are shown"
    )
    run_parser.set_defaults(command=_run_job)

    purge_parser = subparsers.add_parser(
        "purge",
        parents=[scratch_parser],
        help="copy CSV files without the URLs that hold a pattern",
    )
    purge_parser.add_argument(
        "paths",
        nargs="+",
        metavar="PATH",
        help="an export, master or sample, or a folder of them",
    )
    purge_parser.add_argument(
        "--pattern", required=True, help="the text whose URLs are purged"
    )
    output_group = purge_parser.add_mutually_exclusive_group(required=True)
    output_group.add_argument("--out", help="new folder for the copies")
    output_group.add_argument(
        "--dry-run", action="store_true", help=_JOB_FLAGS["dry_run"]
    )
    purge_parser.set_defaults(command=_purge_files)

    metadata_parser = subparsers.add_parser(
        "metadata", parents=[common_parser], help="run or continue the metadata job"
    )
    metadata_parser.add_argument(
        "--work", required=True, help="folder for the batch's saved stages and outputs"
    )
    metadata_parser.add_argument(
        "--stage", choices=STAGES, help="run only this stage; failed checks exit with 1"
    )
    metadata_parser.add_argument(
        "--live",
        action="store_true",
        help="publish instead of ending after the dry run",
    )
    metadata_parser.add_argument(
        "--exports",
        help="folder with the crawler's CSV exports, instead of crawl_issues",
    )
    metadata_parser.add_argument(
        "--pattern",
        help="work on copies of the exports without the URLs that hold this text",
    )
    metadata_parser.add_argument(
        "--model",
        type=_load_language_model,
        help="module:name of a LanguageModel or of its function",
    )
    metadata_parser.add_argument(
        "--menus", help="folder with menu_<lang>.html files, instead of nav_menus"
    )
    metadata_parser.add_argument(
        "--sample-size",
        type=int,
        default=REVIEW_SAMPLE_SIZE,
        help="rows in the sample for editors",
    )
    metadata_parser.add_argument(
        "--export",
        action="store_true",
        help="only write the master as CSV, and print where",
    )
    master_source_group = metadata_parser.add_mutually_exclusive_group()
    master_source_group.add_argument(
        "--resume", action="store_true", help="start a work folder from master_urls"
    )
    master_source_group.add_argument(
        "--master-csv", help="first take in this edited CSV export as the master"
    )
    metadata_parser.set_defaults(command=_run_metadata)
    return parser
