"""Remove a site section's rows from CSV files: crawler exports, an exported master table or a review sample.

Source files are never modified. Purged copies are written to a new directory under the same names.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serpsmith.operators.purge import validate_pattern, contains_pattern
from serpsmith.sources import filesystem
from serpsmith.sources.csv_files import CsvTable, is_input_file_error, write_csv
from serpsmith.workspace import write_concurrently

log = logging.getLogger(__name__)

# Name of the URL column in crawler exports and in this job's own files, respectively.
URL_HEADERS = ("Address", "url")
_REPORT_SCHEMA = "file_name string, state string, rows_before bigint, rows_removed bigint, rows_kept bigint"


def purge_csv_files(
    spark: SparkSession, paths: Sequence[str], pattern: str, output_dir: str | None
) -> DataFrame:
    """Copy CSV tables to ``output_dir``, dropping rows whose URL contains ``pattern``, and return a per-table report.

    Each path is a file, a directory of part files, or a directory of such tables named ``<name>.csv``. Copies preserve
    all columns, values and row order. A table's ``state`` is ``purged``, or ``no_url_column`` or ``unreadable`` if it
    was skipped. Without an output directory, this is a dry run that returns the same report.
    """
    validate_pattern(pattern)
    tables = _discover_tables(spark, paths)
    report_rows = []

    def purge_and_report(name: str, path: str) -> None:
        report_rows.append(
            (
                name,
                *_purge_table(
                    spark, path, pattern, output_dir and f"{output_dir}/{name}"
                ),
            )
        )

    write_concurrently(
        spark, *(partial(purge_and_report, *table) for table in tables.items())
    )
    removed_counts = [count for *_, count, _ in report_rows if count]
    log.info(
        "%d rows in %d of %d files hold %r",
        sum(removed_counts),
        len(removed_counts),
        len(report_rows),
        pattern,
    )
    return spark.createDataFrame(sorted(report_rows), _REPORT_SCHEMA)


def _discover_tables(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    tables = {}
    for path in (raw_path.rstrip("/") for raw_path in paths):
        children = (
            []
            if filesystem.is_file(spark, path)
            else filesystem.list_child_names(spark, path)
        )
        csv_paths = [
            f"{path}/{name}"
            for name in children
            if name.endswith(".csv") and not name.startswith("part-")
        ]
        for table_path in csv_paths or [path]:
            name = table_path.rpartition("/")[2].removesuffix(".csv") + ".csv"
            if tables.setdefault(name, table_path) != table_path:
                raise ValueError(
                    f"The copies of {tables[name]} and {table_path} would have the same name"
                )
    return tables


def _purge_table(
    spark: SparkSession, path: str, pattern: str, output_path: str | None
) -> tuple:
    def skip_table(state: str, reason: object) -> tuple:
        log.warning("Skipping %s: %s", path, str(reason).partition("\n")[0])
        return state, None, None, None

    try:
        table = CsvTable(spark, path)
        url_col = next(filter(None, map(table.column, URL_HEADERS)), None)
        if url_col is None:
            return skip_table(
                "no_url_column", f"it has none of the columns {', '.join(URL_HEADERS)}"
            )
        is_match = contains_pattern(url_col, pattern)
        # Hashing forces every column to be read, so malformed values surface before any write, even in a dry run.
        rows_before, rows_removed, _ = table.records.agg(
            F.count("*"), F.count_if(is_match), F.max(F.hash(*table.cells))
        ).first()
    except (ValueError, csv.Error, PySparkException, Py4JJavaError) as error:
        if not is_input_file_error(error):
            raise
        return skip_table("unreadable", error)
    if output_path:
        write_csv(table.headed(table.in_order(~is_match)), output_path)
    return "purged", rows_before, rows_removed, rows_before - rows_removed
