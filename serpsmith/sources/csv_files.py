"""CSV I/O for the metadata job: reads crawler exports, and writes and re-imports files for editors.

Values are read as strings and preserved exactly, including quotes, commas, backslashes, line breaks, leading and
trailing whitespace and tokens like ``NA``. A file that cannot be read losslessly, because it is not UTF-8 or has more
fields than headers, fails the job. Because a field may span lines, Spark's reader assigns each file to a single task.
Files that are too large for one task are first split into records across the cluster.
"""

from __future__ import annotations

import codecs
import csv
import logging
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serpsmith.functions.text import null_to_empty
from serpsmith.operators.ordering import add_global_rank
from serpsmith.sources import filesystem
from serpsmith.sources.csv_records import split_records
from serpsmith.sources.schemas import EXPORT_ISSUES, MASTER_COLUMNS, MASTER_TEXT_COLUMNS
from serpsmith.workspace import materialize

log = logging.getLogger(__name__)

# Maximum file size for a single-task read. Splitting a file yields the same records at several times the cost.
WHOLE_FILE_BYTES = 4 << 30
# Maximum number of files scanned individually to preserve order. This bounds the plan size; larger tables are sorted.
MAX_FILES_IN_TURN = 200

_HEADER_BYTES = 1 << 16
# Latin-1 preserves the raw bytes, which are then validated as UTF-8. Spark's own decoding would replace invalid bytes.
_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "encoding": "ISO-8859-1",
}
_PLACE = ("_file", "_line")
_SURPLUS = "has more cells than headers"


class CsvTable:
    """A CSV file, or a directory of part files, each with its own header, line separator and column order.

    ``headers`` lists the column names in order of first appearance across the parts; names may be empty or duplicated.
    ``records`` has a string column per header; use :meth:`column` to look up its name. Empty and missing values are null.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.files = sorted(
            map(unquote, spark.read.text(filesystem.literal(path)).inputFiles())
        )
        files_by_layout = defaultdict(list)
        with ThreadPoolExecutor() as pool:
            layouts = pool.map(partial(_detect_layout, spark), self.files)
            sizes = pool.map(partial(filesystem.file_bytes, spark), self.files)
            for file, (header, line_end), size in zip(self.files, layouts, sizes):
                if header:
                    files_by_layout[header, line_end, size > WHOLE_FILE_BYTES].append(
                        file
                    )
        if not files_by_layout:
            raise ValueError(f"{path} holds no CSV header")

        # Disambiguate duplicate header names by their occurrence index.
        column_names: dict[tuple[str, int], str] = {}
        dfs, self._readers = [], {}
        for (header, line_end, is_large), files in files_by_layout.items():
            keys = [
                (name, header[:index].count(name)) for index, name in enumerate(header)
            ]
            cells = [
                column_names.setdefault(key, f"cell_{len(column_names)}")
                for key in keys
            ]
            read = _read_in_splits if is_large else _read_unsplit
            dfs.append(read(spark, files, cells, line_end))
            self._readers |= {
                file: partial(read, spark, [file], cells, line_end) for file in files
            }
        self._in_turn = len(self.files) <= MAX_FILES_IN_TURN and not any(
            is_large for *_, is_large in files_by_layout
        )
        self.headers = [name for name, _ in column_names]
        self.cells = list(column_names.values())
        self.records = _union_by_name(dfs)

    def column(self, header: str) -> str | None:
        """Return the name of the first ``records`` column with this header, or None if there is none."""
        return (
            self.cells[self.headers.index(header)] if header in self.headers else None
        )

    def numbered(self, name: str) -> DataFrame:
        """Return the records with a 1-based row number column, ordered by file name and line."""
        if len(self.files) == 1:
            return self.records.withColumn(name, F.col("_line") + 1)
        # Line numbers are already contiguous within a file, so rank only the files and avoid shuffling the records.
        records = materialize(self.records, "records")
        file_stats = records.groupBy("_file").agg(
            F.count("*").alias("records"), F.max("_line").alias("last_line")
        )
        ranked = add_global_rank(
            file_stats, ["_file"], "last_number", stands_for="records"
        )
        offsets = ranked.selectExpr("_file", "last_number - last_line AS _shift")
        return (
            records.join(F.broadcast(offsets), "_file")
            .withColumn(name, F.expr("_line + _shift"))
            .drop("_shift")
        )

    def in_order(self, condition: Column) -> DataFrame:
        """Return the records that match ``condition``, ordered by file name and line."""
        if not self._in_turn:
            return self.records.filter(condition).orderBy(*_PLACE)
        # A single scan would assign files to partitions by size. A union preserves input order, so no sort is needed.
        return _union_by_name(
            [self._readers[file]() for file in sorted(self._readers)]
        ).filter(condition)

    def headed(self, df: DataFrame) -> DataFrame:
        """Select the data columns from a subset of ``records`` and rename them to their original headers."""
        return df.select(*self.cells).toDF(*self.headers)


def is_input_file_error(error: Exception) -> bool:
    """Return whether a :class:`CsvTable` read error was caused by the input files rather than the cluster."""
    markers = (
        _SURPLUS,
        "INVALID_UTF8_STRING",
        "FAILED_READ_FILE",
        "Permission denied",
        "FileNotFoundException",
    )
    return isinstance(error, ValueError | csv.Error) or any(
        marker in str(error) for marker in markers
    )


def write_csv(table: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files with headers."""
    table.write.csv(
        path,
        header=True,
        quoteAll=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns, aligned by header name. Empty values are null."""
    table = CsvTable(spark, path)
    return table.headed(table.records)


def write_master_csv(master: DataFrame, path: str) -> None:
    """Export the master table's twelve text columns for editors. Files and rows are ordered by ``seq``."""
    write_csv(master.orderBy("seq").select(*MASTER_TEXT_COLUMNS), path)


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported, possibly edited, master table. ``seq`` is the row's position across the files."""
    table = CsvTable(spark, path)
    if missing_columns := [
        name for name in MASTER_TEXT_COLUMNS if name not in table.headers
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    text_columns = {
        name: null_to_empty(table.column(name)) for name in MASTER_TEXT_COLUMNS
    }
    return table.numbered("seq").withColumns(text_columns).select(*MASTER_COLUMNS)


def read_issue_exports(
    spark: SparkSession, folder: str, missing_words: Sequence[str] = ()
) -> DataFrame:
    """Read the crawler's six ``<export>.csv`` files from ``folder`` into one DataFrame of issue rows.

    Exports are read separately because their schemas differ. A missing export is skipped with a
    warning. Values listed in ``missing_words`` (none by default) are treated as empty.
    """
    exports = []
    for export_rank, (name, issue) in enumerate(EXPORT_ISSUES.items(), 1):
        path = f"{folder}/{name}.csv"
        if filesystem.exists(spark, path):
            exports.append(
                _build_issue_rows(
                    CsvTable(spark, path), path, issue, export_rank, missing_words
                )
            )
        else:
            log.warning("Skipping the export %s, which is absent from %s", name, folder)
    if not exports:
        raise FileNotFoundError(f"{folder} holds none of the crawler's issue exports")
    return reduce(DataFrame.unionByName, exports)


def _build_issue_rows(
    table: CsvTable,
    path: str,
    issue: str,
    export_rank: int,
    missing_words: Sequence[str],
) -> DataFrame:
    def get_column_or_empty(header: str) -> Column:
        return null_to_empty(table.column(header) or F.lit(""))

    if "Address" not in table.headers:
        raise ValueError(f"{path} has no Address column")
    line_no_col = table.column("line_no")
    issues_df = (table.records if line_no_col else table.numbered("line_no")).select(
        F.lit(issue).alias("issue"),
        F.col(line_no_col or "line_no").cast("bigint").alias("line_no"),
        F.lit(export_rank).alias("export_rank"),
        get_column_or_empty("Address").alias("url"),
        get_column_or_empty("Title 1").alias("title"),
        get_column_or_empty("Meta Description 1").alias("meta_description"),
    )
    if missing_words:
        return issues_df.replace(
            list(missing_words), "", ["url", "title", "meta_description"]
        )
    return issues_df


def _detect_layout(spark: SparkSession, file: str) -> tuple[tuple[str, ...], str]:
    """Return a file's header fields (none for an empty file) and the line separator inferred from the header."""
    lines = filesystem.read_first_bytes(spark, file, _HEADER_BYTES).splitlines(
        keepends=True
    )
    reader = csv.reader(codecs.iterdecode(lines, "utf-8-sig"))
    header = tuple(next(filter(None, reader), ()))
    raw_header = b"".join(lines[: reader.line_num])
    if raw_header.endswith(b"\r"):
        raise ValueError(f"{file} ends its lines with a bare carriage return")
    return header, "\r\n" if raw_header.endswith(b"\r\n") else "\n"


def _read_unsplit(
    spark: SparkSession, files: list[str], cells: list[str], line_end: str
) -> DataFrame:
    """Read files that share a layout, adding each record's file and line position.

    The line separator must be set explicitly, or Spark normalizes line breaks inside fields.
    """
    return (
        spark.read.csv(
            list(map(filesystem.literal, files)),
            _build_schema(cells),
            lineSep=line_end,
            **_READ_OPTIONS,
        )
        .filter(_assert_no_extra_columns("surplus", "_metadata.file_path"))
        .selectExpr(
            *(
                f"validate_utf8(string(encode({name}, 'ISO-8859-1'))) AS {name}"
                for name in cells
            ),
            "_metadata.file_path AS _file",
            # Each file is read sequentially by one task, so these IDs follow line order within a file.
            "monotonically_increasing_id() AS _line",
        )
    )


def _read_in_splits(
    spark: SparkSession, files: list[str], cells: list[str], line_end: str
) -> DataFrame:
    """Read the same records and positions as :func:`_read_unsplit`, splitting each file across many tasks."""
    parsed = F.from_csv(
        "record", F.lit(_build_schema(cells)), {"escape": _READ_OPTIONS["escape"]}
    )
    return (
        split_records(spark, files, line_end)
        .filter("number > 0")
        # Use a generator expression so that each record is parsed once, not again for the filter.
        .select(
            F.inline(F.array(parsed)),
            F.expr("file AS _file"),
            F.expr("number - 1 AS _line"),
        )
        .filter(_assert_no_extra_columns("surplus", "_file"))
        .drop("surplus")
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _build_schema(cells: list[str]) -> str:
    return ", ".join(f"{name} string" for name in (*cells, "surplus"))


def _assert_no_extra_columns(extra_col: str, file: str) -> str:
    """Return a SQL predicate that fails the job if ``extra_col`` is not null, and is true otherwise."""
    return f"assert_true({extra_col} IS NULL, {file} || ' {_SURPLUS}') IS NULL"
