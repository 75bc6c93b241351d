"""Tests for reading CSV files written by other programs. The malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from serpsmith.sources import csv_files, csv_records
from serpsmith.sources.csv_files import (
    CsvTable,
    read_csv,
    read_issue_exports,
    read_master_csv,
)
from serpsmith.sources.csv_purge import purge_csv_files
from tests.helpers import assert_rows, records, session_settings

CSV_FRAGMENTS = [*'",\\\r\n \t#é📚\xa0', "\r\n", "NA", "word"]


@pytest.fixture
def in_splits(spark, monkeypatch) -> Iterator[None]:
    """Force every file to be read in small splits, so that many split boundaries fall inside cells."""
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(csv_records, "LINES_PER_CHUNK", 3)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "997",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, small_split_conf):
        yield


@pytest.fixture(params=["whole", "in splits"])
def any_size(request) -> None:
    if request.param == "in splits":
        request.getfixturevalue("in_splits")


def read_ordered_rows(table: CsvTable) -> list[list[str]]:
    numbered_rows = records(table.numbered("number").orderBy("number"))
    assert [row["number"] for row in numbered_rows] == list(
        range(1, len(numbered_rows) + 1)
    )
    return [[row[name] or "" for name in table.cells] for row in numbered_rows]


@pytest.mark.usefixtures("any_size")
def test_preserves_carriage_return_in_quoted_last_cell(spark, tmp_path):
    content = (
        b'Address,Title 1\r\n/a,"x\r"\r\n/b,y\r\n/c,"\r"\r\n/d,"z\r\n"\r\n/e,"end\r"'
    )
    (tmp_path / "page_titles_missing.csv").write_bytes(content)
    titles_df = read_issue_exports(spark, str(tmp_path)).select("line_no", "title")
    assert_rows(titles_df, enumerate(["x\r", "y", "\r", "z\r\n", "end\r"], 1))


def test_reads_part_files_with_mixed_line_endings_quoting_and_column_order(
    spark, tmp_path
):
    rng, expected = random.Random(1), []
    for part_no in range(40):
        header = rng.sample(["a", "b.c", "d é"], 3)
        rows = [
            {
                name: "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 3)))
                for name in header
            }
            for _ in range(30)
        ]
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_end = rng.choice(["\n", "\r\n"])
        lines = []
        for cells in (header, *(row.values() for row in rows)):
            csv.writer(buffer := io.StringIO(), quoting=quoting).writerow(cells)
            lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
        content = "".join(lines).encode(rng.choice(["utf-8", "utf-8-sig"]))
        suffix, content = (
            (".gz", gzip.compress(content)) if part_no % 7 == 0 else ("", content)
        )
        (tmp_path / f"part [{part_no:02d}] 100%.csv{suffix}").write_bytes(content)
        expected += [{name: cell or None for name, cell in row.items()} for row in rows]
    (tmp_path / "part empty.csv").touch()

    table = CsvTable(spark, str(tmp_path))
    assert records(table.headed(table.numbered("number").orderBy("number"))) == expected


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_parses_multiline_cells_and_embedded_records(spark, tmp_path, line_end):
    def serialize_cell(cell: str) -> str:
        needs_quotes = cell.startswith('"') or set(cell) & set(",\r\n")
        return (
            '"' + cell.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.3
            else cell
        )

    rng = random.Random(2)
    fragments = [
        *CSV_FRAGMENTS,
        '5" disk',
        line_end,
        f'{line_end}"x","y","z"{line_end}',
    ]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(3)]
        for _ in range(600)
    ]
    rows[300][1] = f"a cell of several splits, {line_end}" * 150
    lines = [
        ",".join(map(serialize_cell, row)) + line_end * rng.choice([1, 1, 3])
        for row in [["a", "b", "c"], *rows]
    ]
    (tmp_path / "file [1] 100%.csv").write_bytes(
        "".join(lines).removesuffix(line_end).encode("utf-8-sig")
    )
    assert read_ordered_rows(CsvTable(spark, str(tmp_path))) == rows


@pytest.mark.usefixtures("in_splits")
def test_large_file_is_partitioned_and_purge_preserves_row_order(spark, tmp_path):
    rows = [[f"/{'shop' if i % 3 else 'blog'}/{i}", f"line\n{i}"] for i in range(600)]
    with open(tmp_path / "pages.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [["Address", "Title\n1"], *rows]
        )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            CsvTable(spark, file.name)
            .records.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        report = purge_csv_files(spark, [file.name], "/blog/", str(tmp_path / "out"))
    assert max(row["count"] for row in partition_counts) < len(rows) / 4
    assert_rows(report, [("pages.csv", "purged", 600, 200, 400)])
    assert read_ordered_rows(CsvTable(spark, str(tmp_path / "out/pages.csv"))) == [
        row for row in rows if "shop" in row[0]
    ]


def test_row_numbers_are_contiguous_across_large_and_small_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 12)
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(b'a,b\n3,"x\n\ny"\n5,6\n'))
    (tmp_path / "3.csv").write_text("a,b\n7,8\n")
    assert read_ordered_rows(CsvTable(spark, str(tmp_path))) == [
        ["1", "2"],
        ["3", "x\n\ny"],
        ["5", "6"],
        ["7", "8"],
    ]


@pytest.mark.usefixtures("any_size")
def test_handles_missing_unnamed_and_duplicate_columns(spark, tmp_path):
    (tmp_path / "1.csv").write_text("\n,Address,H1,H1\n0,/a,x,y\n1,/b\n")
    (tmp_path / "2.csv").write_text("Size,H1,Address\n9,z,/c\n")
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["", "Address", "H1", "H1", "Size"]
    expected = [
        ("0", "/a", "x", "y", None),
        ("1", "/b", None, None, None),
        (None, "/c", "z", None, "9"),
    ]
    assert_rows(df.toDF(*"abcde"), expected)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("url,title\n/a,Librería\n".encode("cp1252"), "INVALID_UTF8_STRING"),
        ("url,title\n/a,b\n".encode("utf-16"), "utf-8"),
        (b"url,title\n/a,one,two\n", "more cells than headers"),
        (b"url,title\r/a,b\r", "bare carriage return"),
        (b"", "no CSV header"),
    ],
    ids=["another encoding", "UTF-16", "an unquoted comma", "old line ends", "empty"],
)
def test_rejects_files_that_cannot_be_parsed_losslessly(
    spark, tmp_path, content, complaint
):
    (tmp_path / "file.csv").write_bytes(content)
    with pytest.raises(Exception, match=complaint):
        records(read_csv(spark, str(tmp_path / "file.csv")))


def test_rejects_master_csv_with_missing_columns(spark, tmp_path):
    (tmp_path / "master.csv").write_text("url,lang\n/a,es\n")
    with pytest.raises(ValueError, match="lacks the columns url_type, issue"):
        read_master_csv(spark, str(tmp_path / "master.csv"))
