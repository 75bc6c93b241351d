from __future__ import annotations

from datetime import date

import pytest

from serpsmith.operators.purge import purge_urls
from serpsmith.plans import metadata
from serpsmith.sources.appended import AppendedTable
from serpsmith.sources.csv_files import (
    read_issue_exports,
    read_master_csv,
    write_master_csv,
)
from serpsmith.sources.schemas import TABLE_SCHEMAS
from serpsmith.sources.versioned import (
    PartitionedTable,
    VersionedFolder,
    VersionedTable,
)
from tests.helpers import (
    assert_rows,
    make_df,
    make_master_row,
    session_settings,
    write_tables,
)

EDGE_CASE_CELLS = [
    '"',
    '""',
    'a,"b"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    " ",
    "\t x\xa0",
    "NA",
    "null",
    "#x",
    "",
]


def test_exports_map_columns_by_header_and_preserve_row_order(spark, tmp_path, caplog):
    (tmp_path / "page_titles_over_60_characters.csv").write_bytes(
        '"Title 1",Extra,Address\r\n"a ""b"", c\\",x,/z\r\nNA,x,\r\n"two\nlines",x,/a\r\n'.encode(
            "utf-8-sig"
        )
    )
    (tmp_path / "meta_description_missing.csv").write_text(
        "Address\n/é\n/é\n", encoding="utf-8"
    )
    (tmp_path / "images_missing_alt_text.csv").write_text("Address\n/ignored\n")
    assert_rows(
        read_issue_exports(spark, str(tmp_path)),
        [
            ("title_too_long", 1, 3, "/z", 'a "b", c\\', ""),
            ("title_too_long", 2, 3, "", "NA", ""),
            ("title_too_long", 3, 3, "/a", "two\nlines", ""),
            ("missing_meta", 1, 4, "/é", "", ""),
            ("missing_meta", 2, 4, "/é", "", ""),
        ],
    )
    assert caplog.text.count("Skipping the export") == 4
    assert (
        read_issue_exports(spark, str(tmp_path), ["NA"])
        .filter("title = 'NA'")
        .isEmpty()
    )


def test_crlf_export_preserves_line_breaks_in_cells(spark, tmp_path):
    content = (
        b'Address,Title 1\r\n/a,"x\r\ny"\r\n"/b\rc\r\n",plain\r\n\r\n/c,\r\n/d,"\nz"'
    )
    (tmp_path / "page_titles_missing.csv").mkdir()
    (tmp_path / "page_titles_missing.csv" / "part 1.csv").write_bytes(content)
    (tmp_path / "page_titles_missing.csv" / "part 2.csv").write_bytes(
        b"Address,Title 1\r\n/e,last\r\n"
    )
    assert_rows(
        read_issue_exports(spark, str(tmp_path)).select("line_no", "url", "title"),
        [
            (1, "/a", "x\r\ny"),
            (2, "/b\rc\r\n", "plain"),
            (3, "/c", ""),
            (4, "/d", "\nz"),
            (5, "/e", "last"),
        ],
    )


def test_folder_without_exports_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_issue_exports(spark, str(tmp_path))


@pytest.mark.parametrize("one_file", ["true", "false"])
def test_master_csv_round_trip(spark, tmp_path, one_file):
    rows = [
        make_master_row(seq, url=f"{text}{seq}", title=text, status=text)
        for seq, text in enumerate(EDGE_CASE_CELLS * 3, 1)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": one_file}
    ):
        write_master_csv(
            make_df(spark, "master_urls", rows[::-1]), str(tmp_path / "master")
        )
    assert_rows(read_master_csv(spark, str(tmp_path / "master")), rows)


def test_purge_removes_urls_matching_pattern(spark, tmp_path):
    addresses = [
        "/es/blog/a",
        "/x?from=/blog/",
        "/es/blog",
        "/Blog/",
        "https://blog.shop.example/",
        None,
    ]
    rows = [
        {"export_name": "any", "line_no": n, "address": address}
        for n, address in enumerate(addresses)
    ]
    input_dir = write_tables(tmp_path / "data", crawl_issues=rows, master_urls=[])
    report = [("crawl_issues", "any", 6, 2, 4), ("master_urls", "master_urls", 0, 0, 0)]
    work_dir = tmp_path / "work"

    assert_rows(
        metadata.url_pattern_purge(
            spark, input_dir, work_dir=str(work_dir), dry_run=True
        ),
        report,
    )
    assert not work_dir.exists()
    assert_rows(
        metadata.url_pattern_purge(spark, input_dir, work_dir=str(work_dir)), report
    )
    purged_df = VersionedTable(
        spark, str(work_dir / "purged_crawl_issues"), TABLE_SCHEMAS["crawl_issues"]
    ).read()
    assert_rows(purge_urls(purged_df, "address", "/blog/").select(*rows[0]), rows[2:])
    assert purge_urls(purged_df, "no_such_column", "/").count() == 4


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.write(spark.range(2), "first")
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    reopened = VersionedTable(spark, str(tmp_path), "id bigint")
    assert_rows(
        reopened.write(reopened.read().selectExpr("id + 1 AS id"), "second"),
        [(1,), (2,)],
    )
    assert [version.label for version in table.history()] == ["first", "second"]
    assert_rows(table.read(table.history()[0]), [(0,), (1,)])


def test_only_one_concurrent_writer_commits(spark, tmp_path):
    first, second = (
        VersionedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    with pytest.raises(FileExistsError), first.next_version():
        second.write(spark.range(1))
    assert_rows(first.read(), [(0,)])


def test_replace_overwrites_or_clears_only_listed_partitions(spark, tmp_path):
    schema = "day date, amount int"
    days = [date(2026, 1, day) for day in (1, 2, 3)]
    table = PartitionedTable(spark, str(tmp_path), schema, "day")
    table.replace(days, spark.createDataFrame([(day, 1) for day in days], schema))
    original_path = table.partitions()["2026-01-01"]
    table.replace(days[1:], spark.createDataFrame([(days[2], 2)], schema))
    assert_rows(table.read(), [(days[0], 1), (days[2], 2)])
    assert_rows(table.read(days[1:]), [(days[2], 2)])
    assert table.partitions()["2026-01-01"] == original_path
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace([], spark.createDataFrame([(days[0], 9)], schema))
    assert table.unused_paths() == []
    table.replace(days[:1], spark.createDataFrame([], schema))
    superseded_path, rejected_path = table.unused_paths()
    assert superseded_path == f"{tmp_path}/{original_path}"
    assert spark.read.parquet(rejected_path).first()["amount"] == 9


def test_latest_returns_most_recent_version(spark, tmp_path):
    writer = VersionedFolder(spark, str(tmp_path))
    for version in range(1, 10):
        with writer.next_version(str(version)):
            pass
        assert VersionedFolder(spark, str(tmp_path)).latest().label == str(version)


def test_append_ignores_uncommitted_files_from_killed_write(spark, tmp_path):
    staging_dir = tmp_path / "_temporary" / "0" / "task_20260101_0001_m_000000"
    spark.range(5).write.parquet(str(staging_dir))
    table = AppendedTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1))
    assert_rows(table.read(), [(0,)])
