"""Tests for CSV purging and the file-based metadata job with a model. All files and replies are synthetic."""

from __future__ import annotations

import csv
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from serpsmith import cli
from serpsmith.plans.file_run import purge_exports, run_from_files
from serpsmith.plans.metadata_job import JobInputs, MetadataJob
from serpsmith.settings import Shop
from serpsmith.sources.csv_files import read_csv, read_master_csv
from serpsmith.sources.csv_purge import purge_csv_files
from tests.helpers import (
    SHORT_SUFFIX,
    assert_rows,
    column,
    make_df,
    make_master_row,
    make_resource,
    write_tables,
)
from tests.test_generation import make_recording_model


def write_csv_file(path: Path, *rows: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(rows)


def read_part_files(folder: Path) -> list[list[str]]:
    rows = []
    for part in sorted(folder.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += list(csv.reader(file))[bool(rows) :]
    return rows


def test_purge_preserves_non_matching_rows_and_skips_invalid_files(
    spark, tmp_path, caplog
):
    exports = tmp_path / "exports"
    header = ["", "Address", "H1", "H1", "Size (k.B)"]
    rows = [
        ["0", "/a", ' x,"y" ', "NA", "1\r"],
        ["1", "/blog/a", "", "", ""],
        ["2", "", "/blog/", "a\r\nb", "é"],
    ]
    write_csv_file(exports / "titles.csv", header, *rows)
    write_csv_file(exports / "parts.csv" / "1.csv", ["url"], ["/z"])
    write_csv_file(
        exports / "parts.csv" / "2.csv",
        ["url"],
        ["/x?to=/blog/"],
        ["/Blog/"],
        ["/es/blog"],
    )
    write_csv_file(exports / "only blog.csv", ["Address"], ["/blog/"])
    write_csv_file(exports / "other.csv", ["Source"], ["/blog/"])
    write_csv_file(exports / "ragged.csv", ["Address"], ["/a", "surplus"])
    (exports / "latin.csv").write_bytes("Address,Title 1\n/a,año\n".encode("latin-1"))
    (exports / "empty.csv").touch()
    (exports / "notes.txt").write_text("no table")
    original_files = {
        path: path.read_bytes() for path in exports.rglob("*") if path.is_file()
    }
    report = [
        ("titles.csv", "purged", 3, 1, 2),
        ("parts.csv", "purged", 4, 1, 3),
        ("only blog.csv", "purged", 1, 1, 0),
    ]
    report += [
        (f"{name}.csv", "unreadable", None, None, None)
        for name in ("ragged", "latin", "empty")
    ]
    report += [("other.csv", "no_url_column", None, None, None)]

    caplog.set_level("INFO", "serpsmith")
    assert_rows(purge_csv_files(spark, [str(exports)], "/blog/", None), report)
    assert (
        list(tmp_path.iterdir()) == [exports]
        and "3 rows in 3 of 7 files" in caplog.text
    )
    assert_rows(
        purge_csv_files(spark, [str(exports)], "/blog/", f"{tmp_path}/copies"), report
    )
    assert {
        path.name: read_part_files(path) for path in (tmp_path / "copies").iterdir()
    } == {
        "titles.csv": [header, rows[0], rows[2]],
        "parts.csv": [["url"], ["/z"], ["/Blog/"], ["/es/blog"]],
        "only blog.csv": [["Address"]],
    }
    assert original_files == {
        path: path.read_bytes() for path in exports.rglob("*") if path.is_file()
    }


def test_purge_command_handles_master_and_review_sample(spark, tmp_path, capsys):
    rows = [
        make_master_row(1, new_title="One"),
        make_master_row(2, "/es/outlet/2-x.html", new_title="Two"),
    ]
    job = MetadataJob(
        spark,
        f"{tmp_path}/work",
        JobInputs(saved_master=make_df(spark, "master_urls", rows)),
        Shop(),
    )
    job.validate()
    master_path = job.export_master()
    sample_path = f"{job.reviews.path()}/sample"
    assert (
        cli.main(
            [
                "purge",
                master_path,
                sample_path,
                "--pattern",
                "/outlet/",
                "--out",
                f"{tmp_path}/copies",
            ]
        )
        == 0
    )
    assert "sample.csv" in capsys.readouterr().out
    assert_rows(
        read_master_csv(spark, f"{tmp_path}/copies/{Path(master_path).name}.csv"),
        rows[:1],
    )
    assert column(
        read_csv(spark, f"{tmp_path}/copies/sample.csv"), "validation_notes"
    ) == ["title too short (3c)"]


def test_purge_exports_raises_on_unusable_export(spark, tmp_path):
    write_csv_file(tmp_path / "exports" / "page_titles_missing.csv", ["Source"], ["/a"])
    with pytest.raises(ValueError, match="page_titles_missing.csv cannot be used"):
        purge_exports(spark, f"{tmp_path}/exports", "/blog/", f"{tmp_path}/work")


def test_run_from_files_builds_preview_with_custom_model(spark, tmp_path, monkeypatch):
    exports = tmp_path / "exports"
    calls_dir = tmp_path / "calls"
    work_dir = str(tmp_path / "work")
    titles = {
        "/es/1-a.html": "plain",
        "/es/2-b.html": "wordy",
        "/es/3-c.html": "broken",
        "/es/blog/4-d.html": "plain",
    }
    long_titles = [[url, word * 15] for url, word in titles.items()]
    write_csv_file(
        exports / "page_titles_over_60_characters.csv",
        ["Address", "Title 1"],
        *long_titles,
        long_titles[-1],
    )
    write_csv_file(
        exports / "page_titles_below_30_characters.csv",
        ["Title 1", "Address"],
        ["Mar adentro", "/es/5-e.html"],
    )
    write_csv_file(
        exports / "meta_description_missing.csv", ["Address", "Size"], ["", "1"]
    )
    resources = [
        make_resource(resource_id, "<meta_title/>") for resource_id in (1, 2, 3)
    ]
    input_dir = write_tables(tmp_path / "data", nav_menus=[], cms_resources=resources)
    model = make_recording_model(calls_dir)
    monkeypatch.setitem(sys.modules, "shop_models", SimpleNamespace(titles=model))

    options = [
        "--exports",
        str(exports),
        "--pattern",
        "/blog/",
        "--model",
        "shop_models:titles",
    ]
    assert (
        cli.main(["metadata", "--data", input_dir, "--work", work_dir, *options]) == 0
    )
    assert len(list(calls_dir.iterdir())) == 5
    assert_rows(
        run_from_files(spark, str(exports), input_dir, model, work_dir=work_dir),
        [
            ("/es/1-a.html", 1, "t" * 30, "", "ai_generated", "", 1, True, "ok"),
            ("/es/2-b.html", 1, "t" * 30, "", "ai_generated", "", 2, True, "ok"),
            ("/es/3-c.html", 1, "", "", "ai_failed", "", 2, None, None),
            ("/es/blog/4-d.html", 2, None, None, None, None, 0, None, "purged"),
            (
                "/es/5-e.html",
                1,
                f"Mar adentro{SHORT_SUFFIX}",
                "",
                "extended",
                "",
                0,
                True,
                "get_failed",
            ),
            ("", 1, "", "", "", "manual_review", 0, None, None),
        ],
    )

    assert (
        cli.main(
            [
                "metadata",
                "--data",
                input_dir,
                "--work",
                work_dir,
                *options,
                "--pattern",
                "/2-",
            ]
        )
        == 0
    )
    plans_df = MetadataJob(spark, work_dir, JobInputs(), Shop()).plans.read()
    assert column(plans_df, "url", "url") == ["/es/1-a.html", "/es/5-e.html"]
    assert len(list(calls_dir.iterdir())) == 5


@pytest.mark.parametrize(
    "option",
    [["--model", "no_such_module:f"], ["--model", "math:pi"], ["--pattern", "/blog/"]],
)
def test_cli_rejects_invalid_options(option):
    with pytest.raises(SystemExit):
        cli.main(["metadata", "--data", "tables", "--work", "batch", *option])
