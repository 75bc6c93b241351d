"""Boundary tests for each stage's row selection and for the description repair rules."""

from __future__ import annotations

import pytest

from serpsmith import cli
from serpsmith.operators.worklists import filter_by_issue, build_worklist
from serpsmith.plans import metadata
from serpsmith.plans.metadata_job import JobInputs, MetadataJob
from serpsmith.settings import Shop
from tests.brute_force import rules
from tests.helpers import (
    LONG_SUFFIXES,
    SHORT_SUFFIX,
    assert_rows,
    column,
    make_df,
    load,
    make_master_row,
    write_tables,
)

TOO_LONG = {"issue": "meta_too_long"}
TOO_SHORT = {"issue": "meta_too_short"}
GEO_ROW = TOO_SHORT | {"url_type": "geo"}
SPANISH_GEO_TEMPLATE = (
    "Descubre nuestros ejemplares de Literatura de {} con entrega en tu casa"
)
CATALAN_GEO_TEMPLATE = (
    "Consulta els bons llibres de Literatura de {} amb entrega a domicili"
)

# Each case is (row overrides, input description, expected action, expected text).
DESCRIPTION_CASES = [
    (TOO_LONG, "a" * 155, "trimmed", "a" * 155),
    (TOO_LONG, "📚" * 155, "trimmed", "📚" * 155),
    (TOO_LONG, f"{'a' * 100} - {'b' * 52} - c", "trimmed", f"{'a' * 100} - {'b' * 52}"),
    (TOO_LONG, f"{'a' * 100} - {'b' * 53} - c", "trimmed", "a" * 100),
    (TOO_LONG, f"{'a' * 155} - b", "trimmed", "a" * 155),
    (TOO_LONG | {"url_type": "cms"}, f" a\n - {'b' * 150}", "trimmed", " a\n"),
    ({"issue": "meta_too_short,meta_too_long"}, "brief", "trimmed", "brief"),
    (TOO_LONG, "a" * 156, "truncated", "a" * 152 + "..."),
    (TOO_LONG, "📚" * 156, "truncated", "📚" * 152 + "..."),
    (TOO_LONG, f"{'a' * 156} - b", "truncated", "a" * 152 + "..."),
    (TOO_LONG, f" - {'a' * 153}", "truncated", f" - {'a' * 149}..."),
    (TOO_LONG, f"{'a' * 100}-{'b' * 55}", "truncated", f"{'a' * 100}-{'b' * 51}..."),
    (TOO_LONG, "", "truncated", "..."),
    (TOO_SHORT, "a" * 100, "extended", "a" * 100 + LONG_SUFFIXES["es"]),
    (TOO_SHORT, "a" * 101, "extended", "a" * 101 + SHORT_SUFFIX),
    (TOO_SHORT, "a" * 134, "extended", "a" * 134 + " - Example Book House"),
    (TOO_SHORT, "a" * 135, "extended", "a" * 135 + " - Example Book Hous"),
    (
        TOO_SHORT | {"lang": "ca", "status": "title_fetch_404"},
        "",
        "extended",
        LONG_SUFFIXES["ca"],
    ),
    (TOO_SHORT | {"lang": "fr"}, "a ", "extended", "a " + SHORT_SUFFIX),
    (
        GEO_ROW | {"category_label": "a" * 31},
        "old",
        "rebuilt",
        SPANISH_GEO_TEMPLATE.format("a" * 31) + LONG_SUFFIXES["es"],
    ),
    (
        GEO_ROW | {"category_label": "a" * 32},
        "old",
        "rebuilt",
        SPANISH_GEO_TEMPLATE.format("a" * 32) + SHORT_SUFFIX,
    ),
    (
        GEO_ROW | {"category_label": "a" * 65},
        "old",
        "rebuilt",
        SPANISH_GEO_TEMPLATE.format("a" * 65) + SHORT_SUFFIX,
    ),
    (
        GEO_ROW | {"category_label": "a" * 66},
        "old",
        "rebuilt",
        SPANISH_GEO_TEMPLATE.format("a" * 66),
    ),
    (
        GEO_ROW | {"category_label": "a" * 86},
        "old",
        "rebuilt",
        SPANISH_GEO_TEMPLATE.format("a" * 86),
    ),
    (
        GEO_ROW | {"category_label": "a" * 87},
        "old",
        "rebuilt",
        SPANISH_GEO_TEMPLATE.format("a" * 87).removesuffix("a"),
    ),
    (
        GEO_ROW | {"category_label": "Olot", "lang": "ca"},
        "old",
        "rebuilt",
        CATALAN_GEO_TEMPLATE.format("Olot") + LONG_SUFFIXES["ca"],
    ),
    (
        GEO_ROW | {"category_label": "Olot", "lang": "fr"},
        "old",
        "rebuilt",
        SPANISH_GEO_TEMPLATE.format("Olot") + SHORT_SUFFIX,
    ),
    (GEO_ROW | {"new_meta": "draft"}, "a" * 155, "manual_review", ""),
    (
        TOO_SHORT | {"url_type": "cms", "category_label": "Olot"},
        "a" * 156,
        "manual_review",
        "",
    ),
    (TOO_LONG | {"url_type": "category"}, "a" * 156, "", ""),
    (TOO_LONG | {"status": "written"}, "a" * 156, "", ""),
    (
        TOO_LONG | {"meta_action": "edited", "new_meta": "draft"},
        "a" * 156,
        "edited",
        "draft",
    ),
    ({"issue": "missing_meta,title_too_long"}, "a" * 156, "", ""),
]

# Per stage: an eligible base row, overrides that keep it eligible, and overrides that each make it ineligible.
INELIGIBLE_OVERRIDES = [
    {"status": status}
    for status in (
        "title_fetch_error",
        "write_skipped_geo",
        "written",
        "write_error",
        "",
    )
]
ELIGIBLE_OVERRIDES = [
    {"status": "title_fetch_404"},
    {"url_type": "geo"},
    {"url_type": "cms"},
    {"url_type": "unknown"},
]
STAGE_CONDITIONS = {
    "backfill": (
        {"title": ""},
        [{"issue": "missing_meta"}, {"title_action": "manual_review"}],
        [
            {"title": " "},
            {"url_type": "category"},
            *ELIGIBLE_OVERRIDES,
            *INELIGIBLE_OVERRIDES,
        ],
    ),
    "title_repair": (
        {"issue": "title_too_long"},
        [
            {"issue": "missing_title"},
            {"issue": "missing_meta, title_too_short"},
            {"meta_action": "x"},
            *ELIGIBLE_OVERRIDES,
        ],
        [
            {"issue": "meta_too_long"},
            {"issue": ""},
            {"url_type": "category"},
            {"title_action": " "},
            *INELIGIBLE_OVERRIDES,
        ],
    ),
    "description_repair": (
        {"issue": "meta_too_long"},
        [{"issue": "meta_too_short"}, {"title_action": "trimmed"}, *ELIGIBLE_OVERRIDES],
        [
            {"issue": "missing_meta,title_too_long"},
            {"url_type": "category"},
            {"meta_action": "trimmed"},
            *INELIGIBLE_OVERRIDES,
        ],
    ),
    "title_generation": (
        {"title_action": "needs_ai"},
        [{"url_type": "category"}, {"new_title": "draft"}, *INELIGIBLE_OVERRIDES],
        [
            {"title_action": ""},
            {"title_action": "ai_failed"},
            {"title_action": "needs_ai "},
        ],
    ),
    "description_fill": (
        {"issue": "missing_meta"},
        [
            {"issue": "was_missing_metadata"},
            {"new_meta": "draft"},
            *ELIGIBLE_OVERRIDES,
            *INELIGIBLE_OVERRIDES,
        ],
        [
            {"issue": "meta_too_short"},
            {"meta_action": "generated"},
            {"url_type": "category"},
        ],
    ),
    "category_generation": (
        {"url_type": "category", "category_label": "Arte"},
        [
            {"category_label": " "},
            {"title_action": "ai_seo", "meta_action": "ai_seo"},
            *INELIGIBLE_OVERRIDES,
        ],
        [{"category_label": ""}, {"url_type": "geo"}, {"url_type": "product"}],
    ),
    "validation": (
        {"new_title": "x"},
        [{"new_title": "", "new_meta": " "}, *INELIGIBLE_OVERRIDES],
        [{"new_title": ""}, {"new_title": "", "title_action": "ai_failed"}],
    ),
    "publish": (
        {"new_title": "x"},
        [{"new_title": "", "new_meta": "x"}, {"url_type": "geo"}],
        [{"new_title": ""}, {"status": "title_fetch_404"}, *INELIGIBLE_OVERRIDES],
    ),
}

MATCHING_ISSUE_VALUES = [
    "title_too_long",
    " title_too_long ",
    "\xa0title_too_long\t\n",
    ",title_too_long",
    "title_too_long,,",
    "missing_meta , , title_too_long,meta_too_short",
    "title_too_long,title_too_long",
    "subtitle_too_long,title_too_long",
]
NON_MATCHING_ISSUE_VALUES = [
    "",
    " , ,",
    "title_too_short",
    "subtitle_too_long",
    "title_too_longer",
    "TITLE_TOO_LONG",
    "title_too_ long",
    "not title_too_long",
    "missing_meta;title_too_long",
    "missing_meta\ntitle_too_long",
]


def test_description_repair_at_length_boundaries(spark, tmp_path):
    rows = [
        make_master_row(seq, meta_description=text, **overrides)
        for seq, (overrides, text, *_) in enumerate(DESCRIPTION_CASES)
    ]
    expected = [
        row | {"meta_action": action, "new_meta": text}
        for row, (*_, action, text) in zip(rows, DESCRIPTION_CASES)
    ]
    job = MetadataJob(
        spark,
        str(tmp_path),
        JobInputs(saved_master=make_df(spark, "master_urls", rows)),
        Shop(),
    )
    for expected_counts in (
        {"fixed": 27, "manual_review": 2},
        {"fixed": 0, "manual_review": 0},
    ):
        assert_rows(job.repair_descriptions().drop("outcome"), expected)
        assert job.counts["description_repair"] == expected_counts
    assert list(map(rules.repaired_description, rows)) == expected


@pytest.mark.parametrize(
    ("job", "rule"),
    [
        (metadata.title_length_repair, rules.repaired_title),
        (metadata.description_length_repair, rules.repaired_description),
        (metadata.missing_description_fill, rules.filled_description),
    ],
)
def test_rule_stages_match_python_reference(spark, data_dir, job, rule):
    assert_rows(job(spark, data_dir), map(rule, load(data_dir, "master_urls")))


@pytest.mark.parametrize("stage", STAGE_CONDITIONS)
def test_stage_selects_only_eligible_rows(spark, tmp_path, stage):
    base_row, eligible_overrides, ineligible_overrides = STAGE_CONDITIONS[stage]
    rows = [
        make_master_row(seq, **base_row | overrides)
        for seq, overrides in enumerate(
            [{}, *eligible_overrides, *ineligible_overrides]
        )
    ]
    worklist_df = metadata.stage_worklist(
        spark, write_tables(tmp_path, master_urls=rows), stages=[stage]
    )
    assert_rows(
        worklist_df,
        [row | {"stage": stage} for row in rows[: 1 + len(eligible_overrides)]],
    )


def test_worklist_includes_row_for_every_eligible_stage(spark):
    master_df = make_df(
        spark,
        "master_urls",
        [make_master_row(1, issue="missing_title,missing_meta", new_title="short")],
    )
    stages = ["backfill", "description_fill", "publish", "title_repair", "validation"]
    assert column(build_worklist(master_df, Shop()), "stage", "stage") == stages
    assert "publish" not in column(
        build_worklist(master_df, Shop(publish_valid_only=True)), "stage"
    )


def test_issue_filter_matches_whole_list_entries(spark):
    issue_values = MATCHING_ISSUE_VALUES + NON_MATCHING_ISSUE_VALUES
    master_df = make_df(
        spark,
        "master_urls",
        [make_master_row(seq, issue=issue) for seq, issue in enumerate(issue_values)],
    )
    assert (
        column(filter_by_issue(master_df, ["title_too_long"]), "issue")
        == MATCHING_ISSUE_VALUES
    )
    either_issue_df = filter_by_issue(master_df, ["title_too_short", "title_too_long"])
    assert column(either_issue_df, "issue") == [
        *MATCHING_ISSUE_VALUES,
        "title_too_short",
    ]
    assert filter_by_issue(master_df, []).isEmpty()


def test_rejects_unknown_issue_codes_and_stages(spark):
    master_df = make_df(spark, "master_urls", [])
    with pytest.raises(ValueError, match="title_to_long"):
        filter_by_issue(master_df, ["title_to_long"])
    with pytest.raises(ValueError, match="repair"):
        build_worklist(master_df, Shop(), ["repair"])


def test_worklist_reads_state_from_work_dir(spark, tmp_path):
    rows = [
        make_master_row(1, title="x" * 70, issue="title_too_long"),
        make_master_row(2, title="x", issue="title_too_short"),
    ]
    data_dir = write_tables(tmp_path, master_urls=rows)
    work_dir = str(tmp_path / "work")
    metadata.title_length_repair(spark, data_dir, work_dir=work_dir)
    filter_args = [
        "--issue",
        "title_too_long",
        "--stage",
        "title_generation",
        "--stage",
        "publish",
    ]
    cli.main(
        [
            "run",
            "stage_worklist",
            "--data",
            data_dir,
            "--work",
            work_dir,
            *filter_args,
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("stage", "seq"),
        [("title_generation", 1)],
    )


def test_detects_duplicate_proposals_across_pages(spark, tmp_path):
    proposals = [
        ("Odas", "Tela"),
        ("Odas", "tela"),
        ("Odas ", ""),
        ("Tela", ""),
        ("", "Tela"),
        ("Odas", ""),
    ]
    rows = [
        make_master_row(seq, url=f"/{seq}", new_title=title, new_meta=meta)
        for seq, (title, meta) in enumerate(proposals)
    ]
    expected = [("title", url, "Odas", 3, "/0") for url in ("/0", "/1", "/5")]
    expected += [("meta_description", url, "Tela", 2, "/0") for url in ("/0", "/4")]
    assert_rows(
        metadata.duplicate_proposals(spark, write_tables(tmp_path, master_urls=rows)),
        expected,
    )
