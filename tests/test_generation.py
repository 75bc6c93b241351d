"""Tests for prompt building, reply validation and model calls. All replies are synthetic."""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from serpsmith.operators import generation, replies
from serpsmith.operators.generation import LanguageModel, generate_replies
from serpsmith.plans import metadata, metadata_sql
from serpsmith.plans.metadata_job import JobInputs, MetadataJob
from serpsmith.settings import Shop
from tests.helpers import (
    SHORT_SUFFIX,
    assert_rows,
    column,
    make_df,
    load,
    make_master_row,
    records,
    run_sql,
)

TITLE, DESCRIPTION = "t" * 30, "d" * 70
VALID_PAIR_JSON = json.dumps(
    {
        "meta_title": f" {TITLE}\xa0",
        "meta_description": DESCRIPTION,
        "extra": [1, {"a": None}],
    }
)


def make_reply(
    reply_id: int, page_seq: int, attempt: int, text: str | None, task: str = "title"
) -> dict:
    url = make_master_row(page_seq)["url"]
    return {
        "reply_id": reply_id,
        "task": task,
        "url": url,
        "attempt": attempt,
        "reply_text": text,
    }


def make_recording_model(calls_dir: Path, **limits: float) -> LanguageModel:
    """Return a fake model that writes a file per call, raises on "broken" and is too long on "wordy" until retried."""
    calls_dir.mkdir(exist_ok=True)

    def complete(prompt: str, max_tokens: int, request_key: str) -> str:
        (calls_dir / f"{request_key}.{uuid.uuid4().hex}").write_text(str(time.time()))
        if "broken" in prompt:
            raise ConnectionError("no route")
        return (
            "w" * 61 if "wordy" in prompt and "first reply" not in prompt else "t" * 30
        )

    return LanguageModel(complete, **{"calls_per_second": 1000} | limits)


def make_untrimmable_titles_df(spark, titles: list[str]):
    rows = [
        make_master_row(seq, title=title, title_action="needs_ai")
        for seq, title in enumerate(titles)
    ]
    return make_df(spark, "master_urls", rows)


@pytest.mark.parametrize("task", ["title", "pair"])
def test_requests_match_brute_force(spark, data_dir, task):
    parsed_replies = {
        row["reply_id"]: row
        for row in run_sql(metadata_sql.REPLY_PARSING_SQL, data_dir).to_pylist()
    }
    stored_replies = sorted(
        load(data_dir, "model_replies"), key=lambda row: -row["reply_id"]
    )
    verdicts = {
        (r["url"], r["attempt"]): parsed_replies[r["reply_id"]]["verdict"]
        for r in stored_replies
        if r["task"] == task
    }
    pages = {row["url"]: row for row in load(data_dir, "master_urls")}
    if task == "title":
        result, subject_col, max_tokens = (
            metadata.title_prompts(spark, data_dir),
            "title",
            100,
        )
        expected_urls = [
            url for url, row in pages.items() if row["title_action"] == "needs_ai"
        ]
        required_terms = ["Example Book House", "30", "60"]
    else:
        result, subject_col, max_tokens = (
            metadata.category_prompts(spark, data_dir),
            "category_label",
            200,
        )
        expected_urls = [
            url
            for url, row in pages.items()
            if row["url_type"] == "category" and row[subject_col]
        ]
        required_terms = [
            SHORT_SUFFIX,
            "30",
            "60",
            "70",
            "155",
            "meta_title",
            "meta_description",
            Shop().business,
        ]
    language_names = {
        url: {"es": "Spanish", "ca": "Catalan"}.get(row["lang"], row["lang"])
        for url, row in pages.items()
    }
    expected = [
        (url, attempt, (url, attempt) in verdicts, language_names[url], max_tokens)
        for url in expected_urls
        for attempt in ([1] if verdicts.get((url, 1), "valid") == "valid" else [1, 2])
    ]
    assert_rows(result.drop("prompt"), expected)
    prompts = {(row["url"], row["attempt"]): row["prompt"] for row in records(result)}
    for (url, attempt), prompt in prompts.items():
        assert all(
            text in prompt
            for text in [pages[url][subject_col], language_names[url], *required_terms]
        )
        assert prompt.startswith(prompts[url, 1]) and (prompt == prompts[url, 1]) == (
            attempt == 1
        )


def test_pair_reply_must_be_single_json_object_with_string_fields(spark):
    verdicts = {
        f"\n {VALID_PAIR_JSON}\xa0": "valid",
        VALID_PAIR_JSON.replace("{", '{"meta_title": 1, ', 1): "valid",
        "{}": "out_of_range",
        VALID_PAIR_JSON.replace(DESCRIPTION, DESCRIPTION[1:]): "out_of_range",
        None: "error",
    }
    malformed = [
        "",
        "{",
        "null",
        "7",
        f"[{VALID_PAIR_JSON}]",
        f"```json\n{VALID_PAIR_JSON}\n```",
        f"{VALID_PAIR_JSON} ok",
        VALID_PAIR_JSON + VALID_PAIR_JSON,
        VALID_PAIR_JSON + "}",
    ]
    malformed += [
        VALID_PAIR_JSON[:-1],
        VALID_PAIR_JSON.replace('"', "'"),
        VALID_PAIR_JSON.replace("null", "NaN"),
        VALID_PAIR_JSON.replace("]}", "],}"),
    ]
    malformed += [
        VALID_PAIR_JSON.replace(f'"{DESCRIPTION}"', value)
        for value in ("null", "1" * 70, "true", '["d"]')
    ]
    verdicts |= dict.fromkeys(malformed, "malformed")
    rows = [
        make_reply(reply_id, 1, 1, text, "pair")
        for reply_id, text in enumerate(verdicts)
    ]
    validated_df = replies.validate_replies(
        make_df(spark, "model_replies", rows), Shop()
    )
    assert_rows(validated_df.select("reply_text", "verdict"), verdicts.items())


def test_uses_first_valid_reply_within_two_attempts(spark):
    stored_replies = [
        *(make_reply(1, 0, 1, f' ""\'{TITLE} "\n'), make_reply(2, 0, 2, "u" * 30)),
        *(
            make_reply(4, 1, 1, TITLE),
            make_reply(3, 1, 1, "t" * 61),
            make_reply(5, 1, 2, "u" * 60),
        ),
        *(
            make_reply(6, 2, 1, "t" * 29),
            make_reply(7, 2, 2, None),
            make_reply(8, 2, 3, TITLE),
            make_reply(9, 3, 1, VALID_PAIR_JSON, "pair"),
        ),
    ]
    result = replies.apply_generated_titles(
        make_untrimmable_titles_df(spark, [""] * 4),
        make_df(spark, "model_replies", stored_replies),
        Shop(),
    )
    assert column(result, "new_title") == [f"{TITLE} ", "u" * 60, "", ""]
    assert column(result, "attempt_used") == [1, 2, None, None]
    assert column(result, "title_action") == ["ai_generated"] * 2 + ["ai_failed"] * 2


def test_dry_run_with_custom_page_type_writes_nothing(spark, tmp_path):
    rows = [
        make_master_row(seq, url_type=url_type, category_label="Reus")
        for seq, url_type in enumerate(["geo", "category"])
    ]
    inputs = JobInputs(
        saved_master=make_df(spark, "master_urls", rows),
        replies=make_df(
            spark,
            "model_replies",
            [make_reply(seq, seq, 1, VALID_PAIR_JSON, "pair") for seq in (0, 1)],
        ),
    )
    job = MetadataJob(
        spark, str(tmp_path), inputs, replace(Shop(), generated_page_type="geo")
    )
    assert column(job.generate_category_texts(dry_run=True), "new_title") == [TITLE, ""]
    assert not list(tmp_path.iterdir())


def test_job_deduplicates_prompts_and_retries_once(spark, tmp_path):
    inputs = JobInputs(
        saved_master=make_untrimmable_titles_df(
            spark, ["same", "same", "wordy", "broken", "answered"]
        ),
        replies=make_df(spark, "model_replies", [make_reply(1, 4, 1, "k" * 30)]),
        model=make_recording_model(tmp_path / "calls"),
    )
    result = MetadataJob(
        spark, str(tmp_path / "work"), inputs, Shop()
    ).generate_titles()
    assert column(result, "new_title") == [TITLE, TITLE, TITLE, "", "k" * 30]
    assert column(result, "attempt_used") == [1, 1, 2, None, 1]
    assert len(list((tmp_path / "calls").iterdir())) == 1 + 2 + 2


def test_restart_does_not_repeat_model_calls(spark, tmp_path, monkeypatch):
    master_df = make_untrimmable_titles_df(spark, [f"book {n}" for n in range(30)])
    empty_replies_df = make_df(spark, "model_replies", [])
    model = make_recording_model(
        tmp_path / "calls", calls_per_second=1000, seconds_per_save=0.01
    )
    args = (
        master_df,
        empty_replies_df,
        ["title"],
        model,
        str(tmp_path / "store"),
        Shop(),
    )

    callers = iter([generation._paced_caller(model)])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(generation, "_paced_caller", lambda _: next(callers))
        generate_replies(*args)
    assert 0 < len(list((tmp_path / "calls").iterdir())) < 30

    for _ in range(2):
        reply_rows = records(generate_replies(*args))
        assert (
            len({row["reply_id"] for row in reply_rows})
            == len({row["url"] for row in reply_rows})
            == 30
        )
        assert len(list((tmp_path / "calls").iterdir())) == 30


def test_model_calls_respect_rate_limit(spark, tmp_path):
    master_df = make_untrimmable_titles_df(spark, [f"book {n}" for n in range(44)])
    empty_replies_df = make_df(spark, "model_replies", [])
    model = make_recording_model(
        tmp_path / "calls", calls_per_second=20, concurrent_calls=4
    )
    generate_replies(
        master_df, empty_replies_df, ["title"], model, str(tmp_path / "store"), Shop()
    )
    call_times = sorted(
        float(call_file.read_text()) for call_file in (tmp_path / "calls").iterdir()
    )
    assert (
        max(
            sum(start <= call_time < start + 1 for call_time in call_times)
            for start in call_times
        )
        <= 20 + 4
    )


def test_retries_only_failed_calls_after_outage(spark, tmp_path):
    def complete_during_outage(prompt: str, max_tokens: int, request_key: str) -> str:
        if "lucky" not in prompt:
            raise ConnectionError
        return "o" * 30

    def generate_reply_texts(model: LanguageModel) -> list:
        master_df = make_untrimmable_titles_df(spark, ["lucky", "other"])
        empty_replies_df = make_df(spark, "model_replies", [])
        return column(
            generate_replies(
                master_df, empty_replies_df, ["title"], model, str(tmp_path), Shop()
            ),
            "reply_text",
            "url",
        )

    healthy_model = LanguageModel(
        lambda *_: TITLE, calls_per_second=1000, retry_failed=True
    )
    assert generate_reply_texts(
        LanguageModel(complete_during_outage, calls_per_second=1000)
    ) == ["o" * 30, None, None]
    assert generate_reply_texts(healthy_model) == ["o" * 30, TITLE]
