from __future__ import annotations

import random
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from serpsmith.llm import jobs, language
from tests.helpers import assert_rows, load, records
from tests.llm.corpus import SYLLABLES, prose, save, table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rng = random.Random(1)
    rows = [
        (doc_id, prose(rng, 80, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    invalid_rows = [
        (100, None, "dd"),
        (101, "123", "ee"),
        (102, "unlabelled", None),
        (103, "text", "und"),
    ]
    return language.train_language_model(
        table(
            spark,
            rows + rows[:1] * 50 + invalid_rows,
            LABELLED_SCHEMA,
            extra="draw offset",
        )
    )


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        start, count = end, count + 1
    return count


@settings(max_examples=60, deadline=None)
@given(
    st.text("abc ", min_size=1, max_size=200),
    st.lists(st.text("abcdé ", max_size=60), min_size=1, max_size=5),
)
def test_automaton_phrase_counts_match_substring_search(sample, texts):
    texts = [text.encode() * repeats for text in texts for repeats in (1, 32)]
    counts = language.count_phrases(texts, [language.build_automaton(sample.encode())])
    assert counts[:, 0].tolist() == [
        count_greedy_phrases(text, sample.encode()) for text in texts
    ]


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    rng = random.Random(2)
    duplicate_row = (7, prose(rng, 30, "cc").upper(), "cc")
    rows = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 3 = 15 €", "und"),
        (None, prose(rng, 30, "bb"), "bb"),
        (5, prose(rng, 20_000, "aa") + " " + prose(rng, 100_000, "bb"), "bb"),
        (6, "xxx", "aa"),
        duplicate_row,
        duplicate_row,
    ]
    assert list(model) == ["aa", "bb", "cc"]
    documents = table(
        spark, rows, "doc_id bigint, text string, expected string", extra="score lang"
    )
    predictions = records(language.identify_language(documents, model))
    assert [row["lang_pred"] for row in predictions] == [
        row["expected"] for row in predictions
    ] and len(predictions) == len(rows)
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 0 <= row["score"] < 1
        for row in predictions
    )
    identified_df = language.drop_unidentified(documents, model)
    assert_rows(
        identified_df.select("doc_id", "score"),
        [(doc_id, "score") for doc_id in (None, 5, 7, 7)],
    )
    assert_rows(
        language.drop_unidentified(documents, model, ["cc"]).select("doc_id"),
        [(7,), (7,)],
    )


def test_breaks_ties_alphabetically(spark):
    documents = table(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], LABELLED_SCHEMA
    )
    assert_rows(
        language.identify_language(
            documents, language.train_language_model(documents)
        ).select("lang_pred"),
        [("yy",)] * 2,
    )


def test_phrase_can_span_multiple_lanes():
    sample = prose(random.Random(4), 1500).encode()
    texts = [
        sample[7 : 7 + length]
        for length in (language.LANE_BYTES, language.LANE_BYTES + 1, 5000)
    ] + [sample * 3]
    assert language.count_phrases(texts, [language.build_automaton(sample)])[
        :, 0
    ].tolist() == [1, 1, 1, 3]


def test_training_does_not_truncate_sampled_rows(spark):
    texts = [prose(random.Random(seed), 700) for seed in range(4)]
    model = language.train_language_model(
        table(
            spark,
            [(doc_id, text, "aa") for doc_id, text in enumerate(texts)],
            LABELLED_SCHEMA,
        )
    )
    assert (
        language.count_phrases(list(map(str.encode, texts)), [model["aa"]])[
            :, 0
        ].tolist()
        == [1] * 4
    )


def test_keeps_valid_text_and_drops_junk_when_two_labels_share_a_language(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, prose(rng, rng.randint(3, 60)), ("aa", "aa-x")[doc_id % 2])
        for doc_id in range(1200)
    ]
    junk_texts = [
        "".join(rng.choices(string.ascii_lowercase + " ", k=300)),
        prose(rng, 50, "cc"),
    ]
    documents = table(
        spark, rows + [(None, text, None) for text in junk_texts], LABELLED_SCHEMA
    )
    assert_rows(
        language.drop_unidentified(documents, language.train_language_model(documents)),
        rows,
    )


def test_empty_tables(spark, model):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert language.train_language_model(empty_df) == {} and not records(
        language.identify_language(empty_df, model)
    )
    documents = table(spark, [(1, "words"), (2, "42")])
    assert_rows(
        language.identify_language(documents, {}),
        [(1, "words", "und", 0.0), (2, "42", "und", 0.0)],
    )
    assert_rows(language.drop_unidentified(documents, {}), [(1, "words")])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (n, prose(rng, 20), "secret" if zlib.crc32(b"%d" % n) % 3 == 1 else "aa")
        for n in range(30)
    ]
    predictions = jobs.language_predictions(
        spark, save(tmp_path, "documents", rows, LABELLED_SCHEMA)
    ).drop("score")
    assert_rows(
        predictions, [(doc_id, lang == "secret", "aa") for doc_id, _, lang in rows]
    )


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in load(data_dir, "documents")
        if row["lang"] and row["text"]
    }
    held_out = [
        row
        for row in records(jobs.language_predictions(spark, data_dir))
        if row["held_out"]
    ]
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in held_out
        if row["doc_id"] in labels
    ]
    assert sum(is_correct) / len(is_correct) > 0.98
