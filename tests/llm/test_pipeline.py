from __future__ import annotations

import random

import corpus_pipeline
from serpsmith.workspace import materialize
from tests.helpers import records
from tests.llm.corpus import prose, save, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEMS_SCHEMA = "item_id bigint, text string"


def test_each_stage_removes_its_target_cases(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = prose(rng, 12)
    shared_line = prose(rng, 60)
    base_words = prose(rng, 400, "bb").split(" ")
    texts = {
        10: None,
        11: "",
        12: "1234 !!!",
        13: f"{prose(rng, 40)}\n{shared_line}",
        14: f"{shared_line}\n{(unique_line := prose(rng, 40))}",
        15: " ".join(base_words),
        # Document 15 with different line breaks: no lines match, but all shingles do.
        16: "\n".join(
            " ".join(base_words[start : start + 50]) for start in range(0, 400, 50)
        ),
        17: f"{prose(rng, 40)} {benchmark_text.upper()}",
        18: prose(rng, 50_000, "bb"),
        None: prose(rng, 40),
    }
    rows = [
        (doc_id, prose(rng, 80, lang), lang, "web", 0)
        for doc_id, lang in enumerate(["aa", "bb"] * 4)
    ]
    rows += [
        rows[0],
        *((doc_id, text, None, None, None) for doc_id, text in texts.items()),
    ]
    data_dir = save(
        tmp_path, "benchmark", [(1, benchmark_text), (None, None)], ITEMS_SCHEMA
    )

    docs_df = input_df = table(
        spark,
        rows,
        DOCUMENTS_SCHEMA,
        extra="doc row score n_removed fingerprint length",
    )
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        outputs.append(records(docs_df.orderBy("doc_id")))

    ids = [[row["doc_id"] for row in stage_rows] for stage_rows in outputs]
    assert ids[0] == ids[1] == [None, 0, *range(8), *range(13, 19)]
    assert [
        (row["text"], row["n_chars"]) for row in outputs[1] if row["doc_id"] == 14
    ] == [(unique_line, len(unique_line))]
    assert ids[2] == [None, *range(8), 13, 14, 15, 17, 18]
    assert ids[3] == list(dict.fromkeys(ids[4])) == [None, *range(8), 13, 14, 15, 18]
    assert all(row[name] == name for row in outputs[3] for name in input_df.columns[5:])
    assert sum(row["length"] for row in outputs[4]) == sum(
        row["doc_tokens"] for row in outputs[4] if row["start"] == 0
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    save(tmp_path, "benchmark", [], ITEMS_SCHEMA)
    packed_df = corpus_pipeline.run(
        spark, save(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
    )
    assert "sequence_id" in packed_df.columns and not records(packed_df)


def test_line_dedup_adds_no_columns(spark):
    assert corpus_pipeline.remove_repeated_lines(
        spark, table(spark, [(1, "a\na")]), ""
    ).collect() == [(1, "a")]
