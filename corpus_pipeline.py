"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve the input columns, regardless of their names. Every stage handles nulls in any column, empty and very
long texts, duplicate rows and empty tables, as documented by its operator.
Ties are broken by the first language in sort order, the earliest line and the smallest id, with null ids last.
"""

from __future__ import annotations

import atexit
import sys
import tempfile
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serpsmith import workspace
from serpsmith.llm import decontamination, language, line_dedup, packing, simhash
from serpsmith.llm.jobs import read_table
from serpsmith.session import session_builder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Executors and their Python workers retain the memory allocated for their largest batch across stages.
ARROW_BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> None:
    """Cap the Arrow batch size, and use a temporary directory for local runs with no shared directory configured."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
    if workspace.needs_local_folder(spark):
        temp_dir = tempfile.TemporaryDirectory(prefix="corpus-pipeline-")
        atexit.register(temp_dir.cleanup)
        workspace.set_local_folder(temp_dir.name)


def prepared(stage: Stage) -> Stage:
    """Decorate a stage to call :func:`prepare` first, so it can run standalone."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        prepare(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@prepared
def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or match no language learned from the labelled documents."""
    return language.drop_unidentified(docs, language.train_language_model(docs))


@prepared
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines and recompute ``n_chars`` if present. Rows are kept even if they become empty."""
    deduped_df = line_dedup.dedupe_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


@prepared
def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Duplicate rows form a cluster, as do all empty texts."""
    return simhash.drop_near_duplicates(docs)


@prepared
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


@prepared
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks and return their token ids, checksums and positions in the packed sequences."""
    return packing.pack_pieces(packing.tokenize_and_split(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace.dropping_shuffle_files(spark):
        for name, stage in STAGES:
            input_df, docs = docs, workspace.materialize(
                stage(spark, docs, sf_dir), name
            )
            workspace.release_materialized(input_df)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    packing.assemble_sequences(
        run(session_builder().getOrCreate(), sys.argv[1])
    ).write.parquet(sys.argv[2])
