"""Jobs that run each operator with standard parameters on a table in a data directory, hashing large outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serpsmith.llm import (
    decontamination,
    embeddings,
    extraction,
    language,
    line_dedup,
    packing,
    sharding,
    simhash,
)
from serpsmith.llm.token_counts import count_tokens
from serpsmith.llm.url_rules import apply_url_rules

NUM_SHARDS = 16
CONTEXT_TOKENS = 2048
# The crawl policy as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and hash the matching item ids."""
    overlaps = decontamination.find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language.train_language_model(documents.filter(~held_out))
    return language.identify_language(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.tokenize_and_split(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extraction.extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines with a Jaccard similarity of at least 0.8 to an earlier line."""
    return line_dedup.dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        with_counts=True,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its group, linking fingerprints within Hamming distance 2."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes. Assignments may not be stable when a shard is added."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    sharded = sharding.assign_shards(
        read_table(spark, data_dir, "documents"),
        shards=NUM_SHARDS,
        carry=["doc_id", checksum],
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links within its label at a cosine similarity threshold of 0.98, and its group."""
    return embeddings.group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against :data:`URL_RULES`. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    return count_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
