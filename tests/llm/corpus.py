"""Helpers for building small test corpora. All words are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "aa": "ka lo mi ran tu se vo na pil ek".split(),
    "bb": "schö brü zeit ung pf ach der wig heß ol".split(),
    "cc": "жи ла но ру ска ве то ми дра ыл".split(),
}


def prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with random tokens."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def to_arrow_table(
    rows: Sequence[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = DOCUMENTS_SCHEMA,
    extra: str = "",
) -> DataFrame:
    """Create a DataFrame from the rows, adding each ``extra`` column with its own name as a literal value."""
    df = spark.createDataFrame(to_arrow_table(rows, schema), schema)
    return df.select("*", *(F.lit(name).alias(name) for name in extra.split()))


def save(
    output_dir: Path,
    name: str,
    rows: Sequence[Sequence],
    schema: str = DOCUMENTS_SCHEMA,
) -> str:
    pq.write_table(to_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def query_rows(sql: str, data_dir: str, *tables: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in tables:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table().to_pylist()


def find_connected_components(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node id."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
