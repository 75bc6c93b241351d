"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from serpsmith.sources.schemas import MASTER_TEXT_COLUMNS, TABLE_SCHEMAS

SITE_URL = "https://shop.example"
SHORT_SUFFIX = " - Example Book House"
LONG_SUFFIXES = {
    "es": " - Example Book House, Librería de Ocasión en Tarragona",
    "ca": " - Example Book House, Llibreria de Vell de la Garrotxa",
}


def at(seconds: float = 0, day: str = "2026-05-10") -> datetime:
    """Return the UTC timestamp ``seconds`` after the start of ``day``."""
    return datetime.fromisoformat(day).replace(tzinfo=UTC) + timedelta(seconds=seconds)


def make_master_row(seq: int, path: str | None = None, **overrides: str) -> dict:
    """Build a master row that defaults to a pending Spanish product."""
    url = SITE_URL + (path or f"/es/{seq}-libro.html")
    defaults = {
        "seq": seq,
        "url": url,
        "lang": "es",
        "url_type": "product",
        "status": "pending",
    }
    return dict.fromkeys(MASTER_TEXT_COLUMNS, "") | defaults | overrides


def make_event(
    event_id: int,
    timestamp: datetime,
    name: str | None = "page_view",
    **overrides: object,
) -> dict:
    defaults = {
        "received_at": timestamp,
        "user_id": 1,
        "page_url": f"{SITE_URL}/es/",
        "device": "mobile",
    }
    return (
        {"event_id": event_id, "event_ts": timestamp, "event_name": name}
        | defaults
        | overrides
    )


def make_fetch(
    fetch_id: int, path: str, head: str = "", body: str = "", **overrides: object
) -> dict:
    html = f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"
    defaults = {"fetched_at": at(fetch_id), "http_status": 200, "html": html}
    return {"fetch_id": fetch_id, "url": SITE_URL + path} | defaults | overrides


def make_resource(
    resource_id: int, fields: str, kind: str = "product", **overrides: object
) -> dict:
    defaults = {"slug": f"slug-{resource_id}", "get_status": 200, "put_status": 200}
    body = f"<shop><{kind}>{fields}</{kind}></shop>"
    return (
        {"resource_id": resource_id, "resource_type": kind, "body": body}
        | defaults
        | overrides
    )


def make_search_row(row_id: int, path: str = "/es/", **overrides: object) -> dict:
    defaults = {
        "search_date": at().date(),
        "search_query": "libros",
        "search_type": "web",
    }
    metrics = {
        "url_clicks": 1,
        "impressions": 10,
        "avg_position": 3.0,
        "exported_at": at(),
    }
    return {"row_id": row_id, "url": SITE_URL + path} | defaults | metrics | overrides


def make_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the schema of an input table, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_tables(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Append the rows to each named input table in ``output_dir`` as a new Parquet file."""
    for table, rows in tables.items():
        table_dir = output_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(output_dir)


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str, order_by: str = "seq") -> list:
    return [row[name] for row in records(df.orderBy(order_by))]


def run_sql(sql: str, data_dir: str, **table_overrides: Sequence[dict]) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``, replacing those given in ``table_overrides``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            if table in table_overrides:
                connection.register(
                    table, _to_arrow_table(table, table_overrides[table])
                )
            elif table in sql:
                connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows(df, expected.to_pylist())


def assert_rows(df: DataFrame, expected: Iterable[Sequence | dict]) -> None:
    """Assert that ``df`` has exactly these rows in any order, given as tuples in column order or dicts by column."""

    def to_sorted_tuples(rows: Iterable[Sequence | dict]) -> list[tuple]:
        values = [
            [row[name] for name in df.columns] if isinstance(row, dict) else row
            for row in rows
        ]
        return sorted(
            map(tuple, values), key=lambda row: [_sort_key(value) for value in row]
        )

    actual_rows = to_sorted_tuples(records(df))
    expected_rows = to_sorted_tuples(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got}\n!=\n{want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows):] + expected_rows[len(actual_rows):])[:3]}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    )


def _sort_key(value: object) -> tuple:
    return value is not None, round(value, 6) if isinstance(value, float) else value


def _values_match(found: object, sought: object) -> bool:
    if isinstance(found, float) and isinstance(sought, int | float):
        both_nan = math.isnan(found) and math.isnan(sought)
        return both_nan or math.isclose(found, sought, rel_tol=1e-9, abs_tol=1e-12)
    return found == sought
