"""Storage for validated analytics events and a quarantine table for invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serpsmith.functions.dates import SECONDS_PER_DAY, seconds_between, utc_day
from serpsmith.sources.appended import AppendedTable
from serpsmith.sources.schemas import TABLE_SCHEMAS
from serpsmith.workspace import materialize_with_metrics, write_concurrently

_EVENT_SCHEMA = f"{TABLE_SCHEMAS['web_events']}, event_date date"
_VALIDATION_SQL = """CASE WHEN user_id IS NULL THEN 'no_user'
                   WHEN coalesce(event_name, '') = '' THEN 'no_name'
                   ELSE 'loaded' END"""


class EventStore:
    """Append-only ``events`` and ``quarantine`` Parquet tables, partitioned by UTC date.

    Loads are idempotent: only events that are not already stored are appended, so a load can be rerun or restarted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.events = AppendedTable(
            spark, f"{root}/events", _EVENT_SCHEMA, "event_date"
        )
        self.quarantine = AppendedTable(
            spark, f"{root}/quarantine", f"{_EVENT_SCHEMA}, verdict string"
        )

    def load(self, raw_events: DataFrame) -> DataFrame:
        """Deduplicate and store events. Return event, duplicate and late-arrival counts per date and verdict."""
        validated_df = raw_events.withColumns(
            {"event_date": utc_day("event_ts"), "verdict": F.expr(_VALIDATION_SQL)}
        )
        report, date_range = materialize_with_metrics(
            _count_deliveries(validated_df),
            "load-report",
            first=F.min("event_date"),
            last=F.max("event_date"),
        )
        # Duplicates share an event date, so only the partitions in this batch's date range need checking.
        in_date_range = F.col("event_date").between(
            date_range["first"], date_range["last"]
        )

        def append_new_events(table: AppendedTable, df: DataFrame) -> None:
            existing_df = table.read().filter(in_date_range)
            table.append(
                df.dropDuplicates(["event_id"]).join(
                    existing_df, "event_id", "left_anti"
                )
            )

        write_concurrently(
            self.spark,
            lambda: append_new_events(
                self.events, validated_df.filter("verdict = 'loaded'").drop("verdict")
            ),
            lambda: append_new_events(
                self.quarantine, validated_df.filter("verdict != 'loaded'")
            ),
        )
        return report


def _count_deliveries(validated_df: DataFrame) -> DataFrame:
    is_late = seconds_between("event_ts", "received_at") > SECONDS_PER_DAY
    return (
        validated_df.groupBy("event_id", "event_date", "verdict", is_late.alias("late"))
        .agg(F.count("*").alias("deliveries"))
        .groupBy("event_date", "verdict")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("sum(deliveries - 1) AS repeat_count"),
            F.expr("count_if(late) AS late_count"),
        )
    )
