"""Streaming session, funnel and bot alert tables built from analytics events."""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serpsmith.functions.dates import (
    SECONDS_PER_HOUR,
    seconds_between,
    time_bucket,
    utc_day,
    utc_hour,
)
from serpsmith.operators.anomalies import origin_signals, has_all_signals
from serpsmith.operators.sessions import NOT_SET, is_engaged
from serpsmith.settings import Settings
from serpsmith.sources.appended import AppendedTable
from serpsmith.sources.versioned import PartitionedTable, VersionedTable
from serpsmith.streaming.live_table import LiveTable, cached

_SEEN_IDS_SCHEMA = "event_id bigint, batch_id bigint, event_date date"


class LiveEventTable(LiveTable):
    """A live table that deduplicates events and drops those that exceed the allowed lateness.

    By default, seen event IDs are stored in a date-partitioned table, and each batch is checked only
    against its own dates. This supports out-of-order files, as in a backfill, where a watermark would
    silently drop whole files. With ``in_arrival_order``, no valid event can fall behind the
    watermark, so Spark's state store handles deduplication with fewer reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings,
        in_arrival_order: bool = False,
    ):
        super().__init__(spark, root, settings)
        self.in_arrival_order = in_arrival_order
        self.seen = AppendedTable(spark, f"{root}/seen", _SEEN_IDS_SCHEMA, "event_date")

    @abstractmethod
    def relevant(self, events: DataFrame) -> DataFrame:
        """Select this table's events, with ``event_id``, ``event_ts`` and the columns ``merge`` needs."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        max_delay_seconds = self.settings.sessions.max_delay_hours * SECONDS_PER_HOUR
        events = self.relevant(
            stream.filter(
                seconds_between("event_ts", "received_at") <= max_delay_seconds
            )
        )
        if not self.in_arrival_order:
            return events
        # Add one second because Spark drops events that fall exactly on the watermark.
        watermarked = events.withWatermark(
            "event_ts", f"{max_delay_seconds + 1} seconds"
        )
        return watermarked.dropDuplicates(["event_id", "event_ts"])

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's new events. Recording their IDs again on replay is harmless."""
        if self.in_arrival_order:
            with cached(batch):
                # The state store commits only if the whole batch is consumed, even on replay.
                batch.count()
                super().apply_batch(batch, batch_id)
        else:
            with cached(self._unseen(batch, batch_id)) as new_events:
                super().apply_batch(new_events, batch_id)
                self._remember(new_events, batch_id)

    def _unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        deduplicated = batch.dropDuplicates(["event_id"])
        if batch_id == 0:
            return deduplicated
        # Safe to collect: there is only one row per calendar day.
        event_dates = [
            row[0] for row in batch.select(utc_day("event_ts")).distinct().collect()
        ]
        # Check earlier batches only, so a replayed batch is not deduplicated against itself.
        seen_ids = self.seen.read(event_dates).filter(F.col("batch_id") < batch_id)
        return deduplicated.join(seen_ids, "event_id", "left_anti")

    def _remember(self, events: DataFrame, batch_id: int) -> None:
        event_ids = events.select(
            "event_id",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            utc_day("event_ts").alias("event_date"),
        )
        self.seen.append(event_ids)


class LiveSessions(LiveEventTable):
    """All sessions to date, including open ones. A late event may extend a session or merge two.

    The table is partitioned by session start and end date. A batch reads and rewrites only the partitions
    within the session gap of its event dates, and sorts only the sessions of users in the batch.
    """

    SCHEMA = """
        user_id bigint, session_start timestamp, session_end timestamp, event_count bigint,
        page_views bigint, converted boolean, days string"""

    def open_table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/sessions", self.SCHEMA, "days"
        )

    def relevant(self, events: DataFrame) -> DataFrame:
        valid_events = events.filter("user_id IS NOT NULL AND event_name != ''")
        return valid_events.select("event_id", "event_ts", "user_id", "event_name")

    def merge(self, batch: DataFrame, label: str) -> None:
        config = self.settings.sessions
        # Events in one time bucket always share a session, so pre-aggregate to reduce skew before sorting.
        spans = batch.groupBy(
            "user_id", time_bucket("event_ts", config.gap_seconds).alias("slot")
        ).agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count("*").alias("event_count"),
            F.expr("count_if(event_name = 'page_view') AS page_views"),
            F.bool_or(F.col("event_name") == config.conversion_event).alias(
                "converted"
            ),
        )
        affected_partitions = self._partitions_in_reach(batch)
        existing = self.table.read(affected_partitions).drop("days")
        users = batch.select("user_id").distinct()
        spans = spans.drop("slot").unionByName(
            existing.join(users, "user_id", "left_semi")
        )
        sessions = _merge_spans(spans, config.gap_seconds).unionByName(
            existing.join(users, "user_id", "left_anti")
        )
        partition_key = F.concat_ws(
            "_", utc_day("session_start"), utc_day("session_end")
        )
        self.table.replace(
            affected_partitions,
            sessions.withColumn("days", partition_key).hint("rebalance", "days"),
            label,
        )

    def read(self) -> DataFrame:
        sessions = self.table.read().withColumn(
            "engaged", is_engaged(self.settings.sessions)
        )
        return sessions.drop("converted", "days")

    def _partitions_in_reach(self, batch: DataFrame) -> list[str]:
        date_ranges = {name: name.split("_") for name in self.table.partitions()}
        if not date_ranges:
            return []
        gap = f"INTERVAL {self.settings.sessions.gap_seconds:d} SECONDS"
        days_within_gap = F.explode(
            F.sequence(utc_day(f"event_ts - {gap}"), utc_day(f"event_ts + {gap}"))
        )
        days = [
            row[0].isoformat()
            for row in batch.select(days_within_gap).distinct().collect()
        ]
        return [
            name
            for name, (start, end) in date_ranges.items()
            if any(start <= day <= end for day in days)
        ]


def _merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's activity spans that overlap or are at most ``gap_seconds`` apart into sessions.

    Spans are time buckets or existing sessions, so their number per user is bounded by the time range.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", seconds_between(previous_end, "session_start") > gap_seconds
        )
        .withColumn("session_no", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("page_views").alias("page_views"),
            F.bool_or("converted").alias("converted"),
        )
        .drop("session_no")
    )


class LiveFunnel(LiveEventTable):
    """Funnel event counts and revenue per UTC day and device, across all visitors."""

    SCHEMA = """
        event_date date, device string, item_views bigint, cart_additions bigint, checkouts bigint,
        purchases bigint, revenue decimal(28,2)"""
    STEPS = {
        "item_views": "view_item",
        "cart_additions": "add_to_cart",
        "checkouts": "begin_checkout",
        "purchases": "purchase",
    }

    def open_table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/funnel", self.SCHEMA)

    def relevant(self, events: DataFrame) -> DataFrame:
        funnel_events = events.filter(F.col("event_name").isin(*self.STEPS.values()))
        return funnel_events.select(
            "event_id", "event_ts", "event_name", "device", "revenue"
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        increments = batch.select(
            utc_day("event_ts").alias("event_date"),
            F.coalesce("device", F.lit(NOT_SET)).alias("device"),
            *(
                F.expr(f"bigint(event_name = '{event}') AS {step}")
                for step, event in self.STEPS.items()
            ),
            F.expr(
                "coalesce(if(event_name = 'purchase', revenue, NULL), 0) AS revenue"
            ),
        )
        totals = _merge_totals(self.table.read(), increments, "event_date", "device")
        self.table.write(totals, label)


class LiveBotAlerts(LiveEventTable):
    """Alerts for hours in which first visits matching the bot profile exceed the configured thresholds.

    Counts are retained for every hour, so late events can raise or clear an alert.
    """

    COUNTS_SCHEMA = "hour_start timestamp, first_visits bigint, suspect_visits bigint"

    def open_table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/hours", self.COUNTS_SCHEMA)

    @cached_property
    def alerts(self) -> VersionedTable:
        schema = f"{self.COUNTS_SCHEMA}, suspect_share double"
        return VersionedTable(self.spark, f"{self.root}/alerts", schema)

    def relevant(self, events: DataFrame) -> DataFrame:
        is_suspect = has_all_signals(origin_signals(self.settings.bots)).alias(
            "suspect"
        )
        return events.filter("event_name = 'first_visit'").select(
            "event_id", "event_ts", is_suspect
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        increments = batch.select(
            utc_hour("event_ts").alias("hour_start"),
            F.expr("1L AS first_visits"),
            F.expr("if(suspect, 1L, 0L) AS suspect_visits"),
        )
        self.table.write(
            _merge_totals(self.table.read(), increments, "hour_start"), label
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the hourly counts and recompute the alerts from them."""
        super().apply_batch(batch, batch_id)
        bot_profile = self.settings.bots
        hourly_counts = self.table.read().withColumn(
            "suspect_share", F.expr("suspect_visits / first_visits")
        )
        should_alert = (F.col("suspect_visits") >= bot_profile.alert_visits) & (
            F.col("suspect_share") > bot_profile.alert_share
        )
        self.alerts.write(hourly_counts.filter(should_alert), str(batch_id))

    def read(self) -> DataFrame:
        return self.alerts.read()


def _merge_totals(
    totals: DataFrame, increments: DataFrame, *key_columns: str
) -> DataFrame:
    """Add the increments to the totals by key, preserving the stored column types."""
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in totals.schema
        if field.name not in key_columns
    ]
    return totals.unionByName(increments).groupBy(*key_columns).agg(*sums)
