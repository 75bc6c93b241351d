"""Streaming daily search totals built from search engine exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serpsmith.operators.search import aggregate_search_metrics
from serpsmith.sources.search_store import SearchStore
from serpsmith.sources.versioned import VersionedTable
from serpsmith.streaming.live_table import LiveTable


class LiveSearchTotals(LiveTable):
    """Search totals per day and content segment that stay correct under arbitrarily late restatements.

    Each batch is upserted into the fact table, and totals are recomputed for the affected dates.
    """

    SCHEMA = """
        search_date date, segment string, fact_count bigint, url_clicks bigint, impressions bigint,
        ctr double, avg_position double"""

    def open_table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/totals", self.SCHEMA)

    @cached_property
    def store(self) -> SearchStore:
        return SearchStore(self.spark, self.root, self.settings.shop)

    def merge(self, batch: DataFrame, label: str) -> None:
        affected_dates = self.store.load(batch)
        unchanged = self.table.read().filter(~F.col("search_date").isin(affected_dates))
        recomputed = aggregate_search_metrics(
            self.store.facts.read(affected_dates), "search_date", "segment"
        )
        self.table.write(unchanged.union(recomputed.select(*unchanged.columns)), label)
