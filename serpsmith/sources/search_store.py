"""Storage for the search fact table and a quarantine table for invalid rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from serpsmith.operators import search
from serpsmith.settings import Shop
from serpsmith.sources.appended import AppendedTable
from serpsmith.sources.schemas import TABLE_SCHEMAS
from serpsmith.sources.versioned import PartitionedTable
from serpsmith.workspace import materialize, release_materialized, write_concurrently


class SearchStore:
    """A ``facts`` table and an append-only ``quarantine`` of invalid rows, both partitioned by ``search_date``.

    Only the latest export of each fact is kept, so loads are idempotent and batches may arrive in any order.
    """

    def __init__(self, spark: SparkSession, root: str, shop: Shop):
        self.spark, self.shop = spark, shop
        self.facts = PartitionedTable(
            spark, f"{root}/facts", search.FACT_SCHEMA, "search_date"
        )
        self.quarantine = AppendedTable(
            spark, f"{root}/quarantine", TABLE_SCHEMAS["search_daily"], "search_date"
        )

    def load(self, report_df: DataFrame) -> list[date]:
        """Upsert a batch of report rows, rewriting only the affected partitions, and return their dates."""
        invalid_df = materialize(
            report_df.filter(~search.is_valid_report_row()), "invalid-rows"
        )
        updates_df = search.filter_web_rows(report_df, self.shop)
        affected_dates = self.facts.partitions_of(updates_df)
        merged_df = search.dedupe_report_rows(
            self.facts.read(affected_dates).unionByName(updates_df)
        )
        quarantined_df = self.quarantine.read(self.facts.partitions_of(invalid_df))
        write_concurrently(
            self.spark,
            lambda: self.facts.replace(
                affected_dates, merged_df.hint("rebalance", "search_date")
            ),
            lambda: self.quarantine.append(
                invalid_df.join(quarantined_df, "row_id", "left_anti")
            ),
        )
        release_materialized(invalid_df)
        return affected_dates
