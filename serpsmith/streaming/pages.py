"""Streaming detection of page metadata issues from crawler fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serpsmith.functions.issues import detect_issues
from serpsmith.operators.pages import extract_fetch_metadata
from serpsmith.sources.versioned import PartitionedTable
from serpsmith.streaming.live_table import LiveTable


class LivePageIssues(LiveTable):
    """One row per URL with the issues from its latest fetch, or null if that fetch served no page.

    Fetches are reduced to issue codes on ingestion. Each batch is written as a new layer, and layers are
    merged on read. Smaller layers are compacted into the new one, so each is at most half the size of the
    previous one. This keeps the layer count low, and a large layer is rewritten only after a comparable
    number of new rows has arrived.
    """

    # Layer names have the format "<batch ID>-<upper bound on row count>".
    SCHEMA = """
        url string, fetch_count bigint, fetched_at timestamp, fetch_id bigint, http_status int,
        issue string, layer string"""

    def open_table(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/pages", self.SCHEMA, "layer")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_fetch_metadata(stream).select(
            "url",
            F.expr("1L AS fetch_count"),
            "fetched_at",
            "fetch_id",
            "http_status",
            F.when(F.col("served"), detect_issues(self.settings.shop)).alias("issue"),
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        max_rows, layers_to_compact = batch.count(), []
        for size, layer in sorted(
            (int(layer.split("-")[1]), layer) for layer in self.table.partitions()
        ):
            if size <= 2 * max_rows:
                max_rows = max_rows + size
                layers_to_compact = [*layers_to_compact, layer]
        pages = _get_latest_per_url(
            self.table.read(layers_to_compact).drop("layer").unionByName(batch)
        )
        self.table.replace(
            layers_to_compact,
            pages.withColumn("layer", F.lit(f"{label}-{max_rows}")),
            label,
        )

    def read(self) -> DataFrame:
        return _get_latest_per_url(self.table.read()).drop("fetched_at")


def _get_latest_per_url(fetches: DataFrame) -> DataFrame:
    latest = F.expr("max(struct(fetched_at, fetch_id, http_status, issue)) AS latest")
    pages = fetches.groupBy("url").agg(
        F.expr("sum(fetch_count) AS fetch_count"), latest
    )
    return pages.select("url", "fetch_count", "latest.*")
