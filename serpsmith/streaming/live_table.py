"""Base class for live tables, which merge each micro-batch into a stored table exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from serpsmith.settings import Settings
from serpsmith.sources.versioned import PartitionedTable, VersionedTable


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse within the context. Partitions lost with an executor are recomputed."""
    if batch.is_cached:
        yield batch
        return
    # Let AQE coalesce a small batch's cached partitions. This only affects the stream's cloned session.
    batch.sparkSession.conf.set(
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
    )
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


class LiveTable(ABC):
    """A stored table kept up to date by a streaming query.

    On restart, Spark replays the unfinished batch with the same ID. Each table version is labelled
    with its batch ID, so a batch that is already committed is not merged twice.
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings):
        self.spark = spark
        self.root = root
        self.settings = settings
        self.table = self.open_table()

    @abstractmethod
    def open_table(self) -> VersionedTable | PartitionedTable:
        """Return the target table under ``root`` that batches are merged into."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. ``trigger`` is passed to ``writeStream.trigger``."""
        writer = self.prepare(stream).writeStream.foreachBatch(self.apply_batch)
        writer = writer.option("checkpointLocation", f"{self.root}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch unless it has already been committed."""
        latest_version = self.table.latest()
        if latest_version is None or int(latest_version.label) < batch_id:
            with cached(batch):
                self.merge(batch, str(batch_id))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns of the stream that the table needs."""
        return stream

    @abstractmethod
    def merge(self, batch: DataFrame, label: str) -> None:
        """Merge the batch. Implementations must write ``table`` last, with ``label`` as its version label."""

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.table.read()
