"""Versioned outputs that are replaced atomically and never overwritten in place.

Each write goes to a new directory and becomes current once a small commit record points to it::

    root/version=000000002-3f9a1c0b/part-....parquet
    root/_commits/000000002.json

A job that fails midway therefore leaves the previous version intact, and a job can read the table
it is about to replace. Previous versions are retained. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from serpsmith.sources import filesystem
from serpsmith.sources.tables import empty_table


@dataclass(frozen=True)
class Version:
    """A commit record. ``partitions`` maps each partition value to the version directory that stores it.

    A ``lasting`` version is an append-only log entry and is not superseded by later versions.
    """

    number: int
    label: str
    folder: str
    partitions: dict[str, str] = field(default_factory=dict)
    lasting: bool = False


class VersionedFolder:
    """A versioned output directory, independent of file format."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest: Version | None = None

    def latest(self) -> Version | None:
        """Return the current version. Commit numbers are contiguous, so an exponential search avoids a listing."""

        def is_uncommitted(number: int) -> bool:
            return not filesystem.exists(self.spark, self._record(number))

        cached_number = self._latest.number if self._latest else 0
        step = 1
        while not is_uncommitted(cached_number + step):
            step *= 2
        if step > 1:
            new_commit_count = bisect_left(
                range(cached_number + 1, cached_number + step), True, key=is_uncommitted
            )
            self._latest = self._load(cached_number + new_commit_count)
        return self._latest

    def version_count(self) -> int:
        latest = self.latest()
        return latest.number if latest else 0

    def history(self) -> list[Version]:
        return [self._load(number) for number in range(1, self.version_count() + 1)]

    def path(self, version: Version | None = None) -> str:
        """Return the data directory of a version, defaulting to the current one."""
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been written to {self.root}")
        return f"{self.root}/{version.folder}"

    def unused_paths(self) -> list[str]:
        """Return the directories of superseded and abandoned writes, for a retention job to archive or delete."""
        current = self.latest()
        if current is None:
            return []
        retained_dirs = [
            version.folder for version in self.history() if version.lasting
        ]
        referenced_dirs = {current.folder, *current.partitions.values(), *retained_dirs}
        names = filesystem.list_child_names(self.spark, self.root)
        candidate_dirs = [
            name
            for name in names
            if "version=" < name < f"version={current.number + 1:09d}"
        ]
        return [
            f"{self.root}/{name}"
            for name in sorted(candidate_dirs)
            if name not in referenced_dirs
        ]

    @contextmanager
    def next_version(self, label: str = "", lasting: bool = False) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        number = self.version_count() + 1
        version = Version(
            number,
            label,
            f"version={number:09d}-{uuid.uuid4().hex[:8]}",
            lasting=lasting,
        )
        yield version
        filesystem.create_text(
            self.spark, self._record(number), json.dumps(asdict(version))
        )
        self._latest = version

    def _record(self, number: int) -> str:
        return f"{self.root}/_commits/{number:09d}.json"

    def _load(self, number: int) -> Version:
        return Version(
            **json.loads(filesystem.read_text(self.spark, self._record(number)))
        )


class VersionedTable(VersionedFolder):
    """A Parquet table that is fully replaced on each write. Reads return no rows until the first write."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root)
        self.schema = schema

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, defaulting to the current one."""
        version = version or self.latest()
        if version is None:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(version))

    def write(self, df: DataFrame, label: str = "") -> DataFrame:
        """Write ``df`` as the next version and return a DataFrame that reads it back."""
        with self.next_version(label) as version:
            df.write.parquet(self.path(version))
        return self.spark.read.schema(df.schema).parquet(self.path(version))


class PartitionedTable(VersionedFolder):
    """A Parquet table where each write overwrites selected partitions and leaves the rest untouched.

    The partition column must contain non-null dates, integers or simple string codes.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, partition_by: str):
        super().__init__(spark, root)
        self.schema = schema
        self.partition_by = partition_by

    def partitions(self) -> dict[str, str]:
        """Return a mapping from each current partition value, as a string, to its version directory."""
        version = self.latest()
        return version.partitions if version else {}

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in ``df``, one per directory that writing it would create."""
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        partition_dirs = self.partitions()
        selected = (
            partition_dirs
            if partitions is None
            else partition_dirs.keys() & {str(value) for value in partitions}
        )
        empty_df = empty_table(self.spark, self.schema)
        if not selected:
            return empty_df
        paths = [
            f"{self.root}/{partition_dirs[value]}/{self.partition_by}={value}"
            for value in selected
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*sorted(paths)).select(*empty_df.columns)

    def replace(
        self, partitions: Iterable[object], df: DataFrame, label: str = ""
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Any of them that receives no rows is dropped."""
        replaced = {str(value) for value in partitions}
        unchanged = {
            value: directory
            for value, directory in self.partitions().items()
            if value not in replaced
        }
        prefix = f"{self.partition_by}="
        with self.next_version(label) as version:
            df.write.partitionBy(self.partition_by).parquet(self.path(version))
            names = filesystem.list_child_names(self.spark, self.path(version))
            written = [
                name.removeprefix(prefix) for name in names if name.startswith(prefix)
            ]
            if conflicts := unchanged.keys() & written:
                raise ValueError(
                    f"Rows fall into stored partitions that are not being replaced: {conflicts}"
                )
            version.partitions.update(
                unchanged | dict.fromkeys(written, version.folder)
            )
