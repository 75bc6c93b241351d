"""Match URLs against any number of allow and block rules using a sort-merge range join.

A reversed host (``net.example.blog.``) is prefixed by the key of each of its parent domains, so a rule covers one
interval of keys, and any two intervals are either nested or disjoint. URLs and rules are range-partitioned and
sorted together, then each partition is scanned once while a stack tracks the rules whose interval is open.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLES_PER_RANGE = 50
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to rows with a ``url`` column.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest match (host plus path) wins, with ties broken by the longer host. Among rules with the
    same host and path, the verdict that sorts last wins, so ``block`` overrides ``allow``. If no rule matches, or
    the URL is null or malformed, ``rule`` is null and the verdict is ``default``.

    A null rule path is treated as empty, and rules without a host or verdict are ignored. Duplicate rows are
    preserved, and existing columns with the four output names are replaced. All columns go through the shuffle and
    sort, so drop wide ones first. URLs are never truncated. Empty ``pages`` returns no rows, and with empty
    ``rules`` every verdict is ``default``.
    """
    # Salt the key so one host's URLs can span many partitions. Hosts contain no slash, so keys stay in their interval.
    salt = F.xxhash64(
        *(F.col(f"`{name}`") for name, dtype in pages.dtypes if "map<" not in dtype)
    )
    urls = pages.select(
        F.struct("*").alias("page"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        salt.alias("draw"),
    ).withColumn("key", F.concat(_reverse_host("host"), F.lit("/"), F.hex("draw")))
    boundaries = _sample_range_boundaries(urls)

    def get_range_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rule_stack = _RuleStack()
        for batch in batches:
            rows = zip(
                *(
                    batch[name].to_pylist()
                    for name in ("key", "host", "path", "verdict")
                )
            )
            decisions = [
                decision for row in rows if (decision := rule_stack.advance(*row))
            ]
            url_batch = batch.filter(pc.is_null(batch["verdict"])).select(
                ["page", "host", "path"]
            )
            for position, name in enumerate(("rule", "verdict")):
                url_batch = url_batch.append_column(
                    name,
                    pa.array([result[position] for result in decisions], pa.string()),
                )
            yield url_batch

    range_id_udf = F.arrow_udf(get_range_ids, "int")
    # Replicate each rule to every range its interval overlaps. "/" sorts right after ".", giving the upper bound.
    range_ids = F.sequence(
        range_id_udf("key"), range_id_udf(F.regexp_replace("key", r"\.\z", "/"))
    )
    replicated_rules = _normalise_rules(rules).withColumn("range", F.explode(range_ids))
    combined = (
        urls.drop("draw")
        .withColumn("range", range_id_udf("key"))
        .unionByName(replicated_rules, allowMissingColumns=True)
    )
    schema = combined.select(
        "page", "host", "path", F.col("verdict").alias("rule"), "verdict"
    ).schema
    evaluated = (
        combined.repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key")
        .mapInArrow(match_partition, schema)
    )

    page = F.col("page")
    for name in ("host", "path", "rule"):
        page = page.withField(name, F.col(name))
    return evaluated.select(
        page.withField("verdict", F.coalesce("verdict", F.lit(default))).alias("page")
    ).select("page.*")


class _RuleStack:
    """Active rules during a sorted scan, as one (key, host, verdicts by path, path lengths) per enclosing domain."""

    def __init__(self) -> None:
        self._stack: list[tuple[str, str, dict[str, str], set[int]]] = []

    def advance(
        self, key: str, host: str, path: str, verdict: str | None
    ) -> tuple[str | None, str | None] | None:
        """Process the next row: store it if it is a rule (has a verdict), otherwise return the URL's rule and verdict."""
        while self._stack and not key.startswith(self._stack[-1][0]):
            self._stack.pop()
        if verdict is None:
            return self._longest_fit(path)
        if not self._stack or self._stack[-1][0] != key:
            self._stack.append((key, host, {}, set()))
        _, _, verdicts, path_lengths = self._stack[-1]
        verdicts[path] = verdict
        path_lengths.add(len(path))
        return None

    def _longest_fit(self, path: str) -> tuple[str | None, str | None]:
        matches = [
            (
                len(host) + length,
                len(host),
                host + path[:length],
                verdicts[path[:length]],
            )
            for _, host, verdicts, path_lengths in self._stack
            for length in path_lengths
            if length <= len(path) and path[:length] in verdicts
        ]
        return max(matches)[2:] if matches else (None, None)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", _reverse_host("host"))
    )


def _sample_range_boundaries(urls: DataFrame) -> list[str]:
    """Estimate, from a bounded sample, the keys that split the URLs evenly into one range per shuffle partition."""
    sample_size = (
        int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SAMPLES_PER_RANGE
    )
    sampled_urls = urls.filter(
        F.pmod("draw", F.lit(urls.count() // sample_size + 1)) == 0
    )
    keys = sorted(
        row.key
        for row in sampled_urls.select("key")
        .distinct()
        .limit(2 * sample_size)
        .collect()
    )
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _reverse_host(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
