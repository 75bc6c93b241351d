"""Deals documents into shards of near-equal bytes with a k-d tree, using built-in functions only.

Every node of the tree is cut at its weighted median along its widest dimension, so a shard holds documents with
similar metadata. All nodes of a level are cut together. A median is found by histograms that zoom in on it: they
aggregate a narrow table of numbers, sort nothing, and bring back a bounded number of bins.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from serpsmith.llm.documents import document_key
from serpsmith.operators.ordering import top_k_per_group, add_running_totals
from serpsmith.operators.skew import join_lookup
from serpsmith.workspace import (
    dropping_shuffle_files,
    materialize_with_metrics,
    release_materialized,
)

# As shares of one shard's bytes: how closely a cut is sought, and how far it may move to keep copies together.
PRECISION = 0.001
DUPLICATE_TOLERANCE = 0.01

# The bins that one histogram pass brings back, unless there are so many nodes that each would get under 16.
_BINS_PER_PASS = 16_384
_MAX_COORDINATE = 1e300
# Rows are ordered along an axis by their value, and then by text, id and row number. The last makes it total.
_TIE_BREAK_COLUMNS = ("text_order", "id_order", "row_no")
_KEY_PARTS = range(1 + len(_TIE_BREAK_COLUMNS))


class _SplitSearch(NamedTuple):
    """A cut lies between the keys ``low`` and ``high`` on this ``axis``, with ``wanted`` of those bytes before it."""

    axis: int
    low: list[float]
    high: list[float]
    wanted: float

    @property
    def open_part(self) -> int | None:
        """The first part of the key that still varies."""
        return next(
            (part for part in _KEY_PARTS if self.low[part] < self.high[part]), None
        )


def text_shape_features() -> list[Column]:
    """Dimensions that copies agree on: size and mean line length on log scales, and bytes per character."""
    size = F.octet_length("text") + 1
    lines = size - F.octet_length(F.replace("text", F.lit("\n")))
    return [F.log2(size), F.log2(size / lines), size / (F.length("text") + 1)]


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[Column | str] | None = None,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    carry: Sequence[Column | str] = ("doc_id",),
    slack_for_copies: float = DUPLICATE_TOLERANCE,
) -> DataFrame:
    """Per row the ``carry`` columns, its ``size``, its ``shard`` from 0, and its ``slot`` there, gapless from 0.

    Give the number of ``shards``, or the ``target_bytes`` that leaves should get down to. A row's size is its
    text's UTF-8 bytes plus 1, so null and empty texts weigh 1. ``dimensions`` default to :func:`text_shape`;
    those that are no numbers are ordered by hash, and null and NaN come first.

    Ties are ordered by text and then by id, so equal texts lie side by side. A cut goes through such a group only
    where going around it would unbalance the halves by more than ``slack_for_copies`` of a shard and half the largest
    row. Even rows equal in every column can be parted so; with ``math.inf``, equal texts with equal dimensions never
    are. A row is never cut, so one larger than a shard leaves other shards small or empty, as do fewer rows than
    shards. Null and repeated ids are rows like any other. Columns not named are ignored. An empty table gives no rows.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("Give either shards or target_bytes, as a positive number")
    axes = _build_axes(documents, dimensions or text_shape_features())
    described = documents.select(
        F.struct(*carry).alias("carried"),
        (F.zeroifnull(F.octet_length("text")).cast("bigint") + 1).alias("size"),
        F.array(*axes).alias("point"),
        _hash_to_double("text").alias("text_order"),
        _hash_to_double("doc_id").alias("id_order"),
        F.monotonically_increasing_id().cast("double").alias("row_no"),
    )
    with dropping_shuffle_files(documents.sparkSession):
        points, seen = materialize_with_metrics(
            described, "points", total=F.sum("size"), largest=F.max("size")
        )
        total = seen["total"] or 0
        shards = shards or max(1, math.ceil(total / target_bytes))
        slack = max(slack_for_copies * total / shards, (seen["largest"] or 0) / 2)
        placed = _build_kd_tree(
            points, len(axes), shards, PRECISION * total / shards, slack
        )
        slotted = add_running_totals(
            placed.drop("point"), _TIE_BREAK_COLUMNS, ["shard"], slot=F.lit(1)
        )
    release_materialized(points)
    result = (
        F.col("carried")
        .withField("size", F.col("size"))
        .withField("shard", F.col("shard"))
    )
    return slotted.select(
        result.withField("slot", F.col("slot") - 1).alias("result")
    ).select("result.*")


def write_shards(
    documents: DataFrame,
    folder: str,
    dimensions: Sequence[Column | str] | None = None,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    slack_for_copies: float = DUPLICATE_TOLERANCE,
) -> None:
    """Write the rows as Parquet under ``shard=<n>`` with their ``slot``, as :func:`assign_shards` places them.

    Every row keeps its own values, also where id and text are repeated. Columns with the two new names are replaced.
    """
    digest = _row_digest(documents).alias("digest")
    sizing = {
        "shards": shards,
        "target_bytes": target_bytes,
        "slack_for_copies": slack_for_copies,
    }
    places = assign_shards(documents, dimensions, carry=[digest], **sizing)
    distinct = top_k_per_group(
        documents.select(digest, F.struct("*").alias("row")), ["digest"], ["digest"], 1
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    joined = join_lookup(
        places, distinct, ["digest"], "inner", spread_by=["shard", "slot"]
    )
    placed = joined.select(row.alias("row")).select("row.*")
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _row_digest(documents: DataFrame) -> Column:
    """Equal for rows that are equal in every column. Values are hashed as text, since maps have no hash."""
    values = [F.col(f"`{name.replace('`', '``')}`") for name in documents.columns]
    spelled = [
        part for value in values for part in (value.isNull(), value.cast("string"))
    ]
    return F.struct(document_key(), F.xxhash64(*spelled).alias("values"))


def _build_axes(
    documents: DataFrame, dimensions: Sequence[Column | str]
) -> list[Column]:
    def as_number(dimension: Column | str) -> Column:
        value = F.nanvl(F.coalesce(dimension).cast("double"), F.lit(None))
        return F.when(
            value.isNotNull(),
            F.least(F.greatest(value, F.lit(-_MAX_COORDINATE)), F.lit(_MAX_COORDINATE)),
        )

    kinds = [field.dataType for field in documents.select(*dimensions).schema]
    return [
        (as_number if isinstance(kind, NumericType) else _hash_to_double)(one)
        for one, kind in zip(dimensions, kinds)
    ]


def _hash_to_double(value: Column | str) -> Column:
    """A hash that a double holds exactly."""
    return F.shiftright(F.xxhash64(value), 12).cast("double")


def _build_kd_tree(
    points: DataFrame, axes: int, shards: int, precision: float, slack: float
) -> DataFrame:
    """Add ``shard``. While the tree grows, it names a row's node by the first of the node's leaves."""
    points, leaves, root = points.withColumn("shard", F.lit(0)), {0: shards}, None
    while nodes := _collect_node_stats(points, axes, leaves):
        root = root or nodes[0]
        searches = {
            node.shard: _init_split_search(node, root, leaves[node.shard])
            for node in nodes
        }
        splits = {
            shard: {
                "axis": searches[shard].axis,
                "cut": cut,
                "step": leaves[shard] // 2,
            }
            for shard, cut in _find_split_keys(
                points, searches, precision, slack
            ).items()
        }
        split = _lookup_node_fields(splits, "axis int, cut array<double>, step int")
        step = F.when(
            _build_sort_key(split["axis"]) > split["cut"], split["step"]
        ).otherwise(0)
        points = points.withColumn("shard", F.col("shard") + step)
        leaves = {
            first: count
            for shard, made in splits.items()
            for first, count in (
                (shard, made["step"]),
                (shard + made["step"], leaves[shard] - made["step"]),
            )
        }
    return points


def _collect_node_stats(
    points: DataFrame, axes: int, leaves: Mapping[int, int]
) -> list[Row]:
    """The bytes and the bounding box of every node that has rows and is still to be cut."""
    if max(leaves.values()) == 1:
        return []
    coordinates = [F.col("point")[axis] for axis in range(axes)]
    nodes = (
        points.groupBy("shard")
        .agg(F.sum("size").alias("size"), *_aggregate_bounds(coordinates))
        .collect()
    )
    return [node for node in nodes if leaves.get(node.shard, 1) > 1]


def _init_split_search(node: Row, root: Row, leaves: int) -> _SplitSearch:
    """Search the axis on which the node covers the largest share of the whole table's extent."""

    def extent(box: Row, axis: int) -> float:
        return 0 if box.low[axis] is None else box.high[axis] - box.low[axis]

    axis = max(
        range(len(node.low)),
        key=lambda axis: extent(node, axis) / (extent(root, axis) or 1),
    )
    return _SplitSearch(
        axis, [node.low[axis]], [node.high[axis]], node.size * (leaves // 2) / leaves
    )


def _find_split_keys(
    points: DataFrame,
    searches: Mapping[int, _SplitSearch],
    precision: float,
    slack: float,
) -> dict[int, list[float]]:
    """Per node, the last key of its first half."""
    cuts, whole_nodes = {}, True
    while searches:
        unfinished = {}
        for shard, bins in _compute_histograms(points, searches, whole_nodes).items():
            search, cuts[shard], miss = _narrow_search(searches[shard], bins)
            among_copies = search.low[:2] == search.high[:2]
            if search.open_part is not None and miss > (
                slack if among_copies else precision
            ):
                unfinished[shard] = search
        searches, whole_nodes = unfinished, False
    return cuts


def _compute_histograms(
    points: DataFrame, searches: Mapping[int, _SplitSearch], whole_nodes: bool
) -> dict[int, list[Row]]:
    """Per node, the bytes and the bounding keys of even bins between its search's ends, in order.

    With ``whole_nodes`` the rows before the low end, which are those without a value, get a bin too.
    """
    described = {
        shard: search._asdict() | {"part": 0 if whole_nodes else search.open_part}
        for shard, search in searches.items()
    }
    search = _lookup_node_fields(
        described, "axis int, low array<double>, high array<double>, part int"
    )
    keyed = points.select(
        "shard",
        "size",
        search.alias("search"),
        _build_sort_key(search["axis"]).alias("key"),
    )
    inside = keyed.filter(
        "search IS NOT NULL"
        if whole_nodes
        else "key BETWEEN search.low AND search.high"
    )
    value, low, high = (
        F.col(name)[F.col("search.part")]
        for name in ("key", "search.low", "search.high")
    )
    bins = max(16, _BINS_PER_PASS // len(searches))
    number = F.coalesce(
        F.width_bucket(value, low, high, bins), (value >= low).cast("bigint")
    )
    measures = F.sum("size").alias("size"), *_aggregate_bounds(
        [F.col("key")[part] for part in _KEY_PARTS]
    )
    histograms = defaultdict(list)
    for row in sorted(
        inside.groupBy("shard", number.alias("number")).agg(*measures).collect()
    ):
        histograms[row.shard].append(row)
    return histograms


def _narrow_search(
    search: _SplitSearch, bins: list[Row]
) -> tuple[_SplitSearch, list[float], float]:
    """The search within the bin that holds the median, that bin's nearer edge, and the bytes by which it misses."""
    wanted = search.wanted
    for held in bins:
        if wanted <= held.size or held is bins[-1]:
            break
        wanted -= held.size
    just_before = [*held.low[:-1], held.low[-1] - 1]
    miss, cut = min((wanted, just_before), (held.size - wanted, held.high))
    return _SplitSearch(search.axis, held.low, held.high, wanted), cut, miss


def _aggregate_bounds(values: Sequence[Column]) -> tuple[Column, Column]:
    return F.array(*map(F.min, values)).alias("low"), F.array(
        *map(F.max, values)
    ).alias("high")


def _build_sort_key(axis: Column) -> Column:
    return F.array(
        F.coalesce(F.get("point", axis), F.lit(-2 * _MAX_COORDINATE)),
        *_TIE_BREAK_COLUMNS,
    )


def _lookup_node_fields(fields: Mapping[int, dict], schema: str) -> Column:
    """The fields of a row's node as a struct, or null, from a constant array."""
    constant = json.dumps([fields.get(shard) for shard in range(max(fields) + 1)])
    return F.get(F.from_json(F.lit(constant), f"array<struct<{schema}>>"), "shard")
