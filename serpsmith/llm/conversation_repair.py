"""Detects faults in logged conversations and repairs each with the minimum-cost edits that make its roles alternate.

The unit of work is a *section*: a size-bounded run of consecutive turns stored in one row. Nearly every conversation
fits in one section, and its text is shuffled once. Larger conversations are sorted and split across the cluster. Only
each section's transition tables for the ``turn_edits`` cost vector and state (a few dozen bytes each) are then
combined, so the result is the same as repairing the conversation unsplit. The Python repair UDFs receive one digit
per turn and no text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from serpsmith.functions.arrow import apply_rowwise_udf
from serpsmith.llm.turn_edits import (
    AT_END,
    ROLE_INITIALS,
    START_STATE,
    TRUNCATED,
    UNUSABLE,
    BlockTables,
    EditCosts,
)
from serpsmith.operators.ordering import add_running_totals
from serpsmith.operators.skew import MAX_HOT_KEYS, join_lookup, split_hot_keys
from serpsmith.workspace import materialize, materialize_with_metrics

SECTION_BYTES = 4 << 20
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

# Assumed per-turn overhead on top of the text size, which bounds the number of turns in a section.
_TURN_BYTES = 256
_WHITESPACE = " \t\n\v\f\r"
_STEP_TYPE = pa.struct(
    [("edit", pa.string()), ("source", pa.int32()), ("role", pa.string())]
)
_REPAIR_TYPE = pa.struct(
    [("audit", pa.string()), ("cost", pa.int64()), ("steps", pa.list_(_STEP_TYPE))]
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), section_bytes: int = SECTION_BYTES
) -> DataFrame:
    """Repair a table of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per section.

    Turns are ordered by turn number (nulls first), then by role and text. Each gets the first fault that applies:
    *blank*, *duplicate* (same role and text as an earlier turn) or *truncated* (does not end in ``.``, ``!`` or ``?``).
    Turns are kept (K), assigned another role (R), deleted (D) or inserted with empty text (I) so that the role
    initials match ``(s?(ua)+)?``. Blank and duplicate turns are always deleted. Ties between minimum-cost repairs go
    to the lexicographically smallest edit string.

    Each row has ``conv_id``, ``section`` (the sort key within a conversation), ``whole`` (true if it is the only
    section), the repaired ``turns``, the edit string as ``audit``, and the :data:`COUNT_COLUMNS`: skipped turn
    numbers, turns per fault type, illegal role transitions, and the edit cost. See :func:`explode_repaired_turns` and
    :func:`summarise_repairs`.

    Null ids form one conversation, null text is blank, and a null role is treated as unknown. Repeated rows are
    duplicates. Text is never truncated, other columns are ignored, and empty input returns no rows.
    ``section_bytes`` bounds memory use and does not affect the repair.
    """
    tables = BlockTables(costs)
    turn_bytes = F.zeroifnull(F.octet_length("text")) + F.lit(_TURN_BYTES).cast(
        "bigint"
    )
    # Wrap the id in a struct to make the join key null-safe.
    turns = turns.select(
        F.struct("conv_id").alias("chat"), F.col("turn").cast("bigint"), "role", "text"
    )
    # Any conversation beyond the hot key limit is under a millionth of the table, so it can stay unsplit.
    hot_keys, metrics = materialize_with_metrics(
        turns.groupBy(F.xxhash64("chat").alias("_key_hash"))
        .agg(F.sum(turn_bytes).alias("weight"))
        .filter(F.col("weight") > section_bytes)
        .orderBy(F.desc("weight"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .drop("weight"),
        "large-conversations",
        count=F.count("*"),
    )
    regular, oversized = split_hot_keys(turns, ["chat"], hot_keys)
    repaired = _repair_sections(_build_single_sections(regular), tables)
    if metrics["count"]:
        sections = _add_boundary_context(
            _split_into_sections(oversized, turn_bytes, section_bytes), tables
        )
        repaired = repaired.unionByName(_repair_sections(sections, tables))
    return repaired


def explode_repaired_turns(sections: DataFrame) -> DataFrame:
    """Return one row per repaired turn, sortable by ``section`` and ``position``. Inserted turns have null ``turn``."""
    return sections.select(
        "conv_id", "section", F.posexplode("turns").alias("position", "repaired")
    ).select("conv_id", "section", "position", "repaired.*")


def summarise_repairs(sections: DataFrame) -> DataFrame:
    """Return each conversation's counts, ``audit``, and the ``repaired_sha256`` of its ``role:text`` lines.

    SHA-256 digests cannot be merged, so a split conversation is streamed through one task, section by section.
    """
    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    unsplit = sections.filter("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", F.sha2(lines, 256).alias("repaired_sha256")
    )
    schema = to_arrow_schema(unsplit.schema)

    def aggregate_sections(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(_iter_rows(batches), itemgetter("conv_id")):
            totals, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for row in rows:
                totals = {name: total + row[name] for name, total in totals.items()}
                audits.append(row["audit"])
                if row["lines"]:
                    digest.update(separator + row["lines"])
                    separator = b"\n"
            summary = totals | {
                "conv_id": conv_id,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([summary], schema)

    split = (
        sections.filter("NOT whole")
        .withColumn("lines", lines.cast("binary"))
        .drop("turns")
    )
    sorted_sections = split.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    return unsplit.unionByName(
        sorted_sections.mapInArrow(aggregate_sections, unsplit.schema)
    )


def _build_single_sections(turns: DataFrame) -> DataFrame:
    """Collect each conversation into one section. Duplicate detection and aggregation share a single shuffle."""
    is_duplicate = (
        F.row_number().over(Window.partitionBy("chat", "role", "text").orderBy("turn"))
        > 1
    )
    sections = (
        turns.repartition("chat")
        .withColumn("seen", is_duplicate)
        .groupBy("chat")
        .agg(_collect_sorted_turns())
    )
    defaults = {
        "state": START_STATE,
        "after": AT_END,
        "closes": True,
        "last_initial": "",
        "section": 0,
        "whole": True,
    }
    return sections.withColumns(
        {name: F.lit(value) for name, value in defaults.items()}
        | {"last_turn": F.lit(None).cast("bigint")}
    )


def _split_into_sections(
    turns: DataFrame, turn_bytes: Column, section_bytes: int
) -> DataFrame:
    """Split oversized conversations into size-bounded sections, even if many of their turns are identical."""
    # A materialized serial number breaks ties, so identical rows can land in different range partitions.
    numbered = materialize(
        turns.withColumn("serial", F.monotonically_increasing_id()), "long-turns"
    )
    with_offsets = materialize(
        add_running_totals(
            numbered, ["turn", "role", "text", "serial"], ["chat"], up_to=turn_bytes
        ).withColumn("content", F.struct("role", F.sha2("text", 256).alias("digest"))),
        "placed-turns",
    )
    first_seen = with_offsets.groupBy("chat", "content").agg(
        F.min("up_to").alias("first"), F.count("*").alias("copies")
    )
    return materialize(
        join_lookup(
            with_offsets,
            first_seen.filter("copies > 1"),
            ["chat", "content"],
            "left",
            spread_by=["up_to"],
        )
        .withColumn("seen", F.expr("coalesce(up_to > first, false)"))
        .groupBy("chat", F.expr(f"(up_to - 1) div {section_bytes} AS section"))
        .agg(_collect_sorted_turns()),
        "sections",
    )


def _add_boundary_context(sections: DataFrame, tables: BlockTables) -> DataFrame:
    """Add each section's boundary context: the cost vector after it, and the state, role and turn number before it."""
    section_window = Window.partitionBy("chat").orderBy("section")
    encoded = sections.select(
        "chat",
        "section",
        _encode_turn_symbols().alias("symbols"),
        F.element_at("rows.initial", -1).alias("initial"),
        F.array_max("rows.turn").alias("turn"),
    )
    backward = encoded.withColumn(
        "effect", apply_rowwise_udf(tables.carry_back, pa.list_(pa.int16()), "symbols")
    )
    suffix_costs = materialize(
        _propagate_across_sections(backward, F.desc("section"), AT_END, "after"),
        "section-costs",
    )
    forward = encoded.join(suffix_costs, ["chat", "section"]).withColumn(
        "effect",
        apply_rowwise_udf(
            tables.carry_forward, pa.list_(pa.int16()), "symbols", "after"
        ),
    )
    neighbours = encoded.select(
        "chat",
        "section",
        F.lag("initial", 1, "").over(section_window).alias("last_initial"),
        F.lag("turn").over(section_window).alias("last_turn"),
        F.lead("section").over(section_window).isNull().alias("closes"),
    )
    states = _propagate_across_sections(forward, F.asc("section"), START_STATE, "state")
    context = neighbours.join(suffix_costs, ["chat", "section"]).join(
        states, ["chat", "section"]
    )
    return sections.join(
        materialize(context, "section-borders"), ["chat", "section"]
    ).withColumn("whole", F.lit(False))


def _propagate_across_sections(
    sections: DataFrame, order: Column, initial_value: int, output_col: str
) -> DataFrame:
    """Compute each section's incoming value with an exclusive scan over the ``effect`` transition tables."""
    schema = sections.select(
        "chat", "section", F.lit(None).cast("int").alias(output_col)
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_chat = value = None
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                row[output_col] = (
                    value if row["chat"] == current_chat else initial_value
                )
                current_chat = row["chat"]
                value = row["effect"][row[output_col]]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    transitions = sections.select("chat", "section", "effect")
    return (
        transitions.repartition("chat")
        .sortWithinPartitions("chat", order)
        .mapInArrow(scan_partition, schema)
    )


def _collect_sorted_turns() -> Column:
    """Collect a group's turns into the sorted array ``rows``, adding each turn's ``fault`` and role ``initial``."""
    last_char = F.right(
        F.btrim(F.coalesce("text", F.lit("")), F.lit(_WHITESPACE)), F.lit(1)
    )
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("seen"), "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    first_letter = F.left("role", F.lit(1))
    initial = F.when(first_letter.isin(*ROLE_INITIALS), first_letter).otherwise(
        ROLE_INITIALS[0]
    )
    row = F.struct(
        "turn", "role", "text", "seen", fault.alias("fault"), initial.alias("initial")
    )
    return F.sort_array(F.collect_list(row)).alias("rows")


def _encode_turn_symbols() -> Column:
    def encode_turn(row: Column) -> Column:
        role_index = F.position(row["initial"], F.lit(ROLE_INITIALS)) - 1
        symbol = F.when(row["fault"].isNull(), role_index).when(
            row["fault"] == "truncated", role_index + TRUNCATED
        )
        return symbol.otherwise(UNUSABLE).cast("string")

    return F.array_join(F.transform("rows", encode_turn), "")


def _repair_sections(sections: DataFrame, tables: BlockTables) -> DataFrame:
    def build_repaired_turn(step: Column) -> Column:
        source = F.get("rows", step["source"])
        return F.struct(
            source["turn"].alias("turn"),
            F.coalesce(step["role"], source["role"]).alias("role"),
            F.coalesce(source["text"], F.lit("")).alias("text"),
            step["edit"].alias("edit"),
        )

    turn_numbers = "array_distinct(array_compact(array_append(rows.turn, last_turn)))"
    gap_count = f"try_subtract(array_max({turn_numbers}), array_min({turn_numbers})) - size({turn_numbers}) + 1"
    initials = "last_initial || array_join(rows.initial, '')"
    repair = apply_rowwise_udf(
        tables.repair, _REPAIR_TYPE, _encode_turn_symbols(), "state", "after", "closes"
    )
    return sections.withColumn("repair", repair).select(
        "chat.conv_id",
        F.col("section").cast("bigint"),
        "whole",
        F.transform("repair.steps", build_repaired_turn).alias("turns"),
        "repair.audit",
        F.expr(f"if(size({turn_numbers}) = 0, 0, {gap_count}) AS gaps"),
        *(
            F.expr(
                f"bigint(size(filter(rows.fault, fault -> fault = '{name}'))) AS {name}"
            )
            for name in FAULT_TYPES
        ),
        F.expr(f"bigint(regexp_count({initials}, '(?!su|ua|au).(?=.)')) AS illegal"),
        "repair.cost",
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows lazily, so that only one row at a time is copied out of its Arrow batch."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()
