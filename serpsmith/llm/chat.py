"""Formats chats with tool use as canonical JSON, with built-in functions only.

A chat is rows of ``conv_id``, ``turn``, ``role`` and ``text``. Two roles hold JSON in their text:

- ``tool_call``: ``{"id": …, "name": …, "arguments": {…}, "depends_on": [ids]}``. The arguments may also be JSON
  inside a string, and ``depends_on`` may be absent.
- ``tool_result``: ``{"id": …, "content": …}``.

Logs hold these in order of arrival. For training, every call must follow the calls whose results it uses, and
every result its call. That order is worked out on ids alone, and texts are shuffled once, by chat, to meet it.
Only chats too long for one part travel twice, by message and then by part, so that no task holds one whole.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serpsmith.llm.json_schema import schema_depth, schema_keywords, find_violations
from serpsmith.operators.ordering import top_k_per_group, add_running_totals
from serpsmith.operators.skew import find_hot_keys, join_lookup, split_hot_keys
from serpsmith.workspace import (
    dropping_shuffle_files,
    materialize,
    materialize_with_metrics,
    release_materialized,
)

CALL, RESULT = "tool_call", "tool_result"
MESSAGES_PER_PART = 1_000

_LAST, _FIRST = (1 << 63) - 1, -(1 << 63)
_MESSAGE = ["chat", "place"]
_CALL = ["chat", "call_id"]
# A JSON string, or else a number. A variant holds one with an exponent or over 38 digits only as a double.
_STRING_OR_NUMBER = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|([0-9][0-9.eE+-]*+)'
_PARSED_AS_DOUBLE_PATTERN = r"[0-9][eE]|[0-9.]{39}"


def format_chats(
    turns: DataFrame,
    tools: Mapping[str, dict],
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Per ``conv_id`` and ``part``: ``chat_json``, ``n_messages``, ``n_calls``, ``problems`` and ``valid``.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. A chat has one part, numbered 0, unless it
    is longer than ``messages_per_part``; a part takes one message more rather than end between a call and its result.
    Messages keep the order of their turns, except that a call moves to just after the last call that it depends
    on, and a result to just after its call. The JSON has sorted keys, no spare white space, and every logged field.

    No message is dropped for a fault; it is listed in its part's ``problems`` as ``<call id>: <fault>``, and no part
    of that chat is ``valid``. The faults are malformed JSON, a repeated id, a missing result, call or content, an
    unknown tool, an unknown or circular dependency, arguments that break the schema, and arguments under a keyword
    that is not checked, such as ``anyOf``. A payload with a number that would lose digits, or with a ``role`` of its
    own, is a fault too, and is kept as the text that it was.

    Rows equal in all four columns are one message. Null ids form one chat, null turns come last, and equal turns
    are ordered by a hash. A null role or text is left out of its message, and an empty text is kept. Texts of
    any length are kept whole. Other columns are ignored, whatever their names. An empty table gives no rows.
    """
    # A message's place is its turn and then a hash. Places strung together make the keys that chats are sorted by.
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(_LAST))
    place = F.array(turn, F.xxhash64("role", F.isnull("role"), "text"))
    messages = turns.select(
        F.struct("conv_id").alias("chat"), place.alias("place"), "role", "text"
    )

    with dropping_shuffle_files(turns.sparkSession):
        needs = F.array_distinct(
            F.array_compact(_get_payload_field("depends_on", "array<string>"))
        ).alias("needs")
        outline = materialize(
            _parse_payloads(messages).select(*_MESSAGE, "role", "call_id", needs),
            "outline",
        )
        long_chats, counted = materialize_with_metrics(
            find_hot_keys(outline, ["chat"], messages_per_part),
            "long-chats",
            chats=F.count("*"),
        )
        short_outline, long_outline = split_hot_keys(outline, ["chat"], long_chats)
        short, long = split_hot_keys(messages, ["chat"], long_chats)
        parts = _aggregate_parts(
            _assign_positions_by_chat(
                short, _link_tool_calls(short_outline, _reorder_calls_by_chat)
            ),
            tools,
            messages_per_part,
        )
        if counted["chats"]:
            positions = _assign_positions_by_range(
                long_outline, _link_tool_calls(long_outline, _reorder_calls_with_joins)
            )
            long_parts = materialize(
                _aggregate_parts(
                    long.join(positions, _MESSAGE), tools, messages_per_part
                ),
                "parts",
            )
            verdicts = long_parts.groupBy("chat").agg(
                F.bool_and("valid").alias("valid")
            )
            judged = join_lookup(
                long_parts.drop("valid"),
                verdicts,
                ["chat"],
                "inner",
                spread_by=["part"],
            )
            parts = parts.unionByName(judged)
    release_materialized(outline)
    return parts.select("chat.conv_id", *parts.columns[1:])


def _parse_payloads(messages: DataFrame) -> DataFrame:
    payload = F.when(F.col("role").isin(CALL, RESULT), F.try_parse_json("text"))
    arguments = F.when(
        F.col("role") == CALL,
        F.try_parse_json(F.coalesce(_get_payload_field("arguments"), F.lit("{}"))),
    )
    return messages.withColumn("payload", payload).withColumns(
        {"call_id": _get_payload_field("id"), "arguments": arguments}
    )


def _assign_positions_by_chat(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Each distinct message with its ``position`` and ``link_faults``. Chats stay together for the next steps."""
    # A join would shuffle by chat and place, and the texts would have to travel again to form parts.
    both = messages.unionByName(links, allowMissingColumns=True).repartition("chat")
    known = (
        F.first(name, ignorenulls=True).alias(name)
        for name in both.columns
        if name not in _MESSAGE
    )
    in_order = Window.partitionBy("chat").orderBy(F.coalesce("sort_key", "place"))
    return (
        both.groupBy(*_MESSAGE)
        .agg(*known)
        .withColumn("position", F.row_number().over(in_order).cast("bigint"))
    )


def _assign_positions_by_range(outline: DataFrame, links: DataFrame) -> DataFrame:
    """The ``position`` and ``link_faults`` of each distinct message, with every chat spread over many tasks."""
    keyed = outline.select(*_MESSAGE).distinct().join(links, _MESSAGE, "left")
    keyed = keyed.withColumn("sort_key", F.coalesce("sort_key", "place"))
    numbered = add_running_totals(keyed, ["sort_key"], ["chat"], position=F.lit(1))
    return numbered.select(*_MESSAGE, "position", "link_faults")


def _aggregate_parts(
    numbered: DataFrame, tools: Mapping[str, dict], messages_per_part: int
) -> DataFrame:
    follows_call = f"role <=> '{RESULT}' AND link_faults IS NOT NULL"
    part = F.expr(
        f"(position - 1 - int({follows_call})) DIV {messages_per_part:d} AS part"
    )
    message = F.struct(
        "position",
        "role",
        _serialize_message().alias("json"),
        _validate_message(tools).alias("problems"),
    )
    rendered = (
        _parse_payloads(numbered)
        .withColumn("losses", _detect_serialization_losses())
        .select("chat", part, message.alias("message"))
    )
    problems = F.flatten("messages.problems")
    return (
        rendered.groupBy("chat", "part")
        .agg(F.sort_array(F.collect_set("message")).alias("messages"))
        .select(
            "chat",
            "part",
            F.concat(
                F.lit('{"messages":['), F.array_join("messages.json", ","), F.lit("]}")
            ).alias("chat_json"),
            F.size("messages").cast("bigint").alias("n_messages"),
            F.size(F.filter("messages.role", lambda role: role == CALL))
            .cast("bigint")
            .alias("n_calls"),
            problems.alias("problems"),
            (F.size(problems) == 0).alias("valid"),
        )
    )


def _link_tool_calls(
    outline: DataFrame, find_moves: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The ``sort_key`` and ``link_faults`` of the first call with each id, and of that call's first result."""
    firsts = top_k_per_group(
        outline.filter("call_id IS NOT NULL"), [*_CALL, "role"], ["place"], 1
    )
    results = firsts.filter(F.col("role") == RESULT).select(
        *_CALL, F.col("place").alias("result_place")
    )
    calls = firsts.filter(F.col("role") == CALL).join(
        results.hint("shuffle_hash"), _CALL, "left"
    )
    calls = materialize(calls.select(*_CALL, "place", "result_place", "needs"), "calls")

    moves = find_moves(calls)
    keyed = calls.join(moves.drop("fresh"), _CALL, "left").withColumn(
        "sort_key", F.coalesce("sort_key", "place")
    )
    keyed = materialize(keyed, "calls")
    release_materialized(calls, moves)

    unmet = F.when(F.col("needed_key").isNull(), "unknown dependency ").otherwise(
        "circular dependency "
    )
    faults = (
        keyed.select(*_CALL, "sort_key", F.explode("needs").alias("needed"))
        .join(_as_dependencies(keyed), ["chat", "needed"], "left")
        .filter("needed_key IS NULL OR needed_key >= sort_key")
        .groupBy(*_CALL)
        .agg(F.sort_array(F.collect_list(F.concat(unmet, "needed"))).alias("unmet"))
    )
    unanswered = F.array_compact(
        F.array(F.when(F.col("result_place").isNull(), "no result"))
    )
    call = F.struct(
        "place",
        "sort_key",
        F.concat(F.coalesce("unmet", F.array()), unanswered).alias("link_faults"),
    )
    result = F.struct(
        F.col("result_place").alias("place"),
        F.array_append("sort_key", _FIRST).alias("sort_key"),
        F.array().cast("array<string>").alias("link_faults"),
    )
    return (
        keyed.join(faults, _CALL, "left")
        .select("chat", F.inline(F.array(call, result)))
        .filter("place IS NOT NULL")
    )


def _reorder_calls_by_chat(calls: DataFrame) -> DataFrame:
    """New sort keys for the calls that stand before something that they depend on, in chats of bounded length.

    Such a call takes its dependency's key with its own place appended. That may move others in turn, so the passes
    follow the longest chain of calls out of order, all within one expression. A key names the calls that it came
    through and is never offered to those, so cycles end too.
    """
    needed = "transform(calls, own -> transform(own.needs, id -> int(array_position(calls.call_id, id)) - 1))"
    offered = """transform(
        filter(transform(needed[i], j -> get(known, j)),
            other -> other.fresh AND other.key > calls[i].place AND NOT array_contains(other.key, calls[i].place[1])),
        other -> concat(other.key, calls[i].place))"""
    settled = f"""aggregate(
        calls,
        transform(calls, own -> struct(own.place AS key, true AS fresh)),
        (known, _) -> if(array_contains(known.fresh, true),
            zip_with(known, transform(known, (own, i) -> greatest(own.key, array_max({offered}))),
                (own, best) -> struct(best AS key, best > own.key AS fresh)),
            known))"""
    return (
        calls.groupBy("chat")
        .agg(
            F.expr(
                "collect_list(struct(call_id, place, coalesce(needs, array()) AS needs)) AS calls"
            )
        )
        # Through a generator, the ids are looked up once and not in every pass.
        .withColumn("needed", F.explode(F.array(F.expr(needed))))
        .selectExpr(
            "chat",
            f"inline(arrays_zip(calls.call_id, {settled}.key)) AS (call_id, sort_key)",
        )
    )


def _reorder_calls_with_joins(calls: DataFrame) -> DataFrame:
    """The same keys for chats of any length, whose calls no task holds together. Here each pass is a join."""
    edges = calls.select(*_CALL, "place", F.explode("needs").alias("needed"))
    moved = calls.withColumn("sort_key", F.col("place"))
    moves = None
    while True:
        offers = (
            edges.join(_as_dependencies(moved), ["chat", "needed"])
            .filter("needed_key > place AND NOT array_contains(needed_key, place[1])")
            .select(
                *_CALL,
                F.concat("needed_key", "place").alias("sort_key"),
                F.lit(False).alias("known"),
            )
        )
        if moves is not None:
            offers = offers.union(moves.select(*_CALL, "sort_key", F.lit(True)))
        best = offers.groupBy(*_CALL).agg(
            F.max(F.struct("sort_key", "known")).alias("best")
        )
        superseded = moves
        moves, seen = materialize_with_metrics(
            best.selectExpr(*_CALL, "best.sort_key", "NOT best.known AS fresh"),
            "moves",
            fresh=F.count_if("fresh"),
        )
        if superseded is not None:
            release_materialized(superseded)
        if not seen["fresh"]:
            return moves
        moved = moves.filter("fresh")


def _as_dependencies(calls: DataFrame) -> DataFrame:
    return calls.selectExpr("chat", "call_id AS needed", "sort_key AS needed_key")


def _get_payload_field(name: str, kind: str = "string") -> Column:
    return F.try_variant_get("payload", f"$.{name}", kind)


def _detect_serialization_losses() -> Column:
    """What a payload would lose by being written anew."""

    def digits(number: Column) -> Column:
        return F.btrim(F.regexp_replace(number, r"[eE].*|\.", ""), F.lit("0"))

    def is_rounded(number: Column) -> Column:
        return number.rlike(_PARSED_AS_DOUBLE_PATTERN) & (
            digits(number) != digits(number.try_cast("double").cast("string"))
        )

    written = F.concat_ws(
        " ",
        "text",
        F.when(F.col("arguments").isNotNull(), _get_payload_field("arguments")),
    )
    numbers = F.regexp_extract_all(written, F.lit(_STRING_OR_NUMBER), 1)
    losses = F.array(
        F.when(
            F.col("text").rlike(_PARSED_AS_DOUBLE_PATTERN)
            & F.exists(numbers, is_rounded),
            "a number would lose digits",
        ),
        F.when(
            F.to_json(_get_payload_field("role", "variant"))
            != F.format_string('"%s"', "role"),
            "a role of its own",
        ),
    )
    return F.when(F.col("call_id").isNotNull(), F.array_compact(losses))


def _serialize_message() -> Column:
    """A variant sorts the keys of its objects itself."""
    logged = F.try_variant_get("payload", "$", "map<string, variant>")
    role = F.col("role")
    own = F.create_map(
        F.lit("role"), role.cast("variant"), F.lit("arguments"), F.col("arguments")
    )
    fields = F.map_zip_with(
        own, logged, lambda _, ours, theirs: F.coalesce(ours, theirs)
    )
    rewritten = F.to_json(
        F.to_variant_object(F.map_filter(fields, lambda _, value: value.isNotNull()))
    )
    as_text = F.to_json(F.struct(F.col("text").alias("content"), role))
    return F.when(F.array_size("losses") == 0, rewritten).otherwise(as_text)


def _validate_message(tools: Mapping[str, dict]) -> Column:
    catalog = F.from_json(F.lit(json.dumps(dict(tools))), "map<string, variant>")
    schema = F.try_element_at(catalog, _get_payload_field("name"))
    depth = max(map(schema_depth, tools.values()), default=0)
    keywords = set().union(*map(schema_keywords, tools.values()))
    lacks_content = _get_payload_field("content", "variant").isNull()
    of_payload = (
        F.when(
            F.col("role") != CALL,
            F.array_compact(F.array(F.when(lacks_content, "no content"))),
        )
        .when(schema.isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("arguments").isNull(), F.array(F.lit("malformed arguments")))
        .otherwise(find_violations(F.col("arguments"), schema, depth, keywords))
    )
    unlinked = F.when(F.col("role") == CALL, "repeated id").otherwise(
        "no call for this result"
    )
    faults = F.concat(
        F.coalesce("link_faults", F.array(unlinked)), of_payload, "losses"
    )
    return (
        F.when(
            F.col("call_id").isNotNull(),
            F.transform(faults, lambda fault: F.concat_ws(": ", "call_id", fault)),
        )
        .when(
            F.col("role").isin(CALL, RESULT),
            F.array(F.concat(F.lit("?: malformed "), "role")),
        )
        .otherwise(F.array())
    )
