"""Tests for chat formatting and tool-call validation. All turns and tools are synthetic."""

from __future__ import annotations

import json
import random
from functools import cache

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from serpsmith.llm.chat import CALL, RESULT, format_chats
from serpsmith.llm.json_schema import schema_depth, find_violations
from tests.helpers import assert_rows, records
from tests.llm.corpus import uses_python_udf, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOLS = {
    "any": {},
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer"}},
        "required": ["a"],
    },
}


def make_tool_call(
    call_id: str, *dependencies: str, name: str = "any", **fields: object
) -> tuple[str, str]:
    return CALL, json.dumps(
        {"name": name, "id": call_id, "depends_on": dependencies} | fields
    )


def result(call_id: str, content: object = "done") -> tuple[str, str]:
    return RESULT, json.dumps({"id": call_id, "content": content})


def make_conversation(conv_id: int | None, *messages: tuple) -> list[tuple]:
    return [(conv_id, turn, *message) for turn, message in enumerate(messages)]


def test_format_chats_matches_hand_computed_results(spark):
    rows = make_conversation(
        1,
        ("user", 'Sum "é"\n'),
        result("y", {"z": 1, "b": [True, None]}),
        make_tool_call("y", "x", name="add", arguments='{ "b": 1.50, "a": 2 }'),
        make_tool_call("x"),
        result("x"),
        ("assistant", ""),
    )
    rows += make_conversation(
        2,
        make_tool_call("a", "b"),
        make_tool_call("b", "a"),
        make_tool_call("c", "c", "gone"),
        result("a"),
        result("b"),
        result("c"),
    )
    rows += make_conversation(
        3,
        make_tool_call("a"),
        make_tool_call("a", name="odd"),
        result("b"),
        (CALL, "{cut"),
        (RESULT, None),
    )
    rows += make_conversation(
        4,
        make_tool_call("a", name="add", arguments={"a": "1"}),
        result("a"),
        result("a", 2),
        make_tool_call("b", arguments="{"),
    )
    rows += [(None, None, "user", "last"), (None, 5, None, None), (None, 5, None, None)]
    rows += [
        (5, 0, "user", "x" * 2_000_000),
        (6, 0, "user", "tie"),
        (6, 0, "assistant", "tie"),
    ]
    formatted_df = format_chats(
        table(spark, rows, TURNS_SCHEMA, extra="chat place call_id position"), TOOLS
    )
    assert not uses_python_udf(formatted_df)
    actual = {row["conv_id"]: row for row in records(formatted_df)}
    assert actual[1] == {
        "conv_id": 1,
        "part": 0,
        "chat_json": '{"messages":[{"content":"Sum \\"é\\"\\n","role":"user"},'
        '{"arguments":{},"depends_on":[],"id":"x","name":"any","role":"tool_call"},'
        '{"content":"done","id":"x","role":"tool_result"},'
        '{"arguments":{"a":2,"b":1.5},"depends_on":["x"],"id":"y","name":"add","role":"tool_call"},'
        '{"content":{"b":[true,null],"z":1},"id":"y","role":"tool_result"},{"content":"","role":"assistant"}]}',
        "n_messages": 6,
        "n_calls": 2,
        "problems": [],
        "valid": True,
    }
    assert actual[2]["problems"] == [
        "b: circular dependency a",
        "c: circular dependency c",
        "c: unknown dependency gone",
    ]
    assert actual[3]["problems"] == [
        "a: no result",
        "a: repeated id",
        "a: unknown tool",
        "b: no call for this result",
        "?: malformed tool_call",
        "?: malformed tool_result",
    ]
    assert actual[4]["problems"] == [
        "a: $.a: type",
        "a: no call for this result",
        "b: no result",
        "b: malformed arguments",
    ]
    assert (
        actual[None]["chat_json"]
        == '{"messages":[{},{"content":"last","role":"user"}]}'
    )
    assert (
        json.loads(actual[5]["chat_json"])["messages"][0]["content"] == "x" * 2_000_000
    )
    assert [actual[conv_id]["n_messages"] for conv_id in (2, 3, 4, 6)] == [6, 5, 4, 2]
    assert [conv_id for conv_id in range(1, 7) if not actual[conv_id]["valid"]] == [
        2,
        3,
        4,
    ]


def test_shuffled_calls_are_topologically_sorted(spark, no_broadcast):
    rng = random.Random(1)
    layers = [[f"{layer}-{i}" for i in range(30)] for layer in range(5)]
    deps = {
        call_id: rng.sample(sum(layers[:depth], []), min(depth, 3))
        for depth in range(5)
        for call_id in layers[depth]
    }
    messages = [
        message
        for call_id in deps
        for message in (make_tool_call(call_id, *deps[call_id]), result(call_id))
    ]
    rows = [
        row
        for conv_id in (1, 2)
        for row in make_conversation(conv_id, *rng.sample(messages, len(messages)))
    ]
    parts = records(
        format_chats(
            table(spark, rows, TURNS_SCHEMA), TOOLS, messages_per_part=128
        ).orderBy("conv_id", "part")
    )
    assert [(part["part"], part["n_messages"]) for part in parts] == [
        (0, 128),
        (1, 128),
        (2, 44),
    ] * 2
    for part in parts:
        assert part["valid"]
        assert part["chat_json"] == json.dumps(
            json.loads(part["chat_json"]), sort_keys=True, separators=(",", ":")
        )
    for chat_parts in (parts[:3], parts[3:]):
        ordered = [
            message
            for part in chat_parts
            for message in json.loads(part["chat_json"])["messages"]
        ]
        ids = [message["id"] for message in ordered]
        assert [message["role"] for message in ordered] == [CALL, RESULT] * len(
            deps
        ) and ids[::2] == ids[1::2]
        assert all(
            ids.index(dep_id) < ids.index(call_id)
            for call_id in deps
            for dep_id in deps[call_id]
        )


def test_messages_and_problems_are_independent_of_part_size(spark):
    messages = [
        result("b"),
        make_tool_call("b", "a"),
        ("user", None),
        make_tool_call("a"),
        make_tool_call("a", name="odd"),
        (CALL, "{"),
        result("z"),
    ]
    turns_df = table(
        spark,
        2 * make_conversation(None, *messages)
        + make_conversation(1, *messages)
        + make_conversation(2, result("a"), make_tool_call("a")),
        TURNS_SCHEMA,
    )

    def format_and_merge_parts(messages_per_part: int) -> dict:
        chats = {}
        for part in records(
            format_chats(turns_df, TOOLS, messages_per_part).orderBy("part")
        ):
            chat_messages, problems = chats.setdefault(part["conv_id"], ([], []))
            chat_messages += json.loads(part["chat_json"])["messages"]
            problems += part["problems"]
        return chats

    unsplit = format_and_merge_parts(100)
    assert {
        conv_id: len(chat_messages) for conv_id, (chat_messages, _) in unsplit.items()
    } == {None: 7, 1: 7, 2: 2}
    assert format_and_merge_parts(2) == unsplit


@pytest.mark.parametrize("messages_per_part", [1_000, 7])
def test_random_chats_match_reference_implementation(spark, messages_per_part):
    def reference_format(messages: list[tuple]) -> list[dict]:
        parsed = [
            {"role": role, **(json.loads(text) if "{" in text else {"content": text})}
            for role, text in messages
        ]
        call_turns = {
            message["id"]: turn
            for turn, message in enumerate(parsed)
            if message["role"] == CALL
        }

        @cache
        def sort_key(turn: int) -> tuple:
            if parsed[turn]["role"] == RESULT:
                return *sort_key(call_turns[parsed[turn]["id"]]), -1
            return max(
                [
                    (turn,),
                    *(
                        (*sort_key(call_turns[dep_id]), turn)
                        for dep_id in parsed[turn].get("depends_on", [])
                    ),
                ]
            )

        return [parsed[turn] for turn in sorted(range(len(parsed)), key=sort_key)]

    rng, chats = random.Random(2), []
    for _ in range(60):
        ids = [f"c{i}" for i in range(rng.randint(0, 5))]
        messages = [("user", f"turn {i}") for i in range(rng.randint(1, 3))]
        for position, call_id in enumerate(ids):
            deps = rng.sample(ids[:position], rng.randint(0, min(position, 2)))
            messages += [
                make_tool_call(
                    call_id, *deps, arguments={"z": [position], "a": None}, cost=0.25
                ),
                result(call_id, {"é": call_id}),
            ]
        chats.append(rng.sample(messages, len(messages)))
    turns_df = table(
        spark,
        [
            row
            for conv_id, messages in enumerate(chats)
            for row in make_conversation(conv_id, *messages)
        ],
        TURNS_SCHEMA,
    )
    actual = [[] for _ in chats]
    for part in records(
        format_chats(turns_df, TOOLS, messages_per_part).orderBy("part")
    ):
        payload = json.loads(part["chat_json"])
        assert part["valid"] and payload["messages"][0]["role"] != RESULT
        assert part["chat_json"] == json.dumps(
            payload, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        actual[part["conv_id"]] += payload["messages"]
    assert actual == list(map(reference_format, chats))


def test_preserves_numeric_precision_and_extra_fields(spark):
    numbers = [
        "1e400",
        "1" * 43,
        "-1e-400",
        "1.00000000000000000001e2",
        "2.50E3",
        "9" * 38,
        '"1e400"',
    ]
    calls = [
        (CALL, f'{{"id": "a", "name": "any", "arguments": {{"n": {number}}}}}')
        for number in numbers
    ]
    error_result = (RESULT, '{"id": "a", "output": "disk full", "is_error": true}')
    pairs = [
        *((call, result("a")) for call in calls),
        (make_tool_call("a", arguments='{"n": 1e400}'), result("a")),
    ]
    pairs += [
        (make_tool_call("a", role="planner"), result("a", None)),
        (make_tool_call("a"), error_result),
    ]
    turns_df = table(
        spark,
        [
            row
            for conv_id, pair in enumerate(pairs)
            for row in make_conversation(conv_id, *pair)
        ],
        TURNS_SCHEMA,
    )
    actual = records(format_chats(turns_df, TOOLS).orderBy("conv_id"))

    precision_loss = ["a: a number would lose digits"]
    messages = [json.loads(row["chat_json"])["messages"] for row in actual]
    expected = (
        [precision_loss] * 4
        + [[]] * 3
        + [precision_loss, ["a: a role of its own"], ["a: no content"]]
    )
    assert [row["problems"] for row in actual] == expected
    assert all(
        messages[conv_id][0]["content"] == pairs[conv_id][0][1]
        for conv_id in (0, 1, 2, 3, 7, 8)
    )
    assert [messages[conv_id][0]["arguments"]["n"] for conv_id in (4, 5, 6)] == [
        2500,
        int("9" * 38),
        "1e400",
    ]
    assert messages[9][1] == {
        "id": "a",
        "is_error": True,
        "output": "disk full",
        "role": RESULT,
    }


def test_problem_in_one_part_invalidates_all_parts(spark):
    turns_df = table(
        spark,
        make_conversation(
            1,
            ("user", "go"),
            make_tool_call("a"),
            result("a"),
            ("user", "on"),
            make_tool_call("b"),
        ),
        TURNS_SCHEMA,
    )
    parts_df = format_chats(turns_df, TOOLS, messages_per_part=2).select(
        "part", "n_messages", "problems", "valid"
    )
    assert_rows(
        parts_df,
        [(0, 3, [], False), (1, 1, [], False), (2, 1, ["b: no result"], False)],
    )


def test_long_reversed_dependency_chain_uses_fixed_number_of_writes(spark, monkeypatch):
    writes = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: writes.append(original_parquet(*args))
    )
    calls = [
        make_tool_call("0"),
        *(make_tool_call(str(i), str(i - 1)) for i in range(1, 200)),
    ]
    (actual,) = records(
        format_chats(
            table(spark, make_conversation(1, *reversed(calls)), TURNS_SCHEMA), TOOLS
        )
    )
    assert [
        int(message["id"]) for message in json.loads(actual["chat_json"])["messages"]
    ] == list(range(200))
    assert len(writes) == 4


def test_tied_turns_are_ordered_deterministically(spark):
    tied_turns = [(0, "user", f"turn {i}") for i in range(8)]
    turns_df = table(
        spark,
        [(1, *row) for row in tied_turns] + [(2, *row) for row in reversed(tied_turns)],
        TURNS_SCHEMA,
    )
    first, second = records(format_chats(turns_df, TOOLS))
    assert first["chat_json"] == second["chat_json"] and first["n_messages"] == 8


def test_validates_nested_schemas(spark):
    stop_schema = {
        "type": "object",
        "properties": {"city": {"type": "string", "minLength": 2}},
        "required": ["city"],
    }
    schema = {
        "type": "object",
        "properties": {
            "stops": {"type": "array", "items": stop_schema, "maxItems": 2},
            "seats": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "a.b": {"enum": ["x", 1]},
            "free": {},
        },
        "additionalProperties": False,
    }
    cases = [
        (
            {
                "stops": [{"city": "Vic", "more": 1}],
                "seats": 9.0,
                "a.b": 1,
                "free": [{}],
            },
            [],
        ),
        ({"seats": None, "stops": []}, []),
        (
            {"seats": 0, "a.b": "1", "other": None},
            ["$.a.b: enum", "$.other: not allowed", "$.seats: minimum"],
        ),
        ({"seats": 9.5}, ["$.seats: maximum", "$.seats: type"]),
        ({"seats": "3", "stops": {}}, ["$.seats: type", "$.stops: type"]),
        ({"seats": True}, ["$.seats: type"]),
        (
            {"stops": [{"city": "é"}, {}, None]},
            [
                "$.stops: maxItems",
                "$.stops[0].city: minLength",
                "$.stops[1].city: required",
                "$.stops[2]: type",
            ],
        ),
        ([1], ["$: type"]),
    ]
    values_df = table(
        spark, [(doc_id, json.dumps(value)) for doc_id, (value, _) in enumerate(cases)]
    )
    violations = find_violations(
        F.parse_json("text"),
        F.parse_json(F.lit(json.dumps(schema))),
        schema_depth(schema),
    )
    assert_rows(
        values_df.select("doc_id", violations.alias("found")),
        [(n, expected) for n, (_, expected) in enumerate(cases)],
    )


def test_tool_constraints_are_validated_or_reported_as_unsupported(spark):
    properties = {
        "kind": {"const": {"b": 1, "a": None}},
        "none": {"const": None},
        "code": {"pattern": "^[A-Z]{2}[0-9]", "description": "a remark"},
        "share": {"exclusiveMinimum": 0, "exclusiveMaximum": 1},
        "tags": {
            "uniqueItems": True,
            "items": {"minProperties": 1, "maxProperties": 2},
        },
        "either": {"anyOf": [{"type": "string"}, {"type": "null"}]},
        "linked": {"$ref": "#/properties/code"},
        "not": {"uniqueItems": False},
    }
    cases = [
        (
            {
                "kind": {"a": None, "b": 1.0},
                "none": None,
                "code": "AB1x",
                "share": 0.5,
                "tags": [1, "1"],
            },
            [],
        ),
        ({"code": 7, "share": "0", "tags": "aa", "not": [1, 1]}, []),
        (
            {"kind": {"b": 1}, "none": 0, "code": "xAB1"},
            ["$.code: pattern", "$.kind: const", "$.none: const"],
        ),
        (
            {"share": 0, "tags": [{}]},
            ["$.share: exclusiveMinimum", "$.tags[0]: minProperties"],
        ),
        (
            {"share": 1, "tags": [dict.fromkeys("abc")]},
            ["$.share: exclusiveMaximum", "$.tags[0]: maxProperties"],
        ),
        ({"tags": [{"a": 1, "b": 2}, {"b": 2, "a": 1}]}, ["$.tags: uniqueItems"]),
        (
            {"either": 3, "linked": "x"},
            ["$.either: anyOf not checked", "$.linked: $ref not checked"],
        ),
    ]
    turns = [
        turn
        for conv_id, (arguments, _) in enumerate(cases)
        for turn in make_conversation(
            conv_id,
            make_tool_call("c", name="strict", arguments=arguments),
            result("c"),
        )
    ]
    formatted_df = format_chats(
        table(spark, turns, TURNS_SCHEMA),
        TOOLS | {"strict": {"properties": properties}},
    )
    expected = [
        (conv_id, [f"c: {error}" for error in errors], not errors)
        for conv_id, (_, errors) in enumerate(cases)
    ]
    assert_rows(formatted_df.select("conv_id", "problems", "valid"), expected)


def test_empty_input_without_tools_returns_no_rows(spark):
    assert not records(format_chats(table(spark, [], TURNS_SCHEMA), {}))
