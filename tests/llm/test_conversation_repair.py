"""Tests for conversation repair. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pytest

from serpsmith.llm.conversation_repair import (
    FAULT_TYPES,
    repair_conversations,
    explode_repaired_turns,
    summarise_repairs,
)
from serpsmith.llm.turn_edits import ROLE_INITIALS, BlockTables, EditCosts
from tests.helpers import assert_rows, records
from tests.llm.corpus import table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ("user", "assistant")


def enumerate_repairs(
    turns: Sequence[tuple], costs: EditCosts, num_inserts: int = 0
) -> Iterator[tuple[int, str, str]]:
    """Yield (cost, edit script, role initials) for each edit sequence over turns given as (initial, fault)."""
    options = [
        (costs.insert, "I", role[0], turns, num_inserts + 1)
        for role in ROLES
        if num_inserts < 2
    ]
    if not turns:
        yield 0, "", ""
    else:
        (initial, fault), rest = turns[0], turns[1:]
        options.append((costs.delete, "D", "", rest, num_inserts))
        if fault != "blank":
            penalty = costs.truncated * (fault == "truncated")
            options.append((penalty, "K", initial, rest, num_inserts))
            options += [
                (costs.rerole + penalty, "R", role[0], rest, num_inserts)
                for role in ROLES
            ]
    for cost, op, initial, rest, next_num_inserts in options:
        for rest_cost, ops, initials in enumerate_repairs(
            rest, costs, next_num_inserts
        ):
            yield cost + rest_cost, op + ops, initial + initials


def find_min_cost_repair(
    turns: Sequence[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, list[str]]:
    """Return the cheapest (cost, edit script, lines) for (role, text, fault) turns, using DP over the last role."""

    def apply_edits(repairs: dict, options: list[tuple]) -> dict:
        by_last_role = defaultdict(list)
        for (last_role, (cost, ops, lines)), (
            op_cost,
            op,
            role,
            text,
        ) in itertools.product(repairs.items(), options):
            if op == "D":
                by_last_role[last_role].append((cost + op_cost, ops + op, lines))
            elif last_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                by_last_role[role[0]].append(
                    (cost + op_cost, ops + op, [*lines, f"{role}:{text}"])
                )
        return {
            last_role: min(candidates) for last_role, candidates in by_last_role.items()
        }

    def apply_insertions(repairs: dict) -> dict:
        for _ in range(3):
            extended = apply_edits(
                repairs, [(costs.insert, "I", role, "") for role in ROLES]
            )
            repairs = repairs | {
                last_role: min(repair, repairs.get(last_role, repair))
                for last_role, repair in extended.items()
            }
        return repairs

    best = apply_insertions({"^": (0, "", [])})
    for role, text, fault in turns:
        options, penalty = [(costs.delete, "D", None, None)], costs.truncated * (
            fault == "truncated"
        )
        if fault in (None, "truncated"):
            options += [
                (penalty, "K", role or "", text),
                *((costs.rerole + penalty, "R", new_role, text) for new_role in ROLES),
            ]
        best = apply_insertions(apply_edits(best, options))
    return min(best["^"], best["a"])


def summary(conv_id: int | None, rows: Sequence[tuple]) -> tuple:
    """Return the expected ``summarise_repairs`` row for one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    turns, seen = [], set()
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text or "")
        fault_flags = [
            not non_whitespace,
            (role, text) in seen,
            non_whitespace and non_whitespace[-1] not in ".!?",
        ]
        turns.append(
            (role, text, next(itertools.compress(FAULT_TYPES, fault_flags), None))
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    transitions = itertools.pairwise((role or " ")[0] for _, role, _ in rows)
    cost, ops, lines = find_min_cost_repair(turns)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(sum(fault == name for _, _, fault in turns) for name in FAULT_TYPES),
        sum(
            "".join(transition) not in ("su", "ua", "au") for transition in transitions
        ),
        cost,
        ops,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def summarize_conversations(rows: Sequence[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return list(itertools.starmap(summary, conversations.items()))


def make_noisy_turns(
    rng: random.Random, conv_id: int | None, num_turns: int
) -> list[tuple]:
    roles = [*ROLES * 5, "system", "tool", "admin", "User", "", None]
    rows = []
    for position in range(num_turns):
        turn = rng.choice([position] * 8 + [position // 2, 3 * num_turns, -5, None])
        valid_texts = [
            f"Turn {position}{ending}" for ending in (".", "!\n", "? \t", "...")
        ]
        text = rng.choice(
            [
                *valid_texts * 2,
                f"Cut {position}",
                "Done. ",
                "OK.",
                "OK.",
                "",
                " \r\n",
                None,
            ]
        )
        rows += [(conv_id, turn, rng.choice(roles), text)] * rng.choice([1] * 9 + [2])
    return rows


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=7, insert=1, truncated=0)]
)
def test_block_tables_match_exhaustive_search(costs):
    turn_types = [
        (initial, fault) for fault in (None, "truncated") for initial in ROLE_INITIALS
    ] + [("u", "blank")]
    tables, rng = BlockTables(costs), random.Random(1)
    for symbols in itertools.chain(
        *(itertools.product(range(9), repeat=length) for length in range(3))
    ):
        repairs = enumerate_repairs([turn_types[symbol] for symbol in symbols], costs)
        repair = tables.repair("".join(map(str, symbols)))
        best = min(
            repair for repair in repairs if re.fullmatch("(s?(ua)+)?", repair[2])
        )
        assert (repair["cost"], repair["audit"]) == best[:2]
    for symbols in (rng.choices(range(9), k=rng.randint(3, 18)) for _ in range(1500)):
        repair = tables.repair("".join(map(str, symbols)))
        turns = [
            (turn_types[symbol][0], "", turn_types[symbol][1]) for symbol in symbols
        ]
        assert (repair["cost"], repair["audit"]) == find_min_cost_repair(turns, costs)[
            :2
        ]


def test_repair_matches_hand_computed_result(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Is anyone there?"),
        (1, 5, "assistant", " "),
        (1, 6, "user", "Yes, how can I"),
    ]
    sections_df = repair_conversations(table(spark, rows[::-1], TURNS_SCHEMA))
    # KKDRDKI has the same cost, but ties are broken lexicographically.
    assert_rows(
        summarise_repairs(sections_df).drop("repaired_sha256"),
        [(1, 2, 1, 1, 1, 2, 11, "KKDIKDR")],
    )
    assert_rows(
        explode_repaired_turns(sections_df).drop("conv_id", "section"),
        [
            (0, 0, "system", "Be brief.", "K"),
            (1, 1, "user", "Hello?", "K"),
            (2, None, "assistant", "", "I"),
            (3, 2, "user", "Is anyone there?", "K"),
            (4, 6, "assistant", "Yes, how can I", "R"),
        ],
    )


def test_noisy_conversations_match_reference_implementation(spark):
    rng = random.Random(2)
    rows = [
        row
        for conv_id in (None, *range(600))
        for row in make_noisy_turns(rng, conv_id, rng.randint(1, 14))
    ]
    rows += [(600, None, None, None), (601, 1, "user", "long " * 200_000)]
    sections_df = repair_conversations(
        table(spark, rows, TURNS_SCHEMA, extra="chat rows seen section cost")
    )
    assert_rows(summarise_repairs(sections_df), summarize_conversations(rows))


@pytest.mark.usefixtures("no_broadcast")
def test_large_conversations_are_split_without_changing_results(spark):
    rng = random.Random(3)
    rows = [
        row
        for conv_id in range(40)
        for row in make_noisy_turns(rng, conv_id, rng.randint(1, 40))
    ]
    rows += (
        make_noisy_turns(rng, None, 900)
        + [(40, 7, "user", "Again.")] * 900
        + [(41, 1, "user", "long " * 2000)]
    )
    sections_df = repair_conversations(
        table(spark, rows, TURNS_SCHEMA), section_bytes=1500
    )
    assert (
        max(
            len(row["audit"].replace("I", ""))
            for row in records(sections_df.select("audit"))
        )
        <= 6
    )
    assert_rows(summarise_repairs(sections_df), summarize_conversations(rows))


def test_empty_input_returns_no_rows(spark):
    assert not records(
        summarise_repairs(repair_conversations(table(spark, [], TURNS_SCHEMA)))
    )


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)
