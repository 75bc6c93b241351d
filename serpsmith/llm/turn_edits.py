"""Find the minimum-cost edits that make a conversation's roles alternate, using precomputed lookup tables.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. This is a
four-state automaton, and the cost of repairing the remaining turns is a vector with one entry per state. After
subtracting the minimum entry, only 16 distinct vectors occur with the default costs. The effect of every four-turn
block on every vector is therefore precomputed (the Method of Four Russians), so each block takes a single lookup.

Each turn is encoded as one digit, its *symbol*, so four consecutive symbols form the block's table index.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np

# A usable turn's symbol is the index of its role's initial in this string, plus TRUNCATED if the turn is truncated.
ROLE_INITIALS = "?sua"
TRUNCATED = 4
UNUSABLE = 8
_PADDING_SYMBOL = 9
_BLOCK_SIZE = 4

# States: 0 = start, 1 = after a system turn, 2 = after a user turn, 3 = after an assistant turn.
START_STATE = 0
_STATES = range(4)
_ACCEPTING_STATES = (0, 3)
_TRANSITIONS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# The role assigned to an inserted or relabelled turn in each state.
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
# Id of the cost vector at the end of a conversation.
AT_END = 0


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a truncated turn that is not deleted. Keeping a turn is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.rerole, self.delete, self.insert) < 1
            or self.truncated < 0
            or max(astuple(self)) > 20
        ):
            raise ValueError(
                "Edits must cost from 1 to 20, and a truncated turn from 0 to 20"
            )


class BlockTables:
    """Lookup tables for one set of edit costs. Cost vectors are referenced by integer id."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._closing = [
            min(
                (cost, edits)
                for cost, edits, next_state in self._insertions(state)
                if next_state in _ACCEPTING_STATES
            )
            for state in _STATES
        ]
        # Indexed by [vector id after a turn][turn symbol]: the vector id before the turn, and each state's best move.
        self._before_turn: list[list[int]] = []
        self._moves: list[list[list[tuple[str, int, int]]]] = []
        vectors = [tuple(cost for cost, _ in self._closing)]
        for costs_after in vectors:
            self._before_turn.append([])
            self._moves.append([])
            for symbol in range(_PADDING_SYMBOL + 1):
                # Tuples compare by total cost and then by edit string, so ties are broken deterministically.
                best_moves = [
                    min(
                        (cost + costs_after[next_state], edits, next_state, cost)
                        for cost, edits, next_state in options
                    )
                    for options in (self._options(state, symbol) for state in _STATES)
                ]
                costs_before = tuple(
                    total_cost - min(best_moves)[0] for total_cost, *_ in best_moves
                )
                if costs_before not in vectors:
                    vectors.append(costs_before)
                self._before_turn[-1].append(vectors.index(costs_before))
                self._moves[-1].append([move[1:] for move in best_moves])

        turn_table = block_table = np.array(
            self._before_turn, np.min_scalar_type(len(vectors))
        )
        for _ in range(_BLOCK_SIZE - 1):
            # Prepend one turn to the block; its symbol becomes the leading digit of the block index.
            block_table = (
                turn_table[block_table].transpose(0, 2, 1).reshape(len(vectors), -1)
            )
        self._before_block = block_table

    def carry_back(self, symbols: str) -> list[int]:
        """Map each possible cost vector id after these turns to the vector id before them."""
        vector_ids = np.arange(len(self._before_block))
        for block in reversed(_split_into_blocks(symbols)):
            vector_ids = self._before_block[vector_ids, int(block)]
        return vector_ids.tolist()

    def carry_forward(self, symbols: str, end_vector_id: int) -> list[int]:
        """Map each possible start state to the state reached after the minimum-cost edits of these turns."""
        return [self._trace(symbols, state, end_vector_id)[2] for state in _STATES]

    def repair(
        self,
        symbols: str,
        state: int = START_STATE,
        end_vector_id: int = AT_END,
        is_last: bool = True,
    ) -> dict:
        """Return the ``audit`` and ``cost`` of the minimum-cost edits, and the ``steps`` that build the repaired turns.

        The turns start in ``state`` and are followed by cost vector ``end_vector_id``; ``is_last`` means they end the
        conversation. Each step holds the ``edit``, the ``source`` turn index (``None`` for an insertion) and the new
        ``role`` (``None`` if unchanged).
        """
        audit, cost, end_state = self._trace(symbols, state, end_vector_id)
        if is_last:
            cost = cost + self._closing[end_state][0]
            audit = audit + self._closing[end_state][1]
        steps, source_index = [], 0
        for edit in audit:
            if edit != "D":
                role = None if edit == "K" else _EXPECTED_ROLES[state]
                steps.append((edit, None if edit == "I" else source_index, role))
                state = _TRANSITIONS[
                    state,
                    (
                        role[0]
                        if role
                        else ROLE_INITIALS[int(symbols[source_index]) % TRUNCATED]
                    ),
                ]
            source_index += edit != "I"
        return {"audit": audit, "cost": cost, "steps": steps}

    def _trace(
        self, symbols: str, state: int, end_vector_id: int
    ) -> tuple[str, int, int]:
        blocks = _split_into_blocks(symbols)
        boundary_vector_ids = [end_vector_id]
        for block in reversed(blocks[1:]):
            boundary_vector_ids.append(
                self._before_block.item(boundary_vector_ids[-1], int(block))
            )
        audit, total_cost = [], 0
        for block in blocks:
            # Ties are broken on the earliest edit, which requires the remaining cost after each turn.
            vector_id = boundary_vector_ids.pop()
            moves_per_turn = []
            for symbol in map(int, reversed(block)):
                moves_per_turn.append(self._moves[vector_id][symbol])
                vector_id = self._before_turn[vector_id][symbol]
            for moves in reversed(moves_per_turn):
                edits, state, cost = moves[state]
                audit.append(edits)
                total_cost += cost
        return "".join(audit), total_cost, state

    def _options(self, state: int, symbol: int) -> list[tuple[int, str, int]]:
        """Return the (cost, edits, next state) of every way to consume one turn."""
        if symbol == _PADDING_SYMBOL:
            return [(0, "", state)]
        options, costs = [], self._costs
        for cost, edits, current_state in self._insertions(state):
            options.append((cost + costs.delete, edits + "D", current_state))
            if symbol != UNUSABLE:
                cost += costs.truncated * (symbol >= TRUNCATED)
                options.append(
                    (
                        cost + costs.rerole,
                        edits + "R",
                        _TRANSITIONS[current_state, _EXPECTED_ROLES[current_state][0]],
                    )
                )
                if next_state := _TRANSITIONS.get(
                    (current_state, ROLE_INITIALS[symbol % TRUNCATED])
                ):
                    options.append((cost, edits + "K", next_state))
        return options

    def _insertions(self, state: int) -> list[tuple[int, str, int]]:
        """Return the options for zero, one and two insertions. A third would reach the same state as the first."""
        options = []
        for count in range(3):
            options.append((count * self._costs.insert, "I" * count, state))
            state = _TRANSITIONS[state, _EXPECTED_ROLES[state][0]]
        return options


def _split_into_blocks(symbols: str) -> list[str]:
    return [
        symbols[start : start + _BLOCK_SIZE].ljust(_BLOCK_SIZE, str(_PADDING_SYMBOL))
        for start in range(0, len(symbols), _BLOCK_SIZE)
    ]
