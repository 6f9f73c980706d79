"""Four-Russians lookup tables for the minimum-cost edits that make a conversation's roles alternate.

Each row is encoded as a *symbol* that combines its role and fault. A four-state automaton accepts well-formed
conversations. The *cost vector* at a position holds, for each state, the minimum cost of repairing all remaining rows.
Normalising by subtracting the minimum entry leaves only a few dozen distinct vectors, so the transition for every block
of symbols and every vector can be precomputed (Masek and Paterson, "A faster algorithm computing string edit
distances", 1980).

A backward pass propagates cost vectors from the end of a conversation to its start, with one lookup per block. The
traceback then expands the blocks from first row to last. Because it knows the exact remaining cost at each row, it can
break every tie in favour of the lexicographically smallest edit code.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

DELETE, INSERT, KEEP, REROLE = "DIKR"
# Roles are encoded by the index of their initial. Unknown roles get the next index.
ROLE_INITIALS = "sua"
# A symbol is the role index, plus this offset if the row is truncated. Two special symbols follow that range.
TRUNCATED = len(ROLE_INITIALS) + 1
UNUSABLE = 2 * TRUNCATED
_PADDING = 2 * TRUNCATED + 1
_NUM_SYMBOLS = _PADDING + 1

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
# Index of the cost vector after the last row.
FINAL_VECTOR = 0


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a ``truncated`` row. Keeping a row is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.rerole, self.delete, self.insert) < 1
            or self.truncated < 0
            or max(astuple(self)) > 10
        ):
            raise ValueError(
                "costs are whole numbers up to 10, and only that of a truncated row may be 0"
            )


class Edit(NamedTuple):
    """A one-letter edit code (``initial``) and the ``role`` it assigns to an inserted or changed row."""

    initial: str
    role: str | None = None


class _Transition(NamedTuple):
    """One row's ``edits`` including prior insertions, their ``cost`` plus remaining cost, and the next ``state``."""

    cost: float
    edits: tuple[Edit, ...]
    state: int


class BlockTables:
    """Precomputed transitions for every block of ``length`` symbols and every normalised cost vector, by index."""

    def __init__(self, costs: EditCosts, length: int) -> None:
        self._length = length
        self._closings = [_best_final_transition(state, costs) for state in _STATES]
        self.vectors = [tuple(transition.cost for transition in self._closings)]
        self._moves = []
        self._earlier = []
        cost_deltas = []
        for vector in self.vectors:
            transitions = [
                [_best_transition(state, symbol, vector, costs) for state in _STATES]
                for symbol in range(_NUM_SYMBOLS)
            ]
            min_costs = [min(by_state).cost for by_state in transitions]
            normalised = [
                tuple(t.cost - min_cost for t in by_state)
                for by_state, min_cost in zip(transitions, min_costs)
            ]
            self.vectors += sorted(set(normalised) - set(self.vectors))
            self._moves.append(transitions)
            self._earlier.append(list(map(self.vectors.index, normalised)))
            cost_deltas.append(min_costs)

        # Each iteration prepends one symbol to every block, as the least significant digit of the block index.
        prev_vectors = np.array(self._earlier, np.int16)
        cost_deltas = np.array(cost_deltas, np.int16)
        next_states = np.array(
            [
                [[t.state for t in by_state] for by_state in by_symbol]
                for by_symbol in self._moves
            ],
            np.int8,
        )
        self._before = prev_vectors
        self._added = cost_deltas
        self._exits = next_states
        for _ in range(length - 1):
            exit_states = np.take_along_axis(
                self._exits[:, :, None], next_states[self._before], axis=3
            )
            self._exits = exit_states.reshape(len(prev_vectors), -1, len(_STATES))
            self._added = (self._added[:, :, None] + cost_deltas[self._before]).reshape(
                len(prev_vectors), -1
            )
            self._before = prev_vectors[self._before].reshape(len(prev_vectors), -1)

    def effect(self, symbols: np.ndarray) -> np.ndarray:
        """Return one row per exit cost vector: the exit state for each entry state, then the entry vector's index."""
        vectors = np.arange(len(self.vectors))
        exit_states = np.tile(_STATES, (len(self.vectors), 1))
        for block in self._blocks(symbols)[::-1]:
            exit_states = np.take_along_axis(
                exit_states, self._exits[vectors, block], axis=1
            )
            vectors = self._before[vectors, block]
        return np.column_stack([exit_states, vectors])

    def trace(
        self, symbols: np.ndarray, state: int, exit_vector: int, is_last: bool
    ) -> tuple[int, list[Edit]]:
        """Return the cost and edits of a segment entered in ``state``, including trailing insertions if ``is_last``."""
        cost, boundary_vectors = 0, [exit_vector]
        for block in self._blocks(symbols)[::-1]:
            cost += int(self._added[boundary_vectors[-1], block])
            boundary_vectors.append(self._before[boundary_vectors[-1], block])
        cost += self.vectors[boundary_vectors.pop()][state]

        edits = []
        for start in range(0, len(symbols), self._length):
            block = symbols[start : start + self._length].tolist()
            row_vectors = [boundary_vectors.pop()]
            for symbol in block[:0:-1]:
                row_vectors.append(self._earlier[row_vectors[-1]][symbol])
            for symbol in block:
                _, row_edits, state = self._moves[row_vectors.pop()][symbol][state]
                edits += row_edits
        if is_last:
            return cost, [*edits, *self._closings[state].edits]
        return cost - self.vectors[exit_vector][state], edits

    def _blocks(self, symbols: np.ndarray) -> list[int]:
        padded = np.append(symbols, np.full(-len(symbols) % self._length, _PADDING))
        return (
            padded.reshape(-1, self._length) @ _NUM_SYMBOLS ** np.arange(self._length)
        ).tolist()


@cache
def block_tables(costs: EditCosts, length: int) -> BlockTables:
    """Return the lookup tables, built once per process and cached."""
    return BlockTables(costs, length)


def _expected(state: int) -> tuple[str, int]:
    """Return the role that can be inserted in ``state`` and the resulting state."""
    return (
        ("assistant", _AFTER_ASSISTANT)
        if state == _AFTER_USER
        else ("user", _AFTER_USER)
    )


def _iter_insertions(state: int, costs: EditCosts) -> Iterator[_Transition]:
    """Yield the transitions that insert zero, one and two rows. A third insertion would only revisit a state."""
    transition = _Transition(0, (), state)
    for _ in range(3):
        yield transition
        role, next_state = _expected(transition.state)
        transition = _Transition(
            transition.cost + costs.insert,
            (*transition.edits, Edit(INSERT, role)),
            next_state,
        )


def _best_final_transition(state: int, costs: EditCosts) -> _Transition:
    return min(
        t
        for t in _iter_insertions(state, costs)
        if t.state in (START, _AFTER_ASSISTANT)
    )


def _best_transition(
    state: int, symbol: int, remaining_costs: tuple[int, ...], costs: EditCosts
) -> _Transition:
    role_initial = ROLE_INITIALS[symbol % TRUNCATED : symbol % TRUNCATED + 1]
    keep_cost = (
        math.inf if symbol == UNUSABLE else symbol // TRUNCATED * costs.truncated
    )

    def iter_row_transitions(from_state: int) -> Iterator[_Transition]:
        role, next_state = _expected(from_state)
        yield _Transition(costs.delete, (Edit(DELETE),), from_state)
        yield _Transition(keep_cost + costs.rerole, (Edit(REROLE, role),), next_state)
        if role_initial == role[0]:
            yield _Transition(keep_cost, (Edit(KEEP),), next_state)
        if role_initial == "s" and from_state == START:
            yield _Transition(keep_cost, (Edit(KEEP),), _AFTER_SYSTEM)

    if symbol == _PADDING:
        return _Transition(remaining_costs[state], (), state)
    return min(
        _Transition(
            prefix.cost + step.cost + remaining_costs[step.state],
            prefix.edits + step.edits,
            step.state,
        )
        for prefix in _iter_insertions(state, costs)
        for step in iter_row_transitions(prefix.state)
    )
