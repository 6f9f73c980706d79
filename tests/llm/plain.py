"""Brute-force reference implementations of spelling grouping and conversation repair."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping
from functools import cache
from itertools import combinations, pairwise
from os.path import commonprefix

from carequeue.llm.repair_tables import EditCosts

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")


def is_one_edit_apart(left: str, right: str) -> bool:
    if abs(len(left) - len(right)) > 1 or (
        len(left) > 2 and left[0] != right[0] and left[-1] != right[-1]
    ):
        return False
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return (
        left[1:] == right[1:]
        if len(left) == len(right)
        else left[1:] == right or left == right[1:]
    )


def spelling_groups(counts: Mapping[str, int], least_letters: int) -> list[tuple]:
    counts = {
        word: count
        for word, count in counts.items()
        if len(word) >= least_letters and count >= 2
    }
    neighbours = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if is_one_edit_apart(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    top_neighbours = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            count,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, count in counts.items()
    ]


def brute_force_conversation_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple:
    """Return the repair report for (turn, role, text) rows by trying every edit after every repaired prefix."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    role_initials = [(role or "?")[0] for _, role, _ in rows]
    defects = []
    seen = set()
    for _, role, text in rows:
        stripped = re.sub("[\x20\x09-\x0d]", "", text or "")
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in ".!?",
        }
        defects.append(
            next((name for name, applies in checks.items() if applies), None)
        )
        seen.add((role, text))

    @cache
    def find_min_cost_repair(
        index: int, roles: str
    ) -> tuple[float, str, tuple[str, ...]]:
        if index == len(rows) and VALID_ROLE_PATTERN.fullmatch(roles):
            return 0, "", ()
        if len(roles) > 2 * index + 2 or not any(
            VALID_ROLE_PATTERN.fullmatch(roles + suffix) for suffix in ("", "a", "ua")
        ):
            return float("inf"), "", ()
        edits = [(costs.insert, "I", 0, role, "") for role in ("user", "assistant")]
        if index < len(rows):
            edits.append((costs.delete, "D", 1, "", ""))
        if index < len(rows) and defects[index] in (None, "truncated"):
            penalty, (_, original_role, text) = (
                costs.truncated * bool(defects[index]),
                rows[index],
            )
            edits.append((penalty, "K", 1, original_role or "?", text))
            edits += [
                (penalty + costs.rerole, "R", 1, role, text)
                for role in ("user", "assistant")
            ]
        candidates = []
        for cost, op_code, rows_consumed, role, text in edits:
            remaining_cost, edit_script, lines = find_min_cost_repair(
                index + rows_consumed, roles + role[:1]
            )
            candidates.append(
                (
                    cost + remaining_cost,
                    op_code + edit_script,
                    (f"{role}:{text}",) * bool(role) + lines,
                )
            )
        return min(candidates)

    turns = {turn for turn, _, _ in rows if turn is not None}
    missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    invalid_transitions = sum(
        prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(role_initials)
    )
    cost, edit_script, lines = find_min_cost_repair(0, "")
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (
        missing_turns,
        *defect_counts,
        invalid_transitions,
        cost,
        edit_script,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
