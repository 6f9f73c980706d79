"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, start=1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def compute_exact_page_rank(
    weights: dict[tuple[int, int], int], damping: float = 0.85
) -> dict[int, float]:
    index = {
        node: i
        for i, node in enumerate(sorted({node for edge in weights for node in edge}))
    }
    adjacency = np.zeros((len(index), len(index)))
    for (source, target), weight in weights.items():
        adjacency[index[target], index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport = np.full(len(index), (1 - damping) / len(index))
    return dict(
        zip(
            index,
            np.linalg.solve(
                np.eye(len(index)) - damping * adjacency / adjacency.sum(axis=0),
                teleport,
            ),
        )
    )


def area_under_roc(labels_and_scores: list[tuple[bool, float]]) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as half."""
    negatives = sorted(score for label, score in labels_and_scores if not label)
    positives = [score for label, score in labels_and_scores if label]
    return sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ) / (2 * len(positives) * len(negatives))


def diff_extracts(old: list, new: list) -> list[tuple]:
    rows_by_key = defaultdict(lambda: ([], []))
    report = []
    for side, rows in enumerate((old, new)):
        for row in rows:
            rows_by_key[row.referral_id, row.order_id][side].append(row)
    for key, (old_rows, new_rows) in rows_by_key.items():
        if not old_rows or not new_rows:
            diffs = [(None, "only_old" if old_rows else "only_new")]
        else:
            changed_columns = [
                name
                for name in old_rows[0].asDict()
                if {row[name] for row in old_rows} != {row[name] for row in new_rows}
            ]
            diffs = [(name, "values") for name in changed_columns] or [
                (None, "rows")
            ] * (Counter(old_rows) != Counter(new_rows))
        report += [(*key, *diff, len(old_rows), len(new_rows)) for diff in diffs]
    return report
