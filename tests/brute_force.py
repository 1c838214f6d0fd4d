"""Brute-force reference implementations of computations that can't be expressed in SQL."""

from collections.abc import Sequence

import numpy as np


def edit_distance(a: str, b: str, max_distance: int) -> int:
    """Return the Levenshtein distance, or some value above ``max_distance`` if the distance exceeds it."""
    if abs(len(a) - len(b)) > max_distance:
        return max_distance + 1
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        if min(row) > max_distance:
            return max_distance + 1
    return row[-1]


def fit_ridge_effects(
    observations: Sequence[tuple[str, str, float]], penalty: float
) -> dict[tuple[str, str], float]:
    """Fit a ridge regression to (left, right, outcome) with a dense design matrix. Return effects by (side, key)."""
    features = sorted(
        {
            key
            for left, right, _ in observations
            for key in (("left", left), ("right", right))
        }
    )
    design = np.zeros((len(observations), len(features)))
    for row, (left, right, _) in enumerate(observations):
        design[
            row, [features.index(("left", left)), features.index(("right", right))]
        ] = 1
    outcomes = np.array([outcome for *_, outcome in observations])
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(features)), design.T @ outcomes
    )
    return dict(zip(features, effects))
