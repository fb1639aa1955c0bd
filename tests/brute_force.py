"""Plain Python, row-by-row reference implementations of the iterative models."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

USER, ITEM = 0, 1


def clean_rows(rows: list[tuple]) -> list[tuple]:
    """Return (user, item, rating) for rows with non-null ids and a finite rating."""
    return [row[:3] for row in rows if None not in row[:3] and np.isfinite(row[2])]


def group_by_side(rows: list[tuple], side: int) -> dict[int, list[tuple]]:
    """Group rows by user or item id into lists of (opposite-side id, rating) pairs."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[side]].append((row[1 - side], row[2]))
    return groups


def solve_side(
    rows: list[tuple], side: int, partner_factors: dict, reg_param: float = 0.1
) -> dict:
    """Solve a ridge regression of each id's ratings on the opposite side's factors."""
    factors = {}
    for key, observations in group_by_side(rows, side).items():
        design = np.array([partner_factors[partner] for partner, _ in observations])
        ridge = reg_param * len(observations) * np.eye(design.shape[1])
        ratings = [rating for _, rating in observations]
        factors[key] = np.linalg.solve(design.T @ design + ridge, design.T @ ratings)
    return factors


def rmse(rows: list[tuple], predict) -> float:
    """Return the root mean squared error of ``predict(user, item)``."""
    return float(
        np.sqrt(np.mean([(row[2] - predict(row[0], row[1])) ** 2 for row in rows]))
    )


def bias_errors(
    train: list[tuple], test: list[tuple], n_iterations: int = 10
) -> list[tuple]:
    """Return the training and test RMSE of the mean-plus-biases model after each iteration."""
    mean = np.mean([row[2] for row in train])
    biases = {USER: defaultdict(float), ITEM: defaultdict(float)}

    def predict(user: int, item: int) -> float:
        return mean + biases[USER][user] + biases[ITEM][item]

    errors = []
    for _ in range(n_iterations):
        for side in (ITEM, USER):
            for key, observations in group_by_side(train, side).items():
                residual = sum(
                    r - mean - biases[1 - side][partner] for partner, r in observations
                )
                biases[side][key] = residual / (len(observations) + 10)
        errors.append((rmse(train, predict), rmse(test, predict)))
    return errors


def rank_partners(vector, partner_factors: dict) -> list[tuple]:
    """Rank partners by descending dot product (summed sequentially), breaking ties by lowest id."""
    scores = {}
    for key, partner_vector in partner_factors.items():
        scores[key] = 0.0
        for x, y in zip(vector, partner_vector):
            scores[key] += float(x) * float(y)
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))


def assert_same_vectors(actual: dict, expected: dict, tolerance: float = 1e-9) -> None:
    """Assert that the ids match and the vectors are element-wise equal within ``tolerance``."""
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        np.testing.assert_allclose(actual[key], vector, rtol=0, atol=tolerance)
