"""Test that the batched solver matches solving each linear system individually."""

from unittest.mock import patch

import numpy as np
import pytest

from ratewright.kernels.least_squares import SparseRatings, Objective


@pytest.mark.parametrize("rank", [1, 3, 20])
@pytest.mark.parametrize("ridge", [0.0, 0.5])
def test_only_singular_systems_use_fallback_solver(rank, ridge):
    rng = np.random.default_rng(0)
    objective = Objective(rank, 0.1, ridge=ridge)
    sizes = np.sort(rng.integers(1, 40, 400))
    vectors = rng.normal(size=(60, rank))
    column_indices = rng.integers(60, size=sizes.sum())
    counts = rng.geometric(0.9, sizes.sum())
    counts[: sizes[0]] = 0
    totals = counts * rng.uniform(1, 5, len(counts))
    equations = objective.equations(
        SparseRatings(sizes, column_indices, counts, totals), vectors
    )
    with patch.object(np.linalg, "solve", wraps=np.linalg.solve) as solve_spy:
        solutions = objective.solve(equations)
    assert sum(len(call.args[0]) for call in solve_spy.call_args_list) == (ridge == 0)
    assert not solutions[0].any()
    for vector, entry_indices in zip(
        solutions[1:], np.split(np.arange(len(counts)), sizes.cumsum())[1:]
    ):
        design = vectors[column_indices[entry_indices]]
        gram = design.T * counts[entry_indices] @ design + (
            0.1 * counts[entry_indices].sum() + ridge
        ) * np.eye(rank)
        np.testing.assert_allclose(
            vector, np.linalg.solve(gram, totals[entry_indices] @ design), atol=1e-9
        )
