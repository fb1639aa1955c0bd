"""Test that the solver's working memory stays bounded for a large number of linear systems."""

import tracemalloc

import numpy as np
import pytest

from ratewright.kernels.least_squares import SparseRatings, Objective


@pytest.mark.parametrize("nonnegative", [False, True])
def test_solver_peak_memory_is_bounded(nonnegative):
    rng, n_ids = np.random.default_rng(0), 8_000
    objective = Objective(20, 0.1, nonnegative)
    column_indices = rng.integers(50, size=5 * n_ids)
    totals = rng.uniform(1, 5, 5 * n_ids)
    ratings = SparseRatings(
        np.full(n_ids, 5), column_indices, np.ones(5 * n_ids, int), totals
    )
    equations = objective.equations(ratings, rng.normal(size=(50, 20)))
    tracemalloc.start()
    try:
        objective.solve(equations)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10_000_000
