"""Tests for task sizing, which keeps all cores busy throughout passes over large rating sets."""

import pytest

from ratewright.kernels.least_squares import Objective
from ratewright.models.alternation import estimate_solver_tasks
from ratewright.models.matrix import RatingMatrix


@pytest.mark.parametrize("full_waves", [1, 6])
def test_task_count_rounds_up_to_multiple_of_cores(spark, tastes, full_waves):
    matrix = RatingMatrix(tastes)
    n_cores = spark.sparkContext.defaultParallelism
    assert matrix.n_tasks == 1
    matrix.n_ratings = full_waves * n_cores * 4_000_000 + 1
    assert matrix.n_tasks == (full_waves + 1) * n_cores


@pytest.mark.parametrize(
    "n_senders, n_items, expected",
    [(8, 1_500, 3), (8, 30_000, 8), (100, 1_500, 34), (1, 0, 1)],
)
def test_solver_task_count_scales_with_equation_size(n_senders, n_items, expected):
    assert estimate_solver_tasks(n_senders, n_items, Objective(20, 0.1)) == expected
