"""Test fitting when a partition holds more users than fit in one block."""

import numpy as np

from ratewright import AlsParams
from ratewright.kernels import blocks
from ratewright.models import als
from ratewright.models.matrix import RatingMatrix, histories
from tests.brute_force import USER, assert_same_vectors, solve_side
from tests.helpers import collect_sorted, vectors_of


def test_users_are_solved_exactly_in_bounded_blocks(spark):
    columns = (
        "id % 9000 AS user_id",
        "id % 23 AS item_id",
        "double(1 + id % 7) AS rating",
    )
    matrix = RatingMatrix(spark.range(25_000).selectExpr(*columns))
    user_blocks = blocks.unpack_blocks(matrix.layout(histories).toArrow().to_batches())
    assert [len(block.user_ids) for block in user_blocks] == [4_096, 4_096, 808]
    model = als.fit(matrix, AlsParams(rank=3, max_iter=2))
    users = vectors_of(model.users)
    items = vectors_of(model.items)
    assert np.isfinite(list(users.values())).all()
    assert_same_vectors(
        users, solve_side(collect_sorted(matrix.ratings), USER, items), tolerance=1e-4
    )
