"""Test that partitioning ratings by user takes one shuffle and pre-aggregates hot users."""

from ratewright.kernels import blocks
from ratewright.models.matrix import RatingMatrix, histories
from tests.helpers import counting_shuffled_rows, settings


def test_ratings_are_shuffled_once(spark):
    columns = (
        "if(id < 3000, id DIV 10, -1) AS user_id",
        "id % 10 AS item_id",
        "4D AS rating",
    )
    matrix = RatingMatrix(spark.range(0, 9_000, 1, 2).selectExpr(*columns))
    with (
        settings(spark, {"spark.ratewright.group_rows": "1000"}),
        counting_shuffled_rows(spark) as shuffle_row_counts,
    ):
        layout = matrix.layout(histories)
    assert sum(shuffle_row_counts) < 3_500
    (block,) = blocks.unpack_blocks(layout.toArrow().to_batches())
    assert (len(block.counts), block.counts.sum(), block.totals.sum()) == (
        3_010,
        9_000,
        36_000,
    )
