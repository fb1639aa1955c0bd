"""Tests for broadcast usage in the leave-one-out evaluator."""

from ratewright import Popularity
from ratewright.operators.ranking_metrics import hit_rate
from ratewright.operators.splits import leave_one_out
from tests.helpers import get_physical_plan, collect_sorted


def test_user_recommendations_are_not_broadcast(spark):
    ratings = spark.range(200).selectExpr(
        "id AS user_id", "id % 20 AS item_id", "4D AS rating"
    )
    recommendations = Popularity().fit(ratings).recommend(10, ratings)
    result = hit_rate(recommendations, ratings, 10)
    assert collect_sorted(result) == [(10, 200, 100, 0.5)]
    assert "Broadcast" not in get_physical_plan(result)


def test_split_branches_reuse_broadcast_exchange(spark):
    ratings = spark.range(200).selectExpr(
        "id % 20 AS user_id", "id AS item_id", "4D AS rating"
    )
    labelled = leave_one_out(ratings)
    assert [row[:2] for row in collect_sorted(labelled) if row[3] == "test"] == [
        (n, n) for n in range(20)
    ]
    assert "ReusedExchange" in get_physical_plan(labelled)
