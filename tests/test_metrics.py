"""Compare metrics with hand-computed values and Spark ML evaluators."""

import pytest
from pyspark.ml.evaluation import RankingEvaluator, RegressionEvaluator

from ratewright.operators import lists, ranking_metrics, rating_metrics
from ratewright.operators.ratings import get_top_item_per_user
from ratewright.operators.splits import leave_one_out, sides
from ratewright.queries import inputs
from ratewright.runtime.workspace import checkpoint
from tests.helpers import make_factor_model, make_df, collect_sorted

NARROW_SCHEMA = "user_id bigint, item_id bigint, rating double"


@pytest.fixture(scope="module")
def ratings(spark):
    user_ratings = {
        1: {10: 5.0, 20: 5.0, 30: 2.0},
        2: {10: 3.0, 20: 1.0, 30: 4.0},
        3: {20: 2.0, 30: 3.0, 40: 5.0},
        4: {10: 4.0},
    }
    return make_df(
        spark,
        [
            (user, *entry)
            for user in user_ratings
            for entry in user_ratings[user].items()
        ],
        NARROW_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    users = {1: [2.0, 1.0], 2: [0.5, 1.0], 3: [1.0, 1.0]}
    return make_factor_model(
        spark, users, {10: [2.0, 0.5], 20: [1.0, 1.5], 30: [0.5, 1.0]}
    )


@pytest.mark.parametrize(("k", "n_hits"), [(1, 1), (2, 1), (3, 2)])
def test_cold_start_users_and_items_count_as_misses(model, ratings, k, n_hits):
    result = ranking_metrics.hit_rate(
        model.recommend(3), get_top_item_per_user(ratings), k
    )
    assert collect_sorted(result) == [(k, 4, n_hits, n_hits / 4)]


def test_seen_items_are_excluded_before_top_k_cutoff(model, ratings):
    train, test = sides(leave_one_out(ratings))
    result = ranking_metrics.hit_rate(model.recommend(2, exclude=train), test, 2)
    assert result.first().hit_rate == 0.5


def test_rmse_skips_cold_start_rows(model, ratings):
    (row,) = collect_sorted(rating_metrics.rmse(model.score(ratings, keep_cold=True)))
    assert row == pytest.approx((8, 2, 1.405903))


def test_ranking_metrics_match_hand_computed_values(spark):
    recommended = {1: [10, 20, 30], 2: [20, 30, 40], 3: [10, 20, 30]}
    relevant = {1: [10, 30, 30], 2: [10, 30, 50, 60], 3: [50]}
    ranked_rows = [
        (user, *entry)
        for user in recommended
        for entry in enumerate(recommended[user], 1)
    ]
    ranked = make_df(spark, ranked_rows, "user_id bigint, position int, item_id bigint")
    test = make_df(
        spark,
        [(user, item, 1.0) for user in relevant for item in relevant[user]],
        NARROW_SCHEMA,
    )
    (row,) = collect_sorted(ranking_metrics.mean_metrics(ranked, test, 3))
    assert row == pytest.approx(
        (3, 3, 0.333333, 0.416667, 0.333333, 0.405268), abs=1e-6
    )


def test_ranking_metrics_match_spark_evaluator(spark, small_dir):
    test = inputs.read_holdout(spark, small_dir)
    ranked = inputs.stored_model(spark, small_dir).recommend()
    predictions = lists.get_recommended_ids(lists.collect_recommendations(ranked)).toDF(
        "user_id", "prediction"
    )
    predictions_and_labels = checkpoint(
        predictions.join(lists.get_relevant_ids(test), "user_id")
    )
    actual = ranking_metrics.mean_metrics(ranked, test, 10).first()
    for metric_name, column in {
        "ndcgAtK": "ndcg_at_k",
        "precisionAtK": "precision_at_k",
        "recallAtK": "recall_at_k",
        "meanAveragePrecisionAtK": "map_at_k",
    }.items():
        expected = RankingEvaluator(
            labelCol="item_ids", metricName=metric_name, k=10
        ).evaluate(predictions_and_labels)
        assert actual[column] == pytest.approx(expected)


def test_error_metrics_match_spark_evaluator(spark, small_dir):
    scored = inputs.stored_model(spark, small_dir).transform(
        inputs.read_holdout(spark, small_dir)
    )
    actual = rating_metrics.error_metrics(scored).first()
    for metric_name in ("rmse", "mse", "mae", "r2"):
        expected = RegressionEvaluator(
            labelCol="rating", metricName=metric_name
        ).evaluate(scored)
        assert actual[metric_name] == pytest.approx(expected)
