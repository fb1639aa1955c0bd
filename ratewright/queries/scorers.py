"""Model-agnostic evaluation of score tables and precomputed recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import ranking_metrics, rating_metrics
from ratewright.operators.lists import get_displayed_ranking
from ratewright.operators.ratings import get_top_item_per_user
from ratewright.operators.scores import (
    DEFAULT_K,
    deduplicate_scores,
    fill_missing_models,
    join_test_ratings,
    top_k,
)
from ratewright.queries import inputs, sql
from ratewright.sources.tables import read_table

BY_SCORER = ["scorer"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_scores")


def _scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = deduplicate_scores(_scores(spark, data_dir), BY_SCORER)
    return join_test_ratings(scores, inputs.read_holdout(spark, data_dir))


def top_k_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items per scorer and user."""
    return top_k(
        deduplicate_scores(_scores(spark, data_dir), BY_SCORER), DEFAULT_K, BY_SCORER
    )


TOP_K_ITEMS_SQL = f"""
WITH {sql.SCORES} SELECT scorer, user_id, position, item_id, prediction FROM top
"""


def hit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items in each user's top 10 that they rated in the test set."""
    hits = ranking_metrics.find_hits(
        top_k_items(spark, data_dir), inputs.read_holdout(spark, data_dir)
    )
    return hits.select(
        "scorer", "user_id", "item_id", "position", "prediction", "rating"
    )


HIT_PAIRS_SQL = f"""
WITH {sql.SCORES}, {sql.HOLDOUT}
SELECT scorer, user_id, item_id, position, prediction, rating
FROM top JOIN relevant USING (user_id, item_id)
"""


def hit_rate_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's hit rate@10 over all test users, on their highest-rated test item."""
    held_out = get_top_item_per_user(inputs.read_holdout(spark, data_dir))
    hit_counts = ranking_metrics.count_hits(
        top_k_items(spark, data_dir), held_out, DEFAULT_K, BY_SCORER
    )
    hit_counts = fill_missing_models(
        hit_counts, _scores(spark, data_dir), BY_SCORER, ["n_hits"]
    )
    return ranking_metrics.compute_hit_rate(hit_counts, held_out, DEFAULT_K)


HIT_RATE_AT_K_SQL = f"""
WITH {sql.SCORES}, {sql.HOLDOUT},
counts AS (
    SELECT scorer, 10 AS k, (SELECT count(*) FROM held_out) AS n_users, count(user_id) AS n_hits
    FROM scorers LEFT JOIN (FROM top JOIN held_out USING (user_id, item_id)) USING (scorer)
    GROUP BY scorer)
SELECT *, n_hits / nullif(n_users, 0) AS hit_rate FROM counts
"""


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's mean NDCG@10 over the test users it has scored."""
    test = inputs.read_holdout(spark, data_dir)
    metrics = ranking_metrics.mean_ndcg(
        top_k_items(spark, data_dir), test, DEFAULT_K, BY_SCORER
    )
    metrics = fill_missing_models(
        metrics, _scores(spark, data_dir), BY_SCORER, ["n_users"]
    )
    return metrics.selectExpr("scorer", f"{DEFAULT_K} AS k", "n_users", "ndcg")


NDCG_AT_K_SQL = f"""
WITH {sql.SCORES}, {sql.HOLDOUT},
users AS (
    SELECT scorer, user_id, sum(if(rating IS NULL, 0, 1 / log2(position + 1) / ideal)) AS ndcg
    FROM top JOIN wanted USING (user_id) LEFT JOIN relevant USING (user_id, item_id) GROUP BY ALL)
SELECT scorer, 10 AS k, count(user_id) AS n_users, avg(ndcg) AS ndcg
FROM scorers LEFT JOIN users USING (scorer) GROUP BY scorer
"""


def scorer_paired_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hit rates for each pair of scorers using McNemar's test on their shared users."""
    held_out = get_top_item_per_user(inputs.read_holdout(spark, data_dir))
    return ranking_metrics.pairwise_mcnemar_test(
        top_k_items(spark, data_dir), held_out, "scorer"
    )


SCORER_PAIRED_COMPARISON_SQL = f"""
WITH {sql.SCORES}, {sql.HOLDOUT},
outcomes AS (
    SELECT scorer, user_id, bool_or(top.item_id = held_out.item_id) AS hit
    FROM top JOIN held_out USING (user_id) GROUP BY ALL)
SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, count(*) AS n_users,
       count(*) FILTER (a.hit AND b.hit) AS n_both,
       count(*) FILTER (a.hit AND NOT b.hit) AS n_only_a,
       count(*) FILTER (b.hit AND NOT a.hit) AS n_only_b,
       (n_only_a - n_only_b) / n_users AS difference,
       (n_only_a - n_only_b) / sqrt(nullif(n_only_a + n_only_b, 0)) AS z_score
FROM outcomes a JOIN outcomes b ON a.user_id = b.user_id AND a.scorer < b.scorer
GROUP BY a.scorer, b.scorer
"""


def rating_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's RMSE, MSE, MAE and R-squared on the test ratings it has scored."""
    metrics = rating_metrics.error_metrics(_scored_holdout(spark, data_dir), BY_SCORER)
    return fill_missing_models(metrics, _scores(spark, data_dir), BY_SCORER, ["n_rows"])


RATING_ERROR_METRICS_SQL = f"""
WITH {sql.SCORES}, {sql.HOLDOUT},
errors AS (
    SELECT scorer, rating, rating - prediction::DOUBLE AS e
    FROM holdout JOIN scores USING (user_id, item_id))
SELECT scorer, count(e) AS n_rows, sqrt(avg(e * e)) AS rmse, avg(e * e) AS mse, avg(abs(e)) AS mae,
       if(count(DISTINCT rating) > 1, 1 - avg(e * e) / var_pop(rating), NULL) AS r2
FROM scorers LEFT JOIN errors USING (scorer) GROUP BY scorer
"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and actual test ratings per scorer and half-star prediction bucket."""
    return rating_metrics.calibration(_scored_holdout(spark, data_dir), BY_SCORER)


PREDICTION_CALIBRATION_SQL = f"""
WITH {sql.SCORES}, {sql.HOLDOUT}
SELECT scorer, floor(prediction::DOUBLE * 2) / 2 AS band, count(*) AS n_rows,
       avg(prediction::DOUBLE) AS mean_prediction, avg(rating) AS mean_rating
FROM holdout JOIN scores USING (user_id, item_id) GROUP BY ALL
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorer's median absolute error and the tail percentiles that RMSE can mask."""
    return rating_metrics.error_quantiles(_scored_holdout(spark, data_dir), BY_SCORER)


def served_list_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, MAP and NDCG at k=10 for the served lists."""
    served_ranking = get_displayed_ranking(
        read_table(spark, data_dir, "served_lists"), DEFAULT_K
    )
    return ranking_metrics.mean_metrics(
        served_ranking, inputs.read_holdout(spark, data_dir), DEFAULT_K
    )


SERVED_LIST_METRICS_SQL = f"""
WITH {sql.HOLDOUT},
places AS (
    SELECT user_id, recommendations[p].item_id AS item_id, min(p) AS p
    FROM served_lists, generate_series(1, 10) t(p) GROUP BY ALL),
hits AS (
    SELECT user_id, p, row_number() OVER (PARTITION BY user_id ORDER BY p) AS nth
    FROM places JOIN relevant USING (user_id, item_id)),
users AS (
    SELECT user_id, n_relevant, ideal, count(p) AS n_hits,
           coalesce(sum(nth / p), 0) AS precisions, coalesce(sum(1 / log2(p + 1)), 0) AS dcg
    FROM wanted SEMI JOIN served_lists USING (user_id) LEFT JOIN hits USING (user_id) GROUP BY ALL)
SELECT 10 AS k, count(*) AS n_users, avg(n_hits / 10) AS precision_at_k,
       avg(n_hits / n_relevant) AS recall_at_k,
       avg(precisions / least(n_relevant, 10)) AS map_at_k, avg(dcg / ideal) AS ndcg_at_k
FROM users
"""
