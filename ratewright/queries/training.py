"""Model training and experiment queries.

Unless a query says otherwise, a factor model has rank 20, 15 iterations and regularisation 0.1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.models.als import Als
from ratewright.models.baselines import ItemMean, Popularity
from ratewright.models.explanations import explain
from ratewright.models.neighbours import ItemNeighbours
from ratewright.operators.lists import explode_recommendations
from ratewright.operators.ratings import narrow
from ratewright.plans import experiments, training
from ratewright.plans.benchmark import run_benchmark, run_sweep
from ratewright.plans.evaluation import evaluate_leave_one_out, evaluate_split
from ratewright.plans.release import Releases
from ratewright.queries import inputs, sql
from ratewright.runtime.workspace import new_scratch_path
from ratewright.sources.tables import read_table
from ratewright.streaming.job import clean_messages


def _cast_prediction_to_float(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("prediction", F.col("prediction").cast("float"))


def als_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load integer ratings from text files, fit ALS on two splits and report three metrics."""
    input_path = inputs.restore_rating_files(spark, data_dir)
    output_path = new_scratch_path(spark, "benchmark")
    return run_benchmark(spark, input_path, output_path, rating_type="int")


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ``als_evaluate`` metrics for eight configurations, using fully parsed lines."""
    input_path = inputs.restore_rating_files(spark, data_dir)
    output_path = new_scratch_path(spark, "sweep")
    results = run_sweep(
        spark, input_path, output_path, rating_type="int", require_ts=True
    )
    return results.drop("n_train", "n_scored", "n_hits")


def als_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out hit rate@10 for ALS, holding out each user's top-rated item."""
    return evaluate_leave_one_out(Als(), inputs.history(spark, data_dir)).drop(
        "estimator"
    )


def estimator_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out hit rate@10 for the popularity and item-mean baselines."""
    baselines = {"popularity": Popularity(), "item_mean": ItemMean()}
    results = evaluate_leave_one_out(baselines, inputs.history(spark, data_dir))
    return results.drop("n_train", "n_scorable")


ESTIMATOR_HIT_RATES_SQL = f"WITH {sql.LEAVE_ONE_OUT}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS estimator, 10 AS k, count(*) AS n_users, count(best.item_id) AS n_hits,
           n_hits / nullif(n_users, 0) AS hit_rate
    FROM test LEFT JOIN (
        SELECT item_id FROM train GROUP BY item_id ORDER BY {score} DESC, item_id LIMIT 10
    ) best USING (item_id)"""
    for name, score in (
        ("popularity", "count(DISTINCT user_id)"),
        ("item_mean", "avg(rating)"),
    )
)


def item_neighbour_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out hit rate@10 for item-based kNN with 20 neighbours per item."""
    results = evaluate_leave_one_out(
        ItemNeighbours(20), inputs.history(spark, data_dir)
    )
    return results.select("k", "n_users", "n_hits", "hit_rate")


ITEM_NEIGHBOUR_HIT_RATE_SQL = f"""
WITH {sql.LEAVE_ONE_OUT},
pairs AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS audience
    FROM (SELECT DISTINCT user_id, item_id FROM train)),
similarities AS (
    SELECT a.item_id, b.item_id AS other, count(*) / sqrt(a.audience * b.audience) AS similarity
    FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.item_id != b.item_id
    GROUP BY a.item_id, b.item_id, a.audience, b.audience),
neighbours AS (
    FROM similarities
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY round(similarity, 9) DESC, other) <= 20),
top AS (
    SELECT user_id, other AS item_id, round(sum(similarity), 9) AS score
    FROM pairs JOIN neighbours USING (item_id) GROUP BY user_id, other
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, other) <= 10)
SELECT 10 AS k, count(*) AS n_users, count(score) AS n_hits, n_hits / nullif(n_users, 0) AS hit_rate
FROM test LEFT JOIN top USING (user_id, item_id)
"""


def given_split_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout hit rates over the given candidates, with and without seen items."""
    results = evaluate_split(
        {"popularity": Popularity(), "als": Als()},
        inputs.history(spark, data_dir),
        inputs.read_holdout(spark, data_dir),
        read_table(spark, data_dir, "candidate_scores"),
        exclude_seen=(False, True),
    )
    count_exprs = ["n_users", "n_candidates", "n_scorable AS n_reachable", "n_hits"]
    return results.selectExpr("estimator", "exclude_seen", *count_exprs, "hit_rate")


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a factor model on all ratings and save its user and item factors."""
    return training.train(
        inputs.history(spark, data_dir), new_scratch_path(spark, "model")
    ).factors()


def als_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the history and predict the test ratings, dropping cold-start users and items."""
    model = Als().fit(inputs.history(spark, data_dir))
    return _cast_prediction_to_float(
        model.transform(narrow(inputs.read_holdout(spark, data_dir)))
    )


def als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all ratings, then publish the model and each user's top 10 recommendations."""
    output_path = new_scratch_path(spark, "release")
    model = training.train(inputs.history(spark, data_dir), f"{output_path}/model")
    recommendations = training.publish_recommendations(
        model, f"{output_path}/recommendations"
    )
    return _cast_prediction_to_float(explode_recommendations(recommendations))


def als_release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and evaluate against the stored model on the feed.

    The better model is published along with its recommendations.
    """
    ratings = inputs.history(spark, data_dir).unionByName(
        inputs.read_holdout(spark, data_dir)
    )
    test = clean_messages(inputs.read_feed_batch(spark, data_dir))
    releases = Releases(spark, new_scratch_path(spark, "releases"))
    return releases.decide(ratings, test, inputs.stored_model(spark, data_dir))


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start ALS from the stored item factors, run five iterations and save the model."""
    history = inputs.history(spark, data_dir)
    item_factors = inputs.load_item_factors(spark, data_dir)
    return training.refresh(
        history, item_factors, new_scratch_path(spark, "model"), n_iterations=5
    ).factors()


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for users with new ratings, holding the stored item factors fixed."""
    history = inputs.history(spark, data_dir)
    item_factors = inputs.load_item_factors(spark, data_dir)
    messages = clean_messages(inputs.read_feed_batch(spark, data_dir))
    return training.fold_in_active_users(history, messages, item_factors)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated items and the rated item contributing most to each."""
    return explain(
        inputs.history(spark, data_dir), inputs.load_item_factors(spark, data_dir)
    )


def als_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validation RMSE for ALS and a mean-rating baseline."""
    return experiments.cross_validate(inputs.history(spark, data_dir))


def als_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first 70, 80 and 90% of the ratings by time, and test on the next 10%."""
    return experiments.time_backtest(inputs.history(spark, data_dir))


def als_select_and_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best of eight configurations on validation data, then refit, test and save it."""
    history = inputs.history(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    return experiments.select_and_refit(
        history, test, new_scratch_path(spark, "selection")
    )


def als_repeat_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure error variability and recommendation overlap across five random seeds."""
    history = inputs.history(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    return experiments.measure_seed_variance(history, test)


def als_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare explicit, non-negative and implicit-feedback models on the same test set."""
    history = inputs.history(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    return experiments.compare_variants(history, test)


def als_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the objective and errors per iteration to help choose the iteration count."""
    history = inputs.history(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    return experiments.track_convergence(history, test)


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the errors of the mean-plus-biases baseline that a factor model should beat."""
    history = inputs.history(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    return experiments.bias_curve(history, test)
