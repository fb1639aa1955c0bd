"""Queries that evaluate the stored factor model against the test ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import ranking_metrics, rating_metrics
from ratewright.operators.lists import pad_ranking_with_users
from ratewright.operators.ratings import get_top_item_per_user
from ratewright.operators.scores import DEFAULT_K
from ratewright.plans import diagnostics
from ratewright.queries import inputs, sql
from ratewright.runtime.workspace import new_scratch_path

LIST_LENGTHS = (1, 5, 10, 20, 50, 100)


def _rank_for_test_users(test: DataFrame, data_dir: str) -> DataFrame:
    """Return the top 10 items per test user, padded to include every user with a factor vector."""
    model = inputs.stored_model(test.sparkSession, data_dir)
    return pad_ranking_with_users(model.recommend(DEFAULT_K, test), model.users.table)


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error on the test ratings that the model can score."""
    model = inputs.stored_model(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    metrics = rating_metrics.rmse(model.score(test, keep_cold=True))
    return metrics.withColumnRenamed("n_scored", "n_rows")


RMSE_SQL = f"""
WITH {sql.HOLDOUT}, {sql.SCORED}
SELECT count(prediction) AS n_rows, count(*) - count(prediction) AS n_cold,
       sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM scored
"""


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an RMSE confidence interval from 200 user-level bootstrap resamples."""
    model = inputs.stored_model(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    return rating_metrics.bootstrap_rmse(model.score(test), n_resamples=200)


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of test rows silently dropped due to a cold-start user, item or both."""
    model = inputs.stored_model(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    return diagnostics.cold_start_report(model, test)


COLD_START_REPORT_SQL = f"""
WITH {sql.HOLDOUT}
SELECT if(u.features IS NULL, if(i.features IS NULL, 'cold_both', 'cold_user'),
                              if(i.features IS NULL, 'cold_item', 'scored')) AS status,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating, count(*) / (SELECT count(*) FROM holdout) AS share
FROM holdout LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id)
GROUP BY status
"""


def error_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each item's prediction error alongside its training rating count."""
    model = inputs.stored_model(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    return diagnostics.error_by_item(model, inputs.history(spark, data_dir), test)


ERROR_BY_ITEM_SQL = f"""
WITH {sql.HISTORY}, {sql.HOLDOUT}, {sql.SCORED}
SELECT item_id, (SELECT count(*) FROM history h WHERE h.item_id = scored.item_id) AS n_history,
       count(*) AS n_scored, avg(rating) AS mean_rating, avg(prediction) AS mean_prediction,
       sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM scored WHERE prediction IS NOT NULL GROUP BY item_id
"""


def ndcg_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 for each test user, ranking the full catalogue."""
    test = inputs.read_holdout(spark, data_dir)
    user_metrics = ranking_metrics.metrics_per_user(
        _rank_for_test_users(test, data_dir), test, DEFAULT_K
    )
    return user_metrics.select("user_id", "n_relevant", "n_hits", "dcg", "ndcg")


NDCG_PER_USER_SQL = f"""
WITH {sql.HOLDOUT}, {sql.GRID},
hits AS (SELECT user_id, position FROM top JOIN relevant USING (user_id, item_id))
SELECT user_id, n_relevant, count(position) AS n_hits,
       coalesce(sum(1 / log2(position + 1)), 0) AS dcg, dcg / ideal AS ndcg
FROM wanted SEMI JOIN user_factors USING (user_id) LEFT JOIN hits USING (user_id)
GROUP BY user_id, n_relevant, ideal
"""


def graded_ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 with ratings as gains, so higher-rated items contribute more."""
    test = inputs.read_holdout(spark, data_dir)
    return ranking_metrics.graded_ndcg(
        _rank_for_test_users(test, data_dir), test, DEFAULT_K
    )


GRADED_NDCG_AT_K_SQL = f"""
WITH {sql.HOLDOUT}, {sql.GRID},
gains AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS best_place
    FROM relevant SEMI JOIN user_factors USING (user_id) WHERE rating > 0),
users AS (
    SELECT coalesce(sum(rating / log2(position + 1)), 0)
           / sum(rating / log2(best_place + 1)) FILTER (best_place <= 10) AS ndcg
    FROM gains LEFT JOIN top USING (user_id, item_id) GROUP BY user_id)
SELECT 10 AS k, count(*) AS n_users, avg(ndcg) AS ndcg FROM users
"""


def hit_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and mean reciprocal rank at cutoffs from 1 to 100."""
    model = inputs.stored_model(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    return ranking_metrics.hit_rate_curve(
        model.positions(get_top_item_per_user(test)), LIST_LENGTHS
    )


HIT_RATE_CURVE_SQL = f"WITH {sql.HOLDOUT}, {sql.GRID}" + " UNION ALL ".join(
    f"""
    SELECT {k} AS k, count(*) AS n_users, count(*) FILTER (position <= {k}) AS n_hits,
           n_hits / nullif(n_users, 0) AS hit_rate, avg(if(position <= {k}, 1 / position, 0)) AS mrr
    FROM held_out LEFT JOIN full_ranking USING (user_id, item_id)"""
    for k in LIST_LENGTHS
)


def held_out_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of each user's highest-rated test item, with and without seen items."""
    model = inputs.stored_model(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    return model.positions(
        get_top_item_per_user(test), exclude=inputs.history(spark, data_dir)
    )


HELD_OUT_POSITIONS_SQL = f"""
WITH {sql.HISTORY}, {sql.HOLDOUT}, {sql.GRID},
removed AS (SELECT user_id, item_id FROM history EXCEPT FROM held_out),
unseen AS (
    SELECT user_id, item_id, row_number() OVER (
        PARTITION BY user_id ORDER BY prediction DESC, item_id) AS unseen_position
    FROM grid ANTI JOIN removed USING (user_id, item_id))
SELECT user_id, item_id, prediction, position, unseen_position
FROM held_out LEFT JOIN full_ranking USING (user_id, item_id)
LEFT JOIN unseen USING (user_id, item_id)
"""


def sampled_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hit rate cheaply from a random 10% sample of users."""
    model = inputs.stored_model(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    return diagnostics.sampled_hit_rate(model, test, fraction=0.1)


def metrics_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and hit rate per user activity bucket to identify poorly served segments."""
    model = inputs.stored_model(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    return diagnostics.metrics_by_activity(model, inputs.history(spark, data_dir), test)


METRICS_BY_USER_ACTIVITY_SQL = f"""
WITH {sql.HISTORY}, {sql.HOLDOUT}, {sql.SCORED}, {sql.GRID},
activity AS (SELECT user_id, (2 ** floor(log2(count(*))))::BIGINT AS band FROM history GROUP BY 1),
users AS (
    SELECT user_id, coalesce(band, 0) AS band, position IS NOT NULL AS hit
    FROM held_out LEFT JOIN top USING (user_id, item_id) LEFT JOIN activity USING (user_id))
SELECT band, count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (hit) AS n_hits,
       n_hits / n_users AS hit_rate, count(prediction) AS n_scored,
       sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM users JOIN scored USING (user_id) GROUP BY band
"""


def recall_by_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@10 per item popularity bucket to detect popularity bias."""
    model = inputs.stored_model(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    return diagnostics.recall_by_popularity(
        model, inputs.history(spark, data_dir), test
    )


RECALL_BY_ITEM_POPULARITY_SQL = f"""
WITH {sql.HISTORY}, {sql.HOLDOUT}, {sql.GRID},
bands AS (SELECT item_id, (2 ** floor(log2(count(*))))::BIGINT AS band FROM history GROUP BY 1)
SELECT coalesce(band, 0) AS band, count(DISTINCT item_id) AS n_items, count(*) AS n_pairs,
       count(position) AS n_hits, n_hits / n_pairs AS recall
FROM relevant LEFT JOIN top USING (user_id, item_id) LEFT JOIN bands USING (item_id) GROUP BY 1
"""


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendation coverage, Gini coefficient, popularity bias and seen-item share."""
    model = inputs.stored_model(spark, data_dir)
    history = inputs.history(spark, data_dir)
    return ranking_metrics.coverage_metrics(
        model.recommend(), model.items.table, history
    )


CATALOGUE_COVERAGE_SQL = f"""
WITH {sql.HISTORY}, {sql.GRID},
seen AS (SELECT DISTINCT user_id, item_id, 1 AS is_seen FROM history),
audiences AS (SELECT item_id, count(*) AS popularity FROM seen GROUP BY item_id),
slots AS (
    SELECT count(*) AS n_slots, count(DISTINCT item_id) AS n_recommended,
           avg(coalesce(popularity, 0)) AS mean_popularity, avg(coalesce(is_seen, 0)) AS seen_share
    FROM top LEFT JOIN audiences USING (item_id) LEFT JOIN seen USING (user_id, item_id)),
counts AS (
    SELECT count(user_id) AS c, 2 * row_number() OVER (ORDER BY c) - count(*) OVER () - 1 AS weight
    FROM item_factors LEFT JOIN top USING (item_id) GROUP BY item_id),
items AS (SELECT count(*) AS n_items, sum(weight * c) AS spread FROM counts)
SELECT n_slots, n_items, n_recommended, n_recommended / nullif(n_items, 0) AS coverage,
       spread / nullif(n_items * n_slots, 0) AS gini, mean_popularity, seen_share
FROM slots, items
"""


def stored_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record RMSE, hit rate and NDCG without refitting, both including and excluding seen items."""
    history = inputs.history(spark, data_dir)
    test = inputs.read_holdout(spark, data_dir)
    report = diagnostics.record_report(
        data_dir, history, test, new_scratch_path(spark, "model-reports")
    )
    return report.drop("model", "test_name", "k")


STORED_MODEL_REPORT_SQL = f"WITH {sql.HISTORY}, {sql.HOLDOUT}, {sql.SCORED}, {sql.GRID}" + (
    " UNION ALL ".join(
        f"""
        (WITH ranked AS (
            SELECT *, row_number() OVER (
                PARTITION BY user_id ORDER BY prediction DESC, item_id) AS p
            FROM {candidates} QUALIFY p <= 10),
        users AS (
            SELECT sum(if(rating IS NULL, 0, 1 / log2(p + 1) / ideal)) AS ndcg
            FROM ranked JOIN wanted USING (user_id) LEFT JOIN relevant USING (user_id, item_id)
            GROUP BY user_id)
        SELECT {exclude_seen} AS exclude_seen, *
        FROM (SELECT count(prediction) AS n_scored, sqrt(avg((rating - prediction) ** 2)) AS rmse
              FROM scored),
             (SELECT count(*) AS n_users, avg(if(p IS NULL, 0, 1)) AS hit_rate
              FROM held_out LEFT JOIN ranked USING (user_id, item_id)),
             (SELECT count(*) AS n_ranked, avg(ndcg) AS ndcg FROM users))"""
        for exclude_seen, candidates in (
            (False, "grid"),
            (True, "grid ANTI JOIN history USING (user_id, item_id)"),
        )
    )
)
