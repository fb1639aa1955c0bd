"""Queries for scoring with the stored factor model and managing recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.ranking import extract_item_ids
from ratewright.models import fallback
from ratewright.models.shortlists import approximate_recommend
from ratewright.operators import grid, lists
from ratewright.operators.nearest import find_most_similar
from ratewright.operators.scores import DEFAULT_K
from ratewright.plans.maintenance import ServedLists
from ratewright.plans.training import publish_recommendations
from ratewright.queries import inputs, sql
from ratewright.runtime.frames import union_all
from ratewright.runtime.workspace import new_scratch_path
from ratewright.sources.tables import read_table


def candidate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join users and items to build candidate pairs for scoring."""
    return grid.build_candidate_grid(inputs.history(spark, data_dir))


CANDIDATE_GRID_SQL = f"""
WITH {sql.HISTORY}
SELECT user_id, item_id, coalesce(rated, false) AS seen
FROM (SELECT DISTINCT user_id FROM history) CROSS JOIN (SELECT DISTINCT item_id FROM history)
LEFT JOIN (SELECT DISTINCT user_id, item_id, true AS rated FROM history) USING (user_id, item_id)
"""


def score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the full rating matrix for the users and items in the history."""
    return inputs.stored_model(spark, data_dir).score_grid(
        inputs.history(spark, data_dir)
    )


SCORE_GRID_SQL = f"""
WITH {sql.HISTORY}, {sql.GRID}
SELECT * FROM grid
WHERE user_id IN (SELECT user_id FROM history) AND item_id IN (SELECT item_id FROM history)
"""


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows, including those without a rating, and drop cold-start rows."""
    pairs = read_table(spark, data_dir, "holdout_ratings")
    return inputs.stored_model(spark, data_dir).score(pairs)


SCORE_PAIRS_SQL = f"""
SELECT holdout_ratings.*, {sql.PREDICTION} AS prediction
FROM holdout_ratings JOIN user_factors u USING (user_id) JOIN item_factors i USING (item_id)
"""


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's top 10 items from the full catalogue."""
    model = inputs.stored_model(spark, data_dir)
    return lists.explode_recommendations(
        publish_recommendations(model, new_scratch_path(spark, "recommendations"))
    )


RECOMMEND_TOP_K_SQL = f"WITH {sql.GRID} SELECT * FROM top"


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 items, excluding those they have already rated."""
    return inputs.stored_model(spark, data_dir).recommend(
        exclude=inputs.history(spark, data_dir)
    )


RECOMMEND_UNSEEN_SQL = f"""
WITH {sql.HISTORY}, {sql.GRID}
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id
                           ORDER BY prediction DESC, item_id))::INT AS position,
       item_id, prediction
FROM grid ANTI JOIN history USING (user_id, item_id) QUALIFY position <= 10
"""


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unseen items per user, falling back to popularity for cold-start users."""
    ratings = union_all(
        [inputs.history(spark, data_dir), inputs.read_feed_batch(spark, data_dir)]
    )
    return fallback.recommend_with_fallback(
        inputs.stored_model(spark, data_dir), ratings
    )


RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH {sql.HISTORY}, {sql.MESSAGES}, {sql.GRID},
seen AS (SELECT user_id, item_id FROM history UNION SELECT user_id, item_id FROM messages),
candidates AS (
    SELECT *, 'model' AS source FROM grid
    UNION ALL
    SELECT *, 'popularity'
    FROM (SELECT user_id FROM seen EXCEPT SELECT user_id FROM user_factors),
         (SELECT item_id, count(*) FROM seen GROUP BY item_id))
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id
                           ORDER BY prediction DESC, item_id))::INT AS position,
       item_id, source
FROM candidates ANTI JOIN seen USING (user_id, item_id) QUALIFY position <= 10
"""


def approx_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top 10 by scoring a candidate set instead of the full catalogue."""
    return approximate_recommend(inputs.stored_model(spark, data_dir))


def item_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 10 users by predicted rating, excluding those who have rated it."""
    return inputs.stored_model(spark, data_dir).audiences(
        exclude=inputs.history(spark, data_dir)
    )


ITEM_TOP_USERS_SQL = f"""
WITH {sql.HISTORY}, {sql.GRID}
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id
                           ORDER BY prediction DESC, user_id))::INT AS position,
       user_id, prediction
FROM grid ANTI JOIN history USING (user_id, item_id) QUALIFY position <= 10
"""


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by cosine similarity of their factor vectors."""
    return find_most_similar(inputs.load_item_factors(spark, data_dir), DEFAULT_K)


SIMILAR_ITEMS_SQL = """
WITH items AS (
    SELECT item_id, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm
    FROM item_factors WHERE norm > 0),
pairs AS (
    SELECT a.item_id, b.item_id AS similar_item_id,
           list_dot_product(a.v, b.v) / (a.norm * b.norm) AS similarity
    FROM items a JOIN items b ON a.item_id != b.item_id)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id
                           ORDER BY round(similarity, 9) DESC, similar_item_id))::INT AS position,
       similar_item_id, similarity
FROM pairs QUALIFY position <= 10
"""


def served_lists_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the served lists, updating only users with new ratings."""
    served_lists = ServedLists(spark, new_scratch_path(spark, "served-lists"))
    served_lists.start_with(read_table(spark, data_dir, "served_lists"))
    refreshed = served_lists.refresh(
        inputs.stored_model(spark, data_dir),
        inputs.history(spark, data_dir),
        inputs.read_feed_batch(spark, data_dir),
    )
    return refreshed.select(
        "user_id", extract_item_ids("recommendations").alias("item_ids"), "outcome"
    )


SERVED_LISTS_REFRESH_SQL = f"""
WITH {sql.HISTORY}, {sql.MESSAGES}, {sql.GRID},
unseen AS (
    SELECT user_id, list(item_id ORDER BY prediction DESC, item_id)[:10] AS ids
    FROM grid ANTI JOIN history USING (user_id, item_id) ANTI JOIN messages USING (user_id, item_id)
    GROUP BY user_id),
due AS (
    SELECT user_id, coalesce(ids, []) AS ids
    FROM user_factors SEMI JOIN messages USING (user_id) LEFT JOIN unseen USING (user_id))
SELECT user_id, coalesce(ids, [entry.item_id FOR entry IN recommendations]) AS item_ids,
       CASE WHEN ids IS NULL THEN 'kept' WHEN served_lists.user_id IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM served_lists FULL JOIN due USING (user_id)
"""


def list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user churn between the served lists and the stored model's top 10."""
    model = inputs.stored_model(spark, data_dir)
    new_lists = lists.collect_recommendations(
        lists.pad_ranking_with_users(model.recommend(), model.users.table)
    )
    return lists.compute_list_churn(
        read_table(spark, data_dir, "served_lists"), new_lists
    )


LIST_TURNOVER_SQL = f"""
WITH {sql.GRID},
old AS (
    SELECT DISTINCT user_id, entry.item_id AS item_id
    FROM (SELECT user_id, unnest(recommendations[:10]) AS entry FROM served_lists)
    WHERE entry.item_id IS NOT NULL),
pairs AS (
    SELECT user_id, old.item_id IS NOT NULL AS was, top.item_id IS NOT NULL AS will
    FROM old FULL JOIN top USING (user_id, item_id))
SELECT user_id, (count(*) FILTER (was AND will))::INT AS n_kept,
       (count(*) FILTER (NOT was))::INT AS n_added, (count(*) FILTER (NOT will))::INT AS n_dropped,
       n_kept / nullif(n_kept + n_added + n_dropped, 0) AS jaccard
FROM (SELECT user_id FROM served_lists UNION SELECT user_id FROM user_factors)
LEFT JOIN pairs USING (user_id) GROUP BY user_id
"""


def recommended_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each served list's item IDs as doubles, for ranking evaluators."""
    return lists.get_recommended_ids(read_table(spark, data_dir, "served_lists"))


RECOMMENDED_ITEM_LISTS_SQL = """
SELECT user_id, [entry.item_id::DOUBLE FOR entry IN recommendations] AS item_ids FROM served_lists
"""


def relevant_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's test item IDs as doubles, the ground truth for ranking evaluators."""
    return lists.get_relevant_ids(inputs.read_holdout(spark, data_dir))


RELEVANT_ITEM_LISTS_SQL = f"""
WITH {sql.HOLDOUT}
SELECT user_id, list(item_id::DOUBLE ORDER BY item_id) AS item_ids, count(*) AS n_items
FROM relevant GROUP BY user_id
"""
