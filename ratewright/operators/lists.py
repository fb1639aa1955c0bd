"""Conversions between rankings (one row per position) and lists (one row per user)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.ranking import as_doubles, extract_item_ids
from ratewright.operators.scores import DEFAULT_K
from ratewright.runtime.frames import union_all


def pad_ranking_with_users(ranking: DataFrame, users: DataFrame) -> DataFrame:
    """Append a null placeholder row per user so that users with no recommendations still count."""
    return union_all([ranking, users.select("user_id")])


def collect_recommendations(ranking: DataFrame) -> DataFrame:
    """Aggregate a top-k ranking into one ordered ``recommendations`` array per user."""
    entry_expr = "if(item_id IS NULL, NULL, struct(position, item_id, prediction))"
    sorted_expr = f"sort_array(collect_list({entry_expr}))"
    list_expr = f"transform({sorted_expr}, e -> struct(e.item_id AS item_id, e.prediction AS prediction))"
    return ranking.groupBy("user_id").agg(F.expr(list_expr).alias("recommendations"))


def explode_recommendations(recommendations: DataFrame) -> DataFrame:
    """Explode recommendation lists into one row per entry, with a 1-based ``position``."""
    exploded = recommendations.select(
        "user_id", F.posexplode("recommendations").alias("index", "entry")
    )
    return exploded.selectExpr("user_id", "index + 1 AS position", "entry.*")


def get_displayed_ranking(recommendations: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the ranking displayed to users in the first ``k`` positions of each list.

    Null entries and repeated items keep their position but get a null ``item_id``. A null or
    empty list yields one row with a null ``item_id``, so that metrics still count the user.
    """
    displayed = recommendations.select(
        "user_id", extract_item_ids("recommendations", k).alias("ids")
    )
    exploded = displayed.select(
        "*", F.posexplode_outer("ids").alias("index", "item_id")
    )
    return exploded.selectExpr(
        "user_id",
        "index + 1 AS position",
        "if(array_position(ids, item_id) = index + 1, item_id, NULL) AS item_id",
    )


def get_recommended_ids(recommendations: DataFrame) -> DataFrame:
    """Return each list's ordered ``item_ids`` as doubles, for Spark's ``RankingEvaluator``."""
    return recommendations.select(
        "user_id", as_doubles(extract_item_ids("recommendations")).alias("item_ids")
    )


def get_relevant_ids(test_df: DataFrame) -> DataFrame:
    """Return ``RankingEvaluator`` labels: each user's distinct test items as ascending doubles.

    Deduplication runs first, partitioned by user-item pair, so the per-user aggregation receives
    only the ids it outputs. The library's own metrics join on pairs and never build these lists.
    """
    pairs = test_df.select("user_id", "item_id").distinct()
    items_by_user = pairs.groupBy("user_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("ids")
    )
    return items_by_user.select(
        "user_id",
        as_doubles(F.col("ids")).alias("item_ids"),
        F.size("ids").cast("bigint").alias("n_items"),
    )


def compute_list_churn(
    old_df: DataFrame, new_df: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Count the retained, added and dropped top-``k`` items for each user in either input."""
    distinct_ids = F.array_distinct(
        F.array_compact(extract_item_ids("recommendations", k))
    )
    joined = old_df.select("user_id", distinct_ids.alias("old")).join(
        new_df.select("user_id", distinct_ids.alias("new")), "user_id", "full"
    )
    counts = joined.selectExpr(
        "user_id",
        "coalesce(array_size(array_intersect(old, new)), 0) AS n_kept",
        "coalesce(array_size(old), 0) AS n_old",
        "coalesce(array_size(new), 0) AS n_new",
    )
    return counts.selectExpr(
        "user_id",
        "n_kept",
        "n_new - n_kept AS n_added",
        "n_old - n_kept AS n_dropped",
        "try_divide(n_kept, n_old + n_new - n_kept) AS jaccard",
    )
