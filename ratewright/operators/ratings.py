"""Normalize ratings to the schema used by the rest of the library.

*Clean* ratings have non-null ``user_id`` and ``item_id`` and a finite ``rating``. Duplicate rows
are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.numeric import is_finite
from ratewright.operators.skew import among

PAIR = ["user_id", "item_id"]
DATASET_VIEW = "dataset"


def narrow(
    source: DataFrame,
    user_col: str = "user_id",
    item_col: str = "item_id",
    rating_col: str = "rating",
) -> DataFrame:
    """Select and cast the given columns as ``user_id``, ``item_id`` and ``rating``."""
    return source.select(
        F.col(user_col).cast("bigint").alias("user_id"),
        F.col(item_col).cast("bigint").alias("item_id"),
        F.col(rating_col).cast("double").alias("rating"),
    )


def clean(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite rating, preserving all columns."""
    return ratings.filter("user_id IS NOT NULL AND item_id IS NOT NULL").filter(
        is_finite("rating")
    )


def register_view(ratings: DataFrame, view_name: str = DATASET_VIEW) -> None:
    """Register ratings as a session-scoped temporary view."""
    ratings.createOrReplaceTempView(view_name)


def explode_by_side(ratings: DataFrame) -> DataFrame:
    """Unpivot each rating into a user row and an item row, identified by ``side`` and ``id``."""
    unpivot_sql = "stack(2, 'user', user_id, 'item', item_id) AS (side, id)"
    return ratings.selectExpr(unpivot_sql, "*").drop(*PAIR)


def get_max_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Return one row per user-item pair, with its highest rating."""
    return ratings.groupBy(*PAIR).agg(F.max("rating").alias("rating"))


def get_latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Return each pair's latest ``rating`` and ``ts``, plus ``n_ratings``. Supports streaming.

    Rows are ordered by ``ts``, with nulls treated as oldest. Ties go to the higher rating.
    """
    latest_per_pair = ratings.groupBy(*PAIR).agg(
        F.max(F.struct("ts", "rating")).alias("winner"), F.count("*").alias("n_ratings")
    )
    return latest_per_pair.select(*PAIR, "winner.rating", "winner.ts", "n_ratings")


def get_top_item_per_user(ratings: DataFrame) -> DataFrame:
    """Return each user's highest-rated item, its rating, and the user's ``n_ratings``.

    Ties go to the lower item id. This is the leave-one-out test set. Supports streaming.
    """
    top_per_user = ratings.groupBy("user_id").agg(
        F.expr("min(struct(-rating, item_id, rating)) AS best"),
        F.count("*").alias("n_ratings"),
    )
    return top_per_user.select("user_id", "best.item_id", "best.rating", "n_ratings")


def filter_by_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the ratings of the given ``users``, avoiding a shuffle if their ids can be broadcast."""
    return among(ratings, users, ["user_id"])
