"""Factor model recommendations with a popularity fallback for cold-start users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.models.baselines import Popularity
from ratewright.models.factors import FactorModel
from ratewright.operators.ratings import filter_by_users
from ratewright.operators.scores import DEFAULT_K
from ratewright.runtime.workspace import checkpoint


def recommend_with_fallback(
    model: FactorModel, ratings: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top ``k`` unrated items for each user in the model or in cleaned ``ratings``.

    Users with factors are scored by the model. The rest get the items with the most distinct users.

    Returns:
        ``user_id``, ``position``, ``item_id`` and ``source`` (``model`` or ``popularity``).
    """
    users = ratings.select("user_id").distinct()
    cold_users = checkpoint(users.join(model.users.table, "user_id", "left_anti"))
    model_recs = model.recommend(k, exclude=ratings).withColumn(
        "source", F.lit("model")
    )
    fallback_recs = (
        Popularity()
        .fit(ratings)
        .recommend(k, cold_users, filter_by_users(ratings, cold_users))
    )
    fallback_recs = fallback_recs.withColumn("source", F.lit("popularity"))
    return model_recs.unionByName(fallback_recs).drop("prediction")
