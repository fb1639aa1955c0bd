"""Train and save models for serving, and publish their recommendations."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from ratewright.models import als
from ratewright.models.als import Als, AlsParams
from ratewright.models.factors import FactorModel
from ratewright.operators.lists import collect_recommendations
from ratewright.operators.nearest import Vectors
from ratewright.operators.ratings import narrow, filter_by_users
from ratewright.operators.scores import DEFAULT_K
from ratewright.runtime.frames import local_frame
from ratewright.sources.tables import table_path, write_table

PARAMS_SCHEMA = """
    rank int, max_iter int, reg_param double, seed bigint, nonnegative boolean, implicit boolean
"""


def train(
    ratings: DataFrame, model_path: str, params: AlsParams = AlsParams()
) -> FactorModel:
    """Fit ALS on cleaned ratings, save the model to a new folder, and return the saved model."""
    return save_with_params(Als(params).fit(ratings), params, model_path)


def save_with_params(
    model: FactorModel, params: AlsParams, model_path: str
) -> FactorModel:
    """Save the factor tables and their training parameters. The parameters are written last."""
    saved_model = model.save(model_path)
    params_df = local_frame(model.spark, [asdict(params)], PARAMS_SCHEMA)
    params_df.write.parquet(table_path(model_path, "params"))
    return saved_model


def refresh(
    ratings: DataFrame,
    items: Vectors,
    model_path: str,
    n_iterations: int = 5,
    reg_param: float = 0.1,
) -> FactorModel:
    """Warm-start ALS from existing item factors and save the updated model."""
    return als.warm_start(ratings, items, n_iterations, reg_param).save(model_path)


def fold_in_active_users(
    history: DataFrame, new_ratings: DataFrame, items: Vectors, reg_param: float = 0.1
) -> DataFrame:
    """Recompute factors for users with a new rating of a known item, using all their ratings."""
    known_item_ratings = items.known(narrow(new_ratings))
    user_ratings = filter_by_users(narrow(history), known_item_ratings).unionByName(
        known_item_ratings
    )
    return als.fold_in(user_ratings, items, reg_param).table


def publish_recommendations(
    model: FactorModel, path: str, k: int = DEFAULT_K, exclude: DataFrame | None = None
) -> DataFrame:
    """Write each user's ranked top ``k`` items to a new folder and return the written table."""
    return write_table(
        collect_recommendations(model.recommend(k, exclude=exclude)), path
    )
