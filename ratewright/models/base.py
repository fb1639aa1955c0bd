"""Base classes for the library's estimators and models, built on ``pyspark.ml``."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ColumnNames:
    """Column names used by the caller's DataFrames and estimators."""

    user: str = "user_id"
    item: str = "item_id"
    rating: str = "rating"
    prediction: str = "prediction"


class Recommender(Model):
    """A fitted model that can rank all items without a caller-supplied user-item cross join.

    ``transform`` adds ``prediction`` to rows with ``user_id`` and ``item_id``, and drops the rows
    that the model cannot score.
    """

    @abstractmethod
    def recommend(
        self, k: int, users: DataFrame, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` items for each user in ``users``, breaking ties by lowest item id.

        Args:
            exclude: User-item pairs to filter out before ranking, such as those already rated.

        Returns:
            A DataFrame with ``user_id``, ``position``, ``item_id`` and ``prediction``.
        """


class Trainer(Estimator):
    """An estimator that fits a ``Recommender`` to cleaned ratings."""

    @property
    def names(self) -> ColumnNames:
        """The input and output column names for this estimator and its model's ``transform``."""
        return ColumnNames()
