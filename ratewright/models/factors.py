"""A matrix factorization model that predicts ratings as dot products of user and item factors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.vectors import dot
from ratewright.models.base import ColumnNames, Recommender
from ratewright.operators.grid import tiled_cross_join
from ratewright.operators.nearest import Vectors, find_top_k, compute_target_positions
from ratewright.operators.ratings import PAIR
from ratewright.operators.scores import DEFAULT_K
from ratewright.operators.skew import HotKeys
from ratewright.runtime.frames import union_all
from ratewright.runtime.threads import map_concurrently, run_concurrently
from ratewright.sources.tables import table_path, write_table


class FactorModel(Recommender):
    """Scores and ranks using user and item factor tables, regardless of how they were trained.

    Predictions are double-precision dot products and are not clipped to the rating scale. A pair
    is *cold-start* if its user or item has no factors. Only ``transform`` uses ``names``.
    """

    def __init__(
        self, users: Vectors, items: Vectors, names: ColumnNames = ColumnNames()
    ):
        super().__init__()
        self.users = users
        self.items = items
        self.names = names

    @classmethod
    def from_tables(
        cls, user_factors: DataFrame, item_factors: DataFrame
    ) -> FactorModel:
        """Build a model from two (id, ``features``) tables, measuring them for query planning."""
        users, items = run_concurrently(
            user_factors.sparkSession,
            lambda: Vectors.measure(user_factors, "user_id"),
            lambda: Vectors.measure(item_factors, "item_id"),
        )
        if users.count and items.count and users.rank != items.rank:
            raise ValueError(
                f"user vectors have length {users.rank}, item vectors {items.rank}"
            )
        rank = max(users.rank, items.rank)
        return cls(replace(users, rank=rank), replace(items, rank=rank))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FactorModel:
        """Load a model from the ``user_factors`` and ``item_factors`` tables in ``folder``."""
        paths = (table_path(folder, f"{side}_factors") for side in ("user", "item"))
        return cls.from_tables(*map(spark.read.parquet, paths))

    def save(self, folder: str) -> FactorModel:
        """Write both factor tables for ``load`` and return a model backed by the written tables."""

        def write_factors(side: str) -> Vectors:
            vectors = self.sides[side]
            path = table_path(folder, f"{side}_factors")
            return replace(vectors, table=write_table(vectors.table, path))

        return FactorModel(*map_concurrently(self.spark, write_factors, self.sides))

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the factor tables."""
        return self.users.table.sparkSession

    @property
    def rank(self) -> int:
        """The number of latent factors."""
        return self.items.rank

    @property
    def sides(self) -> dict[str, Vectors]:
        """The factors keyed by side, ``user`` or ``item``."""
        return {"user": self.users, "item": self.items}

    def factors(self) -> DataFrame:
        """Return the union of both factor tables, keyed by ``side`` and ``id``."""
        return union_all(
            vectors.table.withColumnRenamed(vectors.key, "id").selectExpr(
                f"'{side}' AS side", "*"
            )
            for side, vectors in self.sides.items()
        )

    def with_vectors(self, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add ``user_vector``, ``item_vector`` and ``prediction`` to each row."""
        join_type = "left" if keep_cold else "inner"
        joined = pairs
        for side, vectors in self.sides.items():
            joined = vectors.attach(
                joined, f"{side}_vector", join_type, HotKeys(pairs, [vectors.key])
            )
        prediction = dot("user_vector", "item_vector", self.rank).alias("prediction")
        return joined.select(*pairs.columns, "user_vector", "item_vector", prediction)

    def score(self, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add ``prediction``. Cold-start rows are dropped, or scored as null if ``keep_cold``."""
        return self.with_vectors(pairs, keep_cold).drop("user_vector", "item_vector")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        id_cols = F.col(self.names.user).alias("user_id"), F.col(self.names.item).alias(
            "item_id"
        )
        nested = dataset.drop(self.names.prediction).select(
            F.struct("*").alias("row"), *id_cols
        )
        return self.score(nested).select(
            "row.*", F.col("prediction").alias(self.names.prediction)
        )

    def score_grid(self, ratings: DataFrame) -> DataFrame:
        """Score the cross join of the users and items in ``ratings``, except cold-start pairs."""
        users = self.users.only(ratings).named("user_id", "user_vector")
        items = self.items.only(ratings).named("item_id", "item_vector")
        prediction = dot("user_vector", "item_vector", self.rank).alias("prediction")
        return tiled_cross_join(
            users, items, self.users.count, self.items.count
        ).select(*PAIR, prediction)

    def recommend(
        self,
        k: int = DEFAULT_K,
        users: DataFrame | None = None,
        exclude: DataFrame | None = None,
    ) -> DataFrame:
        """Return each user's exact top ``k`` over all items, breaking ties by lowest item id.

        Args:
            users: The users to recommend for. Defaults to all users with factors.
            exclude: User-item pairs to filter out before ranking, such as those already rated.
        """
        query_users = self.users if users is None else self.users.only(users)
        top_k = find_top_k(query_users, self.items, k, exclude)
        return top_k.withColumnRenamed("score", "prediction")

    def audiences(
        self, k: int = DEFAULT_K, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return each item's top ``k`` users by prediction, breaking ties by lowest user id."""
        top_k = find_top_k(self.items, self.users, k, exclude)
        return top_k.withColumnRenamed("score", "prediction")

    def positions(
        self, targets: DataFrame, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Compute the position of one target item per user in that user's full ranking.

        Returns:
            Each target pair with ``prediction``, ``position`` and ``unseen_position``, which does
            not count other items in ``exclude``. All three are null for a cold-start pair.
        """
        scored = self.score(targets.select(*PAIR), keep_cold=True)
        known_targets = scored.filter("prediction IS NOT NULL").withColumnRenamed(
            "prediction", "score"
        )
        target_positions = compute_target_positions(
            self.users, self.items, known_targets, exclude
        )
        return scored.join(target_positions, "user_id", "left")
