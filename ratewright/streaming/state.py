"""State tables with one row per key, maintained by incremental aggregation.

Spark partially aggregates each key's messages within every task before updating the totals, so hot
user or item keys do not cause skew. Only the keys present in a batch are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.models.factors import FactorModel
from ratewright.operators.ratings import (
    PAIR,
    explode_by_side,
    get_top_item_per_user,
    get_latest_rating_per_pair,
)
from ratewright.operators.skew import skew_aware_join, estimate_table_bytes
from ratewright.sources.tables import RATINGS
from ratewright.streaming.job import FeedJob


class LatestRatings(FeedJob):
    """Tracks the latest rating per user and item. Late messages are counted but never overwrite it."""

    schema = f"{RATINGS}, n_messages bigint"
    key = PAIR

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return get_latest_rating_per_pair(messages).withColumnRenamed(
            "n_ratings", "n_messages"
        )


class HeldOut(FeedJob):
    """Maintains the leave-one-out test set: each user's top-rated item and training row count."""

    schema = "user_id bigint, item_id bigint, rating double, n_train bigint"
    key = ["user_id"]

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return get_top_item_per_user(messages).withColumn(
            "n_train", F.expr("n_ratings - 1")
        )


class ColdIds(FeedJob):
    """Tracks cold-start users and items missing from a model, as a signal to retrain it."""

    schema = """
        side string, id bigint, n_messages bigint, first_received timestamp, last_received timestamp
    """
    key = ["side", "id"]

    def __init__(
        self, spark: SparkSession, output_path: str, model: FactorModel, **options
    ):
        super().__init__(spark, output_path, **options)
        self.model = model

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's cold-start messages into the totals, ignoring ids already in the model."""
        cold_start_df = self._unknown(explode_by_side(batch_df)).selectExpr(
            *self.key,
            "1L AS n_messages",
            "received_at AS first_received",
            "received_at AS last_received",
        )
        grouped = cold_start_df.unionByName(
            self.table.rows_for(cold_start_df).drop("version")
        ).groupBy(*self.key)
        totals_df = grouped.agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        self.table.upsert(totals_df, batch_id)

    def result(self) -> DataFrame:
        """Return the cold-start backlog. Given a retrained model, the ids it covers are excluded."""
        return self._unknown(super().result())

    def _unknown(self, df: DataFrame) -> DataFrame:
        """Return rows whose id is not in the model, scanning it only for the few ids in ``df``."""
        ids_df = df.select(*self.key).distinct()
        size_bytes = estimate_table_bytes(ids_df.count(), 1)
        known_ids_df = skew_aware_join(
            self.model.factors().select(*self.key),
            ids_df,
            self.key,
            "left_semi",
            size_bytes,
        )
        return skew_aware_join(df, known_ids_df, self.key, "left_anti", size_bytes)
