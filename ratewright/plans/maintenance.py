"""Incremental, idempotent updates to stored tables from batches of new, cleaned ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.models.factors import FactorModel
from ratewright.operators.id_index import INDEX_SCHEMA, distinct_ids, assign_dense_ids
from ratewright.operators.lists import collect_recommendations
from ratewright.operators.ratings import (
    PAIR,
    get_latest_rating_per_pair,
    filter_by_users,
)
from ratewright.operators.scores import DEFAULT_K
from ratewright.runtime.workspace import checkpoint
from ratewright.sources.store import AppendTable, KeyedTable
from ratewright.sources.tables import RATINGS, SERVED_LISTS_SCHEMA


class CurrentRatings:
    """A stored table with the latest rating for each user-item pair."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, f"{RATINGS}, outcome string", PAIR)

    def read(self) -> DataFrame:
        """Return the current ratings."""
        return self._table.read().drop("outcome", "version")

    def merge(self, ratings: DataFrame) -> DataFrame:
        """Upsert ratings, writing only rows that are new or newer than the stored ones.

        The latest ``ts`` wins (nulls count as oldest), with ties broken by the higher rating, so
        late-arriving messages and replayed batches never overwrite stored rows.

        Returns:
            The full table, with this merge's ``outcome``: inserted, updated or kept.
        """
        existing = self._table.rows_for(ratings).selectExpr(
            *PAIR, "struct(ts, rating) AS stored"
        )
        changes = (
            get_latest_rating_per_pair(ratings)
            .join(existing, PAIR, "left")
            .filter("stored IS NULL OR struct(ts, rating) > stored")
            .withColumn("outcome", F.expr("if(stored IS NULL, 'inserted', 'updated')"))
        )
        return _with_outcome(self._table, self._table.upsert(changes))


class ServedLists:
    """A stored table with the recommendation list served to each user."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, f"{SERVED_LISTS_SCHEMA}, outcome string", ["user_id"]
        )

    def read(self) -> DataFrame:
        """Return the current recommendation lists."""
        return self._table.read().drop("outcome", "version")

    def start_with(self, initial_lists: DataFrame) -> None:
        """Initialize the table with existing lists. No-op if it is already initialized."""
        self._table.upsert(
            initial_lists.withColumn("outcome", F.lit("inserted")), version=0
        )

    def refresh(
        self,
        model: FactorModel,
        history: DataFrame,
        messages: DataFrame,
        k: int = DEFAULT_K,
    ) -> DataFrame:
        """Upsert the top ``k`` unrated items for users in ``messages`` who have a factor vector.

        Only those users are ranked and written. ``served_at`` is set to the user's latest
        ``received_at``, so a rerun writes identical rows.

        Returns:
            The full table, with this refresh's ``outcome``: inserted, replaced or kept.
        """
        active_users = messages.groupBy("user_id").agg(
            F.max("received_at").alias("served_at")
        )
        active_user_model = FactorModel(model.users.among(messages), model.items)
        users_to_refresh = active_user_model.users.known(active_users)
        seen = (
            filter_by_users(history, messages)
            .select(*PAIR)
            .unionByName(messages.select(*PAIR))
        )
        existing = self._table.rows_for(messages).selectExpr(
            "user_id", "'replaced' AS outcome"
        )
        changes = (
            users_to_refresh.join(
                collect_recommendations(active_user_model.recommend(k, exclude=seen)),
                "user_id",
                "left",
            )
            .withColumn("recommendations", F.expr("coalesce(recommendations, array())"))
            .join(existing, "user_id", "left")
            .fillna("inserted", ["outcome"])
        )
        return _with_outcome(self._table, self._table.upsert(changes))


class IdIndex:
    """A stored, append-only mapping from 64-bit user and item ids to dense ids."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, f"{INDEX_SCHEMA}, batch int")

    def read(self) -> DataFrame:
        """Return ``side``, ``id``, ``dense_id`` and the zero-based ``batch`` that added the id."""
        return self._table.read()

    def extend(self, ratings: DataFrame) -> int:
        """Append the ids that are not yet indexed, and return their batch number."""
        batch = self._table.next_number()
        new_ids = assign_dense_ids(
            checkpoint(distinct_ids(ratings)), self.read() if batch else None
        )
        self._table.add(batch, new_ids.withColumn("batch", F.lit(batch)))
        return batch


def _with_outcome(table: KeyedTable, version: int) -> DataFrame:
    outcome = F.expr(f"if(version = {version}, outcome, 'kept')")
    return table.read().withColumn("outcome", outcome).drop("version")
