"""Non-personalised baselines that use the same item ranking for every user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.models.base import Recommender, Trainer
from ratewright.operators.ordering import add_group_row_numbers, add_global_row_numbers
from ratewright.operators.ratings import PAIR
from ratewright.operators.skew import skew_aware_join, estimate_table_bytes
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.workspace import checkpoint


class ItemScoreModel(Recommender):
    """Holds one ``prediction`` per training item, shared by all users, including unseen ones."""

    def __init__(self, scores: DataFrame):
        super().__init__()
        self.scores = checkpoint(
            scores.selectExpr("item_id", "double(prediction) AS prediction")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        table_bytes = estimate_table_bytes(self.scores.count(), 1)
        scored = skew_aware_join(
            dataset, self.scores, ["item_id"], table_bytes=table_bytes
        )
        return scored.select(*dataset.columns, "prediction")

    def recommend(
        self, k: int, users: DataFrame, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Rank the items once globally and return the top ``k`` for every user."""
        require_positive(k=k)
        if exclude is not None:
            return self._recommend_others(
                k, users.select("user_id").distinct(), exclude
            )
        top_k = self.scores.orderBy(F.desc("prediction"), "item_id").limit(k)
        entry = F.expr("struct(-prediction, item_id, prediction)")
        entries = top_k.agg(F.sort_array(F.collect_list(entry)))
        user_recs = (
            users.select("user_id").distinct().withColumn("entries", entries.scalar())
        )
        return user_recs.selectExpr(
            "user_id", "posexplode(entries) AS (index, entry)"
        ).selectExpr(
            "user_id", "index + 1 AS position", "entry.item_id", "entry.prediction"
        )

    def _recommend_others(
        self, k: int, users: DataFrame, exclude: DataFrame
    ) -> DataFrame:
        """Return the top ``k`` non-excluded items, offsetting positions by preceding exclusions."""
        ranked = add_global_row_numbers(self.scores, [F.desc("prediction"), "item_id"])
        ranked = checkpoint(ranked.withColumnRenamed("position", "place"))
        n_items = ranked.count()
        table_bytes = estimate_table_bytes(n_items, 2)
        excluded = skew_aware_join(
            exclude.select(*PAIR).distinct(),
            ranked,
            ["item_id"],
            table_bytes=table_bytes,
        )
        skip_counts = (
            add_group_row_numbers(
                excluded.select("user_id", "place"), ["user_id"], ["place"], n_items
            )
            .groupBy("user_id", F.expr("place - position AS n_ahead"))
            .count()
            .filter(f"n_ahead < {k}")
            .groupBy("user_id")
            .agg(F.expr("collect_list(struct(n_ahead, count)) AS skips"))
        )
        offset_expr = (
            "aggregate(skips, 0L, (n, s) -> n + if(s.n_ahead < position, s.count, 0))"
        )
        global_ranks = (
            users.join(skip_counts, "user_id", "left")
            .selectExpr("*", f"explode(sequence(1, {k})) AS position")
            .selectExpr(
                "user_id", "position", f"position + coalesce({offset_expr}, 0) AS place"
            )
        )
        top_k = skew_aware_join(
            global_ranks, ranked, ["place"], table_bytes=table_bytes
        )
        return top_k.select("user_id", "position", "item_id", "prediction")


class Popularity(Trainer):
    """Scores an item by its number of distinct users."""

    def _fit(self, dataset: DataFrame) -> ItemScoreModel:
        by_item = dataset.groupBy("item_id")
        return ItemScoreModel(
            by_item.agg(F.count_distinct("user_id").alias("prediction"))
        )


class ItemMean(Trainer):
    """Scores an item by its mean rating."""

    def _fit(self, dataset: DataFrame) -> ItemScoreModel:
        return ItemScoreModel(
            dataset.groupBy("item_id").agg(F.avg("rating").alias("prediction"))
        )
