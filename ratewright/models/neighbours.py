"""An item-to-item neighbourhood recommender (Deshpande and Karypis, 2004)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.draws import hash_bucket
from ratewright.functions.numeric import to_fixed_point
from ratewright.kernels import cooccurrence
from ratewright.models.base import Recommender, Trainer
from ratewright.operators.nearest import SIMILARITY_DECIMALS
from ratewright.operators.ordering import top_k_per_group
from ratewright.operators.profiles import approximate_size
from ratewright.operators.ratings import PAIR
from ratewright.operators.skew import HotKeys, skew_aware_join, estimate_table_bytes
from ratewright.runtime.frames import collect_single_row
from ratewright.runtime.limits import Limits, count_chunks, get_shuffle_partitions
from ratewright.runtime.workspace import checkpoint

# Limits a tile's co-occurrence counts to roughly 100 MB.
_MAX_BLOCK_ITEMS = 2_048


class NeighbourModel(Recommender):
    """Scores an item by summing its similarity to the user's items that list it as a neighbour.

    Attributes:
        history: Distinct user-item pairs from the training data.
        neighbours: At most ``n_items`` rows, one per item, each listing up to ``n_neighbours``.
    """

    def __init__(
        self, history: DataFrame, neighbours: DataFrame, n_items: int, n_neighbours: int
    ):
        super().__init__()
        self.history = history
        self.neighbours = neighbours
        self.n_items = n_items
        self.n_neighbours = n_neighbours

    def scores(self) -> DataFrame:
        """Return predictions for all user-item pairs that the model can score."""
        history = self.history
        spark = self.history.sparkSession
        if self.n_items <= Limits.of(spark).group_rows:
            # No user can be a hot key, so shuffle before exploding neighbours multiplies the rows.
            history = history.repartition(get_shuffle_partitions(spark), "user_id")
        table_bytes = estimate_table_bytes(self.n_items, 4 * self.n_neighbours)
        candidates = skew_aware_join(
            history, self.neighbours, ["item_id"], table_bytes=table_bytes
        )
        candidates = candidates.select("user_id", F.inline("neighbours"))
        by_pair = candidates.groupBy("user_id", F.col("neighbour_id").alias("item_id"))
        return by_pair.agg(F.sum("similarity").alias("prediction"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return skew_aware_join(dataset, self.scores(), PAIR).select(
            *dataset.columns, "prediction"
        )

    def recommend(
        self, k: int, users: DataFrame, exclude: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` items per user, considering only items that have a score."""
        scores = self.scores()
        if exclude is not None:
            scores = scores.join(exclude.select(*PAIR).distinct(), PAIR, "left_anti")
        order_by = [to_fixed_point("prediction", SIMILARITY_DECIMALS).desc(), "item_id"]
        top_k = top_k_per_group(scores, ["user_id"], order_by, k)
        top_k = top_k.join(users.select("user_id").distinct(), "user_id", "left_semi")
        return top_k.select("user_id", "position", "item_id", "prediction")


class ItemNeighbours(Trainer):
    """Finds each item's top ``n_neighbours`` items by cosine similarity of their user sets."""

    def __init__(self, n_neighbours: int = 20):
        super().__init__()
        self.n_neighbours = n_neighbours

    def _fit(self, dataset: DataFrame) -> NeighbourModel:
        baskets = Baskets(dataset)
        user_counts = checkpoint(baskets.pairs().groupBy("item_id").count())
        n_items = user_counts.count()
        pairs = baskets.common_users()
        for key in ("item_id", "neighbour_id"):
            counts = user_counts.toDF(key, f"{key}_audience")
            hot_keys = HotKeys(pairs, [key], n_items)
            pairs = skew_aware_join(
                pairs,
                counts,
                [key],
                table_bytes=estimate_table_bytes(n_items, 1),
                hot=hot_keys,
            )
        cosine = F.expr(
            "n_common / sqrt(double(item_id_audience) * neighbour_id_audience)"
        )
        order_by = [
            to_fixed_point("similarity", SIMILARITY_DECIMALS).desc(),
            "neighbour_id",
        ]
        pairs = pairs.select("item_id", "neighbour_id", cosine.alias("similarity"))
        top_k_by_item = top_k_per_group(
            pairs, ["item_id"], order_by, self.n_neighbours
        ).groupBy("item_id")
        neighbours = top_k_by_item.agg(
            F.collect_list(F.struct("neighbour_id", "similarity")).alias("neighbours")
        )
        return NeighbourModel(
            baskets.pairs(), checkpoint(neighbours), n_items, self.n_neighbours
        )


class Baskets:
    """Each user's distinct items, stored as one short array per item block."""

    def __init__(self, ratings: DataFrame):
        self.spark = ratings.sparkSession
        counts = collect_single_row(approximate_size(ratings))
        tile_side = Limits.of(self.spark).tile_side
        self.n_shards = count_chunks(counts["n_users"], tile_side)
        cores_per_shard = self.spark.sparkContext.defaultParallelism // self.n_shards
        min_blocks = count_chunks(counts["n_items"], min(tile_side, _MAX_BLOCK_ITEMS))
        self.n_blocks = max(min_blocks, math.isqrt(cores_per_shard))
        pairs = ratings.select(*PAIR).distinct()
        by_user_block = pairs.groupBy(
            "user_id", hash_bucket("item_id", self.n_blocks).alias("block")
        )
        self.table = checkpoint(
            by_user_block.agg(F.collect_list("item_id").alias("items"))
        )

    def pairs(self) -> DataFrame:
        """Return the distinct user-item pairs."""
        return self.table.select("user_id", F.explode("items").alias("item_id"))

    def common_users(self) -> DataFrame:
        """Count shared users as ``n_common`` for each pair of different items that co-occur.

        This is a block matrix multiplication. Each task multiplies two item blocks over one user
        shard, and Spark sums across shards. Hot users are therefore split by item block and hot
        items by user shard, with no self-join on a user's items.
        """
        tiles = self._sent_to_tiles("block", "other").cogroup(
            self._sent_to_tiles("other", "block")
        )
        counts = tiles.applyInArrow(
            cooccurrence.common_users, cooccurrence.COOCCURRENCE_SCHEMA
        )
        counts = counts.filter("item_id != neighbour_id")
        if self.n_shards == 1:
            return counts
        return counts.groupBy("item_id", "neighbour_id").agg(
            F.sum("n_common").alias("n_common")
        )

    def _sent_to_tiles(self, row_key: str, column_key: str):
        n = self.n_blocks
        replicated = self.table.select(
            "*",
            hash_bucket("user_id", self.n_shards).alias("shard"),
            F.expr(f"explode(sequence(0, {n - 1})) AS other"),
        )
        tile_expr = f"(shard * {n} + {row_key}) * {n} + {column_key} AS tile"
        # Alias the columns on each side of the cogroup, or Spark prunes them from the second side.
        tiled = replicated.selectExpr("user_id AS user_id", "items AS items", tile_expr)
        n_partitions = min(self.n_shards * n * n, get_shuffle_partitions(self.spark))
        return tiled.repartitionById(n_partitions, "tile").groupBy("tile")
