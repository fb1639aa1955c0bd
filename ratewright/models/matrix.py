"""Training ratings with statistics and layouts that are computed once and reused across fits."""

from __future__ import annotations

from collections.abc import Callable
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.kernels import blocks
from ratewright.operators.ratings import PAIR, explode_by_side
from ratewright.operators.skew import HotKeys
from ratewright.runtime.limits import count_chunks
from ratewright.runtime.workspace import Materializer, checkpoint

OTHER_SIDE = {"user": "item", "item": "user"}

_MIN_TASK_RATINGS = 100_000
_MAX_TASK_RATINGS = 4_000_000


class SideStats(NamedTuple):
    """Distinct id count and maximum ratings per id for one side (user or item)."""

    n_ids: int = 0
    busiest: int = 0


class RatingMatrix:
    """Cleaned ratings and the statistics used to plan training. Thread-safe.

    Attributes:
        ids: One row per ``side`` and ``id``, with its ``n_ratings``.
        sizes: ``SideStats`` keyed by ``user`` and ``item``.
        mean_rating: Global mean rating, or None if there are no ratings.
        keep: Materializes a DataFrame for reuse. Defaults to checkpointing.
    """

    def __init__(self, ratings: DataFrame, materialize: Materializer = checkpoint):
        self.keep = materialize
        self.spark = ratings.sparkSession
        self.ratings = ratings.selectExpr(
            "bigint(user_id) AS user_id",
            "bigint(item_id) AS item_id",
            "double(rating) AS rating",
        )
        by_id = explode_by_side(self.ratings).groupBy("side", "id")
        self.ids = materialize(
            by_id.agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("total"))
        )
        self.sizes = dict.fromkeys(OTHER_SIDE, SideStats())
        self.n_ratings, self.mean_rating = 0, None
        side_stats = self.ids.groupBy("side").agg(
            F.count("*"), F.max("n_ratings"), F.sum("n_ratings"), F.sum("total")
        )
        for side, n_ids, max_ratings, n_ratings, rating_sum in sorted(
            side_stats.collect()
        ):
            self.sizes[side] = SideStats(n_ids, max_ratings)
            self.n_ratings = n_ratings
            self.mean_rating = rating_sum / n_ratings
        self._lock = RLock()
        self._layouts: dict[tuple, DataFrame] = {}

    @property
    def n_tasks(self) -> int:
        """Target number of tasks for one pass over the ratings."""
        cores = self.spark.sparkContext.defaultParallelism
        # Round up to full task waves: a partial last wave leaves cores idle in every pass.
        n_waves = count_chunks(self.n_ratings, cores * _MAX_TASK_RATINGS)
        return min(cores * n_waves, count_chunks(self.n_ratings, _MIN_TASK_RATINGS))

    def ids_of(self, side: str) -> DataFrame:
        """Return one side's ids, as ``user_id`` or ``item_id``, with ``n_ratings``."""
        return self.ids.filter(f"side = '{side}'").selectExpr(
            f"id AS {side}_id", "n_ratings"
        )

    def hot_ids(self, pairs: DataFrame) -> dict[str, HotKeys]:
        """Return each side's hot keys in ``pairs``, the matrix's distinct user-item pairs."""
        sizes = self.sizes
        return {
            side: HotKeys(
                pairs, [f"{side}_id"], min(sizes[side].busiest, sizes[other].n_ids)
            )
            for side, other in OTHER_SIDE.items()
        }

    def layout(
        self, builder: Callable[..., DataFrame], positive_only: bool = False
    ) -> DataFrame:
        """Return the ``cells`` or ``histories`` layout, materializing it on first use."""
        with self._lock:
            if (builder, positive_only) not in self._layouts:
                self._layouts[builder, positive_only] = self.keep(
                    builder(self, positive_only)
                )
            return self._layouts[builder, positive_only]


def cells(matrix: RatingMatrix, positive_only: bool = False) -> DataFrame:
    """Aggregate ratings into a count ``n`` and a sum ``total`` per user-item pair.

    These are sufficient statistics for least squares, so repeated ratings keep their full weight
    while collapsing to one row per pair. With ``positive_only``, non-positive ratings keep their
    cell but contribute zero to both values.
    """
    return _aggregate_by_pair(_ratings_to_cells(matrix.ratings, positive_only))


def histories(matrix: RatingMatrix, positive_only: bool = False) -> DataFrame:
    """Pack ``cells`` into bounded-size blocks, keeping each user's history in one block.

    Ratings are shuffled once and aggregated during packing; only hot users are pre-aggregated.
    A history can span the entire catalogue, so callers must check its size first.
    """
    rating_cells = _ratings_to_cells(matrix.ratings, positive_only)
    hot_users = HotKeys(rating_cells, ["user_id"], matrix.sizes["user"].busiest)
    if hot_users:
        hot_df, regular_df = hot_users.separate(rating_cells)
        rating_cells = regular_df.unionByName(_aggregate_by_pair(hot_df))
    by_user = rating_cells.repartition(matrix.n_tasks, "user_id").sortWithinPartitions(
        "user_id"
    )
    return by_user.mapInArrow(blocks.pack, blocks.BLOCKS_SCHEMA)


def _ratings_to_cells(ratings: DataFrame, positive_only: bool) -> DataFrame:
    condition = "rating > 0" if positive_only else "true"
    n_expr = f"if({condition}, 1L, 0L) AS n"
    total_expr = f"if({condition}, rating, 0) AS total"
    return ratings.selectExpr(*PAIR, n_expr, total_expr)


def _aggregate_by_pair(df: DataFrame) -> DataFrame:
    return df.groupBy(*PAIR).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
