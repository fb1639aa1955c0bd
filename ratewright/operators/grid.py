"""The full user-item cross join, for callers that need one row per pair.

Factor models do not need it for recommendation or evaluation; see ``operators.nearest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.operators.profiles import approximate_size
from ratewright.operators.tiles import Tiling
from ratewright.runtime.frames import collect_single_row


def tiled_cross_join(
    users: DataFrame, items: DataFrame, n_users: int, n_items: int
) -> DataFrame:
    """Cross join ``users`` and ``items``. The counts are used only to size the tiles."""
    tiling = Tiling.for_listing(users.sparkSession, n_users, n_items)
    # A sort-merge join buffers one tile at a time. Unhinted, Spark might broadcast all replicas.
    item_blocks = tiling.right(items, "item_id").hint("merge")
    return (
        tiling.left(users, "user_id").join(item_blocks, "tile").drop("tile", "paired")
    )


def build_candidate_grid(ratings: DataFrame) -> DataFrame:
    """Cross join the users and items in cleaned ratings, flagging rated pairs as ``seen``.

    The flags are computed within each tile, so the grid itself is never shuffled.
    """
    counts = collect_single_row(approximate_size(ratings))
    tiling = Tiling.for_listing(
        ratings.sparkSession, counts["n_users"], counts["n_items"]
    )
    pairs = ratings.select("user_id", "item_id")
    users = tiling.left(pairs.select("user_id").distinct(), "user_id", pairs)
    items = tiling.right(pairs.select("item_id").distinct(), "item_id")
    item_blocks = items.groupBy("tile").agg(F.collect_list("item_id").alias("block"))
    unseen_expr = "array_except(block, coalesce(paired, array()))"
    return (
        users.join(item_blocks.hint("merge"), "tile")
        .selectExpr(
            "user_id",
            f"stack(2, true, paired, false, {unseen_expr}) AS (seen, item_ids)",
        )
        .selectExpr("user_id", "explode(item_ids) AS item_id", "seen")
    )
