"""K-core filtering, which keeps the users and items with enough ratings for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewright.operators.ratings import PAIR, explode_by_side
from ratewright.operators.skew import skew_aware_join, estimate_table_bytes
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.workspace import checkpoint, new_scratch_path
from ratewright.sources.tables import write_table


def filter_k_core(
    ratings: DataFrame, min_items: int = 20, min_users: int = 5
) -> DataFrame:
    """Return the largest subset of cleaned ratings in which every id meets its minimum degree.

    Each user needs ``min_items`` distinct items and each item ``min_users`` distinct users.
    Removing one id can push another below its threshold, so filtering repeats until convergence.
    Each iteration reads the distinct pairs and writes only the removed ids.
    """
    require_positive(min_items=min_items, min_users=min_users)
    pairs = write_table(
        ratings.select(*PAIR).distinct(),
        new_scratch_path(ratings.sparkSession, "pairs"),
    )

    def find_low_degree_ids(df: DataFrame) -> DataFrame:
        counts = explode_by_side(df).groupBy("side", "id").count()
        return counts.filter(
            f"count < if(side = 'user', {min_items}, {min_users})"
        ).drop("count")

    removed_ids = checkpoint(find_low_degree_ids(pairs))
    prev_n_removed = 0
    while (n_removed := removed_ids.count()) > prev_n_removed:
        remaining = _exclude_ids(pairs, removed_ids, n_removed)
        removed_ids = checkpoint(removed_ids.union(find_low_degree_ids(remaining)))
        prev_n_removed = n_removed
    return _exclude_ids(ratings, removed_ids, n_removed).select(*ratings.columns)


def _exclude_ids(df: DataFrame, removed_ids: DataFrame, n_removed: int) -> DataFrame:
    for side in ("user", "item"):
        ids = removed_ids.filter(f"side = '{side}'").selectExpr(f"id AS {side}_id")
        df = skew_aware_join(
            df, ids, [f"{side}_id"], "left_anti", estimate_table_bytes(n_removed, 0)
        )
    return df
