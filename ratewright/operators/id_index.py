"""Collision-free mapping from sparse 64-bit ids to dense ids for trainers limited to 32 bits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.operators.ordering import add_group_row_numbers
from ratewright.operators.ratings import PAIR, explode_by_side

INDEX_SCHEMA = "side string, id bigint, dense_id int"


def distinct_ids(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``side`` and ``id`` combinations in cleaned ratings."""
    return explode_by_side(ratings.select(*PAIR)).distinct()


def assign_dense_ids(ids: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Assign each distinct ``side`` and ``id`` a sequential ``dense_id``, in id order per side.

    If ``index`` is given, only ids missing from it are returned, and they continue its sequence.
    Overflowing the 32-bit range raises an error instead of producing collisions.
    """
    new_ids = ids if index is None else ids.join(index, ["side", "id"], "left_anti")
    numbered = add_group_row_numbers(new_ids, ["side"], ["id"])
    if index is None:
        numbered = numbered.withColumn("taken", F.lit(0))
    else:
        offsets = index.groupBy("side").agg(F.count("*").alias("taken"))
        numbered = numbered.join(F.broadcast(offsets), "side", "left")
    dense_id_expr = "try_cast(coalesce(taken, 0) + position - 1 AS int)"
    overflow_expr = "raise_error('more ids than 32 bits can number')"
    return numbered.selectExpr(
        *ids.columns, f"coalesce({dense_id_expr}, {overflow_expr}) AS dense_id"
    )
