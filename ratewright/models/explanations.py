"""Explain each recommendation by the user's most influential rated item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.draws import hash_bucket
from ratewright.functions.numeric import to_fixed_point
from ratewright.kernels import least_squares
from ratewright.kernels.influence import (
    EXPLANATIONS_SCHEMA,
    find_most_influential_items,
)
from ratewright.kernels.least_squares import EQUATIONS_SCHEMA, SOLVED_SCHEMA, Objective
from ratewright.models.matrix import RatingMatrix, cells
from ratewright.operators.nearest import Vectors, find_top_k
from ratewright.operators.scores import DEFAULT_K
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.limits import Limits, count_chunks
from ratewright.runtime.workspace import checkpoint

# Predictions and influences that are equal to this many decimal places are treated as ties.
_DECIMALS = 9


def explain(
    ratings: DataFrame, items: Vectors, k: int = DEFAULT_K, reg_param: float = 0.1
) -> DataFrame:
    """Fit each user in cleaned ``ratings`` to ``items`` and explain their top ``k`` unrated items.

    A rated item's ``influence`` is the drop in the prediction if the user were refitted without
    any of their ratings of it, under the same regularisation. ``reason_item_id`` is the most
    influential item. Ties are broken by lowest id. Ratings of items without factors are dropped.
    """
    require_positive(reg_param=reg_param)
    matrix = RatingMatrix(items.known(ratings))
    objective = Objective(items.rank, reg_param)
    pairs = matrix.layout(cells)
    hot_keys = matrix.hot_ids(pairs)
    joined_cells = items.attach(pairs, "features", hot=hot_keys["item"])

    def build_equations(batches):
        return least_squares.compute_partial_equations(batches, objective)

    def solve(batches):
        return least_squares.solve_equations(batches, objective)

    def compute_influence(batches):
        return find_most_influential_items(batches, objective, _DECIMALS)

    by_user = (
        hot_keys["user"]
        .repartition(joined_cells, matrix.n_tasks)
        .withColumnRenamed("user_id", "id")
    )
    partials = checkpoint(
        by_user.sortWithinPartitions("id").mapInArrow(build_equations, EQUATIONS_SCHEMA)
    )
    factors = (
        partials.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(solve, SOLVED_SCHEMA)
    )
    n_users = matrix.sizes["user"].n_ids
    users = Vectors(
        factors.withColumnRenamed("id", "user_id"), "user_id", n_users, items.rank
    )

    top_k = items.attach(find_top_k(users, items, k, pairs, _DECIMALS), "features")
    entry = "struct(position, item_id, score AS prediction, features)"
    user_recs = top_k.groupBy("user_id").agg(F.expr(f"collect_list({entry}) AS listed"))
    equations = partials.groupBy(F.col("id").alias("user_id")).agg(
        F.collect_list("equations").alias("equations")
    )
    # Bucket each user's history by item hash so that row size stays bounded for long histories.
    bucket = hash_bucket(
        "item_id", count_chunks(items.count, Limits.of(matrix.spark).group_rows)
    )
    histories = joined_cells.groupBy("user_id", bucket.alias("block")).agg(
        F.expr("sort_array(collect_list(struct(item_id, n, total, features))) AS rated")
    )
    influence_inputs = histories.hint("merge").join(
        user_recs.hint("merge").join(equations, "user_id"), "user_id"
    )
    candidates = influence_inputs.mapInArrow(compute_influence, EXPLANATIONS_SCHEMA)
    top_reason = F.min(
        F.struct(-to_fixed_point("influence", _DECIMALS), "reason_item_id", "influence")
    )
    group_cols = ["user_id", "position", "item_id", "prediction"]
    explanations = candidates.groupBy(*group_cols).agg(top_reason.alias("reason"))
    return explanations.select(*group_cols, "reason.reason_item_id", "reason.influence")
