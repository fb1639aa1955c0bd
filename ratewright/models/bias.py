"""Baseline predictor: the global mean rating plus user and item biases (Koren, 2008).

It captures which users and items have high or low ratings, but not user-item interactions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.models.matrix import OTHER_SIDE, RatingMatrix, cells
from ratewright.operators.nearest import Vectors
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.frames import union_all


@dataclass(frozen=True)
class BiasHistory:
    """The global mean rating and a vector of per-iteration biases for each user and item."""

    mean_rating: float | None
    users: Vectors
    items: Vectors

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predictions`` array with one value per iteration. Unseen ids have zero bias."""
        joined = self.users.attach(pairs, "user_offsets", "left")
        joined = self.items.attach(joined, "item_offsets", "left")
        joined = joined.withColumn(
            "mean_rating", F.lit(self.mean_rating).cast("double")
        )
        prediction_exprs = ", ".join(
            f"mean_rating + coalesce(user_offsets[{i}], 0) + coalesce(item_offsets[{i}], 0)"
            for i in range(self.users.rank)
        )
        return joined.select(
            *pairs.columns, F.expr(f"array({prediction_exprs}) AS predictions")
        )


def fit_biases(
    ratings: DataFrame, n_iterations: int = 10, damping: float = 10.0
) -> BiasHistory:
    """Fit the biases by alternately setting item and then user biases to their mean residual.

    ``damping`` is added to each id's rating count, which shrinks the biases of rare ids towards 0.
    The cells are partitioned by user and cached, so iterations shuffle biases rather than ratings.
    """
    require_positive(n_iterations=n_iterations)
    matrix = RatingMatrix(ratings)
    centred_total = F.col("total") - F.col("n") * (matrix.mean_rating or 0.0)
    pairs = cells(matrix).withColumn("total", centred_total)
    hot_keys = matrix.hot_ids(pairs)
    pairs = hot_keys["user"].repartition(pairs, matrix.n_tasks).persist()

    def solve_biases(side: str, fixed_biases: Vectors | None) -> Vectors:
        """Solve one side's biases against each element of ``fixed_biases``, or zeros if None."""
        if fixed_biases is None:
            joined_cells, width = pairs.withColumn("other", F.expr("array(0D)")), 1
        else:
            joined_cells = fixed_biases.attach(
                pairs, "other", hot=hot_keys[OTHER_SIDE[side]]
            )
            width = fixed_biases.rank
        bias_exprs = (
            f"sum(total - n * other[{i}]) / (sum(n) + {damping}D)" for i in range(width)
        )
        table = joined_cells.groupBy(f"{side}_id").agg(
            F.expr(f"array({', '.join(bias_exprs)}) features")
        )
        return Vectors(table, f"{side}_id", matrix.sizes[side].n_ids, width)

    try:
        steps = [solve_biases("item", None).checkpointed()]
        while len(steps) < n_iterations:
            steps.append(
                solve_biases("item", solve_biases("user", steps[-1])).checkpointed()
            )
        item_biases = _concat_iterations(steps).checkpointed()
        return BiasHistory(
            matrix.mean_rating,
            solve_biases("user", item_biases).checkpointed(),
            item_biases,
        )
    finally:
        pairs.unpersist()


def _concat_iterations(steps: list[Vectors]) -> Vectors:
    combined = union_all(
        step.table.withColumn("step", F.lit(i)) for i, step in enumerate(steps)
    )
    history = F.expr(
        "flatten(sort_array(collect_list(struct(step, features))).features) AS features"
    )
    return replace(
        steps[0], table=combined.groupBy(steps[0].key).agg(history), rank=len(steps)
    )
