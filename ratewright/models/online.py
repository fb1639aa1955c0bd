"""Incremental factor model updates from a batch of new ratings, without the training history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.vectors import add
from ratewright.kernels.least_squares import Objective
from ratewright.models.alternation import solve_side
from ratewright.models.factors import FactorModel
from ratewright.models.matrix import OTHER_SIDE, RatingMatrix, cells
from ratewright.operators.nearest import Vectors
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.workspace import Materializer, checkpoint


def update_factors(
    model: FactorModel,
    ratings: DataFrame,
    cold_start_vectors: Mapping[str, Sequence[float]],
    inertia: float = 10.0,
    materialize: Materializer = checkpoint,
) -> FactorModel:
    """Return updated factors, with ``n_ratings``, for the ids in cleaned ``ratings``.

    Users are updated first, then items. Each update minimises the vector's squared error on the
    batch plus ``inertia`` times the update's squared norm. Unlike a gradient step, this cannot
    overshoot regardless of how many ratings an id has, and the batch error never increases.

    Args:
        model: Current model. Only the factors for ids in the batch are needed.
        cold_start_vectors: Initial vector, per side, for ids that are missing from the model.
        materialize: Function used to materialize intermediate DataFrames.
    """
    require_positive(inertia=inertia)
    matrix = RatingMatrix(ratings, materialize)
    pairs = matrix.layout(cells)
    hot_keys = matrix.hot_ids(pairs)
    objective = Objective(model.rank, reg_param=0.0, ridge=inertia)
    batch_factors = {
        side: _init_factors(matrix, side, existing, cold_start_vectors[side])
        for side, existing in model.sides.items()
    }
    for side, other in OTHER_SIDE.items():
        factors = batch_factors[side]
        scored = FactorModel(*batch_factors.values()).with_vectors(pairs)
        residuals = scored.selectExpr(
            factors.key,
            "n",
            "total - n * prediction AS total",
            f"{other}_vector AS features",
        )
        deltas = solve_side(residuals, hot_keys[side], matrix.n_tasks, objective)
        updated = factors.attach(deltas, "start").withColumn(
            "features", add("start", "features")
        )
        batch_factors[side] = replace(factors, table=materialize(updated.drop("start")))
    return FactorModel(*batch_factors.values())


def _init_factors(
    matrix: RatingMatrix,
    side: str,
    existing: Vectors,
    cold_start_vector: Sequence[float],
) -> Vectors:
    features = F.coalesce(
        "features", F.lit(list(cold_start_vector)).cast("array<double>")
    )
    vectors = matrix.ids_of(side).join(
        existing.named(existing.key), existing.key, "left"
    )
    vectors = vectors.select(existing.key, features.alias("features"))
    return replace(existing, table=matrix.keep(vectors), count=matrix.sizes[side].n_ids)
