"""Fit a factor model by alternating least squares (Zhou et al., 2008).

The objective sums, over all ratings, the squared error plus ``reg_param`` times the squared
L2 norms of the user and item vectors. There are no bias terms, and user factors are solved last.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasPredictionCol, HasRegParam, HasSeed
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.draws import uniform
from ratewright.kernels.least_squares import Objective
from ratewright.models.alternation import AlsStep, create_initial_step
from ratewright.models.base import ColumnNames, Trainer
from ratewright.models.factors import FactorModel
from ratewright.models.matrix import RatingMatrix
from ratewright.operators.nearest import Vectors
from ratewright.operators.ratings import clean, narrow
from ratewright.operators.splits import DEFAULT_SEED
from ratewright.runtime.arguments import require_positive

# Map ``AlsParams`` and ``ColumnNames`` fields to their ``pyspark.ml`` Param names.
_SETTING_PARAMS = {
    "rank": "rank",
    "max_iter": "maxIter",
    "reg_param": "regParam",
    "seed": "seed",
    "nonnegative": "nonnegative",
    "implicit": "implicitPrefs",
}
_COLUMN_PARAMS = {
    column: f"{column}Col" for column in ("user", "item", "rating", "prediction")
}


@dataclass(frozen=True)
class AlsParams:
    """Hyperparameters for an ALS fit.

    Attributes:
        nonnegative: Constrain the factors to be nonnegative.
        implicit: Treat ratings as implicit feedback (Hu et al., 2008). Only positive ratings are
            used: their user-item pair has preference 1 and a confidence of 1 plus their sum.
            All other pairs have preference 0.
    """

    rank: int = 20
    max_iter: int = 15
    reg_param: float = 0.1
    seed: int = DEFAULT_SEED
    nonnegative: bool = False
    implicit: bool = False

    def __post_init__(self):
        require_positive(
            rank=self.rank, max_iter=self.max_iter, reg_param=self.reg_param
        )

    @property
    def objective(self) -> Objective:
        """The objective function to minimise."""
        return Objective(self.rank, self.reg_param, self.nonnegative, self.implicit)


class Als(Trainer, HasMaxIter, HasRegParam, HasSeed, HasPredictionCol):
    """Fits a ``FactorModel`` with single-precision factors keyed by the original 64-bit ids.

    Param names match Spark's own ALS, so it works with ``ParamGridBuilder``,
    ``CrossValidator`` and ``fit(ratings, param_map)``. Params passed as keyword arguments override
    ``settings``. Rows with a null id or a null or non-finite rating are dropped.
    """

    rank = Param(Params._dummy(), "rank", "length of the vectors", TypeConverters.toInt)
    nonnegative = Param(
        Params._dummy(),
        "nonnegative",
        "allow no negative elements",
        TypeConverters.toBoolean,
    )
    implicitPrefs = Param(
        Params._dummy(),
        "implicitPrefs",
        "fit whether, not how",
        TypeConverters.toBoolean,
    )
    userCol = Param(
        Params._dummy(), "userCol", "user id column", TypeConverters.toString
    )
    itemCol = Param(
        Params._dummy(), "itemCol", "item id column", TypeConverters.toString
    )
    ratingCol = Param(
        Params._dummy(), "ratingCol", "rating column", TypeConverters.toString
    )

    def __init__(self, settings: AlsParams = AlsParams(), **params):
        super().__init__()
        for defaults, param_names in (
            (settings, _SETTING_PARAMS),
            (ColumnNames(), _COLUMN_PARAMS),
        ):
            self._setDefault(
                **{
                    name: getattr(defaults, field)
                    for field, name in param_names.items()
                }
            )
        self._set(**params)

    @property
    def settings(self) -> AlsParams:
        """The effective hyperparameters, including any overrides."""
        return AlsParams(**self._values(_SETTING_PARAMS))

    @property
    def names(self) -> ColumnNames:
        return ColumnNames(**self._values(_COLUMN_PARAMS))

    def _values(self, param_names: dict[str, str]) -> dict:
        return {field: self.getOrDefault(name) for field, name in param_names.items()}

    def _fit(self, dataset: DataFrame) -> FactorModel:
        columns = self.names
        ratings = clean(narrow(dataset, columns.user, columns.item, columns.rating))
        model = fit(RatingMatrix(ratings), self.settings)
        return FactorModel(model.users, model.items, columns)


def fit(matrix: RatingMatrix, params: AlsParams) -> FactorModel:
    """Fit a single model. The result is deterministic for the same ratings and parameters."""
    return next(fit_in_stages(matrix, params, [params.max_iter]))


def fit_in_stages(
    matrix: RatingMatrix, params: AlsParams, snapshot_iters: Sequence[int]
) -> Iterator[FactorModel]:
    """Train once, yielding a model at each iteration in ``snapshot_iters`` (must be ascending)."""
    for iteration, step in enumerate(
        iter_als_steps(matrix, replace(params, max_iter=snapshot_iters[-1])), 1
    ):
        if iteration in snapshot_iters:
            users = _finalize_factors(step.users(), "float")
            items = _finalize_factors(step.items(), "float")
            yield FactorModel(users.checkpointed(matrix.keep), items)


def iter_als_steps(matrix: RatingMatrix, params: AlsParams) -> Iterator[AlsStep]:
    """Yield the solver state after each iteration.

    Initial user factors are solved against random item factors derived from the seed and item ids.
    """
    dimensions = F.sequence(F.lit(1), F.lit(params.rank))
    initial_factors = F.transform(
        dimensions, lambda j: uniform("start", params.seed, "item_id", j) - 0.5
    )
    step = create_initial_step(
        matrix,
        matrix.ids_of("item").withColumn("features", initial_factors),
        params.objective,
    )
    for _ in range(params.max_iter):
        step = step.advance()
        yield step


def warm_start(
    ratings: DataFrame, items: Vectors, n_iterations: int = 5, reg_param: float = 0.1
) -> FactorModel:
    """Warm-start ALS from existing item factors, solving users and then items in each iteration.

    Ratings of items without factors are dropped. The result is deterministic.
    """
    require_positive(n_iterations=n_iterations)
    step = _init_from_item_factors(ratings, items, reg_param)
    for _ in range(n_iterations - 1):
        step = step.advance()
    return FactorModel(
        _finalize_factors(step.users()), _finalize_factors(step.advance().items())
    )


def fold_in(ratings: DataFrame, items: Vectors, reg_param: float = 0.1) -> Vectors:
    """Solve for the factors of each user in ``ratings``, holding the item factors fixed."""
    return _finalize_factors(_init_from_item_factors(ratings, items, reg_param).users())


def _init_from_item_factors(
    ratings: DataFrame, items: Vectors, reg_param: float
) -> AlsStep:
    require_positive(reg_param=reg_param)
    matrix = RatingMatrix(items.known(ratings))
    return create_initial_step(matrix, items.table, Objective(items.rank, reg_param))


def _finalize_factors(vectors: Vectors, element_type: str = "double") -> Vectors:
    features = f"CAST(features AS array<{element_type}>) AS features"
    return replace(
        vectors, table=vectors.table.selectExpr(vectors.key, "n_ratings", features)
    )
