"""Weighted alternating least squares as a sequence of Spark jobs.

MLlib's ALS cannot split an id's ratings across tasks, weight repeated pairs or warm-start from
existing factors. This module supports all three, with two plans that produce the same factors:

* Broadcast: when the item catalogue is small enough, an iteration is a single pass over the user
  histories. Only the items' partial normal equations are shuffled, never the ratings.
* Join: otherwise, each half-iteration joins the rating matrix cells to one side's factors and
  groups them by the other side, splitting hot keys across tasks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.kernels import least_squares
from ratewright.kernels.arrays import to_matrix
from ratewright.kernels.least_squares import EQUATIONS_SCHEMA, SOLVED_SCHEMA, Objective
from ratewright.models.matrix import OTHER_SIDE, RatingMatrix, cells, histories
from ratewright.operators.nearest import Vectors
from ratewright.operators.skew import HotKeys, estimate_table_bytes
from ratewright.runtime.limits import Limits, count_chunks
from ratewright.runtime.workspace import checkpoint

_MIN_ITEMS_PER_TASK = 8
_EQUATION_BYTES_PER_TASK = 8 * 1024 * 1024


class AlsStep(ABC):
    """The state of one ALS iteration: item factors and the user factors solved against them.

    Both tables have their side's id column plus the remaining columns of ``SOLVED_SCHEMA``.
    """

    @abstractmethod
    def items(self) -> Vectors:
        """Return the item factors."""

    @abstractmethod
    def users(self) -> Vectors:
        """Return the user factors solved against ``items``."""

    @abstractmethod
    def advance(self) -> AlsStep:
        """Return the next step, with item factors solved against this step's user factors."""


def create_initial_step(
    matrix: RatingMatrix, item_vectors: DataFrame, objective: Objective
) -> AlsStep:
    """Initialise ALS from ``item_vectors``, which must have ``features`` for every rated item."""
    items = matrix.ids_of("item").join(
        item_vectors.select("item_id", "features"), "item_id"
    )
    features = F.col("features").cast("array<double>")
    items = items.withColumns({"features": features, "gain": F.lit(0.0)})
    # In the broadcast plan, each task holds the normal equations for every item.
    equation_bytes = estimate_table_bytes(matrix.sizes["item"].n_ids, objective.width)
    if equation_bytes <= Limits.of(matrix.spark).broadcast_bytes:
        return _BroadcastStep(
            matrix, objective, items.withColumnRenamed("item_id", "id").toArrow()
        )
    hot_keys = matrix.hot_ids(matrix.layout(cells, objective.implicit))
    return _JoinStep(matrix, objective, checkpoint(items), hot_keys)


def solve_side(
    joined_cells: DataFrame,
    hot_keys: HotKeys,
    n_tasks: int,
    objective: Objective,
    background: np.ndarray | float = 0.0,
) -> DataFrame:
    """Solve for the factors of one side (users or items) from its rating matrix cells.

    Args:
        joined_cells: Cells joined with the ``features`` of the side held fixed.
        hot_keys: The side's key column and hot keys, whose equations are aggregated in two stages.
        background: See ``Objective.background``.
    """
    (key,) = hot_keys.key

    def build_equations(batches):
        return least_squares.compute_partial_equations(batches, objective)

    def solve(batches):
        return least_squares.solve_equations(batches, objective, background)

    partitioned = hot_keys.repartition(
        joined_cells.select(key, "n", "total", "features"), n_tasks
    )
    partitioned = partitioned.withColumnRenamed(key, "id").sortWithinPartitions("id")
    if hot_keys:
        partials = partitioned.mapInArrow(
            build_equations, EQUATIONS_SCHEMA
        ).repartition("id")
        factors = partials.sortWithinPartitions("id").mapInArrow(solve, SOLVED_SCHEMA)
    else:
        factors = partitioned.mapInArrow(
            lambda batches: solve(build_equations(batches)), SOLVED_SCHEMA
        )
    return factors.withColumnRenamed("id", key)


def estimate_solver_tasks(n_map_tasks: int, n_items: int, objective: Objective) -> int:
    """Estimate how many tasks to use for summing and solving the items' partial equations."""
    n_bytes = n_map_tasks * estimate_table_bytes(n_items, objective.width)
    n_tasks_by_size = count_chunks(n_bytes, _EQUATION_BYTES_PER_TASK)
    return min(n_map_tasks, n_tasks_by_size, count_chunks(n_items, _MIN_ITEMS_PER_TASK))


def _vectors(
    table: DataFrame, side: str, matrix: RatingMatrix, objective: Objective
) -> Vectors:
    key = f"{side}_id"
    count = matrix.sizes[side].n_ids
    return Vectors(table.withColumnRenamed("id", key), key, count, objective.rank)


@dataclass
class _BroadcastStep(AlsStep):
    matrix: RatingMatrix
    objective: Objective
    catalogue: pa.Table

    def items(self) -> Vectors:
        table = self.matrix.spark.createDataFrame(self.catalogue, SOLVED_SCHEMA)
        return _vectors(table, "item", self.matrix, self.objective)

    def users(self) -> Vectors:
        item_arrays = self._arrays()
        table = self._over_histories(
            least_squares.solve_users, SOLVED_SCHEMA, lambda: item_arrays
        )
        return _vectors(table, "user", self.matrix, self.objective)

    def advance(self) -> AlsStep:
        objective = self.objective
        n_tasks = estimate_solver_tasks(
            self.matrix.n_tasks, self.catalogue.num_rows, objective
        )
        broadcast_items = self.matrix.spark.sparkContext.broadcast(self._arrays())
        try:
            kernel = least_squares.item_equations
            partials = self._over_histories(
                kernel, EQUATIONS_SCHEMA, lambda: broadcast_items.value
            )
            partials = partials.repartition(n_tasks, "id").sortWithinPartitions("id")
            item_factors = partials.mapInArrow(
                lambda batches: least_squares.solve_equations(batches, objective),
                SOLVED_SCHEMA,
            )
            return replace(self, catalogue=item_factors.toArrow())
        finally:
            broadcast_items.destroy()

    def _arrays(self) -> tuple[np.ndarray, np.ndarray]:
        vectors = to_matrix(self.catalogue["features"], self.objective.rank)
        return np.asarray(self.catalogue["id"]), vectors

    def _over_histories(
        self, kernel: Callable, schema: str, get_item_arrays: Callable
    ) -> DataFrame:
        objective = self.objective
        user_histories = self.matrix.layout(histories, objective.implicit)
        return user_histories.mapInArrow(
            lambda batches: kernel(batches, *get_item_arrays(), objective), schema
        )


@dataclass
class _JoinStep(AlsStep):
    matrix: RatingMatrix
    objective: Objective
    catalogue: DataFrame
    hot: dict[str, HotKeys]

    def items(self) -> Vectors:
        return _vectors(self.catalogue, "item", self.matrix, self.objective)

    def users(self) -> Vectors:
        return _vectors(self._users, "user", self.matrix, self.objective)

    def advance(self) -> AlsStep:
        return replace(self, catalogue=self._solve("item", self.users()))

    @cached_property
    def _users(self) -> DataFrame:
        return self._solve("user", self.items())

    def _solve(self, side: str, fixed_factors: Vectors) -> DataFrame:
        hot_join_keys = self.hot[OTHER_SIDE[side]]
        pairs = self.matrix.layout(cells, self.objective.implicit)
        joined_cells = fixed_factors.attach(pairs, "features", hot=hot_join_keys)
        background = _compute_background(fixed_factors.table, self.objective)
        n_tasks = self.matrix.n_tasks
        return checkpoint(
            solve_side(
                joined_cells, self.hot[side], n_tasks, self.objective, background
            )
        )


def _compute_background(vectors: DataFrame, objective: Objective) -> np.ndarray:
    """Compute ``Objective.background`` over a whole table as a distributed sum."""
    total = np.zeros(objective.width)
    if not objective.implicit:
        return total

    def compute_partial_sums(batches):
        for batch in batches:
            values = objective.background(to_matrix(batch["features"], objective.rank))
            yield pa.record_batch({"index": np.arange(len(values)), "value": values})

    partials = vectors.select("features").mapInArrow(
        compute_partial_sums, "index bigint, value double"
    )
    for index, value in partials.groupBy("index").sum("value").collect():
        total[index] = value
    return total
