"""Build and solve the normal equations for alternating least squares (ALS).

The equations for an id are packed into one row: the upper triangle of its Gram matrix, its
right-hand side and its rating count. These rows are additive, so tasks can compute partial sums
independently and no single task needs all the ratings of a hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ratewright.kernels.arrays import from_bytes, to_bytes, to_lists, to_matrix
from ratewright.kernels.blocks import RatingBlock, unpack_blocks

EQUATIONS_SCHEMA = "id bigint, equations binary"
# The gain is the reduction in an id's objective relative to a zero factor vector.
SOLVED_SCHEMA = "id bigint, n_ratings bigint, features array<double>, gain double"

Batches = Iterable[pa.RecordBatch]

# Sized so that gathered vectors stay in the CPU cache until they are multiplied.
_VECTORS_PER_CHUNK = 3_072
# Approximate total number of matrix elements in one batch of linear systems.
_ELEMENTS_PER_SOLVE = 200_000
# Minimum batch size at which vectorised Cholesky is faster than solving each system separately.
_MIN_CHOLESKY_BATCH_SIZE = 100
# Diagonal jitter that keeps a system solvable when extreme ratings dwarf the regularisation.
_TRACE_EPSILON = 1e-14


class SparseRatings(NamedTuple):
    """A sparse rating matrix with one entry per rated pair, stored contiguously by id.

    Attributes:
        sizes: Number of entries per id.
        partners: Row index of each entry in the opposite side's factor matrix.
        counts: Number of ratings per entry.
        totals: Sum of ratings per entry.
    """

    sizes: np.ndarray
    partners: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def transposed(self) -> SparseRatings:
        """Regroup the entries by partner. Every partner index must occur at least once."""
        # NumPy sorts narrow integers in linear time.
        order = np.argsort(self.partners, kind="stable")
        row_indices = np.arange(
            len(self.sizes), dtype=np.min_scalar_type(len(self.sizes))
        )
        columns = row_indices.repeat(self.sizes), self.counts, self.totals
        return SparseRatings(
            np.bincount(self.partners), *(column.take(order) for column in columns)
        )


@dataclass(frozen=True)
class Objective:
    """Squared error plus an L2 penalty weighted by ``reg_param * n_ratings + ridge``.

    With ``implicit``, entries contain only positive ratings. A rated pair has preference 1 and
    confidence 1 plus its rating total; all other pairs have preference 0.
    """

    rank: int
    reg_param: float
    nonnegative: bool = False
    implicit: bool = False
    ridge: float = 0.0

    @property
    def width(self) -> int:
        """The length of one packed row of equations."""
        return self.rank * (self.rank + 3) // 2 + 1

    def equations(self, ratings: SparseRatings, vectors: np.ndarray) -> np.ndarray:
        """Build one packed row of equations per id from its partners' factor ``vectors``."""
        weights, targets = ratings.counts, ratings.totals
        if self.implicit:
            weights = ratings.totals
            targets = np.add(ratings.totals, ratings.counts > 0, dtype=float)
        rows, columns = np.triu_indices(self.rank)
        # The last index is a placeholder for the rating count, so that whole rows can be copied.
        packed_indices = np.r_[
            rows * self.rank + columns, self.rank**2 + np.arange(self.rank), 0
        ]
        result = np.empty((len(ratings.sizes), self.width))
        starts = np.cumsum(ratings.sizes) - ratings.sizes
        n_ratings = np.add.reduceat(ratings.counts, starts, dtype=np.int64)
        for id_slice, products in _iter_normal_equations(
            ratings, vectors, weights, targets
        ):
            products = products.reshape(len(products), -1)
            products[:, : self.rank**2 : self.rank + 1] += (
                self.reg_param * n_ratings[id_slice, None]
            )
            if self.rank:
                products.take(packed_indices, axis=1, out=result[id_slice], mode="clip")
        result[:, -1] = n_ratings
        return result

    def background(self, vectors: np.ndarray) -> np.ndarray:
        """Return the implicit-feedback Gram term shared by all opposite-side ids, rated or not."""
        result = np.zeros(self.width)
        if self.implicit:
            result[: -self.rank - 1] = (vectors.T @ vectors)[np.triu_indices(self.rank)]
        return result

    def systems(self, equations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack fully aggregated equations into matrices and right-hand-side column vectors."""
        upper = np.triu_indices(self.rank)
        packed_indices = np.empty((self.rank, self.rank), dtype=np.intp)
        packed_indices[upper] = packed_indices.T[upper] = np.arange(len(upper[0]))
        gram = equations.take(packed_indices, axis=1)
        diagonal = np.einsum("nii->ni", gram)
        diagonal += self.ridge + _TRACE_EPSILON * diagonal.sum(axis=1, keepdims=True)
        return gram, equations[:, -self.rank - 1 : -1, None]

    def solve(self, equations: np.ndarray) -> np.ndarray:
        """Return the optimal factor vector for each row of fully aggregated equations."""
        result = np.empty((len(equations), self.rank))
        batch_size = max(1, _ELEMENTS_PER_SOLVE // max(1, self.rank**2))
        for start in range(0, len(equations), batch_size):
            result[start : start + batch_size] = self._solve_group(
                equations[start : start + batch_size]
            )
        return result

    def _solve_group(self, equations: np.ndarray) -> np.ndarray:
        if self.nonnegative or len(equations) < _MIN_CHOLESKY_BATCH_SIZE:
            return self._solve_each(equations)
        vectors = _solve_batched_cholesky(equations, self.rank, self.ridge)
        singular = ~np.isfinite(vectors).all(axis=1)
        if singular.any():
            vectors[singular] = self._solve_each(equations[singular])
        return vectors

    def _solve_each(self, equations: np.ndarray) -> np.ndarray:
        gram, target = self.systems(equations)
        # A zero right-hand side gives a zero solution, even if the Gram matrix is singular.
        gram[~target.any(axis=(1, 2))] = np.eye(self.rank)
        return (_solve_nonnegative if self.nonnegative else np.linalg.solve)(
            gram, target
        )[..., 0]


def _iter_normal_equations(
    ratings: SparseRatings,
    vectors: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield per-id Gram matrices in chunks, each with its right-hand side as the last row.

    Both operands of the product are scaled by the square root of the entry's weight, so they can
    share one gathered array and pairs rated once need no scaling. Adjacent ids with the same
    number of entries are multiplied in one call, so input sorted by size is fastest.
    """
    rank = vectors.shape[1]
    # Reserve an extra column for the targets.
    padded_vectors = np.pad(vectors, ((0, 0), (0, 1)))
    bounds = np.append(0, np.cumsum(ratings.sizes))
    chunk_ids = (
        bounds[:-1] + rank * np.arange(len(ratings.sizes))
    ) // _VECTORS_PER_CHUNK
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(chunk_ids)]
    ):
        span = slice(bounds[start], bounds[end])
        rows = padded_vectors.take(ratings.partners[span], axis=0)
        to_scale = np.flatnonzero(weights[span] != 1)
        to_scale = slice(None) if 4 * len(to_scale) > len(rows) else to_scale
        sqrt_weights = np.sqrt(weights[span][to_scale], dtype=float)
        rows[to_scale] *= sqrt_weights[:, None]
        rows[:, -1] = targets[span]
        rows[to_scale, -1] /= np.where(sqrt_weights > 0, sqrt_weights, 1)
        products = np.empty((end - start, rank + 1, rank))
        offset = 0
        for size, group in groupby(ratings.sizes[start:end].tolist()):
            n_ids = len(list(group))
            stack = rows[: n_ids * size].reshape(n_ids, size, -1)
            rows = rows[n_ids * size :]
            np.matmul(
                stack.swapaxes(1, 2),
                stack[..., :-1],
                out=products[offset : offset + n_ids],
            )
            offset += n_ids
        yield slice(start, end), products


def _solve_batched_cholesky(
    equations: np.ndarray, rank: int, ridge: float
) -> np.ndarray:
    """Solve many small systems by Cholesky decomposition, vectorised across the batch.

    Systems that are not positive definite produce non-finite values.
    """
    packed = np.ascontiguousarray(equations.T)
    lengths = np.arange(rank, 0, -1)
    diagonal_indices = np.cumsum(lengths) - lengths
    shift = ridge + _TRACE_EPSILON * packed[diagonal_indices].sum(axis=0)
    # Upper triangular factor, augmented with the right-hand side as the last column.
    factor = np.empty((rank, rank + 1, len(equations)))
    vectors = np.empty((rank, len(equations)))
    with np.errstate(all="ignore"):
        for j, start in enumerate(diagonal_indices):
            row = factor[j, j:]
            row[:-1], row[-1] = packed[start : start + rank - j], packed[j - rank - 1]
            row[0] += shift
            row -= np.einsum("kn,kmn->mn", factor[:j, j], factor[:j, j:])
            row *= 1 / np.sqrt(row[0])
        for j in reversed(range(rank)):
            partial_sum = np.einsum("kn,kn->n", factor[j, j + 1 : -1], vectors[j + 1 :])
            vectors[j] = (factor[j, -1] - partial_sum) / factor[j, j]
    return vectors.T


def _solve_nonnegative(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve a batch of non-negative least squares problems by block principal pivoting.

    All infeasible variables are exchanged at once. Systems that have not converged after ``rank``
    iterations exchange one variable at a time, which prevents cycling (Kim and Park, 2011).
    The tolerance grows gradually so that rounding errors cannot prevent convergence.
    """
    rank = gram.shape[1]
    result = np.zeros_like(target)
    free = np.ones(target.shape, dtype=bool)
    pending = np.arange(len(gram))
    iteration = 0
    while len(pending):
        system = np.where(free & free.swapaxes(1, 2), gram, np.eye(rank))
        solution = result[pending] = np.linalg.solve(system, target * free)
        margins = np.where(
            free, solution * gram.diagonal(0, 1, 2)[..., None], gram @ solution - target
        )
        tolerance = (
            1e-10 * 2 ** (iteration / rank) * np.abs(target).max(axis=1, keepdims=True)
        )
        infeasible = margins < -tolerance
        iteration += 1
        if iteration > rank:
            infeasible &= infeasible.cumsum(axis=1) == 1
        unconverged = infeasible.any(axis=(1, 2))
        pending = pending[unconverged]
        gram = gram[unconverged]
        target = target[unconverged]
        free = (free ^ infeasible)[unconverged]
    return np.where(result > 0, result, 0.0)


def _build_solution_batch(
    ids, equations: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    n_ratings = equations[:, -1].astype(np.int64)
    gain = (equations[:, -vectors.shape[1] - 1 : -1] * vectors).sum(axis=1)
    return pa.record_batch(
        {"id": ids, "n_ratings": n_ratings, "features": to_lists(vectors), "gain": gain}
    )


def _sum_by_sorted_id(sorted_ids, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ids, starts = np.unique(np.asarray(sorted_ids), return_index=True)
    return ids, rows if len(ids) == len(rows) else np.add.reduceat(rows, starts)


def compute_partial_equations(
    batches: Batches, objective: Objective
) -> Iterator[pa.RecordBatch]:
    """Build partial equations from ratings joined to partner vectors and sorted by id."""
    for batch in batches:
        ids, sizes = np.unique(np.asarray(batch["id"]), return_counts=True)
        counts = np.asarray(batch["n"])
        totals = np.asarray(batch["total"])
        ratings = SparseRatings(sizes, np.arange(len(batch)), counts, totals)
        equations = objective.equations(
            ratings, to_matrix(batch["features"], objective.rank)
        )
        yield pa.record_batch({"id": ids, "equations": to_bytes(equations)})


def solve_equations(
    partials: Batches, objective: Objective, background: np.ndarray | float = 0.0
) -> Iterator[pa.RecordBatch]:
    """Sum partial equations sorted by id, solving each id once all its rows have been read."""
    ids = np.empty(0, dtype=np.int64)
    equations = np.empty((0, objective.width))
    for batch in partials:
        new_ids, sums = _sum_by_sorted_id(
            batch["id"], from_bytes(batch["equations"], objective.width)
        )
        ids, equations = _sum_by_sorted_id(
            np.append(ids, new_ids), np.vstack([equations, sums])
        )
        yield _build_solution_batch(
            ids[:-1], equations[:-1], objective.solve(equations[:-1] + background)
        )
        ids, equations = ids[-1:], equations[-1:]
    yield _build_solution_batch(ids, equations, objective.solve(equations + background))


def _fit_user_factors(
    histories: Batches, item_ids: np.ndarray, items: np.ndarray, objective: Objective
) -> Iterator[tuple[RatingBlock, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each rating block with its indices into ``items``, user equations and user factors."""
    background = objective.background(items)
    id_order = np.argsort(item_ids)
    for block in unpack_blocks(histories):
        item_indices = id_order[
            np.searchsorted(item_ids, block.item_ids, sorter=id_order)
        ]
        equations = objective.equations(_to_sparse_ratings(block), items[item_indices])
        if objective.implicit:
            equations += background
        yield block, item_indices, equations, objective.solve(equations)


def _to_sparse_ratings(block: RatingBlock) -> SparseRatings:
    return SparseRatings(block.sizes, block.partners, block.counts, block.totals)


def solve_users(
    histories: Batches, item_ids: np.ndarray, items: np.ndarray, objective: Objective
) -> Iterator[pa.RecordBatch]:
    """Solve for the user factors with the item factors held fixed."""
    for block, _, equations, user_factors in _fit_user_factors(
        histories, item_ids, items, objective
    ):
        yield _build_solution_batch(block.user_ids, equations, user_factors)


def item_equations(
    histories: Batches, item_ids: np.ndarray, items: np.ndarray, objective: Objective
) -> Iterator[pa.RecordBatch]:
    """Fit a partition's user factors and accumulate its partial item equations in one pass."""
    result = np.zeros((len(item_ids), objective.width))
    background = np.zeros(objective.width)
    for block, item_indices, _, user_factors in _fit_user_factors(
        histories, item_ids, items, objective
    ):
        result[item_indices] += objective.equations(
            _to_sparse_ratings(block).transposed(), user_factors
        )
        background += objective.background(user_factors)
    result += background
    # Items with no ratings in this partition only get a contribution under implicit feedback.
    has_update = objective.implicit | (result[:, -1] > 0)
    yield pa.record_batch(
        {"id": item_ids[has_update], "equations": to_bytes(result[has_update])}
    )
