"""Score one tile of the score matrix, returning only top-k candidates or ranking counts.

Tiles are scored by matrix multiplication, whose summation order is not fixed, so scores of equal
vectors may differ in the last bit. Near-ties are therefore recomputed before ranking by summing
from first to last element, exactly as the SQL dot product does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ratewright.kernels.arrays import (
    list_sizes,
    flatten_lists,
    search_sorted_ids,
    to_matrix,
)

_SCORES_PER_CHUNK = 1 << 19


class _ScoreChunk:
    """Scores for a chunk of left rows against all right rows in the tile."""

    def __init__(
        self, left: pa.RecordBatch, partner_ids: np.ndarray, partners: np.ndarray
    ):
        self.left = left
        self.partner_ids = partner_ids
        self.partners = partners
        self.vectors = to_matrix(left["features"], partners.shape[1])
        self.scores = self.vectors @ partners.T

    def noise(self, max_abs_value: float) -> np.ndarray:
        """Return a per-row bound on the score difference that summation order can cause."""
        scale = np.abs(self.vectors).sum(axis=1) * max_abs_value
        return 4 * self.partners.shape[1] * np.finfo(np.float64).eps * scale

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Recompute the scores at the given indices with a fixed summation order."""
        total = np.zeros(len(rows))
        for left, right in zip(self.vectors.T, self.partners.T):
            total += left[rows] * right[columns]
        return total

    def paired(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the ``paired`` ids present in this tile."""
        rows = np.repeat(np.arange(len(self.left)), list_sizes(self.left["paired"]))
        columns, found = search_sorted_ids(
            self.partner_ids, flatten_lists(self.left["paired"])
        )
        return rows[found], columns[found]


def _iter_score_chunks(
    left: pa.Table, right: pa.Table, rank: int
) -> Iterator[tuple[_ScoreChunk, np.ndarray]]:
    """Split a tile into chunks that fit the CPU cache, each with its per-row error bounds."""
    if right.num_rows == 0:
        return
    right = right.sort_by("id")
    ids = np.asarray(right["id"])
    partners = to_matrix(right["features"], rank)
    max_abs_value = np.abs(partners).max(initial=0)
    for batch in left.to_batches(max(1, _SCORES_PER_CHUNK // len(ids))):
        chunk = _ScoreChunk(batch, ids, partners)
        yield chunk, chunk.noise(max_abs_value)


TOP_K_SCHEMA = "id bigint, position int, partner bigint, score double"
OUTRANKING_COUNTS_SCHEMA = "id bigint, n_ahead bigint, n_paired_ahead bigint"


def find_top_k_in_tile(
    left: pa.Table, right: pa.Table, rank: int, k: int, decimals: int | None = None
) -> pa.Table:
    """Return the top ``k`` right rows per left row, excluding ``paired``. Lower ids win ties."""
    schema = pa.schema(
        {"id": "int64", "position": "int32", "partner": "int64", "score": "double"}
    )
    batches = []
    for chunk, error_bound in _iter_score_chunks(left, right, rank):
        scores = chunk.scores
        n_partners = scores.shape[1]
        # All scores tie for a zero vector, so rank by id to avoid rescoring every candidate.
        scores[~chunk.vectors.any(axis=1)] = -np.arange(n_partners)
        scores[chunk.paired()] = -np.inf
        kth_index = max(0, n_partners - k)
        margin = error_bound if decimals is None else error_bound + 10.0**-decimals
        threshold = np.partition(scores, kth_index, axis=1)[:, kth_index] - margin
        is_candidate = (
            scores >= np.maximum(threshold, np.finfo(np.float64).min)[:, None]
        )
        rows, columns = np.divmod(np.flatnonzero(is_candidate), n_partners)
        exact_scores = chunk.exact(rows, columns)
        sort_scores = (
            exact_scores
            if decimals is None
            else np.floor(exact_scores * 10.0**decimals + 0.5)
        )
        order = np.lexsort((-sort_scores, rows))
        positions = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
        top_k = order[positions <= k]
        ids = chunk.left["id"].take(rows[top_k])
        values = [
            ids,
            positions[positions <= k],
            chunk.partner_ids[columns[top_k]],
            exact_scores[top_k],
        ]
        batches.append(pa.record_batch(values, schema))
    return pa.Table.from_batches(batches, schema)


def count_outranking_candidates(left: pa.Table, right: pa.Table, rank: int) -> pa.Table:
    """Count the right rows that outrank each left row's ``partner``, given its ``score``."""
    schema = pa.schema({"id": "int64", "n_ahead": "int64", "n_paired_ahead": "int64"})
    batches = []
    for chunk, error_bound in _iter_score_chunks(left, right, rank):
        target_ids = np.asarray(chunk.left["partner"])
        score = np.asarray(chunk.left["score"])
        outranks = chunk.scores > (score + error_bound)[:, None]
        near_tie = ~outranks & (chunk.scores >= (score - error_bound)[:, None])
        is_zero = ~chunk.vectors.any(axis=1)
        outranks[is_zero], near_tie[is_zero] = (
            chunk.partner_ids < target_ids[is_zero, None],
            False,
        )
        rows, columns = np.divmod(np.flatnonzero(near_tie), near_tie.shape[1])
        exact_scores = chunk.exact(rows, columns)
        wins_tie = chunk.partner_ids[columns] < target_ids[rows]
        outranks[rows, columns] = np.where(
            exact_scores == score[rows], wins_tie, exact_scores > score[rows]
        )
        rows, columns = chunk.paired()
        n_paired = np.bincount(rows[outranks[rows, columns]], minlength=len(target_ids))
        batches.append(
            pa.record_batch([chunk.left["id"], outranks.sum(axis=1), n_paired], schema)
        )
    return pa.Table.from_batches(batches, schema)
