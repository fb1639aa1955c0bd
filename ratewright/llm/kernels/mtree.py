"""M-tree index for maximum inner product search (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with a coordinate that places all
vectors on a sphere, and queries are padded with a zero. In this space, a smaller Euclidean distance
to a query corresponds to a larger inner product.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np

# Number of queries searched together. Each query stores two floats per page.
_QUERIES_PER_BATCH = 2048
# Slack added to pruning bounds, as a fraction of the sphere's radius. Well above rounding error.
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MTree:
    """M-tree entries stored as parallel arrays, sorted by page. Page 0 is the root.

    Attributes:
        page: The page that contains the entry.
        child: The child page of a routing entry, or -1 for a leaf entry.
        vec_id: The id of the entry's vector.
        radius: The covering radius: the maximum distance to any vector in the entry's subtree.
        parent_distance: The distance to the parent routing entry.
        vector: The vector matrix, with one row per entry.
    """

    page: np.ndarray
    child: np.ndarray
    vec_id: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray
    vector: np.ndarray


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
    """Build a tree top-down by sampling pivots and assigning each vector to its nearest pivot."""
    squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    rng = np.random.default_rng(0)
    pages = []
    pending = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
    while pending:
        members, parent_dists = pending.popleft()
        entries = []
        if len(members) <= page_size:
            entries = [
                (-1, member, 0.0, dist) for member, dist in zip(members, parent_dists)
            ]
        else:
            n_pivots = min(page_size, -(-2 * len(members) // page_size))
            pivots = rng.choice(len(members), n_pivots, replace=False)
            assignments = _assign_to_pivots(points[members], pivots)
            for cluster in np.unique(assignments):
                subtree = members[assignments == cluster]
                pivot = members[pivots[cluster]]
                distances = np.linalg.norm(points[subtree] - points[pivot], axis=1)
                pending.append((subtree, distances))
                child = len(pages) + len(pending)
                entries.append(
                    (child, pivot, distances.max(), parent_dists[pivots[cluster]])
                )
        pages.append(entries)
    flat_entries = [
        (page, *entry) for page, entries in enumerate(pages) for entry in entries
    ]
    page, child, member, radius, parent_distance = map(np.array, zip(*flat_entries))
    return MTree(page, child, ids[member], radius, parent_distance, vectors[member])


def _assign_to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Assign each point to its nearest pivot, breaking ties round-robin to spread duplicates."""
    scores = points @ points[pivots].T
    is_nearest = (
        scores >= scores.max(axis=1, keepdims=True) - 1e-12 * np.abs(scores).max()
    )
    tie_rank = np.arange(len(points)) % is_nearest.sum(axis=1)
    return (is_nearest.cumsum(axis=1) > tie_rank[:, None]).argmax(axis=1)


class BestFirstSearch:
    """Batched best-first search for the top ``k`` inner products. Ties go to the lower id.

    Each query has a priority queue of pages, ordered by their distance lower bound. The number of
    pages popped doubles on each iteration, and queries that visit the same page share one matrix
    multiplication. ``n_products`` counts the inner products computed.
    """

    def __init__(self, tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._tree, self._query_ids = tree, query_ids
        self._entry_bounds = np.searchsorted(tree.page, np.arange(tree.page[-1] + 2))
        self._sphere = np.linalg.norm(tree.vector, axis=1).max()
        norms = np.linalg.norm(queries, axis=1)
        # Scaling a query onto the sphere preserves its ranking and tightens the bounds.
        self._stretch = self._sphere / np.where(norms > 0, norms, 1.0)
        self._squares = self._sphere**2 + (norms * self._stretch) ** 2
        # Prefer float64: it multiplies fastest and is exact for integers below this limit.
        needs_int64 = (
            tree.vector.dtype.kind == "i" and self._sphere * norms.max() >= 2.0**52
        )
        dtype = np.int64 if needs_int64 else np.float64
        self._vectors = tree.vector.astype(dtype)
        self._queries = queries.astype(dtype)
        self._unfilled = -np.iinfo(np.int64).max if needs_int64 else -np.inf
        self._scores = np.full((len(queries), k), self._unfilled, dtype)
        self._ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._reach = np.full(len(queries), np.finfo(np.float64).max)
        self._queue = np.full((len(queries), tree.page[-1] + 1), np.inf)
        self._queue[:, 0] = 0.0
        self._to_parent = np.zeros_like(self._queue)
        self.n_products = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, vector ids and inner products, excluding self-matches by id."""
        n_pages = 1
        while True:
            cutoff = np.partition(self._queue, n_pages - 1, axis=1)[:, n_pages - 1]
            should_visit = (
                self._queue <= np.minimum(cutoff, self._reach)[:, None]
            ).T.copy()
            if not should_visit.any():
                break
            for page in np.flatnonzero(should_visit.any(axis=1)):
                self._visit(page, np.flatnonzero(should_visit[page]))
            n_pages = min(2 * n_pages, len(should_visit))
        matches = np.nonzero(self._scores > self._unfilled)
        scores = self._scores[matches].astype(self._tree.vector.dtype)
        return self._query_ids[matches[0]], self._ids[matches], scores

    def _visit(self, page: int, rows: np.ndarray) -> None:
        tree = self._tree
        self._queue[rows, page] = np.inf
        entries = np.arange(*self._entry_bounds[page : page + 2])
        # Prune with the triangle inequality on stored distances to avoid computing inner products.
        lower_bounds = np.abs(
            self._to_parent[rows, page, None] - tree.parent_distance[entries]
        )
        is_candidate = lower_bounds - tree.radius[entries] <= self._reach[rows, None]
        rows = rows[is_candidate.any(axis=1)]
        entries = entries[is_candidate.any(axis=0)]
        if not len(rows):
            return
        scores = self._queries[rows] @ self._vectors[entries].T
        self.n_products += scores.size
        if tree.child[entries[0]] < 0:
            self._keep_best(rows, tree.vec_id[entries], scores)
        else:
            index = np.ix_(rows, tree.child[entries])
            distances = self._distances(rows, scores)
            self._to_parent[index], self._queue[index] = (
                distances,
                distances - tree.radius[entries],
            )

    def _keep_best(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self._query_ids[rows, None] == ids] = self._unfilled
        kth_score = self._scores[rows, -1:]
        kth_id = self._ids[rows, -1:]
        improves = ((scores > kth_score) | (scores == kth_score) & (ids < kth_id)).any(
            axis=1
        )
        rows, scores = rows[improves], scores[improves]
        ids = np.hstack([self._ids[rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[rows], scores])
        top_k = np.lexsort((ids, -scores))[:, : self._ids.shape[1]]
        self._ids[rows] = np.take_along_axis(ids, top_k, axis=1)
        self._scores[rows] = np.take_along_axis(scores, top_k, axis=1)
        full_rows = rows[self._scores[rows, -1] > self._unfilled]
        kth_distance = self._distances(full_rows, self._scores[full_rows, -1:])[:, 0]
        self._reach[full_rows] = kth_distance + _DISTANCE_TOLERANCE * self._sphere

    def _distances(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        squared_distances = (
            self._squares[rows, None] - 2 * self._stretch[rows, None] * scores
        )
        return np.sqrt(squared_distances.clip(min=0))


def search(
    tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> list[np.ndarray]:
    """Run ``BestFirstSearch`` over the queries in batches to bound memory usage."""
    split_points = range(_QUERIES_PER_BATCH, len(queries), _QUERIES_PER_BATCH)
    batches = zip(np.split(query_ids, split_points), np.split(queries, split_points))
    results = [BestFirstSearch(tree, ids, vectors, k).run() for ids, vectors in batches]
    return [np.concatenate(parts) for parts in zip(*results)]
