"""Cluster vectors by cosine similarity and select candidate items for each cluster."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from ratewright.kernels.arrays import iter_padded_chunks, to_matrix

MOMENTS_SCHEMA = "index bigint, value double"


def assign_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest unit-length centroid by cosine similarity."""
    return (vectors @ centroids.T).argmax(axis=1)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm, leaving zero vectors unchanged."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-300)


def compute_partial_moments(
    batches: Iterable[pa.RecordBatch],
    shape: tuple[int, int, int],
    centroids: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of each cluster's normalised vectors, each augmented with a 1.

    The resulting matrix holds the cluster's count, sum and second moments. If ``centroids`` is
    None, assignments come from the ``drawn`` column. Zero vectors have no direction and are
    excluded.
    """
    moments = np.zeros(shape)
    for batch in batches:
        vectors = normalize_vectors(to_matrix(batch["features"], shape[1] - 1))
        initial_labels = np.asarray(batch["drawn"])
        labels = (
            initial_labels if centroids is None else assign_clusters(vectors, centroids)
        )
        augmented = np.column_stack([vectors, vectors.any(axis=1)])[np.argsort(labels)]
        cluster_ids, sizes = np.unique(labels, return_counts=True)
        for cluster_idx, vector_idx, is_valid in iter_padded_chunks(sizes):
            padded = augmented[vector_idx] * is_valid[..., None]
            moments[cluster_ids[cluster_idx]] += padded.swapaxes(1, 2) @ padded
    nonzero_idx = np.flatnonzero(np.triu(moments))
    yield pa.record_batch({"index": nonzero_idx, "value": moments.ravel()[nonzero_idx]})


def may_outrank(
    items: np.ndarray,
    top_items: np.ndarray,
    mean: np.ndarray,
    covariance: np.ndarray,
    n_std: float,
) -> np.ndarray:
    """Flag items that beat any top item for a direction within ``n_std`` std devs of the mean."""
    projected = items @ covariance
    item_var = (projected * items).sum(axis=1)
    top_var = (top_items @ covariance * top_items).sum(axis=1)
    gap_var = item_var[:, None] - 2 * projected @ top_items.T + top_var
    score_gaps = (top_items @ mean - (items @ mean)[:, None]).clip(min=0)
    return (score_gaps**2 < n_std**2 * gap_var).any(axis=1)
