"""Compute each rated item's leave-one-out influence on a user's predictions, without refitting.

Removing an item with vector ``y`` from a user's normal equations ``A x = b`` is a rank-one update
to ``A``. If its ``n`` ratings sum to ``t``, then by the Sherman-Morrison formula ``x``
decreases by ``inverse(A) y (t - n x.y) / (1 - n y.inverse(A) y)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ratewright.kernels.arrays import (
    from_bytes,
    list_sizes,
    iter_padded_chunks,
    to_matrix,
)
from ratewright.kernels.least_squares import Batches, Objective

EXPLANATIONS_SCHEMA = """
    user_id bigint, position int, item_id bigint, prediction double, reason_item_id bigint,
    influence double
"""


def find_most_influential_items(
    user_batches: Batches, objective: Objective, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Find the most influential ``rated`` item for each of a user's recommendations (``listed``).

    Each row must hold all of the user's partial normal equations in ``equations``, and its rated
    items must be sorted by id. Influences are compared to ``decimals`` places, with ties broken by
    the lowest item id.
    """
    for batch in user_batches:
        n_partials = list_sizes(batch["equations"])
        n_recs = list_sizes(batch["listed"])
        partials = from_bytes(batch["equations"].flatten(), objective.width)
        equations = np.add.reduceat(partials, np.cumsum(n_partials) - n_partials)
        rated, recs = batch["rated"].flatten(), batch["listed"].flatten()
        rated_vectors = to_matrix(rated.field("features"), objective.rank)
        rec_vectors = to_matrix(recs.field("features"), objective.rank)
        counts = np.asarray(rated.field("n"))
        totals = np.asarray(rated.field("total"))
        rec_starts = np.cumsum(n_recs) - n_recs

        reason_idx = np.empty(len(recs), np.int64)
        max_influences = np.empty(len(recs))
        for user_idx, rated_idx, _ in iter_padded_chunks(list_sizes(batch["rated"])):
            gram, rhs = objective.systems(equations[user_idx])
            vectors = rated_vectors[rated_idx]
            n = counts[rated_idx]
            directions = vectors @ np.linalg.inv(gram)
            residuals = totals[rated_idx] - n * (directions @ rhs)[..., 0]
            factor_deltas = (
                directions
                * (residuals / (1 - n * (directions * vectors).sum(axis=2)))[..., None]
            )

            offsets = np.minimum(
                np.arange(n_recs[user_idx].max()), n_recs[user_idx, None] - 1
            )
            rec_idx = rec_starts[user_idx, None] + offsets
            influences = rec_vectors[rec_idx] @ factor_deltas.swapaxes(1, 2)
            best_idx = np.floor(influences * 10.0**decimals + 0.5).argmax(axis=2)
            reason_idx[rec_idx] = np.take_along_axis(rated_idx, best_idx, axis=1)
            max_influences[rec_idx] = np.take_along_axis(
                influences, best_idx[..., None], axis=2
            )[..., 0]
        yield pa.record_batch(
            {
                "user_id": np.repeat(batch["user_id"], n_recs),
                **{
                    name: recs.field(name)
                    for name in ("position", "item_id", "prediction")
                },
                "reason_item_id": rated.field("item_id").take(reason_idx),
                "influence": max_influences,
            }
        )
