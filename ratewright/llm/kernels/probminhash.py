"""Weighted shingling, ProbMinHash signatures (Ertl, 2020) and exact similarity.

The probability Jaccard similarity of weights ``p`` and ``q`` (Moulton and Jiang, 2018) is the sum
over shared shingles ``i`` of ``1 / sum_j max(p_j / p_i, q_j / q_i)``. If no shingle is repeated,
it reduces to the standard Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from ratewright.llm.kernels.ragged import (
    sizes_to_bounds,
    splitmix64,
    bounds_to_row_indices,
    concat_ranges,
)
from ratewright.llm.kernels.texts import (
    Characters,
    Texts,
    hash_ngrams,
    iter_text_slices,
)

# Inter-arrival times use integer ticks so that their sums do not depend on the rest of the batch.
_TICKS_PER_UNIT = 2.0**32
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class Shingles:
    """Ragged array of each text's distinct shingles, weighted by relative frequency in the text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def row(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of one text."""
        span = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        return self.hashes[span], self.weights[span]


def extract_shingles(column: pa.Array, size: int) -> Shingles:
    """Extract shingles of ``size`` lowercase words. A shorter or wordless text yields just one."""
    hashes, weights, sizes = zip(
        *(_count_shingles(batch, size) for batch in iter_text_slices(column))
    )
    return Shingles(
        np.hstack(hashes), np.hstack(weights), sizes_to_bounds(np.hstack(sizes))
    )


def _count_shingles(
    column: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Characters(column).words()
    n_words = np.diff(words.bounds)
    padded_bounds = sizes_to_bounds(n_words.clip(min=size))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], n_words)] = words.hashes()
    wordless_rows = np.flatnonzero(n_words == 0)
    padded[padded_bounds[wordless_rows]] = Texts(column.take(wordless_rows)).hashes()

    hashes, bounds = hash_ngrams(padded, padded_bounds, size)
    codes, unique_hashes = pd.factorize(hashes)
    keys, counts = np.unique(
        bounds_to_row_indices(bounds) << 32 | codes, return_counts=True
    )
    rows = keys >> 32
    weights = counts / np.diff(bounds)[rows]
    return (
        unique_hashes[keys & 0xFFFFFFFF],
        weights,
        np.bincount(rows, minlength=len(column)),
    )


def compute_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute each text's signature: the hash of the earliest-arriving shingle in each slot.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to
    a random slot. Sampling stops once the shingle can no longer arrive first in any of its text's
    slots. Two signatures match in a slot with probability equal to the texts' similarity.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * n_slots, np.inf)
    signatures = np.zeros(n_texts * n_slots, np.uint64)
    rows = bounds_to_row_indices(shingles.bounds)
    hashes = shingles.hashes
    weights = shingles.weights
    counters = hashes.astype(np.int64)
    start_ticks = np.zeros(len(hashes), np.int64)
    while len(rows):
        # Draw arrivals in proportion to weight so that all processes advance at a similar pace.
        n_draws = np.ceil(2 * n_slots * weights).astype(np.int64)
        bounds = sizes_to_bounds(n_draws)
        shingle_idx = bounds_to_row_indices(bounds)
        bits = splitmix64(concat_ranges(counters, n_draws))
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 1) * 2.0**-40
        elapsed = sizes_to_bounds((np.log(uniform) * -_TICKS_PER_UNIT).astype(np.int64))
        ticks = elapsed[1:] + (start_ticks - elapsed[bounds[:-1]])[shingle_idx]
        times = ticks / weights[shingle_idx]
        slots = (rows * n_slots)[shingle_idx] + (
            (bits.view(np.int64) & 0xFFFFFF) * n_slots >> 24
        )
        np.minimum.at(min_times, slots, times)
        earliest_draws = np.flatnonzero(times == min_times[slots])
        signatures[slots[earliest_draws]] = hashes[shingle_idx[earliest_draws]]

        last_draws = bounds[1:] - 1
        is_active = (
            times[last_draws] < min_times.reshape(n_texts, n_slots).max(axis=1)[rows]
        )
        rows = rows[is_active]
        hashes = hashes[is_active]
        weights = weights[is_active]
        counters = (counters + n_draws)[is_active]
        start_ticks = ticks[last_draws][is_active]
    return signatures.reshape(n_texts, n_slots)


def compute_band_keys(shingles: Shingles, n_bands: int, band_size: int) -> np.ndarray:
    """Compute an LSH key for each text and band by hashing the band's position and slot values."""
    slots = compute_signatures(shingles, n_bands * band_size) ^ splitmix64(
        np.arange(n_bands * band_size)
    )
    return (
        splitmix64(slots)
        .reshape(len(slots), n_bands, band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def similarity(shingles: Shingles, left_row: int, right_row: int) -> float:
    """Compute the exact probability Jaccard similarity of two texts."""
    (left_hashes, p), (right_hashes, q) = shingles.row(left_row), shingles.row(
        right_row
    )
    _, left_idx, right_idx = np.intersect1d(left_hashes, right_hashes, True, True)
    # Sorted by p / q, the formula's max takes the q term up to each shingle and the p term after.
    order = np.argsort(p[left_idx] / q[right_idx])
    p, q = p[left_idx][order], q[right_idx][order]
    return (1 / ((1 - p.cumsum()) / p + (1 - q.sum() + q.cumsum()) / q)).sum()


def similarity_upper_bounds(
    shingles: Shingles, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the similarity of every left-right pair of texts.

    The bound treats a pair's shared shingles as a single shingle. It is exact if none repeat
    within either text.
    """
    _, codes, doc_freq = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(doc_freq[codes] > 1)
    shared = shared[np.argsort(codes[shared])]
    columns = (np.cumsum(doc_freq > 1) - 1)[codes[shared]]
    rows = bounds_to_row_indices(shingles.bounds)[shared]
    weights = shingles.weights[shared]
    left_overlap, right_overlap = np.zeros((2, len(left), len(right)), np.float32)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        matrix = np.zeros(
            (len(shingles.bounds) - 1, columns[batch][-1] - start + 1), np.float32
        )
        matrix[rows[batch], columns[batch] - start] = weights[batch]
        left_overlap += matrix[left] @ np.sign(matrix[right]).T
        right_overlap += np.sign(matrix[left]) @ matrix[right].T
    product = left_overlap * right_overlap
    return product / (left_overlap + right_overlap - product).clip(min=1e-30)


def find_spanning_links(
    shingles: Shingles,
    class_ids: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return spanning forest edges between classes connected by similar left and right texts.

    Texts already in the same component are not compared, so there are fewer edges than texts.
    """
    # The tolerances allow for float32 and float64 rounding error, respectively.
    candidates = similarity_upper_bounds(shingles, left, right) >= threshold - 1e-3
    components, edges = class_ids.copy(), []
    for left_row, is_candidate in zip(left, candidates):
        for right_row in right[
            is_candidate & (components[right] != components[left_row])
        ]:
            is_disconnected = components[right_row] != components[left_row]
            if (
                is_disconnected
                and similarity(shingles, left_row, right_row) >= threshold - 1e-9
            ):
                edges.append((class_ids[left_row], class_ids[right_row]))
                components[components == components[right_row]] = components[left_row]
    return np.array(edges, np.int64).reshape(-1, 2)
