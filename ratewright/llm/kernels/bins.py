"""Token sequence chunking and best-fit bin packing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ratewright.llm.kernels.ragged import (
    sizes_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    to_struct_array,
)


def split_into_chunks(
    token_ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.ListArray:
    """Split each non-empty row into chunks of ``capacity`` tokens; the first may be shorter."""
    sizes = np.diff(bounds)
    n_chunks = -(-sizes // capacity)
    chunk_bounds = sizes_to_bounds(n_chunks)
    rows = bounds_to_row_indices(chunk_bounds)
    chunk_idx = concat_ranges(0, n_chunks)
    start = (sizes[rows] - (n_chunks[rows] - chunk_idx) * capacity).clip(min=0)
    offsets = np.append(bounds[rows] + start, len(token_ids))
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(token_ids.astype("<u4"))]
    packed = pa.Array.from_buffers(pa.large_binary(), len(chunk_idx), buffers).cast(
        pa.binary()
    )
    chunks = to_struct_array(
        piece=chunk_idx.astype(np.int32),
        start=start,
        length=np.diff(offsets),
        ids=packed,
    )
    return pa.ListArray.from_arrays(chunk_bounds, chunks)


class OpenBins:
    """Open bins indexed by remaining capacity using a segment tree.

    Leaf ``r`` stores ``r`` while some bin has exactly that remaining capacity. Each internal node
    stores the maximum of its subtree.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as (ID, remaining capacity), or None if none fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._most_room[2 * node] >= size else 2 * node + 1
        remaining = node - self._first_leaf
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._first_leaf + remaining
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def pack_best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order and return each chunk's bin ID and offset within the bin.

    A bin's ID is the index of the first chunk assigned to it.
    """
    open_bins = OpenBins(capacity)
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    for chunk_idx, size in enumerate(sizes.tolist()):
        bin_id, remaining = open_bins.take_tightest(size) or (chunk_idx, capacity)
        bin_ids[chunk_idx], offsets[chunk_idx] = bin_id, capacity - remaining
        if remaining > size:
            open_bins.put(bin_id, remaining - size)
    return bin_ids, offsets
