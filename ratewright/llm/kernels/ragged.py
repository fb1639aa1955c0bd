"""Ragged array utilities. Values are flat, with row ``i`` at ``values[bounds[i]:bounds[i+1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to cumulative offsets, starting at 0."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    ranges = np.repeat(starts - bounds[:-1], sizes)
    ranges += np.arange(bounds[-1])
    return ranges


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Reduce each row with ``ufunc``, returning 0 for empty rows."""
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    reduced = np.zeros(len(bounds) - 1, dtype or values.dtype)
    reduced[nonempty_rows] = ufunc.reduceat(
        values, bounds[nonempty_rows], dtype=reduced.dtype
    )
    return reduced


def sum_rows(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of boolean or integer values."""
    return reduce_rows(np.add, values, bounds, np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
