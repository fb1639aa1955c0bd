"""Conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that a chunk's vectors stay in the CPU cache between the gather and multiply steps.
_CELLS_PER_CHUNK = 2_048


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return np.asarray(pc.list_flatten(column))


def list_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a column, or 0 for a null list."""
    return np.asarray(pc.list_value_length(column).fill_null(0)).astype(np.int64)


def to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert vectors of length ``width`` to matrix rows; ``dtype=None`` preserves their type."""
    return np.asarray(flatten_lists(column), dtype).reshape(len(column), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one vector per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialise each row of a float64 matrix to binary, which the JVM copies without decoding."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(row_type, len(matrix), [None, pa.py_buffer(matrix)])
    return rows.cast(pa.binary())


def from_bytes(column: pa.Array, width: int) -> np.ndarray:
    """Deserialise the output of ``to_bytes`` as a zero-copy view of the column's buffer."""
    rows = column.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    start = np.frombuffer(offsets, np.int64)[rows.offset]
    return np.frombuffer(data, count=len(rows) * width, offset=start).reshape(-1, width)


def search_sorted_ids(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each id's index in the non-empty ``sorted_ids`` and a mask of the ids found."""
    indices = np.searchsorted(sorted_ids, ids).clip(max=len(sorted_ids) - 1)
    return indices, sorted_ids[indices] == ids


def iter_padded_chunks(
    sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group non-empty lists of similar length into padded chunks for vectorised operations.

    Yields:
        The indices of the lists in the chunk; a matrix of indices into the flattened elements,
        padded by repeating each list's last index; and a mask that is false for padding.
    """
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    while len(order):
        max_length = sizes[order[0]]
        list_idx, order = np.split(order, [max(1, _CELLS_PER_CHUNK // max_length)])
        offsets = np.arange(max_length)
        lengths = sizes[list_idx, None]
        yield list_idx, starts[list_idx, None] + np.minimum(
            offsets, lengths - 1
        ), offsets < lengths
