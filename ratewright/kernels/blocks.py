"""Serialise complete user rating histories into blocks of bounded size.

Training reads all histories in every iteration. Each block stores a few downcast arrays in one
binary value, which passes through the JVM without decoding and bounds a task's working set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCKS_SCHEMA = "block binary"

# A block ends at the next user boundary once either limit is reached.
_USERS_PER_BLOCK = 4_096
_ROWS_PER_BLOCK = 200_000


class RatingBlock(NamedTuple):
    """A sparse block of the rating matrix, with one entry per rated pair, grouped by user.

    Users and items are both sorted by ascending entry count.

    Attributes:
        item_ids: The distinct items that these users rated.
        sizes: The number of entries per user.
        partners: Each entry's index into ``item_ids``.
        counts: The number of ratings per entry.
        totals: The sum of ratings per entry.
    """

    user_ids: np.ndarray
    item_ids: np.ndarray
    sizes: np.ndarray
    partners: np.ndarray
    counts: np.ndarray
    totals: np.ndarray


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise rows already sorted by user into blocks, summing duplicate user-item pairs."""
    for rows in _split_at_user_boundaries(batches):
        buffer = BytesIO()
        for array in _build_block(rows):
            np.save(buffer, array, allow_pickle=False)
        yield pa.record_batch({"block": pa.array([buffer.getvalue()], pa.binary())})


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[RatingBlock]:
    """Deserialise the blocks produced by ``pack``, one at a time."""
    for batch in batches:
        for value in batch["block"]:
            buffer = BytesIO(value.as_py())
            yield RatingBlock(*(np.load(buffer) for _ in RatingBlock._fields))


def _split_at_user_boundaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split rows already sorted by user into one table per block, never splitting a user."""
    buffered = []
    n_rows = 0
    n_users = 0
    last_user = None
    for batch in filter(len, batches):
        users = np.asarray(batch["user_id"])
        starts = np.flatnonzero(
            np.append(users[0] != last_user, users[1:] != users[:-1])
        )
        last_user = users[-1]
        while True:
            user_capacity = min(
                _USERS_PER_BLOCK - n_users,
                starts.searchsorted(_ROWS_PER_BLOCK - n_rows),
            )
            if user_capacity >= len(starts):
                break
            end = starts[user_capacity]
            yield pa.Table.from_batches([*buffered, batch[:end]])
            batch = batch[end:]
            starts = starts[user_capacity:] - end
            buffered, n_rows, n_users = [], 0, 0
        buffered.append(batch)
        n_rows = n_rows + len(batch)
        n_users = n_users + len(starts)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_block(rows: pa.Table) -> RatingBlock:
    users = rows["user_id"].combine_chunks().dictionary_encode()
    items = rows["item_id"].combine_chunks().dictionary_encode()
    n_items = len(items.dictionary)
    pair_keys = np.asarray(users.indices, np.int64) * n_items + np.asarray(
        items.indices
    )
    pair_keys, entry_idx = np.unique(pair_keys, return_inverse=True)
    counts, totals = (
        np.bincount(entry_idx, np.asarray(rows[name])) for name in ("n", "total")
    )
    user_ids, user_idx = _reindex_by_frequency(
        np.asarray(users.dictionary), pair_keys // n_items
    )
    item_ids, item_idx = _reindex_by_frequency(
        np.asarray(items.dictionary), pair_keys % n_items
    )
    order = np.argsort(user_idx, kind="stable")
    entry_arrays = (
        column[order]
        for column in (item_idx, _downcast_integers(counts), _downcast_floats(totals))
    )
    return RatingBlock(user_ids, item_ids, np.bincount(user_idx), *entry_arrays)


def _reindex_by_frequency(
    ids: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ids by ascending frequency in ``indices`` and remap the indices to match."""
    order = np.argsort(np.bincount(indices), kind="stable")
    return ids[order], _downcast_integers(np.argsort(order))[indices]


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integer values to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max())))


def _downcast_floats(values: np.ndarray) -> np.ndarray:
    """Downcast float64 values to float32 if the conversion is lossless."""
    with np.errstate(over="ignore"):
        downcast = values.astype(np.float32)
    return downcast if np.array_equal(downcast, values) else values
