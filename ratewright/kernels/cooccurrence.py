"""Count common users for one tile of the item-item co-occurrence matrix."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from ratewright.kernels.arrays import list_sizes, flatten_lists, search_sorted_ids

COOCCURRENCE_SCHEMA = "item_id bigint, neighbour_id bigint, n_common bigint"

# Approximate number of basket entries plus counters processed per group of items.
_WORK_PER_GROUP = 1 << 18


def common_users(left: pa.Table, right: pa.Table) -> pa.Table:
    """Count co-occurrences as a sparse matrix product of two (``user_id``, ``items``) tables.

    For each left item, sum its users' baskets from the right table. This counts the item pairs
    within a basket without materialising them as rows.
    """
    schema = pa.schema(
        {"item_id": "int64", "neighbour_id": "int64", "n_common": "int64"}
    )
    if left.num_rows == 0 or right.num_rows == 0:
        return schema.empty_table()
    right = right.sort_by("user_id")
    neighbour_ids, neighbour_idx = np.unique(
        flatten_lists(right["items"]), return_inverse=True
    )
    sizes = list_sizes(right["items"])
    basket_ends = np.cumsum(sizes)

    left_user_ids = np.repeat(np.asarray(left["user_id"]), list_sizes(left["items"]))
    basket_idx, is_matched = search_sorted_ids(
        np.asarray(right["user_id"]), left_user_ids
    )
    left_item_ids = flatten_lists(left["items"])[is_matched]
    order = np.argsort(left_item_ids, kind="stable")
    basket_idx = basket_idx[is_matched][order]
    item_ids, starts, item_idx = np.unique(
        left_item_ids[order], return_index=True, return_inverse=True
    )

    width = len(neighbour_ids)
    cumulative_work = np.cumsum(sizes[basket_idx])[starts] + width * np.arange(
        len(starts)
    )
    group_starts = starts[
        np.flatnonzero(np.diff(cumulative_work // _WORK_PER_GROUP, prepend=-1))
    ]
    batches = []
    for start, end in pairwise([*group_starts, len(basket_idx)]):
        group_baskets = basket_idx[start:end]
        cumulative_sizes = np.cumsum(sizes[group_baskets])
        entry_idx = np.repeat(
            basket_ends[group_baskets] - cumulative_sizes, sizes[group_baskets]
        ) + np.arange(cumulative_sizes[-1])
        row_offsets = np.repeat(
            (item_idx[start:end] - item_idx[start]) * width, sizes[group_baskets]
        )
        counts = np.bincount(row_offsets + neighbour_idx[entry_idx])
        nonzero_idx = np.flatnonzero(counts)
        columns = [
            item_ids[item_idx[start] + nonzero_idx // width],
            neighbour_ids[nonzero_idx % width],
            counts[nonzero_idx],
        ]
        batches.append(pa.record_batch(columns, schema))
    return pa.Table.from_batches(batches, schema).combine_chunks()
