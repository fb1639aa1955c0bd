"""Rating history blocks respect size limits, never split a user, and preserve all data."""

from collections import Counter
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.kernels import blocks

ids = st.sampled_from([-(2**63), -1, 0, 1, 2, 3, 2**32, 2**63 - 1])
cells = st.tuples(
    ids, ids, st.sampled_from([0, 1, 255, 2**40]), st.sampled_from([0.1, 4.5, 1e300])
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(cells, max_size=40),
    st.integers(1, 9),
    st.integers(1, 4),
    st.integers(1, 12),
)
def test_blocks_preserve_all_entries_across_batch_boundaries(
    rows, batch_size, max_users, max_rows
):
    rows = sorted(rows)
    column_names = "user_id", "item_id", "n", "total"
    table = pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows])
    with patch.multiple(blocks, _USERS_PER_BLOCK=max_users, _ROWS_PER_BLOCK=max_rows):
        unpacked_blocks = list(
            blocks.unpack_blocks(blocks.pack(table.to_batches(batch_size)))
        )
    counts, totals, actual = Counter(), Counter(), []
    for user, item, n, total in rows:
        counts[user, item] += n
        totals[user, item] += total
    for block in unpacked_blocks:
        assert len(block.user_ids) <= max_users
        assert block.sizes.sum() - block.sizes.max() < max_rows
        pairs = block.user_ids.repeat(block.sizes), block.item_ids[block.partners]
        actual += zip(
            *(column.tolist() for column in (*pairs, block.counts, block.totals))
        )
    assert sorted(actual) == [(*pair, counts[pair], totals[pair]) for pair in counts]
    assert sum(len(block.user_ids) for block in unpacked_blocks) == len(
        {row[0] for row in rows}
    )
