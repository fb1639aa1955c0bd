"""Vectorized byte-pair encoding (BPE) merges over batches of pre-tokens."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from ratewright.llm.kernels.ragged import sizes_to_bounds, concat_ranges

REMOVED_SYMBOL = -1
_NO_MERGE_RANK = 2**31 - 1
# The vectorized path needs one pass per merge, so longer rows use an equivalent heap-based path.
_MAX_VECTORIZED_LENGTH = 512


class MergeRules:
    """A vocabulary's BPE merge rules, mapping each symbol pair to its rank and merged symbol."""

    def __init__(self, rules: Sequence[tuple[int, int, int, int]]):
        """Each rule is (left symbol, right symbol, rank, merged symbol)."""
        left, right, rank, merged = np.array(rules, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        self._ranks = np.append(rank, _NO_MERGE_RANK).astype(np.int32)
        self._merged = merged.astype(np.int32)
        self._by_pair = None

    def apply(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        """Merge each row in place until no rule applies: lowest rank first, then leftmost.

        The merged symbol replaces the left symbol, and the right one becomes ``REMOVED_SYMBOL``.
        """
        sizes = np.diff(bounds)
        is_vectorizable = (sizes > 1) & (sizes <= _MAX_VECTORIZED_LENGTH)
        self._merge_in_step(
            symbols, bounds[:-1][is_vectorizable], sizes[is_vectorizable]
        )
        for row in np.flatnonzero(sizes > _MAX_VECTORIZED_LENGTH):
            self._merge_alone(symbols[bounds[row] : bounds[row + 1]])

    def _rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge every row's lowest-ranked pair in each vectorized pass, skipping finished rows."""

        def get_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return self._ranks[self._rules(symbols[left], symbols[right])]

        positions = concat_ranges(starts, sizes).astype(np.int32)
        ranks = get_ranks(positions, np.roll(positions, -1))
        ranks[sizes_to_bounds(sizes)[1:] - 1] = _NO_MERGE_RANK
        while len(sizes):
            bounds = sizes_to_bounds(sizes)
            keys = ranks.astype(np.int64) << 32
            keys |= np.arange(len(keys))
            min_keys = np.minimum.reduceat(keys, bounds[:-1])
            has_merge = min_keys >> 32 < _NO_MERGE_RANK
            merge_idx = min_keys[has_merge] & 0xFFFFFFFF

            left, right = positions[merge_idx], positions[merge_idx + 1]
            symbols[left] = self._merged[self._rules(symbols[left], symbols[right])]
            symbols[right] = REMOVED_SYMBOL

            ranks[merge_idx] = _NO_MERGE_RANK
            idx_with_next = merge_idx[merge_idx + 2 < bounds[1:][has_merge]]
            ranks[idx_with_next] = get_ranks(
                positions[idx_with_next], positions[idx_with_next + 2]
            )
            idx_with_prev = merge_idx[merge_idx > bounds[:-1][has_merge]]
            ranks[idx_with_prev - 1] = get_ranks(
                positions[idx_with_prev - 1], positions[idx_with_prev]
            )

            keep_mask = np.repeat(has_merge, sizes)
            keep_mask[merge_idx + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            sizes = sizes[has_merge] - 1

    def _merge_alone(self, row: np.ndarray) -> None:
        if self._by_pair is None:
            ranked_merges = zip(self._ranks.tolist(), self._merged.tolist())
            self._by_pair = dict(zip(self._pairs.tolist(), ranked_merges))
        # A sentinel that never merges marks both ends of the doubly linked list.
        symbols = [*row.tolist(), REMOVED_SYMBOL]
        prev_pos = list(range(-1, len(row)))
        next_pos = [*range(1, len(row) + 1), 0]

        def get_rule(pos: int) -> tuple[int, int]:
            return self._by_pair.get(
                symbols[pos] << 32 | symbols[next_pos[pos]],
                (_NO_MERGE_RANK, REMOVED_SYMBOL),
            )

        ranks = self._ranks[self._rules(row[:-1], row[1:])]
        candidates = np.flatnonzero(ranks < _NO_MERGE_RANK)
        heap = list(zip(ranks[candidates].tolist(), candidates.tolist()))
        heapq.heapify(heap)
        while heap:
            queued_rank, pos = heapq.heappop(heap)
            rank, merged = get_rule(pos)
            if rank != queued_rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = merged, REMOVED_SYMBOL
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for affected_pos in (prev_pos[pos], pos):
                if (rank := get_rule(affected_pos)[0]) < _NO_MERGE_RANK:
                    heapq.heappush(heap, (rank, affected_pos))
        row[:] = symbols[:-1]
