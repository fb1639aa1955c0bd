"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1985)."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewright.llm.kernels.ragged import to_struct_array
from ratewright.llm.kernels.texts import Characters, Words

_ROOT = 0
_SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")]
)


def _words(column: pa.Array) -> tuple[Words, pa.Array]:
    """Tokenize texts into runs of ASCII alphanumeric or non-ASCII characters.

    Returns the words and their distinct values, with only ASCII letters lowercased in the latter.
    """
    words = Characters(column).words(lambda char: char.isalnum() or not char.isascii())
    return words, pc.ascii_lower(words.distinct)


class _AutomatonBuilder:
    """Online suffix automaton builder. Each state groups substrings with the same end positions."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]

    def extend(self, last: int, word: int) -> int:
        """Append ``word`` to the item prefix ending in state ``last`` and return its new state."""
        if word in self.moves[last]:
            return self._exact_target(last, word)
        state = self._new_state({}, _ROOT, self.longest[last] + 1)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exact_target(last, word)
        return state

    def _exact_target(self, source: int, word: int) -> int:
        """Follow ``word`` from ``source``, cloning the target if it holds longer substrings."""
        target = self.moves[source][word]
        length = self.longest[source] + 1
        if self.longest[target] == length:
            return target
        clone = self._new_state(dict(self.moves[target]), self.link[target], length)
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(word) == target:
            self.moves[source][word] = clone
            source = self.link[source]
        return clone

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1


class SuffixAutomaton:
    """Matches word windows from benchmark items against texts.

    A window is ``window`` consecutive words, or the entire item if it is shorter.
    """

    def __init__(self, item_ids: Sequence[str | None], texts: pa.Array, window: int):
        words, lowercased = _words(texts)
        encoded = lowercased.dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = np.asarray(encoded.indices)[words.codes].tolist()
        items = [
            symbols[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self._shortest_window = min([window, *(len(item) for item in items if item)])

        builder = _AutomatonBuilder()
        for item in items:
            state = _ROOT
            for word in item:
                state = builder.extend(state, word)
        self._link = array("i", builder.link)
        self._longest = array("i", builder.longest)
        self._move_bounds = array("i", accumulate(map(len, builder.moves), initial=0))
        self._move_words = array("i")
        self._move_targets = array("i")
        for transitions in builder.moves:
            for word, target in sorted(transitions.items()):
                self._move_words.append(word)
                self._move_targets.append(target)
        self._item_ids = list(item_ids)
        self._mark_windows(items, window)

    def _mark_windows(self, items: list[list[int]], window: int) -> None:
        """Index items by window state and link each state to its nearest window suffix."""
        n_states = len(self._link)
        self._window_size = array("i", [0]) * n_states
        state_item_pairs = set()
        for item_idx, item in enumerate(items):
            size, state = min(window, len(item)), _ROOT
            for n_read, word in enumerate(item, 1):
                state = self._move(state, word)
                while self._longest[self._link[state]] >= size:
                    state = self._link[state]
                if n_read >= size:
                    self._window_size[state] = size
                    state_item_pairs.add((state, item_idx))
        states, self._holders = (
            np.array(sorted(state_item_pairs), np.int32).reshape(-1, 2).T
        )
        self._holder_bounds = np.searchsorted(states, np.arange(n_states + 1)).astype(
            np.int32
        )
        self._nearest_window = array("i", [_ROOT]) * n_states
        for state in sorted(range(1, n_states), key=self._longest.__getitem__):
            inherited = self._nearest_window[self._link[state]]
            self._nearest_window[state] = (
                state if self._window_size[state] else inherited
            )

    def _move(self, state: int, word: int) -> int | None:
        end = self._move_bounds[state + 1]
        idx = bisect_left(self._move_words, word, self._move_bounds[state], end)
        return (
            self._move_targets[idx]
            if idx < end and self._move_words[idx] == word
            else None
        )

    def _stream(self, run: list[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (end offset, state, match length) for each window in an in-vocabulary run."""
        state, match_length = _ROOT, 0
        for n_read, word in enumerate(run, 1):
            while (target := self._move(state, word)) is None:
                state = self._link[state]
                match_length = self._longest[state]
            state, match_length = target, match_length + 1
            suffix = self._nearest_window[state]
            while suffix != _ROOT:
                if self._window_size[suffix] <= match_length:
                    yield n_read, suffix, match_length
                suffix = self._nearest_window[self._link[suffix]]

    def _runs(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (row, start, end) for each in-vocabulary run long enough to contain a window.

        An out-of-vocabulary word resets the automaton to its root, so runs are independent.
        """
        in_vocab = symbols >= 0
        is_edge = np.diff(in_vocab, prepend=False, append=False)
        is_edge[bounds] = True
        edges = np.flatnonzero(is_edge)
        is_candidate = in_vocab[edges[:-1]] & (np.diff(edges) >= self._shortest_window)
        starts = edges[:-1][is_candidate]
        ends = edges[1:][is_candidate]
        rows = np.searchsorted(bounds, starts, side="right") - 1
        return zip(rows.tolist(), starts.tolist(), ends.tolist())

    def scan(self, column: pa.Array) -> pa.StructArray:
        """Return each text's word count, longest match length, matched spans and item IDs."""
        words, lowercased = _words(column)
        symbols = np.asarray(pc.index_in(lowercased, self._vocabulary).fill_null(-1))[
            words.codes
        ]
        longest_match = np.zeros(len(column), np.int64)
        spans_by_row = defaultdict(list)
        states_by_row = defaultdict(set)
        for row, start, end in self._runs(symbols, words.bounds):
            for n_read, state, match_length in self._stream(
                symbols[start:end].tolist()
            ):
                first = start + n_read - self._window_size[state]
                while spans_by_row[row] and spans_by_row[row][-1][1] >= first:
                    first = min(first, spans_by_row[row].pop()[0])
                spans_by_row[row].append((first, start + n_read))
                states_by_row[row].add(state)
                longest_match[row] = max(longest_match[row], match_length)

        spans = [[]] * len(column)
        items = [[]] * len(column)
        char_offsets = np.cumsum([0, *pc.utf8_length(column).fill_null(0).to_pylist()])
        for row, row_spans in spans_by_row.items():
            word_base, char_base = words.bounds[row], char_offsets[row]
            spans[row] = [
                (
                    first - word_base,
                    end - word_base,
                    words.starts[first] - char_base,
                    words.ends[end - 1] - char_base,
                )
                for first, end in row_spans
            ]
            items[row] = self._items_of(states_by_row[row])
        return to_struct_array(
            n_words=np.diff(words.bounds),
            longest_match=longest_match,
            spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
            item_ids=pa.array(items, pa.list_(pa.string())),
        )

    def _items_of(self, states: set[int]) -> list[str]:
        bounds = self._holder_bounds
        item_indices = np.concatenate(
            [self._holders[bounds[s] : bounds[s + 1]] for s in states]
        )
        return sorted(
            {self._item_ids[item_idx] for item_idx in np.unique(item_indices)} - {None}
        )
