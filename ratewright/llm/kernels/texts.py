"""Text batches as flat arrays of bytes, characters and words, avoiding per-word Python objects."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewright.llm.kernels.ragged import (
    sizes_to_bounds,
    splitmix64,
    concat_ranges,
    reduce_rows,
)

SLICE_BYTES = 1 << 20
# Minimum size counted per row. Caps the rows per slice, which bounds fixed per-row allocations.
_MIN_ROW_BYTES = 1024


def iter_text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield one or more column slices of about ``max_bytes`` each, without splitting any text."""
    sizes = np.asarray(pc.binary_length(column).fill_null(0)).clip(min=_MIN_ROW_BYTES)
    split_points = np.flatnonzero(np.diff(sizes_to_bounds(sizes)[:-1] // max_bytes)) + 1
    for start, end in zip([0, *split_points], [*split_points, len(column)]):
        yield column[start:end]


def in_word(char: str) -> bool:
    """Return whether a character is a Unicode letter, mark or number."""
    return unicodedata.category(char)[0] in "LMN"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in order of occurrence.

    Attributes:
        distinct: The dictionary of distinct words.
        codes: The index into ``distinct`` of each word occurrence.
        bounds: The offsets into ``codes`` that delimit each text.
        starts: The start character offset of each word, relative to the whole batch.
        ends: The exclusive end character offset of each word.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word."""
        return Texts(pc.utf8_lower(self.distinct)).hashes()[self.codes]


class Texts:
    """A text column as a ragged array of UTF-8 bytes. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array):
        self.column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = self.column.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(column) + 1, 8 * self.column.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        indexed_bytes = concat_ranges(0, np.diff(self.bounds)) << 8 | self.data
        return splitmix64(reduce_rows(np.add, splitmix64(indexed_bytes), self.bounds))

    def cut(self, bounds: np.ndarray) -> pa.Array:
        """Return the substrings between consecutive byte offsets."""
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)


class Characters:
    """A text column as a ragged array of code points. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array):
        self.texts = Texts(column)
        self.points = np.frombuffer(
            str(self.texts.data, "utf-8").encode("utf-32-le"), np.int32
        )
        self.bounds = sizes_to_bounds(np.asarray(pc.utf8_length(self.texts.column)))
        self._present = np.flatnonzero(np.bincount(self.points, minlength=1))

    def classify(
        self, classifier: Callable[[str], int], dtype: type = np.uint8
    ) -> np.ndarray:
        """Return the category of each character, calling ``classifier`` once per distinct one."""
        table = np.zeros(self._present.max(initial=0) + 1, dtype)
        table[self._present] = [
            classifier(chr(code_point)) for code_point in self._present
        ]
        return table.take(self.points)

    def byte_bounds(self) -> np.ndarray:
        """Return the byte offsets that delimit each character."""
        return np.flatnonzero(np.append(self.texts.data & 0xC0 != 0x80, True))

    def words(self, classifier: Callable[[str], int] = in_word) -> Words:
        """Split texts into maximal runs of one character category. Category 0 is a separator."""
        categories = self.classify(classifier)
        is_boundary = np.zeros(len(categories) + 1, bool)
        is_boundary[1:-1] = categories[1:] != categories[:-1]
        is_boundary[self.bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(categories[run_bounds[:-1]])
        encoded = (
            self.texts.cut(self.byte_bounds()[run_bounds])
            .take(word_runs)
            .dictionary_encode()
        )
        starts = run_bounds[word_runs]
        ends = run_bounds[word_runs + 1]
        bounds = np.searchsorted(starts, self.bounds)
        return Words(
            encoded.dictionary, np.asarray(encoded.indices), bounds, starts, ends
        )


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams within each row and return the hashes with their row bounds."""
    ngram_hashes = np.full(max(len(hashes) - n + 1, 0), n, np.uint64)
    for offset in range(n):
        ngram_hashes = splitmix64(
            ngram_hashes ^ hashes[offset : offset + len(ngram_hashes)]
        )
    sizes = (np.diff(bounds) - n + 1).clip(min=0)
    return ngram_hashes[concat_ranges(bounds[:-1], sizes)], sizes_to_bounds(sizes)
