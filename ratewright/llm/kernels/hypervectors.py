"""Hyperdimensional text encoding from character n-grams (Joshi, Halseth and Kanerva, 2016)."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from ratewright.llm.kernels.ragged import sum_rows, splitmix64, concat_ranges
from ratewright.llm.kernels.texts import Characters

_WORD_SEPARATOR = ord(" ")
_NGRAMS_PER_BATCH = 8192


def _normalize_char(char: str) -> int:
    return (
        ord(char.lower()[0])
        if unicodedata.category(char)[0] in "LM"
        else _WORD_SEPARATOR
    )


@dataclass(frozen=True)
class HypervectorEncoder:
    """Encodes texts as hypervectors.

    Attributes:
        dimensions: Vector dimensionality. Must be a multiple of 64.
        n: Number of characters per n-gram. A word separator counts as one character.
        seed: Seed for the random letter vectors.
    """

    dimensions: int = 2048
    n: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.n < 1 or self.dimensions < 64 or self.dimensions % 64:
            raise ValueError(
                "n must be positive, and dimensions a positive multiple of 64"
            )

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the element-wise product of each n-gram's random bipolar (+1/-1) letter vectors.

        To encode order, each vector is rotated once for every letter after it. Signs are stored as
        bits, so multiplication is an XOR. Each rotation shifts by one byte.
        """
        letters, codes = np.unique(ngrams, return_inverse=True)
        seeds = splitmix64(letters.astype(np.int64) + (self.seed << 32))
        vectors = splitmix64(
            seeds[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )
        products = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for letter_codes in codes.reshape(ngrams.shape).T:
            products = (
                np.roll(products, 1, axis=1) ^ vectors.view(np.uint8)[letter_codes]
            )
        return (1 - 2 * np.unpackbits(products, axis=1).view(np.int8)).astype(
            np.float32
        )

    def profiles(self, column: pa.Array) -> np.ndarray:
        """Return each text's L2-normalized sum of n-gram vectors, or zeros if it has no letters.

        Each n-gram is weighted roughly by the square root of its count, so a repeated word cannot
        dominate. Weights are rounded to integers to keep results independent of summation order.
        """
        chars = Characters(column)
        letters, bounds = _normalize_texts(chars)
        sizes = (np.diff(bounds) + 2 - self.n).clip(min=0)
        starts = concat_ranges(bounds[:-1], sizes)
        keys = np.zeros(max(len(letters) - self.n + 1, 0), np.int64)
        for pos in range(self.n):
            # The base is odd and exceeds every code point, so keys are collision-free for n <= 3
            # and act as a hash for larger n.
            keys = keys * 0x110001 + letters[pos : pos + len(keys)]
        codes, distinct_keys = pd.factorize(keys[starts])
        distinct_starts = np.empty(len(distinct_keys), np.int64)
        distinct_starts[codes] = starts
        rows = np.repeat(np.arange(len(column)), sizes)

        bundles = np.zeros((len(column), self.dimensions))
        for offset in range(0, len(distinct_keys), _NGRAMS_PER_BATCH):
            ngrams = letters[
                distinct_starts[offset : offset + _NGRAMS_PER_BATCH, None]
                + np.arange(self.n)
            ]
            flat_indices = rows * len(ngrams) + codes - offset
            flat_indices = flat_indices[
                (codes >= offset) & (codes < offset + len(ngrams))
            ]
            counts = np.bincount(
                flat_indices, minlength=len(column) * len(ngrams)
            ).astype(np.float32)
            bundles += np.rint(4 * np.sqrt(counts)).reshape(
                len(column), -1
            ) @ self.bind(ngrams)
        bundles[sum_rows(chars.classify(str.isalpha), chars.bounds) == 0] = 0
        return normalize_rows(bundles)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-300)


def _normalize_texts(chars: Characters) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase letters and delimit each word with a single separator on either side.

    Returns the code points and row bounds. Each text starts at its leading separator.
    """
    letters = np.insert(
        chars.classify(_normalize_char, np.int32), chars.bounds, _WORD_SEPARATOR
    )
    is_separator = letters == _WORD_SEPARATOR
    keep_indices = np.flatnonzero(
        np.append(True, ~(is_separator[1:] & is_separator[:-1]))
    )
    boundary_indices = chars.bounds + np.arange(len(chars.bounds))
    return (
        letters[keep_indices],
        np.searchsorted(keep_indices, boundary_indices, side="right") - 1,
    )
