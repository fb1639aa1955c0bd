"""Hashed word n-gram features and FTRL-Proximal logistic regression (McMahan et al., 2013)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewright.llm.kernels.ragged import splitmix64, bounds_to_row_indices, reduce_rows
from ratewright.llm.kernels.texts import (
    Characters,
    Words,
    in_word,
    hash_ngrams,
    iter_text_slices,
)

_WORD_SHAPE_PREDICATES = (
    "utf8_is_lower",
    "utf8_is_upper",
    "utf8_is_numeric",
    "utf8_is_alnum",
)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes word n-grams into sparse features. A run of punctuation counts as a word.

    Attributes:
        bits: Number of hash bits, giving ``2 ** bits`` buckets.
        longest: Maximum n-gram length, for both lowercased words and word shapes.
    """

    bits: int = 20
    longest: int = 2

    def __post_init__(self):
        if not 1 <= self.bits <= 24 or self.longest < 1:
            raise ValueError("bits must be from 1 to 24, and longest positive")

    def rows(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features in CSR form (buckets, values, bounds), with one row per text.

        Each value is the square root of the bucket's relative frequency in the text, which
        normalizes for text length. Two extra entries encode the intercept and log-scale length.
        """
        words = Characters(column).words(
            lambda char: 0 if char.isspace() else 1 + in_word(char)
        )
        mask, keys = (1 << self.bits) - 1, []
        for hashes in (words.hashes(), _hash_word_shapes(words)):
            for n in range(1, self.longest + 1):
                ngrams, bounds = hash_ngrams(hashes, words.bounds, n)
                keys.append(
                    bounds_to_row_indices(bounds) << self.bits
                    | ngrams.view(np.int64) & mask
                )
        row_base_keys = np.arange(len(column) + 1) << self.bits
        length_bucket = (
            splitmix64(np.frexp(np.diff(words.bounds))[1]).view(np.int64) & mask
        )
        extra_keys = np.concatenate(
            [row_base_keys[:-1], row_base_keys[:-1] | length_bucket]
        )
        keys, counts = np.unique(
            np.concatenate([*keys, extra_keys]), return_counts=True
        )
        bounds = np.searchsorted(keys, row_base_keys)
        values = np.sqrt(
            counts / reduce_rows(np.add, counts, bounds)[keys >> self.bits]
        )
        values[np.searchsorted(keys, extra_keys)] = 0.5
        return keys & mask, values, bounds

    def probabilities(self, column: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each text's sparse dot product with ``weights``."""
        buckets, values, bounds = self.rows(column)
        return sigmoid(reduce_rows(np.add, weights[buckets] * values, bounds))


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's case, character class and whether it repeats the previous word."""
    masks = (
        np.asarray(pc.call_function(name, [words.distinct]))
        for name in _WORD_SHAPE_PREDICATES
    )
    shape_bits = sum(mask.astype(np.int64) << bit for bit, mask in enumerate(masks, 1))
    is_repeat = np.diff(words.codes, prepend=-1, append=-1) == 0
    is_repeat[words.bounds] = False
    return splitmix64(shape_bits[words.codes] + is_repeat[:-1])


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-Proximal optimizer and its hyperparameters.

    Attributes:
        alpha: Base learning rate, decayed per weight by its accumulated squared gradients.
        beta: Smoothing term that damps each weight's early updates.
        l1: L1 penalty, which keeps the weights of rare n-grams at exactly zero.
        l2: L2 penalty on large weights.
        epochs: Number of passes over the training examples.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 5

    def fit(
        self, vectorizer: HashedNgrams, texts: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train with per-example updates and return the weights and their squared gradient sums."""
        examples = []
        for batch in iter_text_slices(texts):
            buckets, values, bounds = vectorizer.rows(batch)
            examples += zip(
                np.split(buckets, bounds[1:-1]), np.split(values, bounds[1:-1])
            )
        linear_terms, grad_sq_sums = np.zeros((2, 1 << vectorizer.bits))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_idx in rng.permutation(len(examples)):
                buckets, values = examples[example_idx]
                z = linear_terms[buckets]
                n = grad_sq_sums[buckets]
                weights = self._leader(z, n)
                gradient = (sigmoid(weights @ values) - labels[example_idx]) * values
                sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
                linear_terms[buckets], grad_sq_sums[buckets] = (
                    z + gradient - sigma * weights,
                    n + gradient**2,
                )
        return self._leader(linear_terms, grad_sq_sums), grad_sq_sums

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the closed-form weights that minimize the cumulative regularized loss."""
        thresholded = z - z.clip(-self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
