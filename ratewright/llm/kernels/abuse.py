"""Dense features for abusive language detection, and term extraction for lexicon learning."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ratewright.llm.kernels.ragged import sum_rows, bounds_to_row_indices, reduce_rows
from ratewright.llm.kernels.texts import Characters, in_word

# Common insults in English, German, French and Spanish. Other words are learned from labels.
INSULTS = (
    "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk moron morons scumbag stupid "
    "arschloch dummkopf trottel vollidiot abruti connard crétin imbécile salaud "
    "cabrón estúpido gilipollas idiota imbécil pendejo"
).split()
# Second-person pronouns in the same languages.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch "
    "tu toi ton vous votre tú usted ustedes vosotros"
).split()
# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_MASK_CHARS = "@$!*#%"
_REPEATED_LETTER_PATTERN = "|".join(3 * letter for letter in ascii_lowercase)
_OBFUSCATION_PATTERN = rf"[0-9{_MASK_CHARS}]\pL|\pL[0-9]|{_REPEATED_LETTER_PATTERN}"

_STEM_LENGTHS = range(3, 8)
_MAX_OCCURRENCES_PER_TEXT = 3
_CONTEXT_WINDOW_WORDS = 5
_PASSAGE_WORDS = 100
_VOTES_PER_TEXT = 3


class Lexicon:
    """Words and stems (marked by a trailing ``-``), each with a strength between 0 and 1."""

    def __init__(self, strengths: Mapping[str, float]):
        # Break ties in favour of the most specific term, to avoid generalising to unseen words.
        ranked = sorted(
            strengths, key=lambda t: (-strengths[t], t.endswith("-"), -len(t), t)
        )
        self.terms = pa.array(ranked, pa.string())
        self.beginnings = pc.utf8_slice_codeunits(
            self.terms, 0, _STEM_LENGTHS[0]
        ).unique()
        self.strengths = np.array([*(strengths[term] for term in ranked), 0.0])


class NormalizedWords:
    """The lowercased, deobfuscated words of a batch of texts."""

    def __init__(self, column: pa.Array):
        self._chars = Characters(column)
        self._words = self._chars.words(
            lambda char: in_word(char) or char in _MASK_CHARS
        )
        self._rows = bounds_to_row_indices(self._words.bounds)
        tokens = pc.utf8_lower(pc.utf8_rtrim(self._words.distinct, _MASK_CHARS))
        tokens = pc.utf8_ltrim(tokens, "!*#%")
        self._disguised = pc.match_substring_regex(tokens, _OBFUSCATION_PATTERN)
        deobfuscated = [
            re.sub(r"(.)\1{2,}", r"\1", word.translate(_LEETSPEAK_TABLE))
            for word in tokens.filter(self._disguised).to_pylist()
        ]
        self._plain = pc.replace_with_mask(
            tokens, self._disguised, pa.array(deobfuscated, tokens.type)
        )

    def term_counts(self) -> tuple[pa.Array, np.ndarray]:
        """Return each term and its occurrence count, capping the contribution of each text."""
        pairs, pair_counts = np.unique(
            self._rows << 32 | self._words.codes, return_counts=True
        )
        rows = pairs >> 32
        word_codes = pairs & 0xFFFFFFFF
        results = []
        for terms in _iter_terms(self._plain):
            encoded = terms.dictionary_encode()
            codes = np.asarray(encoded.indices.fill_null(-1))[word_codes]
            key_indices, row_term_keys = pd.factorize((rows << 32 | codes)[codes >= 0])
            capped_counts = np.bincount(key_indices, pair_counts[codes >= 0]).clip(
                max=_MAX_OCCURRENCES_PER_TEXT
            )
            results.append(
                (
                    encoded.dictionary,
                    np.bincount(row_term_keys & 0xFFFFFFFF, capped_counts),
                )
            )
        terms, counts = zip(*results)
        return pa.concat_arrays(terms).cast(pa.string()), np.concatenate(counts).astype(
            np.int64
        )

    def _matches(self, lexicon: Lexicon) -> np.ndarray:
        """Return the index of each word's strongest matching term, or the term count if none."""
        prefixes = pc.utf8_slice_codeunits(self._plain, 0, _STEM_LENGTHS[0])
        candidates = np.flatnonzero(pc.is_in(prefixes, lexicon.beginnings))
        best_matches = np.full(len(self._plain), len(lexicon.terms))
        for terms in _iter_terms(self._plain.take(candidates)):
            term_indices = pc.index_in(terms, lexicon.terms).fill_null(
                len(lexicon.terms)
            )
            best_matches[candidates] = np.minimum(
                best_matches[candidates], term_indices
            )
        return best_matches[self._words.codes]

    def strongest_terms(self, lexicon: Lexicon) -> pa.Array:
        """Return each text's top distinct terms by strength, flattened in text order."""
        matches = self._matches(lexicon)
        row_term_keys = np.unique(
            (self._rows << 32 | matches)[matches < len(lexicon.terms)]
        )
        ranks = np.arange(len(row_term_keys)) - np.searchsorted(
            row_term_keys, row_term_keys >> 32 << 32
        )
        return lexicon.terms.take(row_term_keys[ranks < _VOTES_PER_TEXT] & 0xFFFFFFFF)

    def features(self, lexicon: Lexicon) -> dict[str, np.ndarray]:
        """Compute per-text features, keyed by name. All features are 0 for an empty text."""
        words, chars = self._words, self._chars
        n_words = np.diff(words.bounds)

        def in_vocabulary(vocabulary: list[str]) -> np.ndarray:
            mask = pc.is_in(self._plain, pa.array(vocabulary, self._plain.type))
            return np.asarray(mask)[words.codes]

        def word_rate(values: np.ndarray) -> np.ndarray:
            return reduce_rows(np.add, values, words.bounds, float) / n_words.clip(
                min=1
            )

        def char_rate(char_class: int) -> np.ndarray:
            return sum_rows(char_classes == char_class, chars.bounds) / np.diff(
                chars.bounds
            ).clip(min=1)

        is_insult = in_vocabulary(INSULTS)
        is_second_person = in_vocabulary(SECOND_PERSON)
        strength = lexicon.strengths[self._matches(lexicon)]
        hits = is_insult | (strength > 0)
        is_obfuscated = np.asarray(self._disguised)[words.codes]
        near_second_person = (
            self._around(hits, is_second_person, _CONTEXT_WINDOW_WORDS) > 0
        )
        nearby_hits = self._around(hits, hits, _PASSAGE_WORDS)
        char_classes = chars.classify(_classify_char)
        return {
            "insult_density": word_rate(is_insult),
            "lexicon_density": word_rate(hits),
            "weighted_density": word_rate(strength),
            "densest_passage": reduce_rows(np.maximum, nearby_hits, words.bounds),
            "second_person_rate": word_rate(is_second_person),
            "second_person_proximity": word_rate(near_second_person)
            / word_rate(hits).clip(min=1e-12),
            "capital_rate": char_rate(1),
            "shouted_word_rate": word_rate(
                np.asarray(pc.utf8_is_upper(words.distinct))[words.codes]
            ),
            "exclamation_rate": char_rate(2),
            "punctuation_rate": char_rate(3),
            "obfuscation_rate": word_rate(is_obfuscated),
            "obfuscated_hit_rate": word_rate(is_obfuscated & hits),
        }

    def matrix(self, lexicon: Lexicon) -> np.ndarray:
        """Return the features as a float64 matrix with one row per text."""
        return np.column_stack(list(self.features(lexicon).values()))

    def _around(
        self, centre_mask: np.ndarray, neighbour_mask: np.ndarray, radius: int
    ) -> np.ndarray:
        """Count the flagged words within ``radius`` words of each centre, in the same text."""
        centres = np.flatnonzero(centre_mask)
        neighbours = np.flatnonzero(neighbour_mask)
        bounds = self._words.bounds
        start = np.maximum(centres - radius, bounds[self._rows[centres]])
        end = np.minimum(centres + radius + 1, bounds[self._rows[centres] + 1])
        counts = np.zeros(len(centre_mask), np.int32)
        counts[centres] = np.searchsorted(neighbours, end) - np.searchsorted(
            neighbours, start
        )
        return counts


def _iter_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (null unless the word is longer)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, 2**31 - 1, "-")
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _classify_char(char: str) -> int:
    if char.isupper():
        return 1
    if char in "!?":
        return 2
    return 0 if in_word(char) or char.isspace() else 3
