"""Batch tokenization with public BPE vocabularies, matching their reference libraries' token ids.

Texts are split into chunks at boundaries that no token spans. BPE merges run only once per distinct
chunk in a batch.
"""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from ratewright.llm.kernels.merging import REMOVED_SYMBOL, MergeRules
from ratewright.llm.kernels.ragged import sizes_to_bounds, sum_rows, concat_ranges
from ratewright.llm.kernels.texts import Characters, Texts

_SPACE = ord(" ")
# SentencePiece's marker for a space.
_SPACE_MARK = "▁"
# The leading UTF-8 bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), _SPACE, 0xC2, 0xE1, 0xE2, 0xE3]
# The byte-level pre-tokenizer pattern, for texts mapped to ASCII equivalents and ending in \x80.
_END_OF_TEXT_BYTE = 0x80
_PRE_TOKEN_PATTERN = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9\x80]+|\s+(?![^\s\x80])|\s+"
)


class Vocabulary(ABC):
    """Encodes texts as token ids, without adding BOS or EOS tokens. Nulls produce no tokens."""

    def count(self, column: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, text_bounds, _, id_bounds = self._merge_chunks(column)
        return sum_rows(np.diff(id_bounds)[chunks], text_bounds)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        chunks, text_bounds, ids, id_bounds = self._merge_chunks(column)
        sizes = np.diff(id_bounds)[chunks]
        return (
            ids[concat_ranges(id_bounds[chunks], sizes)],
            sizes_to_bounds(sizes)[text_bounds],
        )

    def _merge_chunks(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        texts = Texts(self._normalise(column))
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[self._safe_cuts(texts)] = is_boundary[texts.bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        encoded = texts.cut(chunk_bounds).dictionary_encode()
        distinct_chunks = Characters(encoded.dictionary)
        symbols = self._merged_symbols(distinct_chunks)
        is_token = symbols != REMOVED_SYMBOL
        id_bounds = sizes_to_bounds(sum_rows(is_token, distinct_chunks.texts.bounds))
        text_bounds = np.searchsorted(chunk_bounds, texts.bounds)
        return np.asarray(encoded.indices), text_bounds, symbols[is_token], id_bounds

    def _normalise(self, column: pa.Array) -> pa.Array:
        return column

    @abstractmethod
    def _safe_cuts(self, texts: Texts) -> np.ndarray:
        """Return byte offsets where texts can be split without changing their tokenization."""

    @abstractmethod
    def _merged_symbols(self, chunks: Characters) -> np.ndarray:
        """Return the token id that starts at each byte of the chunks, or ``REMOVED_SYMBOL``."""


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece BPE model with byte fallback, whose only normalisation is a prefix space."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        exclusions = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            id_
            for id_ in range(len(model))
            if not any(test(id_) for test in exclusions)
        )
        pieces = {model.id_to_piece(id_): id_ for id_ in normal_ids}
        scores = sorted({model.get_score(id_) for id_ in pieces.values()}, reverse=True)
        ranks = {score: rank for rank, score in enumerate(scores)}
        self._merges = MergeRules(
            [
                (
                    pieces[piece[:split]],
                    pieces[piece[split:]],
                    ranks[model.get_score(id_)],
                    id_,
                )
                for piece, id_ in pieces.items()
                for split in range(1, len(piece))
                if piece[:split] in pieces and piece[split:] in pieces
            ]
        )
        self._letters = {piece: id_ for piece, id_ in pieces.items() if len(piece) == 1}
        self._letters[" "] = model.piece_to_id(_SPACE_MARK)
        self._bytes = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], "i4"
        )

        probe = "  Unnormalised ﬁne print,\n\t１２3 <s> \U0010fffd "
        spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        if spans_words or self.encode(pa.array([probe]))[0].tolist() != model.encode(
            probe
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )

    def _normalise(self, column: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.equal(column, ""), column, pc.binary_replace_slice(column, 0, 0, " ")
        )

    def _safe_cuts(self, texts: Texts) -> np.ndarray:
        spaces = np.flatnonzero(texts.data == _SPACE)
        return spaces[
            ~np.isin(texts.data[spaces - 1], [_SPACE, _SPACE_MARK.encode()[-1]])
        ]

    def _merged_symbols(self, chunks: Characters) -> np.ndarray:
        char_ids = chunks.classify(
            lambda char: self._letters.get(char, REMOVED_SYMBOL), np.int32
        )
        byte_bounds = chunks.byte_bounds()
        is_unknown = char_ids == REMOVED_SYMBOL
        fallback_idx = concat_ranges(
            byte_bounds[:-1][is_unknown], np.diff(byte_bounds)[is_unknown]
        )
        self._merges.apply(char_ids, chunks.bounds)
        symbols = np.full(len(chunks.texts.data), REMOVED_SYMBOL, np.int32)
        symbols[byte_bounds[:-1]] = char_ids
        symbols[fallback_idx] = self._bytes[chunks.texts.data[fallback_idx]]
        return symbols


class ByteLevelBpeVocabulary(Vocabulary):
    """A byte-level BPE model from a ``tokenizers`` file. Added tokens are matched literally."""

    def __init__(self, path: str):
        spec = json.loads(tokenizers.Tokenizer.from_file(path).to_str())
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = spec["model"]["vocab"]
        pairs = enumerate(spec["model"]["merges"])
        self._merges = MergeRules(
            [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in pairs]
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        # Printable bytes map to themselves; the rest map to U+0100 and up, in order.
        alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        remapped = (char for char in alphabet if ord(char) > 255)
        byte_chars = [
            chr(byte) if chr(byte) in alphabet else next(remapped)
            for byte in range(256)
        ]
        self._bytes = np.array([ids[char] for char in byte_chars], np.int32)

    def _safe_cuts(self, texts: Texts) -> np.ndarray:
        spaces = np.flatnonzero(texts.data[:-1] == _SPACE)
        split_points = [
            spaces[~np.isin(texts.data[spaces + 1], _WHITESPACE_LEAD_BYTES)]
        ]
        data = texts.data.tobytes()
        present = [token.encode() for token in self._added if token.encode() in data]
        if present:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(present, key=len, reverse=True)))
            )
            for start, end in zip(texts.bounds, texts.bounds[1:]):
                split_points.extend(
                    match.span() for match in pattern.finditer(data, start, end)
                )
        return np.concatenate(split_points)

    def _merged_symbols(self, chunks: Characters) -> np.ndarray:
        ascii_bytes = np.insert(
            chunks.classify(_to_ascii_equivalent), chunks.bounds[1:], _END_OF_TEXT_BYTE
        )
        sizes = np.fromiter(
            map(len, _PRE_TOKEN_PATTERN.findall(ascii_bytes.tobytes())), np.int64
        )
        symbols = self._bytes[chunks.texts.data]
        self._merges.apply(symbols, chunks.byte_bounds()[sizes_to_bounds(sizes)])
        added_token_idx = pc.index_in(
            chunks.texts.column, pa.array(self._added, pa.large_string())
        )
        for chunk in np.flatnonzero(added_token_idx.is_valid()):
            start, end = chunks.texts.bounds[chunk : chunk + 2]
            symbols[start:end] = REMOVED_SYMBOL
            symbols[start] = self._added[chunks.texts.column[chunk].as_py()]
        return symbols


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported)
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in spec["added_tokens"]
        )
    )


def _to_ascii_equivalent(char: str) -> int:
    """Return an ASCII code that pre-tokenizes like ``char``, per the library's Unicode tables."""
    if char.isascii():
        return ord(char)
    pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    matches = (
        probe
        for probe in "Z0~"
        if len(pre_tokenizer.pre_tokenize_str(probe + char)) == 1
    )
    return ord(next(matches, "\t"))
