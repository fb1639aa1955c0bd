"""Count tokens by applying BPE merges in rank order across all pre-tokens of a batch at once."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame

from ratewright.llm.columns import apply_text_udf, with_struct_fields
from ratewright.llm.kernels.ragged import to_struct_array
from ratewright.llm.kernels.vocabularies import (
    ByteLevelBpeVocabulary,
    SentencePieceVocabulary,
    Vocabulary,
)

# Larger batches contain a higher share of duplicate words, which need no extra merge work.
TOKENIZER_SLICE_BYTES = 6 << 20


def load_vocabulary(filename: str, tokenizer_dir: str | None = None) -> Vocabulary:
    """Read a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``. The vocabulary is serialized with the tasks,
    so executors do not need the file.
    """
    path = os.path.join(
        os.environ.get("TOKENIZER_DIR", "") if tokenizer_dir is None else tokenizer_dir,
        filename,
    )
    if not os.path.isfile(path):
        raise FileNotFoundError(
            f"no vocabulary at {path}; pass its folder or set TOKENIZER_DIR"
        )
    return (
        SentencePieceVocabulary(path)
        if filename.endswith(".model")
        else ByteLevelBpeVocabulary(path)
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the token count of the whole ``text``, excluding BOS and EOS tokens.

    A null or empty text has 0 tokens. All rows and other columns are kept, with no shuffle.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        return to_struct_array(n_tokens=vocabulary.count(texts))

    counts = apply_text_udf(
        count_batch, "n_tokens bigint", slice_bytes=TOKENIZER_SLICE_BYTES
    )
    return with_struct_fields(docs, counts)
