"""Vectorised BPE produces the same token ids and counts as the reference tokenizer libraries."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm.queries import token_counts
from ratewright.llm.token_counts import count_tokens, load_vocabulary
from tests.helpers import collect_sorted
from tests.llm.samples import (
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\r\t▁'.1é漢\xa0\x85\x1c　́",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<s>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=20
).map("".join)


@pytest.fixture(scope="module", params=["piece_bpe_32k.model", "byte_bpe_50k.json"])
def ours_and_library(request, tokenizer_dir):
    vocabulary = load_vocabulary(request.param)
    path = os.path.join(tokenizer_dir, request.param)
    if path.endswith(".model"):
        return vocabulary, sentencepiece.SentencePieceProcessor(model_file=path).encode
    reference = tokenizers.Tokenizer.from_file(path)
    return vocabulary, lambda text: reference.encode(text, add_special_tokens=False).ids


def assert_same_ids(tokenizer_pair, texts):
    vocabulary, reference_encode = tokenizer_pair
    expected = [reference_encode(text or "") for text in texts]
    column = pa.array(["left out", *texts], pa.string())[1:]
    ids, offsets = vocabulary.encode(column)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert vocabulary.count(column).tolist() == list(map(len, expected))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | TEXTS, max_size=6))
def test_token_ids_match_reference_for_any_batch(ours_and_library, texts):
    assert_same_ids(ours_and_library, texts)


def test_long_words_and_repeated_characters(ours_and_library):
    long_word = generate_text(random.Random(0), 3000).replace(" ", "")
    runs = [char * n for char in "a =7" for n in (2, 3, 17, 511, 512, 513, 5000)]
    assert_same_ids(ours_and_library, [long_word, "漢字かな" * 400, *runs])


def test_special_token_does_not_span_documents(ours_and_library):
    assert_same_ids(
        ours_and_library, ["a !<|endof", "text|>! b", "x <|endoftext|> <|endoftext|>"]
    )


def test_query_counts_tokens_without_truncation(spark, small_dir, tokenizer_dir):
    model = sentencepiece.SentencePieceProcessor(f"{tokenizer_dir}/piece_bpe_32k.model")
    expected = []
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        n_tokens = len(model.encode(doc["text"]))
        expected.append(
            (doc["doc_id"], len(doc["text"].encode()), n_tokens, n_tokens > 4096)
        )
    assert collect_sorted(token_counts(spark, small_dir)) == sorted(expected)


def test_preserves_other_columns_and_handles_invalid_utf8(spark, tokenizer_dir):
    vocabulary = load_vocabulary("piece_bpe_32k.model", tokenizer_dir)
    docs = with_conflicting_columns(make_documents(spark, ["a b", None])).selectExpr(
        "*", "'x' AS N_Tokens"
    )
    counts = count_tokens(docs, vocabulary)
    assert collect_sorted(counts, "n_tokens") == [(0,), (2,)]
    assert preserves_conflicting_columns(counts)
    # Deliberately corrupted text: the byte 0xFF is not valid UTF-8.
    malformed_counts = count_tokens(
        spark.sql("SELECT string(X'61FF') AS text"), vocabulary
    )
    assert collect_sorted(malformed_counts, "n_tokens") == [
        (vocabulary.count(pa.array(["a�"]))[0],)
    ]


def test_rejects_unsupported_and_missing_files(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json", tokenizer_dir)
    with pytest.raises(FileNotFoundError):
        load_vocabulary("missing.model", tokenizer_dir)
