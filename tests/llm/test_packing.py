"""Tests that sequence packing is best-fit decreasing and preserves every document's token ids."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

from ratewright.llm.kernels.bins import pack_best_fit
from ratewright.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from ratewright.llm.queries import sequence_layout
from ratewright.llm.token_counts import load_vocabulary
from tests.helpers import make_df
from tests.llm.samples import (
    make_documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

LENGTHS_SCHEMA = "doc_id bigint, piece int, length bigint"


@pytest.fixture(scope="module")
def encode(tokenizer_dir):
    tokenizer = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def brute_force_best_fit(sizes, capacity):
    """Return each chunk's offset in its best-fit bin, found by scanning every bin."""
    loads, offsets = [], []
    for size in sizes:
        offset = max((load for load in loads if load + size <= capacity), default=0)
        if offset:
            loads.remove(offset)
        loads.append(offset + size)
        offsets.append(offset)
    return offsets


def validated_sequence_lengths(rows, capacity):
    """Return each sequence's length, asserting that it is contiguous and within ``capacity``."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return lengths


@pytest.mark.parametrize("capacity", [1, 7, 64, 1024])
def test_segment_tree_finds_best_fit_bin(capacity):
    sizes = np.random.default_rng(capacity).integers(1, capacity + 1, 500)
    for input_sizes in (sizes, np.sort(sizes)[::-1]):
        assert pack_best_fit(input_sizes, capacity)[1].tolist() == brute_force_best_fit(
            input_sizes, capacity
        )


def test_documents_round_trip_through_packed_sequences(spark, encode):
    rng = random.Random(0)
    texts = [
        None,
        "",
        *(" a" * n for n in (30, 31, 32, 63)),
        *(generate_text(rng, n) for n in range(30)),
    ]
    chunks_df = tokenize_and_chunk(
        make_documents(spark, texts), load_vocabulary("byte_bpe_50k.json"), 32, 2
    )
    packed_df = pack_chunks(chunks_df, 32)
    sequences = {
        s.sequence_id: np.frombuffer(s.ids, "<u4")
        for s in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.orderBy("doc_id", "piece").collect()
    restored = defaultdict(list)
    for row in rows:
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 32
        )
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert restored == dict(enumerate(map(encode, texts)))
    lengths = sorted((row.length for row in rows), reverse=True)
    assert len(validated_sequence_lengths(rows, 32)) == brute_force_best_fit(
        lengths, 32
    ).count(0)


def test_sharded_packing_stays_efficient_with_many_duplicate_rows(spark):
    rng = random.Random(1)
    rows = [(n, 0, rng.randint(1, 100)) for n in range(1000)] + [(None, 0, 9)] * 500
    packed_df = pack_chunks(
        with_conflicting_columns(make_df(spark, rows, LENGTHS_SCHEMA)),
        100,
        shard_pieces=400,
    )
    n_unsharded_bins = brute_force_best_fit(
        sorted((row[2] for row in rows), reverse=True), 100
    ).count(0)
    assert (
        len(validated_sequence_lengths(packed_df.collect(), 100))
        <= 1.02 * n_unsharded_bins
    )
    assert packed_df.count() == len(rows) and preserves_conflicting_columns(packed_df)


def test_rejects_chunks_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            make_df(
                spark, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)], LENGTHS_SCHEMA
            ),
            8,
        )


def test_sequence_layout_checksums_match_reference_tokenizer(spark, small_dir, encode):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    token_ids = {doc["doc_id"]: np.array(encode(doc["text"]), "<u4") for doc in docs}
    rows = sequence_layout(spark, small_dir).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start :][: row.length]
        )
    lengths = validated_sequence_lengths(rows, 1024)
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(lengths.values()) == total_tokens
        and len(lengths) < 1.03 * total_tokens / 1024
    )
