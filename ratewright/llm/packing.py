"""Pack documents into training sequences by best-fit decreasing (Ding et al., 2024).

``assemble_sequences(pack_chunks(tokenize_and_chunk(docs, ...), ...))`` converts texts to
sequences of token ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.columns import apply_text_udf
from ratewright.llm.kernels.bins import pack_best_fit, split_into_chunks
from ratewright.llm.kernels.vocabularies import Vocabulary
from ratewright.llm.token_counts import TOKENIZER_SLICE_BYTES
from ratewright.operators.ordering import add_global_row_numbers
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.limits import count_chunks as n_parts
from ratewright.runtime.workspace import new_scratch_path
from ratewright.sources.tables import write_table

_CHUNKS_TYPE = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split it if it exceeds ``capacity``.

    Every chunk of a document except the first has exactly ``capacity`` tokens. A null or empty
    text yields only the EOS token. Duplicate rows each produce their own chunks.

    Returns:
        One row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (offset in
        the document), ``length``, and ``ids`` as little-endian unsigned 32-bit integers.
    """
    require_positive(capacity=capacity)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        token_ids, offsets = vocabulary.encode(texts)
        ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id)
        return split_into_chunks(
            ids_with_eos, offsets + np.arange(len(offsets)), capacity
        )

    chunks = apply_text_udf(
        tokenize_batch, _CHUNKS_TYPE, slice_bytes=TOKENIZER_SLICE_BYTES
    )
    return docs.select("doc_id", F.inline(chunks))


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_pieces: int = 100_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    A full chunk gets its own sequence. Partial chunks are sorted by length and distributed
    round-robin into shards of at most ``shard_pieces``, so every shard has the same length
    distribution and packs nearly as tightly as a global pass would. Token ids are not shuffled to
    the packing tasks, which only need lengths. Ties are broken by ``doc_id`` and ``piece``.

    Raises:
        ValueError: If a ``length`` is null or not between 1 and ``capacity``.
    """
    require_positive(capacity=capacity, shard_pieces=shard_pieces)
    with_row_ids = chunks.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("serial"), F.struct("*").alias("row")
    )
    staged = write_table(with_row_ids, new_scratch_path(chunks.sparkSession, "pieces"))
    is_partial = F.col("row.length") < capacity
    is_invalid = ~F.col("row.length").between(1, capacity).eqNullSafe(True)
    n_partial, n_invalid = staged.agg(
        F.count_if(is_partial), F.count_if(is_invalid)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 1 and {capacity}")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("position")
        row_ids = np.asarray(shard["serial"])
        first_chunk_indices, offsets = pack_best_fit(
            np.asarray(shard["length"]), capacity
        )
        return pa.table(
            {
                "serial": row_ids,
                "sequence_id": row_ids[first_chunk_indices],
                "offset": offsets,
            }
        )

    lengths = staged.filter(is_partial).select(
        "serial", "row.length", "row.doc_id", "row.piece"
    )
    assignments = (
        add_global_row_numbers(lengths, [F.desc("length"), "doc_id", "piece", "serial"])
        .selectExpr("serial", "length", "position")
        .withColumn("shard", F.col("position") % n_parts(n_partial, shard_pieces))
        .groupBy("shard")
        .applyInArrow(pack_shard, "serial bigint, sequence_id bigint, offset bigint")
    )
    partial_chunks = (
        staged.filter(is_partial)
        .join(assignments, "serial")
        .select("row.*", "sequence_id", "offset")
    )
    full_chunks = staged.filter(~is_partial).selectExpr(
        "row.*", "serial AS sequence_id", "0L AS offset"
    )
    return partial_chunks.union(full_chunks)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``length`` and ``ids``, with its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
