"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

1. Exact duplicates are linked by fingerprint, and only one representative is processed further.
2. Texts whose signatures match in a band share a bucket. Buckets with the same minimum id form a
   *cell*, so a text is shuffled once per cell instead of once per band or candidate pair.
3. Each task verifies a cell and returns a spanning forest of its matches instead of all pairs.
4. A cell that is too large for one task is verified in blocks. Texts outside the cell's largest
   duplicate class are then compared with every block, so no match is lost. Texts that provably have
   no match skip this step, which resolves cells caused by shared boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.kernels.arrays import to_lists
from ratewright.llm.columns import apply_text_udf, sanitize_utf8
from ratewright.llm.components import connected_components
from ratewright.llm.kernels.probminhash import (
    compute_band_keys,
    extract_shingles,
    find_spanning_links,
)
from ratewright.llm.kernels.ragged import bounds_to_row_indices
from ratewright.llm.kernels.texts import iter_text_slices
from ratewright.operators.skew import skew_aware_join, estimate_table_bytes
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.workspace import checkpoint

_FINGERPRINT = "unhex(sha2(text, 256)) AS fingerprint"
# Minimum size counted per text, which caps the number of texts in a block.
_LEAST_TEXT_BYTES = 4096


@dataclass(frozen=True)
class MinHashParams:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. Case and punctuation are ignored.
        threshold: Minimum probability Jaccard similarity, with shingles weighted by frequency.
        n_bands: Number of LSH bands. The defaults miss 1 in 17,000 pairs at the threshold.
        band_size: Number of signature slots per band.
        block_bytes: Target bytes of text per block of a large cell. Does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_size: int = 6
    block_bytes: int = 4 << 20

    def __post_init__(self):
        require_positive(**asdict(self))


def assign_duplicate_classes(
    docs: DataFrame, params: MinHashParams = MinHashParams()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component.

    Texts shorter than a shingle match only texts with the same words, and texts without words match
    only exact duplicates. Null texts match nothing, and rows with a null id get a null class. Rows
    that share an id are treated as versions of one document and share a class.
    """
    linked_docs = _find_linked_documents(docs, params)
    classes = _size_aware_join(docs.select("doc_id"), linked_docs, "doc_id", "left")
    return classes.selectExpr("doc_id", "coalesce(class_id, doc_id) AS class_id")


def drop_near_duplicates(
    docs: DataFrame, params: MinHashParams = MinHashParams()
) -> DataFrame:
    """Deduplicate to one row per class, keeping the lowest id. All rows with a null id are kept."""
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    duplicates = (
        _find_linked_documents(docs, params)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    deduped = _size_aware_join(rows, duplicates, "doc_id", "left_anti")
    id_counts = rows.dropna(subset=["doc_id"]).groupBy("doc_id").count()
    repeated_ids = checkpoint(id_counts.filter("count > 1").select("doc_id"))
    if not repeated_ids.isEmpty():
        versions = _size_aware_join(
            deduped, repeated_ids, "doc_id", "left_semi"
        ).groupBy("doc_id")
        canonical = versions.agg(F.expr("max_by(row, coalesce(row.text, '')) AS row"))
        deduped = _size_aware_join(
            deduped, repeated_ids, "doc_id", "left_anti"
        ).unionByName(canonical)
    return deduped.select("row.*")


def _find_linked_documents(docs: DataFrame, params: MinHashParams) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for documents that have an exact or near duplicate."""
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_utf8()).dropna()
    sketches = checkpoint(_compute_sketches(texts, params))
    distinct_sketches = checkpoint(
        sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            F.expr("min(doc_id) < max(doc_id) AS is_copied"),
            F.first("n_bytes").alias("n_bytes"),
            F.first("bands").alias("bands"),
        )
    )
    canonical = distinct_sketches.filter("is_copied").selectExpr(
        "fingerprint", "doc_id AS target"
    )
    fingerprints = sketches.selectExpr("fingerprint", "doc_id AS source")
    edges = _size_aware_join(fingerprints, canonical, "fingerprint").select(
        "source", "target"
    )

    members = checkpoint(_find_lsh_candidates(distinct_sketches))
    n_blocks = F.ceil(F.sum("n_bytes") / params.block_bytes).alias("n_blocks")
    large_cells = checkpoint(
        members.groupBy("cell").agg(n_blocks).filter("n_blocks > 1")
    )
    members = checkpoint(_join_member_texts(members, large_cells, texts))
    classes = _links_to_classes(
        edges.unionByName(_verify(_assign_blocks(members), params))
    )
    if large_cells.isEmpty():
        return classes
    edges = classes.selectExpr("doc_id AS source", "class_id AS target")
    return _links_to_classes(
        edges.unionByName(
            _verify(_build_cross_block_tiles(members, classes, params), params)
        )
    )


def _compute_sketches(texts: DataFrame, params: MinHashParams) -> DataFrame:
    size = params.shingle_words
    n_bands = params.n_bands
    band_size = params.band_size

    def compute_bands(batch: pa.Array) -> pa.Array:
        return to_lists(
            compute_band_keys(extract_shingles(batch, size), n_bands, band_size)
        )

    return texts.select(
        "doc_id",
        F.expr(_FINGERPRINT),
        F.expr(f"greatest(octet_length(text), {_LEAST_TEXT_BYTES}) AS n_bytes"),
        apply_text_udf(compute_bands, "array<bigint>").alias("bands"),
    )


def _find_lsh_candidates(sketches: DataFrame) -> DataFrame:
    """Find texts that share an LSH bucket with another text, with one row per text and cell."""
    banded = sketches.select(
        "doc_id", "fingerprint", "n_bytes", F.explode("bands").alias("band")
    )
    buckets = banded.groupBy("band").agg(
        F.min("doc_id").alias("cell"), F.count("*").alias("n")
    )
    shared_buckets = checkpoint(buckets.filter("n > 1").select("band", "cell"))
    return _size_aware_join(banded, shared_buckets, "band").drop("band").distinct()


def _join_member_texts(
    members: DataFrame, large_cells: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return one row per member with its text and its list of cells (at most one per band)."""
    assignments = _size_aware_join(members, large_cells, "cell", "left")
    cells_by_text = assignments.groupBy("fingerprint", "doc_id", "n_bytes").agg(
        F.expr("collect_list(struct(cell, coalesce(n_blocks, 1) AS n_blocks)) AS cells")
    )
    keyed = texts.selectExpr(_FINGERPRINT, "text")
    matched = _size_aware_join(
        keyed, members.select("fingerprint"), "fingerprint", "left_semi"
    )
    return matched.distinct().join(cells_by_text, "fingerprint")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each cell into blocks, replicating its lowest-id text to every block."""
    blocks_expr = (
        "if(doc_id = cell, sequence(0, n_blocks - 1), array(pmod(spread, n_blocks)))"
    )
    return members.selectExpr(
        "*", "xxhash64(fingerprint) AS spread", "inline(cells)"
    ).selectExpr(
        "cell",
        f"explode({blocks_expr}) AS right_block",
        "0L AS left_block",
        "doc_id AS class_id",
        "text",
        "true AS is_left",
        "true AS is_right",
    )


def _build_cross_block_tiles(
    members: DataFrame, classes: DataFrame, params: MinHashParams
) -> DataFrame:
    """Build tiles pairing the texts outside each large cell's largest class with all its texts."""
    candidates = members.filter("array_max(cells.n_blocks) > 1")
    isolated_texts = checkpoint(_find_isolated_texts(candidates, params))
    candidates = _size_aware_join(
        candidates, isolated_texts, "fingerprint", "left_anti"
    )
    assignments = (
        candidates.selectExpr("*", "inline(cells)").filter("n_blocks > 1").drop("cells")
    )
    assignments = _size_aware_join(assignments, classes, "doc_id", "left")
    assignments = checkpoint(
        assignments.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    )
    unresolved_cells = checkpoint(
        assignments.groupBy("cell", "class_id")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .groupBy("cell")
        .agg(
            F.max_by("class_id", "n_bytes").alias("largest"),
            F.ceil((F.sum("n_bytes") - F.max("n_bytes")) / params.block_bytes).alias(
                "n_left"
            ),
        )
        .filter("n_left > 0")
    )
    assignments = _size_aware_join(assignments, unresolved_cells, "cell")
    left = assignments.filter("class_id != largest").selectExpr(
        *("cell", "class_id", "text", "true AS is_left", "false AS is_right"),
        "pmod(xxhash64(fingerprint), n_left) AS left_block",
        "explode(sequence(0, n_blocks - 1)) AS right_block",
    )
    right = assignments.selectExpr(
        *("cell", "class_id", "text", "false AS is_left", "true AS is_right"),
        "explode(sequence(0, n_left - 1)) AS left_block",
        "pmod(xxhash64(fingerprint), n_blocks) AS right_block",
    )
    return left.unionByName(right)


def _find_isolated_texts(members: DataFrame, params: MinHashParams) -> DataFrame:
    """Find texts whose unique shingles carry too much weight for any other member to match.

    A text's similarity to another is at most its total weight on the shingles they share.
    """
    size = params.shingle_words

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                shingles = extract_shingles(texts, size)
                hashes, idx, n = np.unique(
                    shingles.hashes, return_index=True, return_counts=True
                )
                fingerprints = batch["fingerprint"].take(
                    row_offset + bounds_to_row_indices(shingles.bounds)[idx]
                )
                columns = [
                    hashes.view(np.int64),
                    n,
                    fingerprints,
                    shingles.weights[idx],
                ]
                yield pa.record_batch(
                    columns, names=["shingle", "n", "fingerprint", "weight"]
                )
                row_offset += len(texts)

    first_value_aggs = [F.first(name).alias(name) for name in ("fingerprint", "weight")]
    return (
        members.select("fingerprint", "text")
        .mapInArrow(
            count_shingles,
            "shingle bigint, n bigint, fingerprint binary, weight double",
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"), *first_value_aggs)
        .filter("n = 1")
        .groupBy("fingerprint")
        .agg(F.sum("weight").alias("own"))
        .filter(F.col("own") > 1 - params.threshold + 1e-6)
        .select("fingerprint")
    )


def _verify(tiles: DataFrame, params: MinHashParams) -> DataFrame:
    """Compare each tile's left and right texts by exact similarity and return class edges."""
    size = params.shingle_words
    threshold = params.threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingles = extract_shingles(tile["text"].combine_chunks(), size)
        left = np.flatnonzero(tile["is_left"])
        right = np.flatnonzero(tile["is_right"])
        edges = find_spanning_links(
            shingles, np.asarray(tile["class_id"]), left, right, threshold
        )
        return pa.table({"source": edges[:, 0], "target": edges[:, 1]})

    grouped = tiles.groupBy("cell", "left_block", "right_block")
    # Checkpoint now, or the next step would keep a second Python worker alive in every task.
    return checkpoint(grouped.applyInArrow(verify_tile, "source bigint, target bigint"))


def _links_to_classes(edges: DataFrame) -> DataFrame:
    return connected_components(edges).selectExpr("node AS doc_id", "least AS class_id")


def _size_aware_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run ``skew_aware_join``, counting the materialized table to choose broadcast or salting."""
    values_per_row = len(table.columns) + 4 * (key == "fingerprint")
    return skew_aware_join(
        df, table, [key], how, estimate_table_bytes(table.count(), values_per_row)
    )
