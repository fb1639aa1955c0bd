"""Exact top-k search by inner product, over a forest of M-trees.

Vectors are hash-partitioned into shards, with one tree per shard. A task searches one tree for
one block of queries and returns ``k`` rows per query, so the full score matrix is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ratewright.kernels.arrays import to_lists, to_matrix
from ratewright.llm.kernels.mtree import MTree, bulk_load, search
from ratewright.operators.ordering import top_k_per_group
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.limits import Limits, count_chunks, get_shuffle_partitions
from ratewright.runtime.workspace import checkpoint

_ENTRY_FIELDS = ("page", "child", "vec_id", "radius", "parent_distance")


@dataclass(frozen=True)
class VectorIndex:
    """An M-tree index held as a table with one row per page entry, which can be saved and reloaded.

    Input DataFrames have ``vec_id`` and ``vector``. A row is ignored if either is null or any
    component is null or not finite. Shorter vectors are zero-padded. Integer vectors get exact
    scores, which must fit in a long.
    """

    entries: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, page_size: int = 128) -> VectorIndex:
        """Index all valid rows in trees of about ``tile_side`` vectors, ``page_size`` per page."""
        if page_size < 2:
            raise ValueError(f"page_size must be at least 2, not {page_size}")
        spark = vectors.sparkSession
        element_type = _infer_element_type(vectors)
        valid_vectors = _select_valid_vectors(vectors, element_type)
        n_vectors, n_dims = valid_vectors.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()

        def build_tree(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            matrix = to_matrix(shard["vector"], n_dims, None)
            tree = bulk_load(np.asarray(shard["vec_id"]), matrix, page_size)
            columns = {name: getattr(tree, name) for name in _ENTRY_FIELDS}
            shard_ids = np.full(len(tree.page), shard["shard"][0].as_py())
            return pa.table(
                {"shard": shard_ids, **columns, "vector": to_lists(tree.vector)}
            )

        sharded = _resize_and_partition(
            valid_vectors,
            n_dims,
            "shard",
            count_chunks(n_vectors, Limits.of(spark).tile_side),
        )
        schema = (
            "shard bigint, page bigint, child bigint, vec_id bigint, radius double, "
            f"parent_distance double, vector array<{element_type}>"
        )
        return cls(
            checkpoint(sharded.groupBy("shard").applyInArrow(build_tree, schema))
        )

    def top_k(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

        Ties are broken by the lower id, and a query never matches its own id. Duplicate index rows
        are ranked separately. Queries are deduplicated by id, keeping the maximum vector.
        """
        require_positive(k=k)
        spark = queries.sparkSession
        element_type = _infer_element_type(self.entries, queries)
        unique_queries = (
            _select_valid_vectors(queries, element_type)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        n_shards, n_dims = self.entries.selectExpr(
            "coalesce(max(shard), 0) + 1", "coalesce(max(size(vector)), 1)"
        ).first()
        # A small index has few trees, so use smaller query blocks to keep all cores busy.
        n_blocks = max(
            count_chunks(queries.count(), Limits.of(spark).tile_side),
            count_chunks(spark.sparkContext.defaultParallelism, n_shards),
        )

        def search_tile(entries: pa.Table, block: pa.Table) -> pa.Table:
            query_ids = np.asarray(block["vec_id"])
            matrix = to_matrix(block["vector"], n_dims, None)
            matches = [query_ids[:0], query_ids[:0], matrix[:0, 0]]
            if len(entries) and len(block):
                entries = entries.sort_by("page")
                columns = (np.asarray(entries[name]) for name in _ENTRY_FIELDS)
                tree = MTree(*columns, to_matrix(entries["vector"], n_dims, None))
                matches = search(tree, query_ids, matrix, k)
            return pa.table(matches, names=["query_id", "vec_id", "score"])

        def replicate_to_tiles(
            df: DataFrame, replica_col: str, n_replicas: int
        ) -> GroupedData:
            replicated = df.selectExpr(
                "*", f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}"
            )
            tiled = replicated.withColumn(
                "tile", F.expr(f"int(shard * {n_blocks} + block)")
            )
            return tiled.repartitionById(n_tasks, "tile").groupBy("tile")

        n_tasks = min(n_shards * n_blocks, 4 * get_shuffle_partitions(spark))
        entries = self.entries.withColumn(
            "vector", F.col("vector").cast(f"array<{element_type}>")
        )
        trees = replicate_to_tiles(entries, "block", n_blocks)
        blocks = replicate_to_tiles(
            _resize_and_partition(unique_queries, n_dims, "block", n_blocks),
            "shard",
            n_shards,
        )
        schema = f"query_id bigint, vec_id bigint, score {element_type}"
        candidates = trees.cogroup(blocks).applyInArrow(search_tile, schema)
        top_matches = top_k_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return top_matches.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _infer_element_type(*dfs: DataFrame) -> str:
    element_types = (df.schema["vector"].dataType.elementType for df in dfs)
    return (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )


def _select_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    is_finite = "forall(vector, x -> abs(double(x)) < double('inf'))"
    valid_vectors = vectors.filter(f"vec_id IS NOT NULL AND {is_finite}")
    return valid_vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast(f"array<{element_type}>")
    )


def _resize_and_partition(
    vectors: DataFrame, n_dims: int, partition_col: str, n_partitions: int
) -> DataFrame:
    """Pad or truncate vectors to ``n_dims`` and assign each to a hash partition.

    The hash is salted with the input partition id so that duplicate rows can also be spread out.
    """
    return vectors.selectExpr(
        f"pmod(xxhash64(vec_id, vector, spark_partition_id()), {n_partitions}) AS {partition_col}",
        "vec_id",
        f"slice(concat(vector, array_repeat(0, {n_dims} - size(vector))), 1, {n_dims}) AS vector",
    )
