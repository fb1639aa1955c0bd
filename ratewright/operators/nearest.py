"""Exact dot-product ranking between two vector tables, computed in tiles."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.numeric import to_fixed_point
from ratewright.functions.vectors import is_nonzero, l2_normalize
from ratewright.kernels import scoring
from ratewright.operators.ordering import top_k_per_group
from ratewright.operators.skew import HotKeys, skew_aware_join, estimate_table_bytes
from ratewright.operators.tiles import Tiling
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.workspace import Materializer, checkpoint

# Similarities that are equal to this many decimal places are treated as ties.
SIMILARITY_DECIMALS = 9


@dataclass(frozen=True)
class Vectors:
    """A table of at most ``count`` ids, each with one ``features`` vector of length ``rank``."""

    table: DataFrame
    key: str
    count: int
    rank: int

    @classmethod
    def measure(cls, table: DataFrame, key: str) -> Vectors:
        """Wrap a table, computing the row count and vector length used for query planning."""
        length_exprs = [
            "coalesce(min(size(features)), 0)",
            "coalesce(max(size(features)), 0)",
        ]
        ((count, min_length, max_length),) = table.selectExpr(
            "count(*)", *length_exprs
        ).collect()
        if min_length != max_length:
            raise ValueError(
                f"vectors differ in length, from {min_length} to {max_length}"
            )
        return cls(table, key, count, max_length)

    def named(self, key: str, features_col: str = "features") -> DataFrame:
        """Select only the id and vector columns, aliased to the given names."""
        return self.table.selectExpr(
            f"bigint({self.key}) AS {key}", f"features AS {features_col}"
        )

    def checkpointed(self, materialize: Materializer = checkpoint) -> Vectors:
        """Return a materialized copy, checkpointed to the shared directory by default."""
        return replace(self, table=materialize(self.table))

    def only(self, df: DataFrame) -> Vectors:
        """Return the vectors whose ids appear in ``df``."""
        ids = df.select(self.key).distinct()
        return replace(self, table=self.table.join(ids, self.key, "left_semi"))

    def among(self, batch: DataFrame) -> Vectors:
        """Filter like ``only``, but count the ids first so that a small batch can be broadcast."""
        ids = batch.select(self.key).distinct()
        n_ids = ids.count()
        no_hot_keys = HotKeys(self.table, [self.key], largest=1)
        table = skew_aware_join(
            self.table,
            ids,
            [self.key],
            "left_semi",
            estimate_table_bytes(n_ids, 0),
            no_hot_keys,
        )
        return replace(self, table=table, count=min(self.count, n_ids))

    def attach(
        self,
        df: DataFrame,
        output_col: str,
        how: str = "inner",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join each id's vector onto ``df`` as ``output_col``."""
        table_bytes = estimate_table_bytes(self.count, self.rank)
        return skew_aware_join(
            df, self.named(self.key, output_col), [self.key], how, table_bytes, hot
        )

    def known(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose id has a vector."""
        ids = self.table.select(self.key)
        return skew_aware_join(
            df, ids, [self.key], "left_semi", estimate_table_bytes(self.count, 0)
        )


def find_top_k(
    left: Vectors,
    right: Vectors,
    k: int,
    exclude: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Find the top ``k`` right ids by dot product for each left id, breaking ties by lowest id.

    Each tile returns at most ``k`` rows per left id, and a window merges the per-tile results.

    Args:
        exclude: Pairs to exclude, identified by the two key columns. Duplicates are allowed.
        decimals: Precision at which scores are compared. Returned scores are not rounded.

    Returns:
        The left key, ``position``, the right key and ``score``.
    """
    require_positive(k=k)
    tiling = Tiling.plan(left.table.sparkSession, left.count, right.count)
    queries = tiling.left(
        left.named("id"), "id", _standardize_pair_columns(exclude, left, right)
    )
    top_k = find_top_k_per_tile(
        queries, tiling.right(right.named("id"), "id"), left.rank, k, decimals
    )
    if tiling.n_columns > 1:
        score = (
            F.col("score") if decimals is None else to_fixed_point("score", decimals)
        )
        top_k = top_k_per_group(
            top_k.drop("position"), ["id"], [score.desc(), "partner"], k
        )
    return top_k.selectExpr(
        f"id AS {left.key}", "position", f"partner AS {right.key}", "score"
    )


def find_most_similar(vectors: Vectors, k: int) -> DataFrame:
    """Find each id's ``k`` nearest neighbours by cosine, excluding self-matches and zero vectors.

    Returns:
        The key, ``position``, the key with the prefix ``similar_``, and ``similarity``.
    """
    key = vectors.key
    similar_key = f"similar_{vectors.key}"
    nonzero = vectors.table.filter(is_nonzero("features"))
    left = replace(
        vectors,
        table=nonzero.withColumn("features", l2_normalize("features", vectors.rank)),
    )
    right = replace(left, table=left.named(similar_key), key=similar_key)
    self_pairs = nonzero.selectExpr(key, f"{key} AS {similar_key}")
    top_k = find_top_k(left, right, k, self_pairs, SIMILARITY_DECIMALS)
    return top_k.withColumnRenamed("score", "similarity")


def find_top_k_per_tile(
    queries: DataFrame,
    candidates: DataFrame,
    rank: int,
    k: int,
    decimals: int | None = None,
) -> DataFrame:
    """Find each query's top ``k`` candidates per ``tile``, excluding ids in its ``paired`` list."""
    tiles = queries.groupBy("tile").cogroup(candidates.groupBy("tile"))
    return tiles.applyInArrow(
        lambda left, right: scoring.find_top_k_in_tile(left, right, rank, k, decimals),
        scoring.TOP_K_SCHEMA,
    )


def compute_target_positions(
    left: Vectors, right: Vectors, targets: DataFrame, exclude: DataFrame | None = None
) -> DataFrame:
    """Compute the target's position in each left id's full ranking by counting instead of sorting.

    Args:
        targets: One row per left id, with both keys and the pair's ``score``.
        exclude: Pairs that do not count towards ``unseen_position``.

    Returns:
        The left key, ``position`` and ``unseen_position``.
    """
    rank = left.rank
    tiling = Tiling.plan(left.table.sparkSession, left.count, right.count)
    targets = targets.selectExpr(
        f"{left.key} AS id", f"{right.key} AS partner", "score"
    )
    queries = left.named("id").join(targets, "id")
    queries = tiling.left(
        queries, "id", _standardize_pair_columns(exclude, left, right)
    )
    tiles = queries.groupBy("tile").cogroup(
        tiling.right(right.named("id"), "id").groupBy("tile")
    )
    counts = tiles.applyInArrow(
        lambda tile_queries, candidates: scoring.count_outranking_candidates(
            tile_queries, candidates, rank
        ),
        scoring.OUTRANKING_COUNTS_SCHEMA,
    )
    return counts.groupBy(F.col("id").alias(left.key)).agg(
        F.expr("1 + sum(n_ahead) AS position"),
        F.expr("1 + sum(n_ahead - n_paired_ahead) AS unseen_position"),
    )


def _standardize_pair_columns(
    pairs: DataFrame | None, left: Vectors, right: Vectors
) -> DataFrame | None:
    if pairs is None:
        return None
    return pairs.selectExpr(
        f"bigint({left.key}) AS id", f"bigint({right.key}) AS partner"
    )
