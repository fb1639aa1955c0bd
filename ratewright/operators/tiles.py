"""Partition the cross product of left and right ids into a grid of bounded-size tiles.

Computations over all user-item pairs run tile by tile. Each side is hashed into blocks, and each
block is replicated to the tiles in its grid row or column. Neither side has to fit in memory,
nothing is broadcast, and only ids and vectors are shuffled, never the cross product itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.draws import hash_bucket
from ratewright.runtime.limits import Limits, count_chunks, get_shuffle_partitions

# Minimum cells to justify a separate task, for matrix multiplication and for output as rows.
_MIN_MULTIPLIED_CELLS = 4_000_000
_MIN_LISTED_CELLS = 500_000
# Maximum output rows per tile.
_MAX_LISTED_CELLS = 16_000_000
# Above this replication factor, a block is repartitioned across the cluster before replication.
_MAX_COPIES_IN_PLACE = 64


@dataclass(frozen=True)
class Tiling:
    """A grid of ``n_rows`` left blocks by ``n_columns`` right blocks."""

    n_rows: int
    n_columns: int
    n_partitions: int

    @classmethod
    def plan(
        cls,
        spark: SparkSession,
        n_left: int,
        n_right: int,
        min_cells: int = _MIN_MULTIPLIED_CELLS,
    ) -> Tiling:
        """Plan tiles within the size limit, with enough parallelism to use the cluster."""
        tile_side = Limits.of(spark).tile_side
        n_cores = spark.sparkContext.defaultParallelism
        n_columns = count_chunks(n_right, tile_side)
        target_tasks = min(n_cores, count_chunks(n_left * n_right, min_cells))
        n_rows = max(
            count_chunks(n_left, tile_side), count_chunks(target_tasks, n_columns)
        )
        return cls(
            n_rows,
            n_columns,
            min(n_rows * n_columns, 4 * get_shuffle_partitions(spark)),
        )

    @classmethod
    def for_listing(cls, spark: SparkSession, n_left: int, n_right: int) -> Tiling:
        """Plan smaller tiles, one per task, for materializing every cell as a row."""
        base_tiling = cls.plan(spark, n_left, n_right, _MIN_LISTED_CELLS)
        n_columns = max(
            base_tiling.n_columns, count_chunks(n_right, math.isqrt(_MAX_LISTED_CELLS))
        )
        n_rows = max(
            base_tiling.n_rows,
            count_chunks(n_left * count_chunks(n_right, n_columns), _MAX_LISTED_CELLS),
        )
        return cls(n_rows, n_columns, n_rows * n_columns)

    def left(
        self, df: DataFrame, key: str, pairs: DataFrame | None = None
    ) -> DataFrame:
        """Replicate each left row to the tiles in its grid row, adding a ``tile`` column.

        Args:
            pairs: Id pairs as two columns, ``key`` and a right id; duplicates are allowed. Each
                replica gets a ``paired`` array of the matching right ids in its own tile.
                Pairs are deduplicated first, partitioned by both ids, so even for a hot key each
                array is built from no more rows than the tile width.
        """
        replicated = self._copied(df, key, "_column", self.n_columns)
        if pairs is None:
            replicated = replicated.withColumn(
                "paired", F.lit(None).cast("array<bigint>")
            )
        else:
            (right_key,) = (name for name in pairs.columns if name != key)
            column_index = hash_bucket(right_key, self.n_columns).alias("_column")
            paired_ids = pairs.distinct().groupBy(key, column_index)
            paired_ids = paired_ids.agg(F.collect_list(right_key).alias("paired"))
            # Prevent a broadcast: Spark cannot estimate the size of the arrays.
            replicated = replicated.join(
                paired_ids.hint("merge"), [key, "_column"], "left"
            )
        return self._placed(
            replicated.withColumn("_row", hash_bucket(key, self.n_rows))
        )

    def right(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each right row to the tiles in its grid column, adding a ``tile`` column."""
        replicated = self._copied(df, key, "_row", self.n_rows)
        return self._placed(
            replicated.withColumn("_column", hash_bucket(key, self.n_columns))
        )

    def _copied(
        self, df: DataFrame, key: str, index_col: str, n_replicas: int
    ) -> DataFrame:
        if n_replicas > _MAX_COPIES_IN_PLACE:
            df = df.repartition(self.n_partitions, key)
        return df.withColumn(
            index_col, F.expr(f"explode(sequence(0, {n_replicas - 1}))")
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("tile", F.expr(f"_row * {self.n_columns} + _column"))
        return df.drop("_row", "_column").repartitionById(self.n_partitions, "tile")
