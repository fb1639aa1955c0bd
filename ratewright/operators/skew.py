"""Skew-aware joins and repartitioning for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.runtime.limits import Limits

# Track only the most frequent keys. Any other key has less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SHARDS = 65_536
# Row counts per key are estimated by sampling about this many rows per task-sized group.
_SAMPLE_ROWS_PER_GROUP = 1_000


class HotKeys:
    """Detect and salt keys that have too many rows for one task.

    Detection runs lazily on first use, in one pass. The choice of keys to salt affects only
    partitioning, never the output rows.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], largest: int | None = None):
        """``largest`` is a known upper bound on rows per key; a low bound skips detection."""
        self.key = list(key)
        self._rows = df
        self._largest = largest

    @cached_property
    def _shards(self) -> DataFrame | None:
        """The hot keys and their shard counts, or None if there are no hot keys."""
        spark = self._rows.sparkSession
        max_group_rows = Limits.of(spark).group_rows
        if self._largest is not None and self._largest <= max_group_rows:
            return None
        sample_threshold = min(max_group_rows, _SAMPLE_ROWS_PER_GROUP)
        hot_keys = (
            self._rows.select(*self.key)
            .sample(sample_threshold / max_group_rows, seed=0)
            .groupBy(*self.key)
            .count()
            .filter(f"count > {sample_threshold}")
            .orderBy(F.desc("count"))
            .limit(_MAX_HOT_KEYS)
            .selectExpr(
                *self.key,
                f"least(ceil(count / {sample_threshold}), {_MAX_SHARDS}) AS _shards",
            )
        )
        arrow_table = hot_keys.toArrow()
        return (
            F.broadcast(spark.createDataFrame(arrow_table, hot_keys.schema))
            if arrow_table.num_rows
            else None
        )

    def __bool__(self) -> bool:
        return self._shards is not None

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into hot-key rows and all other rows. Requires at least one hot key."""
        hot_rows = df.join(self._shards, self.key, "left_semi")
        return hot_rows, df.join(self._shards, self.key, "left_anti")

    def repartition(self, df: DataFrame, n_partitions: int) -> DataFrame:
        """Repartition by key, salting hot keys to spread their rows across shards."""
        if not self:
            return df.repartition(n_partitions, *self.key)
        return (
            self._salted(df)
            .repartition(n_partitions, *self.key, "_shard")
            .drop("_shard")
        )

    def join(self, df: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Run a salted join on the key, replicating a hot key's ``table`` rows once per shard."""
        if not self:
            return df.join(table, self.key, how)
        shard_ids = F.explode(F.expr("sequence(0L, coalesce(_shards, 1L) - 1)"))
        replicated = table.join(self._shards, self.key, "left").withColumn(
            "_shard", shard_ids
        )
        joined = self._salted(df).join(
            replicated.drop("_shards"), [*self.key, "_shard"], how
        )
        return joined.drop("_shard")

    def _salted(self, df: DataFrame) -> DataFrame:
        # The partition id distinguishes duplicate rows and, unlike rand(), is stable on task retry.
        salt = F.xxhash64(F.spark_partition_id(), *df.columns)
        shard_id = F.when(
            F.col("_shards").isNotNull(), F.pmod(salt, "_shards")
        ).otherwise(0)
        with_shard_counts = df.join(self._shards, self.key, "left")
        return with_shard_counts.withColumn("_shard", shard_id).drop("_shards")


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``table`` with few rows per join key.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        table_bytes: Upper bound on the table's size, derived from its row count. If it is within
            the broadcast limit, ``df`` is not shuffled; otherwise hot keys are salted.
        hot: The hot keys of ``df``, for reuse when the same DataFrame is joined repeatedly.
    """
    if (
        table_bytes is not None
        and table_bytes <= Limits.of(df.sparkSession).broadcast_bytes
    ):
        return df.join(F.broadcast(table), list(key), how)
    return (HotKeys(df, key) if hot is None else hot).join(df, table, how)


def among(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``other``, without shuffling ``df`` if the keys can be broadcast."""
    distinct_keys = other.select(*key).distinct()
    return skew_aware_join(
        df,
        distinct_keys,
        key,
        "left_semi",
        estimate_table_bytes(distinct_keys.count(), len(key) - 1),
    )


def estimate_table_bytes(n_rows: int, n_value_cols: int) -> int:
    """Return an upper bound in bytes for a table with a key and ``n_value_cols`` numeric values."""
    return n_rows * (48 + 8 * n_value_cols)
