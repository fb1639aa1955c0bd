"""Row numbering, top-k and percentiles that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.operators.skew import HotKeys
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.frames import collect_single_row
from ratewright.runtime.limits import count_chunks
from ratewright.runtime.workspace import checkpoint

Order = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    Spark limits each partition to ``k`` rows per group before the shuffle, which mitigates skew.
    This applies only up to ``windowGroupLimitThreshold``; for larger ``k``, hot groups are split.
    """
    require_positive(k=k)
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = _add_window_row_numbers(df, group_cols, order_by)
    else:
        numbered = add_group_row_numbers(df, group_cols, order_by)
    return numbered.filter(f"position <= {k}").withColumn(
        "position", F.expr("int(position)")
    )


def add_group_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based ``position`` within each group.

    Regular groups use a window function, while hot groups use a distributed sort. Passing
    ``max_group_size``, if known, may allow hot key detection to be skipped.
    """
    hot_keys = HotKeys(df, group_cols, max_group_size)
    if hot_keys:
        hot_df, regular_df = hot_keys.separate(df)
        hot_df = add_global_row_numbers(hot_df, [*group_cols, *order_by])
        group_starts = hot_df.groupBy(*group_cols).agg(
            F.min("position").alias("_start")
        )
        hot_df = hot_df.join(F.broadcast(group_starts), list(group_cols))
        hot_df = hot_df.withColumn("position", F.expr("position - _start + 1")).drop(
            "_start"
        )
        numbered = _add_window_row_numbers(
            regular_df, group_cols, order_by
        ).unionByName(hot_df)
    else:
        numbered = _add_window_row_numbers(df, group_cols, order_by)
    return numbered.select(*df.columns, F.expr("bigint(position) AS position"))


def add_global_row_numbers(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a consecutive, 1-based ``position`` across the entire DataFrame."""
    sorted_df = _sort_into_partitions(df, order_by)
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets, n_preceding = {}, 0
    for partition_id, n_rows, first_row_id in sorted(partition_stats):
        offsets[partition_id] = n_preceding + 1 - first_row_id
        n_preceding += n_rows
    return sorted_df.select(
        *df.columns,
        (F.col("_serial") + _lookup_by_partition(offsets)).alias("position"),
    )


def exact_percentiles(
    df: DataFrame, col_name: str, percents: Sequence[int]
) -> dict[int, Any]:
    """Compute exact percentiles of ``col_name`` by the nearest-rank method."""
    value_counts = _sort_into_partitions(
        df.dropna(subset=[col_name]).groupBy(col_name).count(), [col_name]
    )
    partition_totals = dict(
        sorted(value_counts.groupBy("_slice").sum("count").collect())
    )
    offsets = dict(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )
    running_count = F.sum("count").over(Window.partitionBy("_slice").orderBy(col_name))
    cumulative_counts = value_counts.withColumn(
        "_reached", _lookup_by_partition(offsets) + running_count
    )
    target_ranks = {
        percent: count_chunks(sum(partition_totals.values()) * percent, 100)
        for percent in percents
    }
    percentile_exprs = (
        f"min(`{col_name}`) FILTER (WHERE _reached >= {n}) AS p{p}"
        for p, n in target_ranks.items()
    )
    percentiles = collect_single_row(cumulative_counts.selectExpr(*percentile_exprs))
    return {percent: percentiles[f"p{percent}"] for percent in percents}


def _add_window_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn("position", F.row_number().over(window))


def _sort_into_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort rows, adding partition ids and consecutive per-partition row ids.

    The source partition id breaks ties, so even identical rows can span partitions. Range bounds
    are sampled, so the result is checkpointed to give all consumers the same partitioning.
    """
    return checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def _lookup_by_partition(values: dict[int, int]) -> Column:
    """Build a column that looks up the row's partition id (``_slice``) in ``values``."""
    literals = ", ".join(
        f"{values.get(index, 0)}L" for index in range(max(values, default=0) + 1)
    )
    return F.expr(f"array({literals})[_slice]")
