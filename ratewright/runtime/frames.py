"""Helpers for building, combining and fingerprinting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def local_frame(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, ignoring keys that are not in the schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(1).select(*null_cols).limit(0)
    table = pa.table({name: [row[name] for row in rows] for name in schema.names})
    return spark.createDataFrame(table, schema)


def collect_single_row(df: DataFrame) -> dict[str, Any]:
    """Collect a single-row DataFrame as a dict keyed by column name."""
    (row,) = df.collect()
    return row.asDict()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_aggregates(*dfs: DataFrame) -> DataFrame:
    """Merge single-row aggregates into one row containing all of their columns."""
    combined = union_all(dfs)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def fingerprint(rows: DataFrame) -> str:
    """Return a checksum that is sensitive to values and duplicate rows, but not to row order."""
    # xxhash64 skips nulls, so include null flags to detect a value moving to another column.
    row_hash = F.xxhash64("*", *(rows[name].isNull() for name in rows.columns))
    row_count, hash_sum = rows.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}:{hash_sum}"
