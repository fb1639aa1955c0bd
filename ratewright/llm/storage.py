"""Persist fitted models as Parquet on any Spark-readable storage, for reuse across crawls.

A model's size is bounded by its training parameters, so it is stored as a single row.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from ratewright.runtime.frames import local_frame, collect_single_row
from ratewright.sources.tables import table_path


def save_record(
    spark: SparkSession, model_dir: str, name: str, schema: str, **values: Any
) -> None:
    """Write ``values`` as the single-row table ``name`` in ``model_dir``, failing if it exists."""
    local_frame(spark, [values], schema).write.parquet(table_path(model_dir, name))


def load_record(spark: SparkSession, model_dir: str, name: str) -> dict[str, Any]:
    """Load the values written by ``save_record``."""
    return collect_single_row(spark.read.parquet(table_path(model_dir, name)))
