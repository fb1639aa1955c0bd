"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS = "user_id bigint, item_id bigint, rating double, ts bigint"
FEED_SCHEMA = f"message_id bigint, {RATINGS}, received_at timestamp"
LISTS_SCHEMA = (
    "user_id bigint, recommendations array<struct<item_id: bigint, prediction: float>>"
)
SERVED_LISTS_SCHEMA = f"{LISTS_SCHEMA}, served_at timestamp"

SCHEMAS = {
    "rating_lines": "file_name string, line string",
    "ratings": RATINGS,
    "holdout_ratings": RATINGS,
    "rating_feed": FEED_SCHEMA,
    "user_factors": "user_id bigint, features array<float>",
    "item_factors": "item_id bigint, features array<float>",
    "candidate_scores": "scorer string, user_id bigint, item_id bigint, prediction float",
    "served_lists": SERVED_LISTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``SCHEMAS`` without any cleaning."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
