"""Helpers for loading job inputs from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.models.factors import FactorModel
from ratewright.operators.nearest import Vectors
from ratewright.operators.ratings import clean
from ratewright.runtime.workspace import new_scratch_path
from ratewright.sources.streams import stream_feed
from ratewright.sources.tables import read_table, table_path
from ratewright.sources.text import restore_files


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the training ratings."""
    return clean(read_table(spark, data_dir, "ratings"))


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the test ratings."""
    return clean(read_table(spark, data_dir, "holdout_ratings"))


def read_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the feed as a single batch, without deduplicating redelivered messages."""
    return clean(read_table(spark, data_dir, "rating_feed"))


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed as a streaming DataFrame."""
    return stream_feed(spark, table_path(data_dir, "rating_feed"))


def stored_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the factor model from the user and item factor tables."""
    user_factors, item_factors = (
        read_table(spark, data_dir, f"{side}_factors") for side in ("user", "item")
    )
    return FactorModel.from_tables(user_factors, item_factors)


def load_item_factors(spark: SparkSession, data_dir: str) -> Vectors:
    """Load the stored model's item factor vectors."""
    return Vectors.measure(read_table(spark, data_dir, "item_factors"), "item_id")


def restore_rating_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the text files archived in ``rating_lines`` and return their directory."""
    output_dir = new_scratch_path(spark, "rating-files")
    restore_files(read_table(spark, data_dir, "rating_lines"), output_dir)
    return output_dir
