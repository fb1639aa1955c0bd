"""Structured Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ratewright.sources.tables import FEED_SCHEMA
from ratewright.sources.text import with_file_name

# Split a large backlog into micro-batches of this size, so a restart replays only one of them.
_MAX_BATCH_BYTES = 64 * 1024**3


def stream_feed(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream rating messages from Parquet files at ``path``, up to ``max_files`` per trigger."""
    return _stream_reader(spark, max_files).schema(FEED_SCHEMA).parquet(path)


def stream_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the text files that land under ``path`` as ``file_name`` and ``line`` columns."""
    return with_file_name(_stream_reader(spark, max_files).text(path))


def _stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    # By default, Spark skips files that are more than a week older than the newest one.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_files is None:
        return reader.option("maxBytesPerTrigger", _MAX_BATCH_BYTES)
    return reader.option("maxFilesPerTrigger", max_files)
