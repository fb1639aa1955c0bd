"""Incremental ingestion of rating files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.plans.loading import LoadTarget
from ratewright.sources.streams import stream_lines
from ratewright.streaming.job import StreamJob


class LineLoader(StreamJob):
    """Loads the output of ``sources.streams.stream_lines`` into the tables of a ``LoadTarget``.

    Each file is read once. Lines are not deduplicated.
    """

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.target = LoadTarget(spark, output_path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.target.add(batch, batch_id)

    def result(self) -> DataFrame:
        return self.target.ratings.read()


def load_files(spark: SparkSession, input_path: str, output_path: str) -> LoadTarget:
    """Load all unprocessed files under ``input_path``, then stop.

    The checkpoint records each batch's files before they are read, so no file is loaded twice,
    even after an interrupted run. Files are identified by path and must be immutable.
    """
    loader = LineLoader(spark, output_path)
    loader.catch_up(stream_lines(spark, input_path))
    return loader.target
