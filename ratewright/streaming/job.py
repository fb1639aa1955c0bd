"""Base classes for streaming jobs with exactly-once writes to stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewright.operators.ratings import clean
from ratewright.runtime.limits import get_shuffle_partitions
from ratewright.runtime.session import ROCKSDB_STATE_SETTINGS, unless_set
from ratewright.runtime.workspace import caching
from ratewright.sources.store import KeyedTable


def clean_messages(feed: DataFrame, remember: str | None = None) -> DataFrame:
    """Clean a streaming or batch feed and deduplicate it by ``message_id``.

    Messages are never dropped for arriving late. A stream keeps the ids in its state store.

    Args:
        remember: How long to retain an id after it is first read, such as "7 days". Use this when
            the queue guarantees a bounded redelivery window. By default, ids never expire.
    """
    if remember is None:
        return clean(feed).dropDuplicates(["message_id"])
    # The watermark uses processing time, so it expires ids but never drops a message as late.
    timestamped = clean(feed).withColumn("read_at", F.current_timestamp())
    deduplicated = timestamped.withWatermark(
        "read_at", remember
    ).dropDuplicatesWithinWatermark(["message_id"])
    return deduplicated.drop("read_at")


class StreamJob(ABC):
    """A streaming job that maintains its tables and checkpoint under one output directory.

    On restart, Spark replays the uncommitted micro-batch with the same rows and batch id. Tables
    commit each batch id only once, so no row is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark = spark
        self.output_path = output_path

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, such as "1 minute".

        Without an interval, the query processes all available data and then stops.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self._stream(source)
            .writeStream.outputMode("update")
            .foreachBatch(self._deliver)
            .option("checkpointLocation", f"{self.output_path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return ``result``."""
        query = self.start(source)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _stream(self, source: DataFrame) -> DataFrame:
        return source

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)


class FeedJob(StreamJob):
    """A streaming job that maintains one keyed table from the feed's ``clean_messages``."""

    schema: ClassVar[str]
    key: ClassVar[list[str]]

    def __init__(
        self, spark: SparkSession, output_path: str, *, remember: str | None = None
    ):
        super().__init__(spark, output_path)
        self.remember = remember
        self.table = KeyedTable(spark, f"{output_path}/table", self.schema, self.key)

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with the RocksDB state store, unless the session configures another."""
        with unless_set(self.spark, ROCKSDB_STATE_SETTINGS):
            return super().start(source, interval)

    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Return the messages unchanged. Override to aggregate the stream before ``process``."""
        return messages

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("version")

    def _stream(self, source: DataFrame) -> DataFrame:
        return self.aggregate(clean_messages(source, self.remember))

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits streaming state only when the batch is fully evaluated, so materialize it
        # once here, even if an earlier attempt already wrote it.
        with caching() as materialize:
            # Coalescing drops the sort order of an aggregate, which Spark fails to cache.
            batch = materialize(batch.coalesce(get_shuffle_partitions(self.spark)))
            if batch_id not in self.table:
                self.process(batch, batch_id)
