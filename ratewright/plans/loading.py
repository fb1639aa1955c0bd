"""Load rating files into a typed table, with a quarantine and per-file audit counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.runtime.threads import run_concurrently
from ratewright.sources.store import AppendTable
from ratewright.sources.tables import RATINGS
from ratewright.sources.text import LINE_CLASSES, classify_lines

QUARANTINE_SCHEMA = "file_name string, reason string, line string"
LEDGER_SCHEMA = """
    file_name string, n_lines bigint, n_blank bigint, n_bad_user bigint, n_bad_item bigint,
    n_bad_rating bigint, n_loaded bigint, n_without_ts bigint
"""


class LoadTarget:
    """The ingestion tables under one output folder. Each load appends one part to each table.

    Attributes:
        ratings: Parsed rows, including half-star and out-of-range ratings. Invalid ``ts`` is null.
        quarantine: Raw rejected lines, with their source file and rejection reason.
        ledger: Line counts by status for each file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.ratings = AppendTable(spark, f"{path}/ratings", RATINGS)
        self.quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
        self.ledger = AppendTable(spark, f"{path}/ledger", LEDGER_SCHEMA)

    def add(self, lines: DataFrame, load_id: int) -> None:
        """Parse and write ``lines`` under ``load_id``. A retry writes only the missing parts."""
        is_rejected = F.expr("status NOT IN ('loaded', 'blank')")
        # Only rejected lines need their raw text, so null it out for the rest before caching.
        parsed = (
            classify_lines(lines)
            .withColumn("line", F.when(is_rejected, F.col("line")))
            .persist()
        )
        counts = parsed.groupBy("file_name").agg(
            F.count("*").alias("n_lines"),
            *(
                F.expr(f"count_if(status = '{name}') AS n_{name}")
                for name in LINE_CLASSES
            ),
            F.expr("count_if(status = 'loaded' AND ts IS NULL) AS n_without_ts"),
        )
        rejected_lines = parsed.filter(is_rejected).withColumnRenamed(
            "status", "reason"
        )
        try:
            run_concurrently(
                self.spark,
                lambda: self.ratings.add(load_id, parsed.filter("status = 'loaded'")),
                lambda: self.quarantine.add(load_id, rejected_lines),
            )
            self.ledger.add(load_id, counts)
        finally:
            parsed.unpersist()
