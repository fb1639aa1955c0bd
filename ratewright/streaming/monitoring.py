"""Daily quality metrics from the live feed. Late messages update the day they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.dates import truncate_to_day, utc_date
from ratewright.functions.ranking import extract_item_ids
from ratewright.models.factors import FactorModel
from ratewright.operators.rating_metrics import ERROR
from ratewright.operators.scores import DEFAULT_K
from ratewright.operators.skew import skew_aware_join, estimate_table_bytes
from ratewright.runtime.frames import collect_single_row, union_all
from ratewright.sources.store import AppendTable, KeyedTable
from ratewright.streaming.job import FeedJob


class DailyRmse(FeedJob):
    """Tracks a model's daily RMSE and cold-start message count, by event time."""

    schema = (
        "day_start bigint, n_scored bigint, n_cold bigint, rmse double, squares double"
    )
    key = ["day_start"]

    def __init__(
        self, spark: SparkSession, output_path: str, model: FactorModel, **options
    ):
        super().__init__(spark, output_path, **options)
        self.model = model

    def process(self, batch: DataFrame, batch_id: int) -> None:
        increments = self.model.score(
            batch.filter("ts IS NOT NULL"), keep_cold=True
        ).select(
            truncate_to_day("ts").alias("day_start"),
            F.expr("int(prediction IS NOT NULL) AS n_scored"),
            F.expr("int(prediction IS NULL) AS n_cold"),
            F.expr(f"pow({ERROR}, 2) AS squares"),
        )
        daily_totals = _accumulate_totals(self.table, increments, batch_id)
        rmse = F.expr("sqrt(try_divide(squares, n_scored))")
        self.table.upsert(daily_totals.withColumn("rmse", rmse), batch_id)

    def result(self) -> DataFrame:
        return super().result().drop("squares")


class ServedHitRate(FeedJob):
    """Tracks the share of active users per UTC day who rated one of their top ``k`` served items.

    A message counts only if it was received at or after the time the user's list was served.
    """

    schema = """
        received_date date, n_messages bigint, n_users bigint, n_hits bigint, hit_rate double,
        first_batch bigint
    """
    key = ["received_date"]

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        served_lists: DataFrame,
        k: int = DEFAULT_K,
        **options,
    ):
        super().__init__(spark, output_path, **options)
        top_k_items = extract_item_ids("recommendations", k).alias("shown")
        self._lists = served_lists.select("user_id", "served_at", top_k_items)
        self._lists_size = estimate_table_bytes(served_lists.count(), k + 1)
        self._visits = AppendTable(
            spark,
            f"{output_path}/visits",
            "received_date date, user_id bigint, n_messages bigint, hit boolean, batch bigint",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Record daily user activity, then recompute the metrics for the batch's date range."""
        messages = skew_aware_join(
            batch, self._lists, ["user_id"], table_bytes=self._lists_size
        )
        visits = (
            messages.filter("served_at <= received_at")
            .groupBy(utc_date("received_at").alias("received_date"), "user_id")
            .agg(
                F.count("*").alias("n_messages"),
                F.expr("count_if(array_contains(shown, item_id)) > 0 AS hit"),
            )
        )
        self._visits.add(batch_id, visits.withColumn("batch", F.lit(batch_id)))
        daily_users = self._visits_on_days_of(batch_id).groupBy(
            "received_date", "user_id"
        )
        daily_users = daily_users.agg(
            F.sum("n_messages").alias("n_messages"),
            F.bool_or("hit").alias("hit"),
            F.min("batch").alias("batch"),
        )
        daily_metrics = daily_users.groupBy("received_date").agg(
            F.expr("sum(n_messages) AS n_messages"),
            F.expr("count(*) AS n_users"),
            F.expr("count_if(hit) AS n_hits"),
            F.expr("count_if(hit) / count(*) AS hit_rate"),
            F.expr("min(batch) AS first_batch"),
        )
        self.table.upsert(daily_metrics, batch_id)

    def result(self) -> DataFrame:
        return super().result().drop("first_batch")

    def _visits_on_days_of(self, batch_id: int) -> DataFrame:
        """Read all visits in a batch's date range, starting at the first batch that has any."""
        bound_exprs = ["min(received_date) AS first", "max(received_date) AS last"]
        date_range = collect_single_row(
            self._visits.read([batch_id]).selectExpr(*bound_exprs)
        )
        in_range = F.col("received_date").between(
            date_range["first"], date_range["last"]
        )
        first_batch_ids = [
            row.first_batch for row in self.table.read().filter(in_range).collect()
        ]
        return self._visits.read(
            range(min(first_batch_ids, default=batch_id), batch_id + 1)
        ).filter(in_range)


def _accumulate_totals(
    table: KeyedTable, increments: DataFrame, batch_id: int
) -> DataFrame:
    """Add a batch's increments to the previous totals, returning only the keys in that batch."""
    value_cols = [name for name in increments.columns if name not in table.key]
    previous_totals = table.read(before=batch_id).select(*increments.columns)
    grouped = union_all(
        [previous_totals, increments.withColumn("touched", F.lit(True))]
    ).groupBy(*table.key)
    totals = grouped.agg(
        F.bool_or("touched").alias("touched"), *(F.sum(c).alias(c) for c in value_cols)
    )
    return totals.filter("touched").drop("touched")
