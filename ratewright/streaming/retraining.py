"""Weekly model retraining on the feed, with each model evaluated on its own week."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.dates import utc_week_start
from ratewright.models import als
from ratewright.models.als import AlsParams
from ratewright.models.factors import FactorModel
from ratewright.models.matrix import RatingMatrix
from ratewright.operators.ratings import narrow
from ratewright.plans.experiments import compute_test_errors
from ratewright.plans.training import save_with_params
from ratewright.runtime.frames import local_frame
from ratewright.runtime.threads import map_concurrently
from ratewright.runtime.workspace import caching
from ratewright.sources.store import AppendTable
from ratewright.sources.tables import FEED_SCHEMA
from ratewright.streaming.job import FeedJob


class WeeklyRetraining(FeedJob):
    """Trains each week's model on the clean ``history`` plus the messages of all earlier weeks.

    Weeks start on Monday, based on the UTC date of ``received_at``. A week's model is trained when
    its first message arrives, and retrained only if a late message changes its training data.
    All model versions are retained; ``versions`` returns the active one for each week.
    """

    schema = """
        week_start date, n_train bigint, n_messages bigint, n_scored bigint, baseline_rmse double,
        rmse double, mean_rating double, model_path string
    """
    key = ["week_start"]

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        history: DataFrame,
        params: AlsParams = AlsParams(),
        **options,
    ):
        super().__init__(spark, output_path, **options)
        self.history = narrow(history)
        self.params = params
        self.messages = AppendTable(
            spark, f"{output_path}/messages", f"{FEED_SCHEMA}, week_start date"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.messages.add(
            batch_id, batch_df.withColumn("week_start", utc_week_start("received_at"))
        )
        batch_weeks_df = self.messages.read([batch_id]).select("week_start").distinct()
        batch_weeks = {row.week_start for row in batch_weeks_df.collect()}
        if not batch_weeks:
            return
        existing_rows = {row.week_start: row for row in self.table.read().collect()}
        reusable_rows = {
            week: row for week, row in existing_rows.items() if week <= min(batch_weeks)
        }
        weeks_to_update = sorted(
            batch_weeks | (existing_rows.keys() - reusable_rows.keys())
        )
        rows = map_concurrently(
            self.spark, lambda w: self._test(w, reusable_rows.get(w)), weeks_to_update
        )
        self.table.upsert(local_frame(self.spark, rows, self.schema), batch_id)

    def result(self) -> DataFrame:
        return super().result().drop("mean_rating", "model_path")

    def versions(self) -> DataFrame:
        """Return each ``week_start`` with the ``model_path`` to pass to ``FactorModel.load``."""
        return self.table.read().select("week_start", "model_path")

    def _test(self, week: date, existing_row: Row | None) -> dict:
        """Return a week's evaluation row, reusing its model if still valid or training a new one."""
        if existing_row is None:
            model, row = self._train(week)
        else:
            model = FactorModel.load(self.spark, existing_row.model_path)
            row = existing_row.asDict()
        test_df = self.messages.read().filter(F.col("week_start") == week)
        metrics = compute_test_errors(test_df, model, row["mean_rating"])
        return row | metrics | {"week_start": week, "n_messages": metrics["n_test"]}

    def _train(self, week: date) -> tuple[FactorModel, dict]:
        prior_weeks_df = self.messages.read().filter(F.col("week_start") < week)
        # Use a unique directory per attempt: a version is committed only by its table row.
        path = f"{self.output_path}/models/{week}/{uuid.uuid4().hex}"
        with caching() as cache:
            matrix = RatingMatrix(
                self.history.unionByName(narrow(prior_weeks_df)), cache
            )
            model = save_with_params(als.fit(matrix, self.params), self.params, path)
        metadata = {
            "n_train": matrix.n_ratings,
            "mean_rating": matrix.mean_rating,
            "model_path": path,
        }
        return model, metadata
