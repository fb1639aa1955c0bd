"""Promote a retrained model only if it outperforms the stored model on the latest ratings."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from ratewright.models.als import AlsParams
from ratewright.models.factors import FactorModel
from ratewright.operators.ratings import narrow
from ratewright.operators.scores import DEFAULT_K
from ratewright.plans.training import publish_recommendations, train
from ratewright.runtime.frames import fingerprint, local_frame, collect_single_row
from ratewright.runtime.threads import map_concurrently, run_concurrently
from ratewright.sources.store import AppendTable

RESULT_SCHEMA = """
    model string, n_users bigint, n_items bigint, n_test bigint, n_scored bigint, n_common bigint,
    rmse double, published boolean, n_listed bigint, path string, inputs string
"""


class Releases:
    """Versioned model releases in one output folder.

    Both models and the winner's recommendations are first written to a staging folder. Appending
    the release's two rows to the ``results`` table then commits it with a single atomic rename,
    so readers never see mixed versions and an interrupted run publishes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.results = AppendTable(spark, f"{path}/results", RESULT_SCHEMA)

    def latest(self) -> DataFrame:
        """Return the latest release's result rows, each with the ``path`` of its model."""
        return self.results.read(self.results.numbers()[-1:])

    def published(self) -> tuple[FactorModel, DataFrame]:
        """Return the currently published model and its recommendations."""
        winner = self.latest().filter("published").first()
        if winner is None:
            raise LookupError(f"nothing has been released in {self.path}")
        recommendations = self.spark.read.parquet(f"{winner.path}/recommendations")
        return FactorModel.load(self.spark, winner.path), recommendations

    def decide(
        self,
        ratings: DataFrame,
        test: DataFrame,
        stored: FactorModel,
        params: AlsParams = AlsParams(),
        k: int = DEFAULT_K,
    ) -> DataFrame:
        """Retrain on cleaned ``ratings``, publish the better model, and return one row per model.

        The models are evaluated on the cleaned ``test`` rows that both can score. The retrained
        model is promoted only if its RMSE is strictly lower. If the latest release had the same
        inputs and parameters, training is skipped and its rows are returned.
        """
        ratings, test = narrow(ratings), narrow(test)
        tables = [ratings, test, stored.users.named("id"), stored.items.named("id")]
        hash_parts = [params, k, *map_concurrently(self.spark, fingerprint, tables)]
        input_hash = hashlib.sha256(repr(hash_parts).encode()).hexdigest()
        if self.latest().filter(f"inputs = '{input_hash}'").isEmpty():
            version = self.results.next_number()
            release_dir = f"{self.path}/models/{version}-{uuid.uuid4().hex}"
            stored_copy, retrained = run_concurrently(
                self.spark,
                lambda: stored.save(f"{release_dir}/stored"),
                lambda: train(ratings, f"{release_dir}/retrained", params),
            )
            models = {"stored": stored_copy, "retrained": retrained}
            rows = _compare_models(models, test)
            for row in rows:
                row |= {
                    "path": f"{release_dir}/{row['model']}",
                    "inputs": input_hash,
                    "n_listed": 0,
                }
                if row["published"]:
                    row["n_listed"] = _write_recommendations(
                        models[row["model"]], row["path"], k
                    )
            self.results.add(version, local_frame(self.spark, rows, RESULT_SCHEMA))
        return self.latest().drop("path", "inputs")


def _compare_models(models: dict[str, FactorModel], test: DataFrame) -> list[dict]:
    """Evaluate both models in a single pass over ``test`` and return one row per model."""
    both_scored = "stored IS NOT NULL AND retrained IS NOT NULL"
    metric_exprs = []
    for name, model in models.items():
        test = model.score(test, keep_cold=True).withColumnRenamed("prediction", name)
        rmse = (
            f"sqrt(avg(pow(rating - {name}, 2)) FILTER (WHERE {both_scored})) AS rmse"
        )
        counts = f"count(*) AS n_test, count({name}) AS n_scored, count_if({both_scored}) AS n_common"
        metric_exprs.append(f"struct({counts}, {rmse}) AS {name}")
    metrics = collect_single_row(test.selectExpr(*metric_exprs))
    improved = (
        metrics["stored"].n_common > 0
        and metrics["retrained"].rmse < metrics["stored"].rmse
    )
    return [
        metrics[name].asDict()
        | {"model": name, "n_users": model.users.count, "n_items": model.items.count}
        | {"published": improved == (name == "retrained")}
        for name, model in models.items()
    ]


def _write_recommendations(model: FactorModel, model_path: str, k: int) -> int:
    """Write recommendation lists under ``model_path`` and return the total number of entries."""
    recommendations = publish_recommendations(model, f"{model_path}/recommendations", k)
    return recommendations.selectExpr(
        "coalesce(sum(size(recommendations)), 0)"
    ).first()[0]
