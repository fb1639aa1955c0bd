"""Online updates to a factor model from the feed, between full retraining runs."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.models.factors import FactorModel
from ratewright.models.online import update_factors
from ratewright.operators.ratings import explode_by_side
from ratewright.operators.skew import among
from ratewright.runtime.frames import union_all
from ratewright.runtime.workspace import caching
from ratewright.sources.store import AppendTable
from ratewright.streaming.job import FeedJob

_SUMS_SCHEMA = "side string, element int, n_vectors bigint, total double"


class OnlineFactors(FeedJob):
    """Updates the factors of each batch's users and items; see ``models.online.update_factors``.

    The table stores only the updated vectors, each with its cumulative message count.
    The ``base`` model is read-only and must stay the same for a given output directory.
    Each batch looks up only its own ids. New ids are initialised to the mean user or item vector,
    which is computed from running sums.
    """

    schema = "side string, id bigint, n_messages bigint, features array<double>"
    key = ["side", "id"]

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        base: FactorModel,
        inertia: float = 10.0,
        **options,
    ):
        super().__init__(spark, output_path, **options)
        self.base = base
        self.inertia = inertia
        self._sums = AppendTable(spark, f"{output_path}/sums", _SUMS_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sums = self._sums_before(batch_id)
        ids = explode_by_side(batch)
        means = {side: np.zeros(self.base.rank) for side in self.base.sides}
        for side, element, n_vectors, total in sums.collect():
            means[side][element] = total / n_vectors
        with caching() as materialize:
            base_factors = among(self.base.factors(), ids, self.key)
            previous = materialize(
                self._overlaid(base_factors, self.table.rows_for(ids).drop("version"))
            )
            batch_factors = (
                replace(vectors, table=_select_side(previous, side))
                for side, vectors in self.base.sides.items()
            )
            updated = update_factors(
                FactorModel(*batch_factors), batch, means, self.inertia, materialize
            ).factors()
            self._sums.add(
                batch_id,
                _sum_by_element(
                    sums, _element_deltas(updated, 1), _element_deltas(previous, -1)
                ),
            )
            with_counts = updated.join(previous.drop("features"), self.key, "left")
            n_messages = F.expr("coalesce(n_messages, 0) + n_ratings")
            self.table.upsert(
                with_counts.withColumn("n_messages", n_messages), batch_id
            )

    def result(self) -> DataFrame:
        """Return all current factors, with ``n_messages`` set to 0 for those never updated."""
        return self._overlaid(self.base.factors(), super().result())

    def model(self) -> FactorModel:
        """Build a model from the current factors for scoring and recommendation."""
        vectors = self.result()
        return FactorModel.from_tables(
            _select_side(vectors, "user"), _select_side(vectors, "item")
        )

    def _overlaid(self, base: DataFrame, updated: DataFrame) -> DataFrame:
        unchanged = base.join(updated, self.key, "left_anti")
        features_expr = "CAST(features AS array<double>) AS features"
        return updated.unionByName(
            unchanged.selectExpr(*self.key, "0L AS n_messages", features_expr)
        )

    def _sums_before(self, batch_id: int) -> DataFrame:
        """Return the running sums before ``batch_id``. Partition -1 holds the base model's sums."""
        self._sums.add(-1, _sum_by_element(_element_deltas(self.base.factors(), 1)))
        return self._sums.read(
            [max(part for part in self._sums.numbers() if part < batch_id)]
        )


def _select_side(vectors: DataFrame, side: str) -> DataFrame:
    return vectors.filter(f"side = '{side}'").selectExpr(f"id AS {side}_id", "features")


def _element_deltas(vectors: DataFrame, sign: int) -> DataFrame:
    """Return the running-sum deltas for adding (``sign=1``) or removing (``sign=-1``) vectors."""
    elements = vectors.selectExpr("side", "posexplode(features) AS (element, value)")
    delta_exprs = [f"{sign}L AS n_vectors", f"{sign} * double(value) AS total"]
    return elements.selectExpr("side", "element", *delta_exprs)


def _sum_by_element(*dfs: DataFrame) -> DataFrame:
    grouped = union_all(dfs).groupBy("side", "element")
    return grouped.agg(
        F.sum("n_vectors").alias("n_vectors"), F.sum("total").alias("total")
    )
