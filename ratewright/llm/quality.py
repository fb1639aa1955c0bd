"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.llm.columns import apply_text_udf, with_struct_fields
from ratewright.llm.kernels.ftrl import Ftrl, HashedNgrams
from ratewright.llm.kernels.ragged import to_struct_array
from ratewright.llm.sampling import sample_labelled_docs
from ratewright.llm.storage import load_record, save_record
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.limits import count_chunks
from ratewright.runtime.workspace import checkpoint

_MODEL_SCHEMA = "features struct<bits: int, longest: int>, buckets array<bigint>, weights array<float>"


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hash bucket."""

    features: HashedNgrams
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        features: HashedNgrams = HashedNgrams(),
        learner: Ftrl = Ftrl(),
        max_examples: int = 20_000,
        shard_bytes: int = 8 << 20,
    ) -> QualityModel:
        """Train on at most ``max_examples`` documents selected by ``sample_labelled_docs``.

        Each shard of about ``shard_bytes`` of text trains independently. The weights are then
        averaged per bucket, weighted by each shard's accumulated gradient norm. With no training
        examples, all weights are 0 and every score is 0.5.
        """
        require_positive(shard_bytes=shard_bytes)
        sample = checkpoint(sample_labelled_docs(docs, labels, max_examples))
        n_shards = count_chunks(
            sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0, shard_bytes
        )

        def fit_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("doc_id")
            texts = shard["text"].combine_chunks()
            targets = np.asarray(shard["label"])
            weights, squared_gradients = learner.fit(features, texts, targets)
            active_buckets = np.flatnonzero(squared_gradients)
            gradient_norms = np.sqrt(squared_gradients[active_buckets])
            return pa.table(
                {
                    "bucket": active_buckets,
                    "weight": weights[active_buckets],
                    "trust": gradient_norms,
                }
            )

        averaged = (
            sample.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(fit_shard, "bucket bigint, weight double, trust double")
            .groupBy("bucket")
            .agg(F.expr("sum(weight * trust) / sum(trust) AS weight"))
            .filter("weight != 0")
            .toArrow()
        )
        weights = np.zeros(1 << features.bits, np.float32)
        weights[np.asarray(averaged["bucket"])] = np.asarray(averaged["weight"])
        return cls(features, weights)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the non-zero weights. An existing quality model is never overwritten."""
        buckets = np.flatnonzero(self.weights)
        sparse = {"buckets": buckets, "weights": self.weights[buckets]}
        save_record(
            spark,
            model_dir,
            "quality",
            _MODEL_SCHEMA,
            features=asdict(self.features),
            **sparse,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> QualityModel:
        """Load the model that ``save`` wrote to ``model_dir``."""
        record = load_record(spark, model_dir, "quality")
        features = HashedNgrams(**record["features"].asDict())
        weights = np.zeros(1 << features.bits, np.float32)
        weights[record["buckets"]] = record["weights"]
        return cls(features, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 for the whole ``text``.

        A null text is scored as an empty string. All rows and other columns are kept.
        """
        features, weights = self.features, self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            return to_struct_array(score=features.probabilities(texts, weights))

        return with_struct_fields(docs, apply_text_udf(score_batch, "score double"))
