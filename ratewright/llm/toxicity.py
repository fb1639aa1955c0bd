"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

Most of the lexicon is learned from the labels, so it works for any language. To avoid target
leakage, the examples are split into folds and each fold is featurized with an out-of-fold lexicon.
One fold is held out from tree training and used for calibration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.kernels.arrays import to_lists
from ratewright.llm.columns import apply_text_udf, nest_original_row, with_struct_fields
from ratewright.llm.kernels.abuse import Lexicon, NormalizedWords
from ratewright.llm.kernels.probminhash import extract_shingles
from ratewright.llm.kernels.ragged import to_struct_array, reduce_rows
from ratewright.llm.kernels.texts import iter_text_slices
from ratewright.llm.sampling import sample_labelled_docs
from ratewright.llm.storage import load_record, save_record
from ratewright.operators.ordering import add_global_row_numbers
from ratewright.runtime.limits import count_chunks
from ratewright.runtime.workspace import checkpoint

_N_FOLDS = 5
# Additive smoothing: a term's strength is toxic count / (total count + this pseudocount).
_SMOOTHING_COUNT = 3
# In a large vocabulary, some rarer terms would correlate with the toxic label purely by chance.
_MIN_TERM_COUNT = 5
_EXAMPLES_PER_TASK = 10_000
_MODEL_SCHEMA = (
    "terms array<string>, strengths array<double>, base_rate double, has_trees boolean"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and calibrated trees. Without trees, every text is scored as ``base_rate``."""

    lexicon: Lexicon
    scorer: PipelineModel | None
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_terms: int = 20_000,
        n_trees: int = 20,
        max_depth: int = 3,
    ) -> ToxicityModel:
        """Train on at most ``max_examples`` documents drawn by ``sample_labelled_docs``.

        Near-duplicates are removed from the sample, or all their words would look toxic. The
        lexicon is selected from the ``max_terms`` strongest terms. With fewer than five examples of
        either class, the model always predicts the fraction of toxic examples (0 if there are none).
        """
        sample = checkpoint(
            _assign_stratified_folds(sample_labelled_docs(docs, labels, max_examples))
        )
        n_examples, n_toxic = sample.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        base_rate = n_toxic / max(n_examples, 1)
        if min(n_toxic, n_examples - n_toxic) < _N_FOLDS:
            return cls(Lexicon({}), None, base_rate)

        *fold_lexicons, lexicon = _learn_lexicons(sample, max_terms)

        def extract_features(words: NormalizedWords, fold: int) -> dict:
            return {"signals": to_lists(words.matrix(fold_lexicons[fold]))}

        # Repartition and sort deterministically so training does not depend on input partitioning.
        examples = checkpoint(
            _map_by_fold(sample, extract_features, "signals array<double>")
            .repartition(count_chunks(n_examples, _EXAMPLES_PER_TASK), "signals")
            .sortWithinPartitions("signals", "label", "fold")
            .select("fold", "label", array_to_vector("signals").alias("features"))
        )
        gbt_model = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            maxBins=128,
            minInstancesPerNode=min(5, n_toxic // 2),
            # Sample half the features per split so the trees do not all rely on the same feature.
            featureSubsetStrategy="0.5",
            seed=0,
        ).fit(examples.filter("fold > 0"))
        calibrator = _calibrate(gbt_model.transform(examples.filter("fold = 0")))
        return cls(lexicon, PipelineModel([gbt_model, calibrator]), base_rate)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees first and the lexicon last. An existing model is never overwritten."""
        if self.scorer is not None:
            self.scorer.save(f"{folder}/toxicity_trees")
        lexicon = {
            "terms": self.lexicon.terms.tolist(),
            "strengths": self.lexicon.strengths[:-1],
        }
        metadata = {"base_rate": self.base_rate, "has_trees": self.scorer is not None}
        save_record(spark, folder, "toxicity", _MODEL_SCHEMA, **lexicon, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        record = load_record(spark, folder, "toxicity")
        lexicon = Lexicon(dict(zip(record["terms"], record["strengths"])))
        scorer = (
            PipelineModel.load(f"{folder}/toxicity_trees")
            if record["has_trees"]
            else None
        )
        return cls(lexicon, scorer, record["base_rate"])

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole ``text`` is toxic.

        Null text is treated as an empty string. All rows and other columns are preserved.
        """
        return self._scored(docs.drop("score")).select("row.*", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return self._scored(docs).filter(F.col("score") < threshold).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        nested = nest_original_row(docs)
        lexicon = self.lexicon
        if self.scorer is None:
            return nested.withColumn("score", F.lit(self.base_rate))

        def extract_features(texts: pa.Array) -> pa.Array:
            return to_struct_array(
                signals=to_lists(NormalizedWords(texts).matrix(lexicon))
            )

        featurized = with_struct_fields(
            nested, apply_text_udf(extract_features, "signals array<double>")
        )
        return self.scorer.transform(
            featurized.withColumn("features", array_to_vector("signals"))
        )


def _calibrate(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic map from margins to probabilities, using one weighted row per margin."""
    by_margin = scored.groupBy("rawPrediction")
    positive_rates = by_margin.agg(
        F.avg("label").alias("label"), F.count("*").alias("n")
    )
    return IsotonicRegression(
        featuresCol="rawPrediction",
        featureIndex=1,
        weightCol="n",
        predictionCol="score",
    ).fit(positive_rates)


def _assign_stratified_folds(sample: DataFrame) -> DataFrame:
    """Deduplicate by label and minimum shingle hash, then assign folds stratified by label."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingles = extract_shingles(texts, 5)
        return pa.array(
            reduce_rows(np.minimum, shingles.hashes.view(np.int64), shingles.bounds)
        )

    sample = checkpoint(
        sample.withColumn("family", apply_text_udf(compute_minhash, "bigint"))
    )
    deduplicated = sample.groupBy("label", "family").agg(
        F.min("doc_id").alias("doc_id")
    )
    shuffled = add_global_row_numbers(
        deduplicated, [F.desc("label"), F.hash("family"), "family"]
    )
    index_in_class = (
        f"position - 1 - (1 - label) * {shuffled.filter('label = 1').count()}"
    )
    folds = F.broadcast(
        shuffled.selectExpr("doc_id", f"({index_in_class}) % {_N_FOLDS} AS fold")
    )
    return sample.join(folds, "doc_id").select("fold", "label", "text")


def _map_by_fold(
    sample: DataFrame, func: Callable[[NormalizedWords, int], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to batches grouped by fold and label, appending both columns to its output."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = 2 * np.asarray(batch["fold"]) + np.asarray(batch["label"])
            for key in np.unique(group_keys):
                for texts in iter_text_slices(batch["text"].filter(group_keys == key)):
                    result = pa.record_batch(func(NormalizedWords(texts), key // 2))
                    fold, label = np.divmod(np.full(len(result), key, np.int32), 2)
                    yield result.append_column("fold", fold).append_column(
                        "label", label
                    )

    return sample.mapInArrow(map_batches, f"{schema}, fold int, label int")


def _learn_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one learned from all folds.

    Candidates are terms that occur mostly in toxic texts. Each toxic text then votes for its
    strongest candidates, which filters out benign words that only co-occur with them.
    """
    candidates = _score_candidate_terms(sample, max_terms)
    candidate_lexicons = [Lexicon(strengths) for strengths in candidates]

    def emit_votes(words: NormalizedWords, fold: int) -> dict:
        lexicon_indices = [
            index for index in range(len(candidate_lexicons)) if index != fold
        ]
        terms = [
            words.strongest_terms(candidate_lexicons[index])
            for index in lexicon_indices
        ]
        n_votes = list(map(len, terms))
        return {
            "term": pa.concat_arrays(terms),
            "lexicon": np.repeat(lexicon_indices, n_votes),
        }

    votes = _map_by_fold(
        sample.filter("label = 1"), emit_votes, "term string, lexicon bigint"
    )
    selected_terms = [{} for _ in candidates]
    for term, index, _ in (
        votes.groupBy("term", "lexicon").count().filter("count > 1").collect()
    ):
        selected_terms[index][term] = candidates[index][term]
    return [Lexicon(strengths) for strengths in selected_terms]


def _score_candidate_terms(sample: DataFrame, max_terms: int) -> list[dict[str, float]]:
    """Compute the strengths of mostly toxic terms with each fold held out, then on all folds."""

    def count_terms(words: NormalizedWords, fold: int) -> dict:
        return dict(zip(("term", "n"), words.term_counts()))

    def build_strength_expr(held_out_fold: int) -> str:
        toxic_count = f"sum(if(fold = {held_out_fold}, 0, n * label))"
        total_count = f"sum(if(fold = {held_out_fold}, 0, n))"
        is_candidate = (
            f"{toxic_count} >= greatest({_MIN_TERM_COUNT}, 0.75 * {total_count})"
        )
        return f"if({is_candidate}, {toxic_count} / ({total_count} + {_SMOOTHING_COUNT}), 0)"

    strength_exprs = ", ".join(map(build_strength_expr, range(_N_FOLDS + 1)))
    top_terms = (
        _map_by_fold(sample, count_terms, "term string, n bigint")
        .groupBy("term")
        .agg(F.expr(f"array({strength_exprs}) AS strengths"))
        .filter("array_max(strengths) > 0")
        .orderBy(F.array_max("strengths").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return [
        {term: strengths[index] for term, strengths in top_terms if strengths[index]}
        for index in range(_N_FOLDS + 1)
    ]
