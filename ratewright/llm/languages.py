"""Language identification by cosine similarity of hyperdimensional letter n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.kernels.arrays import to_lists
from ratewright.llm.columns import apply_text_udf, sanitize_utf8, with_struct_fields
from ratewright.llm.kernels.hypervectors import HypervectorEncoder, normalize_rows
from ratewright.llm.kernels.ragged import to_struct_array
from ratewright.llm.kernels.texts import iter_text_slices
from ratewright.llm.storage import load_record, save_record
from ratewright.runtime.arguments import require_positive
from ratewright.runtime.frames import local_frame
from ratewright.runtime.limits import Limits

UNDETERMINED = "und"
# Profiles are summed as fixed-point integers so that the result does not depend on row order.
_FIXED_POINT_SCALE = 1 << 24
_MODEL_SCHEMA = """
    encoder struct<dimensions: int, n: int, seed: bigint>, languages array<string>,
    prototypes array<double>
"""


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one unit-norm prototype per language, sorted by language name."""

    encoder: HypervectorEncoder
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        encoder: HypervectorEncoder = HypervectorEncoder(),
        per_language: int = 10_000,
    ) -> LanguageModel:
        """Fit a prototype per ``lang`` by summing profiles of up to about ``per_language`` texts.

        Texts are sampled by row hash. Rows with a null language or no letters are ignored, and
        duplicate rows count once per occurrence.

        Raises:
            ValueError: If there are too many languages for the prototypes to be broadcast.
        """
        require_positive(per_language=per_language)
        spark = docs.sparkSession
        labelled = docs.select("doc_id", "lang", "text").dropna(subset=["lang"])
        max_languages = max(
            1024, Limits.of(spark).broadcast_bytes // (8 * encoder.dimensions)
        )
        counts = labelled.groupBy("lang").count().limit(max_languages + 1).collect()
        if len(counts) > max_languages:
            raise ValueError(f"lang has more than {max_languages} different values")
        counts_df = F.broadcast(local_frame(spark, counts, "lang string, count bigint"))
        sample = (
            labelled.join(counts_df, "lang")
            .filter(f"pmod(xxhash64(doc_id, text), count) < {per_language}")
            .select("lang", sanitize_utf8())
        )
        languages = sorted(row.lang for row in counts)
        sums = _sum_profiles_by_language(sample, encoder, languages)
        nonzero = np.flatnonzero(sums.any(axis=1))
        return cls(
            encoder, [languages[row] for row in nonzero], normalize_rows(sums[nonzero])
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the prototypes and encoder. An existing language model is never overwritten."""
        fields = {"languages": self.languages, "prototypes": self.prototypes.ravel()}
        save_record(
            spark,
            folder,
            "languages",
            _MODEL_SCHEMA,
            encoder=asdict(self.encoder),
            **fields,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the model that ``save`` wrote to ``folder``."""
        record = load_record(spark, folder, "languages")
        encoder = HypervectorEncoder(**record["encoder"].asDict())
        prototypes = np.reshape(record["prototypes"], (-1, encoder.dimensions))
        return cls(encoder, record["languages"], prototypes)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language as ``lang_pred`` and its cosine similarity as ``score``.

        The whole ``text`` is matched to the nearest prototype, with ties going to the first
        language by name. The result is ``und`` with score 0 if the text is null, has no letters,
        or the model has no languages. All rows and other columns are preserved.
        """
        encoder = self.encoder
        prototypes = self.prototypes
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> pa.Array:
            profiles = encoder.profiles(texts)
            undetermined_scores = np.where(profiles.any(axis=1), -2.0, 2.0)
            cosines = (profiles @ prototypes.T).round(12)
            nearest = np.column_stack([cosines, undetermined_scores]).argmax(axis=1)
            scores = cosines.max(axis=1, initial=0.0).clip(max=1.0)
            return to_struct_array(lang_pred=labels.take(nearest), score=scores)

        return with_struct_fields(
            docs, apply_text_udf(predict_batch, "lang_pred string, score double")
        )


def _sum_profiles_by_language(
    sample: DataFrame, encoder: HypervectorEncoder, languages: list[str]
) -> np.ndarray:
    """Sum profiles by language, pre-aggregating to one vector per language in each partition."""
    lang_to_row = {language: row for row, language in enumerate(languages)}

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(lang_to_row), encoder.dimensions), np.int64)
        for batch in batches:
            encoded = batch["lang"].dictionary_encode()
            for code, language in enumerate(encoded.dictionary.to_pylist()):
                for texts in iter_text_slices(
                    batch["text"].filter(np.asarray(encoded.indices) == code)
                ):
                    profiles = np.rint(
                        encoder.profiles(texts) * _FIXED_POINT_SCALE
                    ).astype(np.int64)
                    sums[lang_to_row[language]] += profiles.sum(axis=0)
        nonzero = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch({"row": nonzero, "profile": to_lists(sums[nonzero])})

    partial_sums = sample.mapInArrow(sum_partition, "row bigint, profile array<bigint>")
    totals = (
        partial_sums.select("row", F.posexplode("profile"))
        .groupBy("row", "pos")
        .sum("col")
    )
    row, pos, value = map(np.asarray, totals.toArrow().columns)
    sums = np.zeros((len(lang_to_row), encoder.dimensions))
    sums[row, pos] = value
    return sums
