"""Bounded, deterministic sampling of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.columns import sanitize_utf8
from ratewright.operators.skew import skew_aware_join, estimate_table_bytes
from ratewright.runtime.arguments import require_positive


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the documents for the ``max_examples`` labelled ids with the lowest hashes.

    ``labels`` has ``doc_id`` and ``label``; the result adds ``text``. Null ids and labels other
    than 0 and 1 are ignored. Rows are deduplicated by id, keeping the maximum label and text.
    A null text becomes an empty string.
    """
    require_positive(max_examples=max_examples)
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", sanitize_utf8()).fillna({"text": ""})
    labelled_docs = skew_aware_join(
        texts,
        sampled_labels,
        ["doc_id"],
        table_bytes=estimate_table_bytes(max_examples, 1),
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
