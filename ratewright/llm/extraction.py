"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.llm.columns import apply_text_udf, sanitize_utf8, with_struct_fields
from ratewright.llm.kernels import blocks
from ratewright.llm.kernels.crf import ChainCrf
from ratewright.llm.kernels.ragged import sizes_to_bounds, to_struct_array
from ratewright.llm.storage import load_record, save_record
from ratewright.runtime.arguments import require_positive

# Initial weights. Features that never occur in the training data keep these values.
_PRIOR_WEIGHTS = {
    "furniture": -8.0,
    "outside_landmark": -4.0,
    "in_landmark": 4.0,
    "link_item": -4.0,
    "all_links": -2.0,
    "copyright": -2.0,
    "bias": 0.5,
}
_BLOCKS_PER_SEQUENCE = 64
_SEQUENCES_PER_PAGE = 4
_MODEL_SCHEMA = (
    "features array<string>, weights array<double>, transitions array<double>"
)


def list_blocks(pages: DataFrame) -> DataFrame:
    """Add a ``blocks`` column with the text of each ``html`` leaf block, for manual labelling."""

    def extract_block_texts(html: pa.Array) -> pa.Array:
        page_blocks = map(blocks.split_blocks, html.to_pylist())
        return pa.array(
            [[block.text for block in page] for page in page_blocks],
            pa.list_(pa.string()),
        )

    return pages.withColumn(
        "blocks", apply_text_udf(extract_block_texts, "array<string>", "html")
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Derive training labels automatically for pages with an ``<article>`` or ``<main>`` tag.

    Returns:
        ``html`` and ``labels``, which holds one boolean per leaf block (true for main text).
    """

    def label_blocks(html: pa.Array) -> pa.Array:
        page_features = (
            blocks.extract_block_features([blocks.split_blocks(page)])
            for page in html.to_pylist()
        )
        labels = [
            blocks.is_marked_as_main(features).tolist() for features in page_features
        ]
        return pa.array(
            [page if any(page) else None for page in labels], pa.list_(pa.bool_())
        )

    tagged_pages = pages.filter(F.col("html").rlike(r"(?i)<(article|main)[\s>]"))
    return tagged_pages.select(
        "html", apply_text_udf(label_blocks, "array<boolean>", "html").alias("labels")
    )


@dataclass(frozen=True)
class MainTextExtractor:
    """Classifies leaf blocks as main text or boilerplate from ancestors, text and neighbours."""

    field: ChainCrf

    @classmethod
    def fit(cls, labelled: DataFrame, max_pages: int = 1_000) -> MainTextExtractor:
        """Train on the ``max_pages`` distinct pages (``html``, ``labels``) with the lowest hashes.

        Each page is augmented with a copy in different markup. Pages are split into sequences of
        64 blocks, and at most ``4 * max_pages`` sequences are used. Pages without exactly one
        label per block are skipped. If no pages remain, the model uses only the prior weights.
        """
        require_positive(max_pages=max_pages)
        hashed_pages = labelled.select(
            F.xxhash64("html").alias("draw"), sanitize_utf8("html"), "labels"
        )
        lowest_hashes = (
            hashed_pages.select("draw").distinct().orderBy("draw").limit(max_pages)
        )
        sample = hashed_pages.filter(
            F.col("draw") <= lowest_hashes.agg(F.max("draw")).first()[0]
        ).distinct()
        sequences = (
            _build_training_sequences(sample)
            .orderBy("draw", "run")
            .limit(_SEQUENCES_PER_PAGE * max_pages)
        )
        width = len(blocks.FEATURES) + 1
        sequences = [
            np.frombuffer(row.run, bool).reshape(-1, width)
            for row in sequences.collect()
        ]

        weights = np.array([_PRIOR_WEIGHTS.get(name, 0.0) for name in blocks.FEATURES])
        crf = ChainCrf(weights, np.zeros((2, 2)))
        if sequences:
            rows = np.vstack(sequences)
            crf = crf.fit(
                rows[:, :-1], rows[:, -1], sizes_to_bounds(list(map(len, sequences)))
            )
        return cls(crf)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the CRF and its feature names. Never overwrites an existing extractor."""
        params = {
            "weights": self.field.weights,
            "transitions": self.field.transitions.ravel(),
        }
        save_record(
            spark,
            folder,
            "extractor",
            _MODEL_SCHEMA,
            features=list(blocks.FEATURES),
            **params,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MainTextExtractor:
        """Load an extractor written to ``folder`` by ``save``.

        Raises:
            ValueError: If the saved feature names do not match the current block features.
        """
        record = load_record(spark, folder, "extractor")
        if tuple(record["features"]) != blocks.FEATURES:
            raise ValueError(f"the extractor in {folder} was fitted on other features")
        return cls(
            ChainCrf(
                np.array(record["weights"]), np.reshape(record["transitions"], (2, 2))
            )
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with all main-text blocks of ``html``, in order, joined by spaces.

        Null pages and pages without main text produce an empty string. Malformed HTML is parsed
        on a best-effort basis. All rows and other columns are preserved.
        """
        crf = self.field

        def extract_main_text(html: pa.Array) -> pa.Array:
            page_blocks = [blocks.split_blocks(page) for page in html.to_pylist()]
            labels = crf.decode(
                blocks.extract_block_features(page_blocks),
                sizes_to_bounds(list(map(len, page_blocks))),
            )
            articles = map(compress, page_blocks, labels)
            texts = [" ".join(block.text for block in article) for article in articles]
            return to_struct_array(text=pa.array(texts, pa.string()))

        return with_struct_fields(
            pages, apply_text_udf(extract_main_text, "text string", "html")
        )


def _build_training_sequences(sample: DataFrame) -> DataFrame:
    """Serialise block sequences as boolean matrices (label last) with a random ``draw`` key."""

    def split_into_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            features = blocks.extract_block_features(
                [blocks.split_blocks(page["html"])]
            )
            labels = np.array(page["labels"] or [], bool)
            if len(labels) == len(features) > 0:
                rng = np.random.default_rng(zlib.crc32(page["html"].encode()))
                sequences = [
                    rows[start : start + _BLOCKS_PER_SEQUENCE].tobytes()
                    for variant in (
                        (features, labels),
                        blocks.augment_markup(features, labels, rng),
                    )
                    for rows in [np.column_stack(variant)]
                    for start in range(0, len(rows), _BLOCKS_PER_SEQUENCE)
                ]
                yield pa.record_batch(
                    {"draw": rng.random(len(sequences)), "run": sequences}
                )

    return sample.mapInArrow(split_into_sequences, "draw double, run binary")
