"""Pipeline from raw documents to packed training sequences, built on ``ratewright.llm``.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.llm import queries
from ratewright.llm.columns import nest_original_row
from ratewright.llm.decontamination import decontaminate
from ratewright.llm.near_duplicates import drop_near_duplicates
from ratewright.llm.packing import pack_chunks
from ratewright.llm.pseudonyms import pseudonymise
from ratewright.llm.tables import read_table
from ratewright.runtime.workspace import new_scratch_path
from ratewright.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return queries.fit_toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one per group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    return _restore_rows_with_text(
        decontaminate(nest_original_row(docs), read_table(spark, sf_dir, "benchmark"))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) with pseudonyms."""
    return _restore_rows_with_text(
        pseudonymise(nest_original_row(docs), queries.get_pseudonym_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and position, as input for ``packing.assemble_sequences``."""
    return pack_chunks(queries.build_training_chunks(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", remove_benchmark_text),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, writing each output to shared scratch storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def _restore_rows_with_text(rewritten_df: DataFrame) -> DataFrame:
    """Unnest the original rows with the new ``text``, updating ``n_chars`` where it changed."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in rewritten_df.schema["row"].dataType.names:
        row = row.withField(
            "n_chars", F.expr("if(text <=> row.text, row.n_chars, length(text))")
        )
    return rewritten_df.select(row.alias("row")).select("row.*")
