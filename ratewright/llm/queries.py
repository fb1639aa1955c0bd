"""Queries that run each operator on a data directory with production settings, plus DuckDB SQL."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.llm.decontamination import find_overlaps
from ratewright.llm.extraction import MainTextExtractor, label_by_markup
from ratewright.llm.languages import LanguageModel
from ratewright.llm.near_duplicates import assign_duplicate_classes
from ratewright.llm.packing import tokenize_and_chunk, pack_chunks
from ratewright.llm.pseudonyms import pseudonymise
from ratewright.llm.quality import QualityModel
from ratewright.llm.search import VectorIndex
from ratewright.llm.tables import read_table
from ratewright.llm.token_counts import count_tokens, load_vocabulary
from ratewright.llm.toxicity import ToxicityModel

TOXICITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
PSEUDONYM_SECRET_CONF = "spark.ratewright.pseudonym_secret"

LARGEST_INNER_PRODUCTS_SQL = """
    WITH whole AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, coalesce(list_sum(
            list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0) AS score
        FROM whole q JOIN whole c ON q.vec_id != c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
        vec_id, score::BIGINT AS score
    FROM scored QUALIFY rank <= 5
"""


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for each ``vec_id`` divisible by 50.

    Embeddings are first quantized to integers in steps of 1/256.
    """
    quantized = "transform(embedding, x -> if(abs(x) < double('inf'), floor(256 * double(x)), null))"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantized} AS vector"
    )
    return VectorIndex.build(vectors).top_k(vectors.filter("vec_id % 50 = 0"), k=5)


BENCHMARK_OVERLAP_SQL = r"""
    WITH texts AS (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents
    ), worded AS MATERIALIZED (
        SELECT row_number() OVER () AS serial, is_item, id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM texts
    ), sizes AS (
        SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0
    ), listed AS (
        SELECT serial, is_item, id, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM worded
    ), ahead AS (
        SELECT *, list(word) OVER (
            PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
        FROM listed
    ), phrases AS (
        SELECT serial, is_item, id, place, size, array_to_string(run[:size], ' ') AS phrase
        FROM ahead JOIN sizes ON size <= len(run) AND (NOT is_item OR size = least(n_words, 13))
    ), hits AS (
        SELECT d.serial, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS place
        FROM phrases d JOIN phrases i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
    ), totals AS (
        SELECT serial, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS items
        FROM hits GROUP BY serial
    )
    SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
        coalesce(20 * n_hit >= len(words), false) AS contaminated
    FROM worded LEFT JOIN totals USING (serial) WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on ``data_dir``, holding out a quarter of the labels."""
    labels = _read_training_labels(spark, data_dir, "toxic", _in_fold(2, 4))
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored = fit_toxicity_model(spark, data_dir).score(_read_texts(spark, data_dir))
    return _apply_threshold(scored, _in_fold(2, 4), TOXICITY_THRESHOLD)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's secret, or warn and fall back to a publicly known, trial-only key."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF} is not set, so anyone can undo the pseudonyms",
            stacklevel=2,
        )
    return key or "public trial key"


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document and report which types were replaced."""
    pseudonymised = pseudonymise(_read_texts(spark, data_dir), get_pseudonym_key(spark))
    return pseudonymised.selectExpr("*", "bigint(size(replaced)) AS n_replaced")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes and flag the document to keep in each."""
    classes = assign_duplicate_classes(_read_texts(spark, data_dir))
    return classes.selectExpr("*", "doc_id <=> class_id AS keep")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on pages labelled by their markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = MainTextExtractor.fit(label_by_markup(pages)).extract(pages)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks of byte-level BPE token ids, with a checksum per chunk."""
    vocabulary = load_vocabulary("byte_bpe_50k.json")
    chunks = tokenize_and_chunk(docs, vocabulary, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return pack_chunks(
        build_training_chunks(_read_texts(spark, data_dir)).drop("ids"), SEQUENCE_LENGTH
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from prototypes fitted with a quarter of the data held out."""
    held_out = _in_fold(2, 4)
    model = LanguageModel.fit(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predicted = model.predict(_read_texts(spark, data_dir))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = QualityModel.fit(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _apply_threshold(model.score(docs), held_out, 0.5)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, flagging those over 4,096 tokens."""
    with_counts = count_tokens(
        _read_texts(spark, data_dir), load_vocabulary("piece_bpe_32k.model")
    )
    return with_counts.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        "n_tokens > 4096 AS over_limit",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.expr(f"crc32(string(doc_id)) % {n_folds} = {fold}")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _apply_threshold(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
