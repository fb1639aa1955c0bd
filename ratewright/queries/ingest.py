"""Rating ingestion queries: reading text files, cleaning, and merging new batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.operators.profiles import reading_rule_losses
from ratewright.operators.ratings import clean, narrow
from ratewright.plans.maintenance import CurrentRatings, IdIndex
from ratewright.queries import inputs, sql
from ratewright.runtime.workspace import new_scratch_path
from ratewright.sources.tables import read_table
from ratewright.sources.text import (
    read_ratings,
    restored_folder_name,
    extract_restored_folder_name,
)
from ratewright.streaming.loading import load_files


def ratings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating files with the integer schema, keeping malformed lines as rows with nulls."""
    return read_ratings(
        spark, inputs.restore_rating_files(spark, data_dir), rating_type="int"
    )


RATINGS_SCAN_SQL = rf"""
WITH {sql.PARSED}
SELECT user_id, item_id, whole_rating AS rating, ts FROM parsed
WHERE line NOT SIMILAR TO '[ \t\v\f]*'
"""


def ratings_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files, quarantine invalid lines, and return line counts per file."""
    target = load_files(
        spark,
        inputs.restore_rating_files(spark, data_dir),
        new_scratch_path(spark, "loaded"),
    )
    part_counts = target.ledger.read()
    sum_exprs = [
        F.sum(name).alias(name) for name in part_counts.columns if name != "file_name"
    ]
    file_counts = part_counts.groupBy(
        extract_restored_folder_name("file_name").alias("folder")
    ).agg(*sum_exprs)
    file_names = (
        read_table(spark, data_dir, "rating_lines").select("file_name").distinct()
    )
    return file_names.join(
        file_counts, restored_folder_name("file_name") == file_counts["folder"]
    ).drop("folder")


RATINGS_LOAD_QUARANTINE_SQL = f"""
WITH {sql.PARSED},
classes AS (
    SELECT file_name, ts,
           CASE WHEN line SIMILAR TO ' *' THEN 'blank' WHEN user_id IS NULL THEN 'user'
                WHEN item_id IS NULL THEN 'item' WHEN rating IS NULL THEN 'rating'
                ELSE 'loaded' END AS class
    FROM parsed)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (class = 'blank') AS n_blank,
       count(*) FILTER (class = 'user') AS n_bad_user,
       count(*) FILTER (class = 'item') AS n_bad_item,
       count(*) FILTER (class = 'rating') AS n_bad_rating,
       count(*) FILTER (class = 'loaded') AS n_loaded,
       count(*) FILTER (class = 'loaded' AND ts IS NULL) AS n_without_ts
FROM classes GROUP BY file_name
"""


def parse_rule_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, users and items each parsing rule retains, to expose silent data loss."""
    return reading_rule_losses(read_table(spark, data_dir, "rating_lines"))


PARSE_RULE_LOSSES_SQL = f"""
WITH {sql.PARSED},
rules AS (
    FROM (VALUES ('int'), ('double')) t(rating_type), (VALUES (true), (false)) r(ts_required)),
kept AS (
    SELECT * FROM rules, parsed
    WHERE {sql.IS_CLEAN} AND (whole_rating IS NOT NULL OR rating_type = 'double')
      AND (ts IS NOT NULL OR NOT ts_required))
SELECT rating_type, ts_required,
       (SELECT count(*) FROM rating_lines WHERE line NOT SIMILAR TO ' *') AS n_lines,
       count(user_id) AS n_kept, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM rules LEFT JOIN kept USING (rating_type, ts_required) GROUP BY rating_type, ts_required
"""


def ratings_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project raw ratings to the standard user, item and rating columns, keeping all rows."""
    return narrow(
        read_table(spark, data_dir, "ratings"), "user_id", "item_id", "rating"
    )


RATINGS_PROJECT_SQL = "SELECT user_id, item_id, rating FROM ratings"


def ratings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected ratings, dropping rows that are invalid for training."""
    return clean(ratings_project(spark, data_dir))


RATINGS_CLEAN_SQL = f"SELECT user_id, item_id, rating FROM ratings WHERE {sql.IS_CLEAN}"


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest historical rating per user-item pair, then upsert the feed."""
    current_ratings = CurrentRatings(spark, new_scratch_path(spark, "current-ratings"))
    current_ratings.merge(inputs.history(spark, data_dir))
    return current_ratings.merge(inputs.read_feed_batch(spark, data_dir))


RATINGS_UPSERT_SQL = f"""
WITH {sql.HISTORY}, {sql.MESSAGES},
everything AS (
    SELECT user_id, item_id, rating, ts, true AS stored FROM history
    UNION ALL SELECT user_id, item_id, rating, ts, false FROM messages)
SELECT user_id, item_id, rating, ts,
       CASE WHEN stored THEN 'kept'
            WHEN bool_or(stored) OVER (PARTITION BY user_id, item_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM everything
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC, stored DESC) = 1
"""


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dense ID index for the history, then append new feed IDs without renumbering."""
    index = IdIndex(spark, new_scratch_path(spark, "id-index"))
    index.extend(inputs.history(spark, data_dir))
    batch_id = index.extend(inputs.read_feed_batch(spark, data_dir))
    return index.read().selectExpr(
        "side", "id", "dense_id", f"batch = {batch_id} AS is_new"
    )


DENSE_ID_INDEX_SQL = f"""
WITH {sql.HISTORY}, {sql.MESSAGES},
mentions AS (
    SELECT 'user' AS side, user_id AS id, false AS in_feed FROM history
    UNION ALL SELECT 'item', item_id, false FROM history
    UNION ALL SELECT 'user', user_id, true FROM messages
    UNION ALL SELECT 'item', item_id, true FROM messages),
ids AS (SELECT side, id, bool_and(in_feed) AS is_new FROM mentions GROUP BY ALL)
SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY is_new, id) - 1)::INT AS dense_id,
       is_new
FROM ids
"""
