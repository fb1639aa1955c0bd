"""Queries that split the ratings into training and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import splits
from ratewright.operators.core import filter_k_core
from ratewright.queries import inputs, sql
from ratewright.runtime.workspace import new_scratch_path


def rank_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's ratings from highest to lowest."""
    return splits.rank_ratings(inputs.history(spark, data_dir))


RANK_RATINGS_SQL = f"WITH {sql.LEAVE_ONE_OUT} SELECT * FROM numbered"


def leave_one_out_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a split that holds out each user's highest-rated row and trains on the rest."""
    labelled = splits.leave_one_out(inputs.history(spark, data_dir))
    return splits.write_split(labelled, new_scratch_path(spark, "leave-one-out"))


LEAVE_ONE_OUT_SPLIT_SQL = f"""
WITH {sql.LEAVE_ONE_OUT}
SELECT * EXCLUDE (position), if(position = 1, 'test', 'train') AS split FROM numbered
"""


def leave_one_out_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's held-out row without shuffling the other ratings."""
    return splits.get_held_out_rows(inputs.history(spark, data_dir))


LEAVE_ONE_OUT_TEST_SQL = (
    f"WITH {sql.LEAVE_ONE_OUT} SELECT * EXCLUDE (position) FROM test"
)


def leave_one_out_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows left after holding out each user's highest-rated row."""
    return splits.sides(splits.leave_one_out(inputs.history(spark, data_dir))).train


LEAVE_ONE_OUT_TRAIN_SQL = (
    f"WITH {sql.LEAVE_ONE_OUT} SELECT * EXCLUDE (position) FROM train"
)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the leave-one-out train and test sizes, with cold-start and leakage counts."""
    return splits.leave_one_out_sizes(inputs.history(spark, data_dir))


SPLIT_SIZES_SQL = f"WITH {sql.LEAVE_ONE_OUT}" + " UNION ALL ".join(
    f"""
    SELECT '{split}' AS split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT item_id) AS n_items,
           count(*) FILTER (user_id NOT IN (SELECT user_id FROM {other_split})
                            OR item_id NOT IN (SELECT item_id FROM {other_split})) AS n_cold,
           count(leaked) AS n_leaked
    FROM {split} LEFT JOIN (SELECT DISTINCT user_id, item_id, true AS leaked FROM {other_split})
        USING (user_id, item_id)"""
    for split, other_split in (("train", "test"), ("test", "train"))
)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reproducible 80/20 split in which no user-item pair leaks from train into test."""
    labelled = splits.random_split(
        inputs.history(spark, data_dir), {"train": 0.8, "test": 0.2}
    )
    return splits.write_split(labelled, new_scratch_path(spark, "random-split"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a split that holds out 20% of each user's items, avoiding cold-start test users."""
    labelled = splits.stratified_split(inputs.history(spark, data_dir), test_percent=20)
    return splits.write_split(labelled, new_scratch_path(spark, "stratified-split"))


def leave_last_out_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a split that holds out each user's latest rating rather than their highest."""
    labelled = splits.leave_last_out(inputs.history(spark, data_dir))
    return splits.write_split(labelled, new_scratch_path(spark, "leave-last-out"))


LEAVE_LAST_OUT_SPLIT_SQL = f"""
WITH {sql.HISTORY}
SELECT *, if(row_number() OVER latest_first = 1, 'test', 'train') AS split FROM history
WINDOW latest_first AS (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, rating DESC, item_id)
"""


def core_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core for benchmarking: at least 20 items per user and 5 users per item."""
    return filter_k_core(inputs.history(spark, data_dir), min_items=20, min_users=5)
