"""Queries that run each streaming job until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.queries import inputs, sql
from ratewright.runtime.workspace import new_scratch_path
from ratewright.sources.streams import stream_lines
from ratewright.sources.tables import read_table
from ratewright.streaming.loading import LineLoader
from ratewright.streaming.monitoring import DailyRmse, ServedHitRate
from ratewright.streaming.online import OnlineFactors
from ratewright.streaming.retraining import WeeklyRetraining
from ratewright.streaming.state import ColdIds, HeldOut, LatestRatings


def stream_load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating files as they arrive in a directory, loading each line exactly once."""
    lines = stream_lines(spark, inputs.restore_rating_files(spark, data_dir))
    return LineLoader(spark, new_scratch_path(spark, "loaded")).catch_up(lines)


STREAM_LOAD_LINES_SQL = f"""
WITH {sql.PARSED} SELECT user_id, item_id, rating, ts FROM parsed WHERE {sql.IS_CLEAN}
"""


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rating per user-item pair, handling redelivered and late messages."""
    job = LatestRatings(spark, new_scratch_path(spark, "latest-ratings"))
    return job.catch_up(inputs.read_feed_stream(spark, data_dir))


STREAM_LATEST_RATINGS_SQL = f"""
WITH {sql.MESSAGES}
SELECT user_id, item_id, rating, ts, count(*) OVER (PARTITION BY user_id, item_id) AS n_messages
FROM messages
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
"""


def stream_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the leave-one-out test set as ratings arrive."""
    return HeldOut(spark, new_scratch_path(spark, "held-out")).catch_up(
        inputs.read_feed_stream(spark, data_dir)
    )


STREAM_HELD_OUT_SQL = f"""
WITH {sql.MESSAGES}
SELECT user_id, item_id, rating, count(*) OVER (PARTITION BY user_id) - 1 AS n_train FROM messages
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) = 1
"""


def stream_cold_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cold-start users and items that are missing from the stored model."""
    job = ColdIds(
        spark, new_scratch_path(spark, "cold-ids"), inputs.stored_model(spark, data_dir)
    )
    return job.catch_up(inputs.read_feed_stream(spark, data_dir))


STREAM_COLD_IDS_SQL = f"WITH {sql.MESSAGES}" + " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, {side}_id AS id, count(*) AS n_messages,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM messages ANTI JOIN {side}_factors USING ({side}_id) GROUP BY ALL"""
    for side in ("user", "item")
)


def stream_daily_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the stored model for drift using daily RMSE and cold-start counts."""
    job = DailyRmse(
        spark,
        new_scratch_path(spark, "daily-rmse"),
        inputs.stored_model(spark, data_dir),
    )
    return job.catch_up(inputs.read_feed_stream(spark, data_dir))


STREAM_DAILY_RMSE_SQL = f"""
WITH {sql.MESSAGES},
errors AS (
    SELECT ts - (ts % 86400 + 86400) % 86400 AS day_start, rating - {sql.PREDICTION} AS e
    FROM messages LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id)
    WHERE ts IS NOT NULL)
SELECT day_start, count(e) AS n_scored, count(*) - count(e) AS n_cold, sqrt(avg(e * e)) AS rmse
FROM errors GROUP BY day_start
"""


def stream_served_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of active users who rated an item from their served list."""
    served_lists = read_table(spark, data_dir, "served_lists")
    job = ServedHitRate(spark, new_scratch_path(spark, "served-hit-rate"), served_lists)
    return job.catch_up(inputs.read_feed_stream(spark, data_dir))


STREAM_SERVED_HIT_RATE_SQL = f"""
WITH {sql.MESSAGES}
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_date, count(*) AS n_messages,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (
           list_contains([entry.item_id FOR entry IN recommendations[:10]], item_id)) AS n_hits,
       n_hits / n_users AS hit_rate
FROM messages JOIN served_lists USING (user_id) WHERE served_at <= received_at
GROUP BY received_date
"""


def stream_weekly_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and save the model for each week of the feed, and evaluate it on that week."""
    job = WeeklyRetraining(
        spark, new_scratch_path(spark, "weekly"), inputs.history(spark, data_dir)
    )
    return job.catch_up(inputs.read_feed_stream(spark, data_dir))


def stream_online_factor_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored factor vectors with each micro-batch and return all final vectors."""
    job = OnlineFactors(
        spark, new_scratch_path(spark, "online"), inputs.stored_model(spark, data_dir)
    )
    return job.catch_up(inputs.read_feed_stream(spark, data_dir))
