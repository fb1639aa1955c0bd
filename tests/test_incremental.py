"""Test that small batches shuffle few rows regardless of stored table or model size."""

import pyarrow.parquet as pq
import pytest

from ratewright import FactorModel
from ratewright.plans.maintenance import CurrentRatings, ServedLists
from ratewright.sources.streams import stream_feed
from ratewright.sources.tables import FEED_SCHEMA
from ratewright.streaming.online import OnlineFactors
from ratewright.streaming.state import ColdIds, LatestRatings
from tests import samples
from tests.helpers import arrow_table, counting_shuffled_rows, make_df, settings

N_STORED = 5_000
BATCH = [(1, 1, 1, 5.0, 9, samples.APRIL), (2, -1, 2, 3.0, 9, samples.APRIL)]


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def model(spark):
    users = spark.range(N_STORED).selectExpr("id AS user_id", "array(1F) AS features")
    return FactorModel.from_tables(users, users.limit(5).toDF("item_id", "features"))


def test_ratings_upsert_shuffles_few_rows(spark, tmp_path):
    table = CurrentRatings(spark, str(tmp_path))
    columns = ("id AS user_id", "id AS item_id", "1D AS rating", "0L AS ts")
    table.merge(spark.range(N_STORED).selectExpr(*columns))
    with counting_shuffled_rows(spark) as shuffle_row_counts:
        merged = table.merge(make_df(spark, BATCH, FEED_SCHEMA))
    assert 0 < sum(shuffle_row_counts) < N_STORED / 10
    outcomes = dict(merged.groupBy("outcome").count().collect())
    assert outcomes == {"inserted": 1, "updated": 1, "kept": N_STORED - 1}


def test_recommendation_refresh_shuffles_few_rows(spark, model, tmp_path):
    served_lists = ServedLists(spark, str(tmp_path))
    batch = make_df(spark, BATCH, FEED_SCHEMA)
    columns = ("id AS user_id", "null AS recommendations", "null AS served_at")
    served_lists.start_with(spark.range(N_STORED).selectExpr(*columns))
    with counting_shuffled_rows(spark) as shuffle_row_counts:
        served_lists.refresh(model, batch, batch)
    assert 0 < sum(shuffle_row_counts) < N_STORED / 10


@pytest.mark.parametrize("job_type", [LatestRatings, ColdIds, OnlineFactors])
def test_micro_batches_avoid_model_shuffles_checkpoints_and_cache_leaks(
    spark, model, tmp_path, monkeypatch, job_type
):
    (tmp_path / "feed").mkdir()
    for message in BATCH:
        pq.write_table(
            arrow_table([message], FEED_SCHEMA), tmp_path / f"feed/{message[0]}.parquet"
        )
    job = job_type(
        spark, f"{tmp_path}/out", *([] if job_type is LatestRatings else [model])
    )
    monkeypatch.setattr(type(model.users.table), "checkpoint", None)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with counting_shuffled_rows(spark) as shuffle_row_counts:
        job.start(
            stream_feed(spark, f"{tmp_path}/feed", max_files=1)
        ).awaitTermination()
    assert 0 < sum(shuffle_row_counts) < N_STORED / 10
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
