"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratewright import AlsParams, FactorModel, clean
from ratewright.operators.rating_metrics import rmse
from ratewright.queries import inputs, streams
from ratewright.sources.streams import stream_feed, stream_lines
from ratewright.sources.tables import FEED_SCHEMA, read_table
from ratewright.streaming.loading import LineLoader
from ratewright.streaming.monitoring import DailyRmse, ServedHitRate
from ratewright.streaming.online import OnlineFactors
from ratewright.streaming.retraining import WeeklyRetraining
from ratewright.streaming.state import ColdIds, HeldOut, LatestRatings
from tests import brute_force, samples
from tests.brute_force import ITEM, USER
from tests.compare import assert_same_rows, query_table
from tests.helpers import (
    arrow_table,
    make_factor_model,
    settings,
    stopping_after,
    collect_sorted,
    vectors_of,
)

MESSAGES = samples.make_edge_case_tables()["rating_feed"]


class FileQueue:
    """A file-based stream source where each delivery is one file, read as one micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        folder.mkdir()

    def deliver(self, messages):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(arrow_table(messages, FEED_SCHEMA), self.folder / file_name)
        return stream_feed(self.spark, str(self.folder), max_files=1)


@pytest.fixture
def queue(spark, tmp_path):
    return FileQueue(spark, tmp_path / "feed")


def served_lists(spark, data_dir):
    return read_table(spark, data_dir, "served_lists")


def stop_in_second_batch(job, stream_df, monkeypatch):
    """Fail the second micro-batch after its first write, so Spark replays it on restart."""
    with stopping_after(monkeypatch, "part=1"):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.catch_up(stream_df)


@pytest.mark.parametrize(
    ("job_type", "side_inputs", "expected"),
    [
        (LatestRatings, [], streams.STREAM_LATEST_RATINGS_SQL),
        (HeldOut, [], streams.STREAM_HELD_OUT_SQL),
        (ColdIds, [inputs.stored_model], streams.STREAM_COLD_IDS_SQL),
        (DailyRmse, [inputs.stored_model], streams.STREAM_DAILY_RMSE_SQL),
        (ServedHitRate, [served_lists], streams.STREAM_SERVED_HIT_RATE_SQL),
    ],
    ids=["latest ratings", "held out", "cold ids", "daily rmse", "served hit rate"],
)
def test_messages_are_processed_exactly_once_after_restart(
    spark, odd_dir, queue, tmp_path, monkeypatch, job_type, side_inputs, expected
):
    def make_job():
        return job_type(
            spark, f"{tmp_path}/out", *(read(spark, odd_dir) for read in side_inputs)
        )

    make_job().catch_up(queue.deliver(MESSAGES[120:]))
    stop_in_second_batch(make_job(), queue.deliver(MESSAGES[50:130]), monkeypatch)
    result_df = make_job().catch_up(queue.deliver(MESSAGES[:70]))
    assert_same_rows(result_df.toArrow(), query_table(odd_dir, expected))


def test_bounded_state_counts_late_messages_and_drops_duplicates(
    spark, odd_dir, queue, tmp_path
):
    newest_first = sorted(MESSAGES, key=lambda message: message[-1], reverse=True)
    job = HeldOut(spark, f"{tmp_path}/out", remember="1 hour")
    job.catch_up(queue.deliver(newest_first[:100]))
    result_df = job.catch_up(queue.deliver(newest_first[60:]))
    assert_same_rows(
        result_df.toArrow(), query_table(odd_dir, streams.STREAM_HELD_OUT_SQL)
    )


def test_retrained_model_removes_known_ids_from_cold_start_backlog(
    spark, queue, tmp_path
):
    def make_job(known_user):
        return ColdIds(
            spark, f"{tmp_path}/out", make_factor_model(spark, {known_user: [1.0]}, {})
        )

    backlog_df = make_job(known_user=1).catch_up(
        queue.deliver([(1, 2, 3, 4.0, None, samples.APRIL)])
    )
    assert collect_sorted(backlog_df, "side", "id") == [("item", 3), ("user", 2)]
    assert collect_sorted(make_job(known_user=2).result(), "side", "id") == [
        ("item", 3)
    ]


def test_state_store_defaults_to_rocksdb_unless_configured(spark, queue, tmp_path):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    stream_df = queue.deliver(MESSAGES[:20])
    HeldOut(spark, f"{tmp_path}/default").catch_up(stream_df)
    assert spark.conf.get(conf_key, None) is None
    with settings(spark, {conf_key: spark.conf.get(conf_key)}):
        HeldOut(spark, f"{tmp_path}/named").catch_up(stream_df)
    for folder, provider in (("default", "RocksDB"), ("named", "HDFSBacked")):
        assert (
            f"{provider}StateStore"
            in (tmp_path / folder / "checkpoint/offsets/0").read_text()
        )


def test_lines_are_loaded_exactly_once_after_restart(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    loader = LineLoader(spark, f"{tmp_path}/out")

    def add_input_file(name):
        # Synthetic input with a duplicate line, a blank line and a malformed line.
        (input_dir / name).write_text(
            f"1::2::3.5::x\n1::2::3.5::x\n\n1::{name}::3::4\n"
        )
        return stream_lines(spark, str(input_dir), max_files=1)

    loader.catch_up(add_input_file("a"))
    stop_in_second_batch(loader, add_input_file("b"), monkeypatch)
    assert (
        collect_sorted(loader.catch_up(add_input_file("c"))) == [(1, 2, 3.5, None)] * 6
    )
    rejected = collect_sorted(loader.target.quarantine.read(), "reason", "line")
    assert rejected == [("bad_item", f"1::{name}::3::4") for name in "abc"]


def test_online_updates_match_brute_force_after_restart(
    spark, odd_dir, queue, tmp_path, monkeypatch, either_plan
):
    base_model = inputs.stored_model(spark, odd_dir)
    job = OnlineFactors(spark, f"{tmp_path}/out", base_model, inertia=4.0)
    job.catch_up(queue.deliver(MESSAGES[:80]))
    stream_df = queue.deliver(MESSAGES[60:])
    stop_in_second_batch(job, stream_df, monkeypatch)
    counts = collect_sorted(
        job.catch_up(stream_df).filter("side = 'user' AND n_messages > 0")
    )

    vectors = {USER: vectors_of(base_model.users), ITEM: vectors_of(base_model.items)}
    deduplicated = [message[1:] for message in dict.fromkeys(MESSAGES)]
    batches = [
        brute_force.clean_rows(rows) for rows in (deduplicated[:80], deduplicated[80:])
    ]
    for rows in batches:
        for side, known_vectors in vectors.items():
            mean_vector = np.mean(list(known_vectors.values()), axis=0)
            vectors[side] = {row[side]: mean_vector for row in rows} | known_vectors
        for side, side_vectors in vectors.items():
            for key, ratings in brute_force.group_by_side(rows, side).items():
                design = np.array(
                    [vectors[1 - side][other_id] for other_id, _ in ratings]
                )
                rhs = (
                    design.T @ [rating for _, rating in ratings] + 4 * side_vectors[key]
                )
                side_vectors[key] = np.linalg.solve(
                    design.T @ design + 4 * np.eye(3), rhs
                )
    model = job.model()
    brute_force.assert_same_vectors(vectors_of(model.users), vectors[USER])
    brute_force.assert_same_vectors(vectors_of(model.items), vectors[ITEM])
    assert {row[1]: row[2] for row in counts} == Counter(
        r[USER] for rows in batches for r in rows
    )


def test_online_updates_improve_predictions_of_later_messages(
    spark, medium_dir, queue, tmp_path
):
    feed = pq.read_table(f"{medium_dir}/rating_feed.parquet").sort_by("received_at")
    midpoint = feed.num_rows // 2
    base_model = inputs.stored_model(spark, medium_dir)
    job = OnlineFactors(spark, f"{tmp_path}/out", base_model)
    job.catch_up(
        queue.deliver([tuple(row.values()) for row in feed[:midpoint].to_pylist()])
    )
    holdout_df = clean(spark.createDataFrame(feed[midpoint:]))
    before_df = base_model.score(holdout_df)
    after_df = job.model().score(holdout_df)
    assert after_df.count() > before_df.count()
    rescored_df = job.model().score(before_df.drop("prediction"))
    assert rmse(rescored_df).first().rmse < rmse(before_df).first().rmse


def test_late_message_retrains_only_subsequent_weeks(
    spark, tastes, queue, tmp_path, monkeypatch
):
    def make_message(message_id, user_id, day):
        return (
            message_id,
            user_id,
            samples.ITEMS[0],
            4.0,
            None,
            samples.APRIL + timedelta(days=day),
        )

    job = WeeklyRetraining(
        spark, f"{tmp_path}/out", tastes, AlsParams(rank=2, max_iter=1)
    )
    count_cols = ["n_train", "n_messages", "n_scored"]
    new_user_id = 9_999
    initial_df = job.catch_up(
        queue.deliver(
            [make_message(1, samples.GUEST, 0), make_message(2, new_user_id, 7)]
        )
    )
    assert collect_sorted(initial_df, *count_cols) == [(1_500, 1, 1), (1_501, 1, 0)]
    versions = collect_sorted(job.versions())

    stream_df = queue.deliver(
        [make_message(2, new_user_id, 7), make_message(3, new_user_id, 6.999)]
    )
    stop_in_second_batch(job, stream_df, monkeypatch)
    assert collect_sorted(job.catch_up(stream_df), *count_cols) == [
        (1_500, 2, 1),
        (1_502, 1, 1),
    ]
    unchanged, retrained = collect_sorted(job.versions())
    assert unchanged == versions[0] and retrained != versions[1]
    assert new_user_id in vectors_of(FactorModel.load(spark, retrained[1]).users)


def test_retraining_leaves_no_checkpoints_or_cached_rdds(
    spark, tastes, queue, tmp_path, monkeypatch
):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    checkpointed = []
    cached_before = get_cached_rdd_ids()
    monkeypatch.setattr(
        type(tastes), "checkpoint", lambda df: checkpointed.append(df) or df
    )
    job = WeeklyRetraining(
        spark, f"{tmp_path}/out", tastes, AlsParams(rank=2, max_iter=2)
    )
    message = (1, samples.GUEST, samples.ITEMS[0], 4.0, None, samples.APRIL)
    assert collect_sorted(job.catch_up(queue.deliver([message])), "n_scored") == [(1,)]
    assert not checkpointed and get_cached_rdd_ids() <= cached_before
