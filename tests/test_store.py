"""Tests that stored tables stay consistent after failed writes and replayed batches."""

import pytest
from pyspark.errors import PySparkException

from ratewright.plans.diagnostics import REPORT_KEY, REPORT_SCHEMA, record_report
from ratewright.plans.maintenance import CurrentRatings, IdIndex, ServedLists
from ratewright.queries import inputs
from ratewright.sources.store import AppendTable, KeyedTable
from ratewright.sources.tables import RATINGS, read_table
from tests.helpers import make_df, collect_sorted

SCHEMA = "key bigint, value string"


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", "id bigint")
    with pytest.raises(PySparkException):
        table.add(
            0,
            spark.range(0, 4, 1, 2).selectExpr("if(id < 3, id, raise_error('')) AS id"),
        )
    assert table.parts() == [] and table.read().count() == 0
    table.add(0, spark.range(2))
    table.add(0, spark.range(5))
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.read.parquet(table.path), "id")
        == [(0,), (1,)]
    )


def test_keyed_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)
    batches = [
        {1: "a", 2: "a", None: "a"},
        {2: "b", None: "b"},
        {2: "c", 3: "c"},
        {1: None},
    ]
    states = [{}]
    for batch in batches:
        table.upsert(make_df(spark, list(batch.items()), SCHEMA))
        states.append(states[-1] | batch)
    assert (tmp_path / "snapshots" / "part=2").is_dir()
    assert dict(collect_sorted(table.read(), "key", "value")) == states[-1]
    for version, state in enumerate(states):
        assert dict(collect_sorted(table.read(before=version), "key", "value")) == state


def test_ratings_merge_is_idempotent(spark, tmp_path):
    existing = [(1, 1, 3.0, 10), (1, 2, 3.0, 10), (1, 3, 3.0, None), (1, 4, 3.0, 10)]
    batch = [
        (1, 1, 5.0, 9),
        (1, 2, 4.0, 10),
        (1, 3, 1.0, -1),
        (1, 4, 5.0, None),
        (2, 1, 1.0, None),
    ]
    current = CurrentRatings(spark, str(tmp_path))
    current.merge(make_df(spark, existing, RATINGS))
    merged = collect_sorted(current.merge(make_df(spark, batch, RATINGS)))
    assert [row[-1] for row in merged] == [
        "kept",
        "updated",
        "updated",
        "kept",
        "inserted",
    ]
    assert spark.read.parquet(f"{tmp_path}/changes/part=1").count() == 3
    replayed_df = CurrentRatings(spark, str(tmp_path)).merge(
        make_df(spark, batch, RATINGS)
    )
    assert collect_sorted(replayed_df) == [(*row[:-1], "kept") for row in merged]


def test_id_index_preserves_existing_dense_ids(spark, tmp_path):
    index = IdIndex(spark, str(tmp_path))
    index.extend(make_df(spark, [(2**32 + 5, 1, 1.0, 1), (5, 1, 1.0, 1)], RATINGS))
    for _ in range(2):
        index.extend(make_df(spark, [(-1, 1, 1.0, 1), (5, 1, 1.0, 1)], RATINGS))
    id_mapping = collect_sorted(index.read(), "side", "id", "dense_id")
    assert id_mapping == [
        ("item", 1, 0),
        ("user", -1, 2),
        ("user", 5, 0),
        ("user", 2**32 + 5, 1),
    ]


def test_served_lists_refresh_is_idempotent(spark, odd_dir, tmp_path):
    model = inputs.stored_model(spark, odd_dir)
    history_df = inputs.history(spark, odd_dir)

    def run_refresh():
        served = ServedLists(spark, str(tmp_path))
        served.start_with(read_table(spark, odd_dir, "served_lists"))
        served.refresh(model, history_df, inputs.read_feed_batch(spark, odd_dir))
        return collect_sorted(served.read())

    assert run_refresh() == run_refresh()


def test_record_report_upserts_by_report_key(spark, odd_dir, tmp_path):
    history_df = inputs.history(spark, odd_dir)
    test_df = inputs.read_holdout(spark, odd_dir)
    for k in (3, 5, 3):
        assert (
            record_report(odd_dir, history_df, test_df, str(tmp_path), k=k).count() == 2
        )
    reports_df = KeyedTable(spark, str(tmp_path), REPORT_SCHEMA, REPORT_KEY).read()
    assert collect_sorted(reports_df, "k", "version") == [
        (3, 2),
        (3, 2),
        (5, 1),
        (5, 1),
    ]
