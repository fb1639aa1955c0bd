"""Test that skew handling spreads hot keys across partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from ratewright.operators.ordering import (
    exact_percentiles,
    add_group_row_numbers,
    add_global_row_numbers,
    top_k_per_group,
)
from ratewright.operators.skew import HotKeys, skew_aware_join
from tests.helpers import make_df, get_physical_plan, settings, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows in 30 partitions, half of which are duplicates of a single row."""
    df = spark.range(0, 3_000, 1, 30)
    return df.selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "if(id % 2 = 0, 0, id % 7) AS value"
    )


def test_duplicate_rows_are_spread_across_partitions(skewed, large_table_plans):
    repartitioned_df = HotKeys(skewed, ["key"]).repartition(skewed, 3)
    hot_key_df = repartitioned_df.withColumn("task", F.spark_partition_id()).filter(
        "key = 0"
    )
    partition_sizes = [size for _, size in hot_key_df.groupBy("task").count().collect()]
    assert (
        len(partition_sizes) == 3
        and sum(partition_sizes) == 1_500
        and max(partition_sizes) < 900
    )


def test_detects_no_hot_keys_below_threshold(skewed):
    assert not HotKeys(skewed, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how, large_table_plans):
    lookup_df = spark.range(0, 3_000, 3).selectExpr("id AS key", "-id AS found")
    joined_df = skew_aware_join(skewed, lookup_df, ["key"], how)
    assert "_shard" in get_physical_plan(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )


def test_broadcasts_only_tables_known_to_be_small(spark, skewed):
    lookup_df = spark.range(5).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_physical_plan(
            skew_aware_join(skewed, lookup_df, ["key"], table_bytes=1_000)
        )
        assert "Broadcast" not in get_physical_plan(
            skew_aware_join(skewed, lookup_df, ["key"], table_bytes=10**10)
        )
        assert "Broadcast" not in get_physical_plan(
            skew_aware_join(skewed, lookup_df, ["key"])
        )


def test_hot_key_row_numbers_are_contiguous(skewed, large_table_plans):
    numbered = collect_sorted(
        add_group_row_numbers(skewed, ["key"], ["value"]), "key", "position"
    )
    assert numbered == [(0, n) for n in range(1, 1_501)] + [
        (n, 1) for n in range(1, 3_000, 2)
    ]


def test_global_row_numbers_use_multiple_partitions(spark, large_table_plans):
    numbered = add_global_row_numbers(spark.range(100), [F.desc("id")])
    assert numbered.select(F.spark_partition_id()).distinct().count() == 3
    assert collect_sorted(numbered) == [(n, 100 - n) for n in range(100)]


def test_top_k_applies_window_group_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k_per_group(skewed, ["key"], ["value"], 3)
    )


def test_top_k_returns_k_rows_above_window_group_limit_threshold(
    skewed, large_table_plans
):
    top_k_df = top_k_per_group(skewed, ["key"], ["value"], 1_200).filter("key = 0")
    assert collect_sorted(top_k_df, "position") == [(n,) for n in range(1, 1_201)]


def test_percentiles_are_exact_with_ties_and_nulls(spark, either_plan):
    values = sorted([-(2**63), 2**63 - 1, *[5] * 30, *range(41)])
    df = make_df(spark, [(value,) for value in [None, *values]], "ts bigint")
    percentiles = [1, 2, 50, 51, 70, 99, 100]
    expected = {p: values[-(-len(values) * p // 100) - 1] for p in percentiles}
    assert exact_percentiles(df, "ts", percentiles) == expected
