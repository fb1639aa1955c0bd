"""Tests for cleaning and splitting ratings."""

from math import inf, nan, sqrt

import pytest

from ratewright import clean, narrow
from ratewright.operators import splits
from ratewright.operators.core import filter_k_core
from ratewright.queries import splitting, sql
from ratewright.sources.tables import RATINGS
from tests.compare import assert_same_rows, query_single_row, query_table
from tests.helpers import make_df, get_physical_plan, collect_sorted


def test_cleaning_supports_custom_column_names_and_keeps_duplicates(spark):
    rows = [
        (1, 2, 9.0),
        (1, 2, 9.0),
        (None, 2, 1.0),
        (1, None, 1.0),
        (1, 2, nan),
        (1, 2, -inf),
    ]
    cleaned = clean(
        narrow(make_df(spark, rows, "who int, film int, n float"), "who", "film", "n")
    )
    assert cleaned.dtypes == [
        ("user_id", "bigint"),
        ("item_id", "bigint"),
        ("rating", "double"),
    ]
    assert (
        collect_sorted(cleaned) == collect_sorted(clean(cleaned)) == [(1, 2, 9.0)] * 2
    )


def test_leave_one_out_holds_out_single_top_rated_row_per_user(spark, tmp_path):
    rows = [
        (1, 20, 5.0, 1),
        (1, 10, 5.0, None),
        (1, 10, 5.0, 9),
        (1, 10, 5.0, 9),
        (2, 30, 1.0, 1),
    ]
    splits.write_split(
        splits.leave_one_out(make_df(spark, rows, RATINGS)), f"{tmp_path}/split"
    )
    train, test = (
        spark.read.parquet(f"{tmp_path}/split/split={s}") for s in ("train", "test")
    )
    assert collect_sorted(test) == [(1, 10, 5.0, 9), (2, 30, 1.0, 1)]
    assert collect_sorted(train) == [
        (1, 10, 5.0, None),
        (1, 10, 5.0, 9),
        (1, 20, 5.0, 1),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_random_split_preserves_rows_without_bias_or_leakage(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    result = splitting.random_split(spark, data_dir).toArrow()
    history = query_table(data_dir, f"WITH {sql.HISTORY} FROM history")
    assert_same_rows(result.drop_columns("split"), history)
    stats = query_single_row(
        data_dir,
        """
        WITH pairs AS (SELECT DISTINCT user_id, item_id, split FROM result),
        shares AS (
            SELECT abs(avg((split = 'train')::INT) - 0.8) * sqrt(count(*)) AS deviation FROM pairs
            GROUP BY GROUPING SETS ((), user_id, item_id) HAVING count(*) >= 100)
        SELECT count(*) - count(DISTINCT (user_id, item_id)) AS n_leaks,
               (SELECT max(deviation) FROM shares) AS deviation
        FROM pairs
        """,
        result=result,
    )
    assert stats["n_leaks"] == 0 and stats["deviation"] < 2.5


def test_random_split_depends_on_seed_not_partitioning(tastes):
    baseline = collect_sorted(splits.random_split(tastes, seed=1))
    assert (
        collect_sorted(splits.random_split(tastes.orderBy("ts").repartition(5), seed=1))
        == baseline
    )
    assert collect_sorted(splits.random_split(tastes, seed=2)) != baseline
    assert "Exchange" not in get_physical_plan(splits.random_split(tastes))


def test_random_split_normalizes_weights(spark):
    n = 20_000
    pairs = spark.range(n).selectExpr("id % 100 AS user_id", "id DIV 100 AS item_id")
    split_df = splits.random_split(pairs, {"train": 6, "tune": 3, "test": 1})
    fractions = {
        name: size / n for name, size in split_df.groupBy("split").count().collect()
    }
    assert fractions == pytest.approx(
        {"train": 0.6, "tune": 0.3, "test": 0.1}, abs=2 / sqrt(n)
    )


@pytest.mark.parametrize(
    "weights", [{}, {"train": 1, "test": 0}, {"train": nan, "test": 1}]
)
def test_random_split_rejects_invalid_weights(tastes, weights):
    with pytest.raises(ValueError):
        splits.random_split(tastes, weights)


def test_stratified_split_holds_out_20_percent_of_items_per_user(
    spark, odd_dir, either_plan
):
    result = splitting.stratified_split(spark, odd_dir).toArrow()
    history = query_table(odd_dir, f"WITH {sql.HISTORY} FROM history")
    assert_same_rows(result.drop_columns("split"), history)
    violations_sql = """
        SELECT user_id FROM (SELECT DISTINCT user_id, item_id, split FROM result) GROUP BY user_id
        HAVING count(*) > count(DISTINCT item_id)
            OR count(*) FILTER (split = 'test') != count(*) // 5
    """
    assert query_table(odd_dir, violations_sql, result=result).num_rows == 0


def test_k_core_filter_iterates_until_convergence(spark, either_plan):
    core_rows = [(user, item, 3.0, None) for user in (1, 2) for item in (1, 2)] * 10
    chain_rows = [
        (3, 2, 3.0, 1),
        (3, 3, 3.0, 1),
        (4, 3, 3.0, 1),
        (4, 4, 3.0, 1),
        (4, 4, 5.0, 2),
    ]
    filtered = filter_k_core(
        make_df(spark, core_rows + chain_rows, RATINGS), min_items=2, min_users=2
    )
    assert collect_sorted(filtered) == sorted(core_rows)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_core_ratings_match_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    filter_sql = """
        FROM kept QUALIFY count(DISTINCT item_id) OVER (PARTITION BY user_id) >= 20
                      AND count(DISTINCT user_id) OVER (PARTITION BY item_id) >= 5
    """
    expected = query_table(data_dir, f"WITH {sql.HISTORY} FROM history")
    while (
        filtered := query_table(data_dir, filter_sql, kept=expected)
    ).num_rows < expected.num_rows:
        expected = filtered
    assert_same_rows(splitting.core_ratings(spark, data_dir).toArrow(), expected)
