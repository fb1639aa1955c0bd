"""Compare every query that has reference SQL with its brute-force DuckDB result."""

import pytest

from ratewright.queries.catalog import all_queries, get_reference_sql
from tests.compare import assert_same_rows, query_table
from tests.helpers import assert_scalable, before_storing

WITH_SQL = [query for query in all_queries().values() if get_reference_sql(query)]


@pytest.mark.parametrize("query", WITH_SQL)
@pytest.mark.parametrize(
    "tables", ["small", "odd", "odd with large-table plans", "empty"]
)
def test_query_matches_reference_sql(query, tables, outcome):
    assert_same_rows(
        outcome.table, query_table(outcome.data_dir, get_reference_sql(query))
    )


def test_plan_check_detects_cross_join_before_write_or_checkpoint(spark, tmp_path):
    pairs = spark.range(3).toDF("a").crossJoin(spark.range(3))
    with before_storing(spark, assert_scalable):
        for materialize in (
            lambda: pairs.write.parquet(f"{tmp_path}/pairs"),
            pairs.checkpoint,
        ):
            with pytest.raises(AssertionError, match="NestedLoopJoin"):
                materialize()
