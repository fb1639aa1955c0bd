"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from ratewright import build_session
from ratewright.sources.tables import RATINGS
from tests import samples
from tests.helpers import (
    LARGE_TABLE_SETTINGS,
    QueryResult,
    assert_scalable,
    before_storing,
    make_df,
    settings,
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "ratewright tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Thousands of tiny jobs do not benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_table_plans(spark):
    """Lower the size thresholds so that small inputs use the large-table query plans."""
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small-table plans", "large-table plans"])
def either_plan(request):
    """Run a test once with small-table plans and once with large-table plans."""
    if request.param == "large-table plans":
        request.getfixturevalue("large_table_plans")


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tastes(spark):
    """Return clean synthetic ratings that a rank-3 model can fit."""
    return make_df(spark, samples.make_synthetic_ratings(), RATINGS)


@pytest.fixture
def outcome(outcomes_on, tables, query):
    """Return the ``QueryResult`` for a test parametrised with ``query`` and ``tables``."""
    return outcomes_on(tables)[query].result()


@pytest.fixture(scope="session")
def outcomes_on(request, spark):
    """Run all selected queries on the named dataset concurrently, as small jobs are mostly idle."""
    selected_tests = request.session.items
    cases = [
        test.callspec.params
        for test in selected_tests
        if "outcome" in test.fixturenames
    ]

    @cache
    def run_queries(tables):
        dataset, _, large_plan_suffix = tables.partition(" with ")
        data_dir = request.getfixturevalue(f"{dataset}_dir")
        queries = dict.fromkeys(
            case["query"] for case in cases if case["tables"] == tables
        )
        with (
            settings(spark, LARGE_TABLE_SETTINGS if large_plan_suffix else {}),
            before_storing(spark, assert_scalable),
            ThreadPoolExecutor(6) as pool,
        ):
            return {
                query: pool.submit(QueryResult.of, query, spark, data_dir)
                for query in queries
            }

    return run_queries
