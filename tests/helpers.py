"""Shared test utilities."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright import FactorModel
from ratewright.operators.nearest import Vectors
from ratewright.queries.catalog import Query
from ratewright.sources.store import AppendTable

LARGE_TABLE_SETTINGS = {
    "spark.ratewright.broadcast_bytes": "0",
    "spark.ratewright.group_rows": "12",
    "spark.ratewright.tile_side": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


class QueryResult(NamedTuple):
    """A query's output for a data directory, collected after checking that its plan is scalable."""

    data_dir: str
    table: pa.Table

    @classmethod
    def of(cls, query: Query, spark: SparkSession, data_dir: str) -> QueryResult:
        result_df = query(spark, data_dir)
        assert_scalable(result_df)
        return cls(data_dir, result_df.toArrow())

    @property
    def rows(self) -> list[Row]:
        """The rows in ascending order."""
        return sorted(Row(**row) for row in self.table.to_pylist())


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextlib.contextmanager
def stopping_after(monkeypatch, location: str) -> Iterator[None]:
    """Simulate a job crash right after it commits a part whose path contains ``location``."""
    original_add = AppendTable.add

    def add_and_stop(table: AppendTable, part: object, rows: DataFrame) -> None:
        original_add(table, part, rows)
        if location in table.location(part):
            raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "add", add_and_stop)
        yield


def arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a Spark DDL schema."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    collected = map(tuple, (rows.select(*columns) if columns else rows).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def make_factor_model(
    spark: SparkSession, users: Mapping, items: Mapping
) -> FactorModel:
    """Build a model from user and item mappings of id to factor vector."""
    factor_dfs = [
        make_df(
            spark,
            [(key, list(v)) for key, v in factors.items()],
            f"{id_field}, features array<float>",
        )
        for id_field, factors in (("user_id bigint", users), ("item_id bigint", items))
    ]
    return FactorModel.from_tables(*factor_dfs)


def vectors_of(vectors: Vectors) -> dict[int, np.ndarray]:
    """Collect a model's user or item factors as a mapping of id to vector."""
    return {key: np.array(vector) for key, vector in vectors.named("id").collect()}


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


def assert_scalable(rows: DataFrame) -> None:
    """Fail if the plan contains a join without join keys or a row-at-a-time Python UDF."""
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert not [node for node in UNSCALABLE_NODES if node in plan], plan


@contextlib.contextmanager
def before_storing(
    spark: SparkSession, inspect: Callable[[DataFrame], None]
) -> Iterator[None]:
    """Call ``inspect`` on each DataFrame before it is written or checkpointed in this context."""

    def wrap_with_inspection(write_method: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            inspect(instance if isinstance(instance, DataFrame) else instance._df)
            return write_method(instance, *args, **kwargs)

        return wrapper

    writer_methods = [(DataFrameWriter, name) for name in ("parquet", "text", "save")]
    with pytest.MonkeyPatch.context() as patch:
        for cls, name in [*writer_methods, (type(spark.range(0)), "checkpoint")]:
            patch.setattr(cls, name, wrap_with_inspection(getattr(cls, name)))
        yield


@contextlib.contextmanager
def counting_shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with each stage's shuffle write record count."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    counts = []
    yield counts
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().nextJobId())
    tracker = spark.sparkContext.statusTracker()
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # In a long session Spark evicts skipped stages first; they wrote no shuffle records.
        if tracker.getStageInfo(stage_id) is not None:
            counts.append(
                jvm_context.statusStore()
                .lastStageAttempt(stage_id)
                .shuffleWriteRecords()
            )
