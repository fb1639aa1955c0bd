"""Submit independent Spark jobs concurrently to make use of idle cores."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8

Argument = TypeVar("Argument")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Argument], Result],
    arguments: Iterable[Argument],
    max_workers: int = MAX_THREADS,
) -> list[Result]:
    """Call ``job`` on each argument concurrently and return the results in input order.

    Calls run in the caller's job group. If one fails, those that have not started are cancelled
    and its exception is re-raised.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrap once per call so that each thread has its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), arg) for arg in arguments
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run ``jobs`` concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
