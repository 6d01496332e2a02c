"""Submit independent Spark jobs concurrently so the cluster is not idle during job startup and completion."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply `action` to all items concurrently and return the results in input order.

    Jobs inherit the caller's job group and scheduler pool. On failure, the exception from the first failed item
    in input order is raised after all running actions have finished.
    """
    if len(items) < 2:
        return [action(item) for item in items]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        # Wrap the action per item so each thread gets its own copy of the local properties, which Spark mutates.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
