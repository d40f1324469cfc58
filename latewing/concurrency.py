"""Run independent Spark actions concurrently so small or skewed jobs fully utilize the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run the actions in a thread pool and return their results in input order.

    If an action fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
