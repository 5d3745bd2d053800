"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Task = TypeVar("Task")
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 6


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Task], Result],
    tasks: Iterable[Task],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Apply ``func`` to every task in a thread pool and return the results in task order.

    Useful for model fits: each is a long chain of short stages that alone leaves most cores idle.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(func), task)
            for task in tasks
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps, len(steps))
