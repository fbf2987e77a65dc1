"""Run independent Spark actions concurrently so that small jobs can use idle executors."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 12

T = TypeVar("T")


def run_all_to_completion(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[Future[T]]:
    """Run all actions in the caller's job group and context, and return the completed futures."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        return [pool.submit(copy_context().run, target) for target in targets]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run all actions and return their results in order. Errors are raised after all finish."""
    return [future.result() for future in run_all_to_completion(spark, actions)]
