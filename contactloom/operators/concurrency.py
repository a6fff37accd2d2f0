"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run the actions in parallel threads, so that small tables do not leave the cluster idle.

    Actions inherit the caller's job group. If one fails, its error is raised after all have finished.
    """
    if len(actions) < 2:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
