"""Run independent Spark actions concurrently, so small tables don't wait behind large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_parallel(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run the actions concurrently. If one fails, its exception is raised after all have finished.

    Their jobs inherit the caller's job group and tags, so cancelling by group or tag stops them too.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an action to every item concurrently and return the results in input order."""
    return run_parallel(spark, *(partial(action, item) for item in items))
