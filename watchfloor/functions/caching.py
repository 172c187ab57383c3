"""Memoization for column expressions, since building a large one takes hundreds of JVM calls."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder, keyed by its arguments and the active SparkContext."""

    @lru_cache(maxsize=256)
    def build_for_context(_: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return build_for_context(SparkContext.getOrCreate(), *args)

    return wrapper
