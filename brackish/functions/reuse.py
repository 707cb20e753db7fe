"""Cache large column expressions, which take hundreds of JVM calls to build."""

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark.sql import SparkSession

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize like `functools.cache`, but per Spark application, since a column is tied to the JVM that created it."""
    cached = cache(lambda spark_context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached(SparkSession.active().sparkContext, *args)

    return wrapper
