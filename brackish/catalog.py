"""Catalog of named queries: the public functions in each package's `queries` module, taking `(spark, data_dir)`."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "warehouse",
    "quality",
    "monitoring",
    "social",
    "roster",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return the query functions keyed by name, in `PACKAGES` order."""
    modules = [
        importlib.import_module(f"brackish.{package}.queries") for package in PACKAGES
    ]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
