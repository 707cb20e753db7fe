"""Optimizer barriers that prevent redundant evaluation of expensive expressions.

Spark's predicate pushdown ignores cost: it evaluates the innermost filter first, and inlines a column's whole
definition into every filter that uses it. It doesn't move or inline the argument of a generator, so both helpers wrap
the expression in a generator that yields at most one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `where`, but only evaluate rows that pass all downstream filters, after any upstream aggregation."""
    return df.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate it once per row however many downstream filters use it."""
    return df.withColumn(name, F.explode(F.array(expression)))
