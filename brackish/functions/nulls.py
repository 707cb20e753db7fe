"""Helpers for handling nulls and combining predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def filled(*columns: str) -> Column:
    """Check that all given columns are non-null. Unlike `dropna`, this supports Parquet predicate pushdown."""
    return F.expr(
        " AND ".join(f"`{column}` IS NOT NULL" for column in columns) or "true"
    )


def null_sentinel(text: Column, placeholder: str = "NA") -> Column:
    """Replace the missing-value placeholder with null."""
    return F.nullif(text, F.lit(placeholder))
