"""Exact decimal arithmetic. Rounding is always half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers or decimals exactly, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient of two decimals rounded once, or null if the denominator is not positive.

    Decimal `/` and `avg` already round, so rounding their result again would turn 0.0049999 into 0.01.
    """
    unscaled_value = integer_divide(
        F.abs(numerator) * (2 * 10**scale) + denominator, denominator * 2
    )
    sign = F.when(numerator < 0, -1).otherwise(1)
    return F.when(
        denominator > 0, sign * unscaled_value * F.lit(Decimal(1).scaleb(-scale))
    )


def rounded_mean(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to two decimal places, or null if `count` is zero."""
    return rounded_ratio(total, count, 2).cast("decimal(8,2)")


def exact_mean(value: Column) -> Column:
    """Aggregate non-null values to their mean, rounded once to two decimal places."""
    return rounded_mean(F.sum(value), F.count(value))


def float_mean(value: Column) -> Column:
    """Aggregate decimals to an unrounded mean. The sum is exact, so the result is independent of row order."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the range `[lower, upper]`, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def rounded_abs_diff(left: Column, right: Column, scale: int = 2) -> Column:
    """Round both values and return their absolute difference."""
    return F.abs(F.round(left, scale) - F.round(right, scale))


def label_by_sign(value: Column, negative: str, zero: str, positive: str) -> Column:
    """Map a value to the negative, zero or positive label by its sign, preserving nulls."""
    return F.when(value < 0, negative).when(value > 0, positive).when(value == 0, zero)
