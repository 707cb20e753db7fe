"""Thresholds and predicates for low dissolved oxygen and hypoxia."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from brackish.functions.nulls import any_of

TEMPERATURE = "Temperature"
OXYGEN = "Dissolved Oxygen"
PERCENT_SATURATION = "percent saturation"
MILLIGRAMS_PER_LITRE = "mg/L"

BLOOM_ALERT = "algae bloom"

# Thresholds by unit. Values at or below the threshold are flagged.
LOW_OXYGEN_LIMITS = {PERCENT_SATURATION: 75}
HYPOXIA_LIMITS = {PERCENT_SATURATION: 27, MILLIGRAMS_PER_LITRE: 3}


def oxygen_at_most(
    limits: Mapping[str, float], variable: Column, units: Column, value: Column
) -> Column:
    """Check whether a reading is dissolved oxygen at or below the limit for its unit."""
    return (variable == OXYGEN) & any_of(
        (units == unit) & (value <= limit) for unit, limit in limits.items()
    )


def measurement_at_most(limits: Mapping[str, float]) -> Column:
    """Apply `oxygen_at_most` to the wide view, whose values are already rounded."""
    return oxygen_at_most(
        limits, F.col("var_name"), F.col("u_name"), F.col("mes_value")
    )


def is_hypoxic(limits: Mapping[str, float] = HYPOXIA_LIMITS) -> Column:
    """Apply `oxygen_at_most` to source rows, rounding to two decimal places to match the warehouse."""
    return oxygen_at_most(
        limits, F.col("variable"), F.col("units"), F.round("value", 2)
    )
