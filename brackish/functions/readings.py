"""Validate and parse the composite string fields of a sensor reading."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d\d\d\d-\d\d-\d\d"
# Up to 18 digits always fit in a bigint.
_KEY_NUMBER = r"\d{1,18}"


def longer_than(text: Column, limit: int) -> Column:
    """Check whether a string exceeds `limit` code points, short-circuiting on the cheaper byte length."""
    return (F.octet_length(text) > limit) & (F.length(text) > limit)


def split_period(period: Column) -> tuple[Column, Column]:
    """Parse both dates of a period that passes `is_period`. Valid periods are ASCII, so byte slicing is safe."""
    start, end = (
        F.substring(period.cast("binary"), pos, 10).cast("string").try_cast("date")
        for pos in (1, 15)
    )
    return start, end


def is_period(period: Column) -> Column:
    """Check for the format 'yyyy-MM-dd to yyyy-MM-dd' with two valid dates in either order, preserving nulls."""
    start, end = split_period(period)
    matches_format = period.rlike(rf"^{_DATE} to {_DATE}\z")
    return F.when(
        period.isNotNull(), matches_format & start.isNotNull() & end.isNotNull()
    )


def split_sensor(sensor: Column) -> tuple[Column, Column]:
    """Parse the model name and serial number of a label that passes `is_sensor_label`, ignoring extra fields."""
    serial = F.substring_index(F.substring_index(sensor, "-", 2), "-", -1)
    return F.substring_index(sensor, "-", 1), serial.try_cast("bigint")


def is_sensor_label(sensor: Column) -> Column:
    """Check for the format 'model-serial', with a numeric serial and optional trailing fields."""
    return sensor.rlike(rf"^[^-]*-{_KEY_NUMBER}(?:-|\z)")


def format_sensor_label(model: Column, serial: Column) -> Column:
    """Format a sensor label as 'model-serial', the inverse of `split_sensor`."""
    return F.concat(model, F.lit("-"), serial.cast("string"))


def is_lease_number(lease: Column) -> Column:
    """Check whether a string is a valid numeric key. Leading zeros are allowed."""
    return lease.rlike(rf"^{_KEY_NUMBER}\z")
