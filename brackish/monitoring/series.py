"""Time series transformations over source readings, using their values as stored."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.numbers import rounded_mean, rounded_ratio
from brackish.functions.oxygen import OXYGEN, TEMPERATURE
from brackish.functions.times import date_of, day_bucket
from brackish.operators.fingerprints import (
    FINGERPRINT_COLUMNS,
    replace_key_with_fingerprint,
    restore_key,
    with_fingerprint,
)
from brackish.operators.sequences import forward_fill
from brackish.operators.sizes import fits_broadcast, estimate_partition_count
from brackish.scratch import materialize

BLOCK_DAYS = 14
SENSOR_SERIES_KEY = ("waterbody", "station", "sensor", "depth", "variable", "units")

_HOUR_SECONDS = 3600


def deduplicate_series(readings: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Return one row per series fingerprint and timestamp, keeping the maximum value."""
    valid_df = readings.filter(filled(*series_key, "timestamp", "value"))
    return (
        replace_key_with_fingerprint(valid_df, series_key)
        .groupBy(*FINGERPRINT_COLUMNS, "timestamp")
        .agg(F.max("value").alias("value"))
    )


def resample_hourly(
    readings: DataFrame, max_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Resample each sensor series to whole hours that have a reading or fall within a gap of at most `max_gap`.

    Values between readings are linearly interpolated and rounded once. Series are partitioned into blocks of days,
    with readings near the start of a block duplicated into the previous one, so that no window spans a whole series.
    """
    ts = F.col("timestamp")
    block_days = BLOCK_DAYS * (max_gap.days + 1)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    blocks = F.array_distinct(
        F.array(day_bucket(ts, block_days), day_bucket(ts - max_gap, block_days))
    )
    block_window = Window.partitionBy(*FINGERPRINT_COLUMNS, "block").orderBy(ts)
    start = F.col("start")
    end = F.col("end")
    hour = (F.col("hour_no") * _HOUR_SECONDS).cast("decimal(18,6)")
    first_hour = F.ceil(start / _HOUR_SECONDS)
    within_max_gap = end - start <= F.lit(max_gap).cast("decimal(18,6)")
    last_hour = F.when(within_max_gap, F.ceil(end / _HOUR_SECONDS) - 1).otherwise(
        F.floor(start / _HOUR_SECONDS)
    )
    interpolated_value = rounded_ratio(
        F.col("value") * (end - hour) + F.col("next_value") * (hour - start),
        end - start,
        3,
    )
    hourly_df = (
        deduplicate_series(readings, SENSOR_SERIES_KEY)
        .select(
            "*",
            (ts - epoch).cast("decimal(18,6)").alias("start"),
            F.explode(blocks).alias("block"),
        )
        .withColumns(
            {
                "end": F.lead(start).over(block_window),
                "next_value": F.lead("value").over(block_window),
            }
        )
        .filter(
            (F.col("block") == day_bucket(ts, block_days)) & (first_hour <= last_hour)
        )
        .withColumn(
            "hour_no",
            F.explode(F.sequence(first_hour.cast("bigint"), last_hour.cast("bigint"))),
        )
        .select(
            *FINGERPRINT_COLUMNS,
            (epoch + F.col("hour_no") * F.lit(timedelta(hours=1))).alias("hour_at"),
            F.when(hour > start, interpolated_value.cast("decimal(8,3)"))
            .otherwise(F.col("value"))
            .alias("value"),
            (hour > start).alias("interpolated"),
        )
    )
    return restore_key(hourly_df, readings, SENSOR_SERIES_KEY)


def aggregate_daily(readings: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute the daily count, min, max, mean and trailing mean per station, variable, unit and depth.

    The trailing mean weights all readings equally. Its window runs over daily totals, one row per calendar day.
    """
    series_key = ["waterbody", "station", "variable", "units", "depth"]
    daily_df = (
        readings.filter(filled(*series_key, "timestamp", "value"))
        .groupBy(*series_key, date_of("timestamp").alias("reading_date"))
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("total"),
        )
    )
    trailing_window = (
        Window.partitionBy(*series_key)
        .orderBy("day_no")
        .rangeBetween(1 - trailing_days, 0)
    )
    return (
        daily_df.withColumn("day_no", F.unix_date("reading_date"))
        .withColumns(
            {
                "trailing_total": F.sum("total").over(trailing_window),
                "n_trailing": F.sum("n_values").over(trailing_window),
            }
        )
        .select(
            *series_key,
            "reading_date",
            "n_values",
            "min_value",
            "max_value",
            rounded_mean(F.col("total"), F.col("n_values")).alias("mean_value"),
            rounded_mean(F.col("trailing_total"), F.col("n_trailing")).alias(
                f"mean_{trailing_days}d"
            ),
        )
    )


def pair_oxygen_with_temperature(
    readings: DataFrame, max_age: timedelta = timedelta(hours=6)
) -> DataFrame:
    """As-of join each oxygen reading to the latest temperature at its station and depth, at most `max_age` old.

    Ties on timestamp resolve to the maximum temperature. Temperatures from days that cannot match any oxygen reading
    are filtered out first. The forward fill then runs over distinct timestamps, and oxygen readings are joined
    afterwards, so duplicate readings never inflate a window. Every shuffle of readings scales its partition count with
    the input, so the data each task sorts or aggregates doesn't grow with the table.
    """
    series_key = ["waterbody", "station", "depth"]
    variable = F.col("variable")
    ts = F.col("timestamp")
    valid_df = readings.filter(
        variable.isin(OXYGEN, TEMPERATURE) & filled(*series_key, "timestamp", "value")
    )
    valid_df = with_fingerprint(valid_df, series_key)
    oxygen_df = valid_df.filter(variable == OXYGEN).withColumnRenamed("value", "oxygen")

    current_bucket, lookback_bucket = (
        F.xxhash64(*series_key, day_bucket(bound, max_age.days + 1))
        for bound in (ts, ts - max_age)
    )
    required_buckets = materialize(
        oxygen_df.select(
            F.explode(F.array(current_bucket, lookback_bucket)).alias("days")
        ).distinct(),
        "days",
    )
    n_partitions = estimate_partition_count(readings, readings.count())
    join_key = [*FINGERPRINT_COLUMNS, "timestamp"]
    temperature = F.when(variable == TEMPERATURE, F.col("value"))
    points = valid_df.select(
        *join_key, current_bucket.alias("days"), temperature.alias("temperature")
    )
    if not fits_broadcast(required_buckets):
        points, required_buckets = (
            df.repartition(n_partitions, "days") for df in (points, required_buckets)
        )
    # Few readings share a timestamp, so map-side aggregation would hold a whole input split in memory for little gain.
    distinct_points = (
        points.join(required_buckets, "days", "left_semi")
        .repartition(n_partitions, *join_key)
        .groupBy(*join_key)
        .agg(F.max("temperature").alias("temperature"))
    )
    lookup_df = forward_fill(
        distinct_points,
        FINGERPRINT_COLUMNS,
        "timestamp",
        "temperature",
        max_age,
        n_partitions,
    )
    oxygen_df, lookup_df = (
        df.repartition(n_partitions, *join_key) for df in (oxygen_df, lookup_df)
    )
    # Force a sort-merge join: the lookup grows with the readings, but is so narrow that Spark might broadcast it.
    joined_df = oxygen_df.join(lookup_df.hint("merge"), join_key)
    return joined_df.select(
        *series_key, "timestamp", "units", "oxygen", "temperature", "temperature_at"
    )
