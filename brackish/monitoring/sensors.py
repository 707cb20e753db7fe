"""Sensor health and data quality checks: gaps, spikes, flatlines and overlapping deployments."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.oxygen import TEMPERATURE
from brackish.functions.times import date_of, day_bucket, interval_seconds
from brackish.monitoring.series import BLOCK_DAYS, SENSOR_SERIES_KEY, deduplicate_series
from brackish.operators.fingerprints import FINGERPRINT_COLUMNS, restore_key
from brackish.operators.intervals import find_overlapping_intervals
from brackish.operators.sequences import merge_runs, with_neighbours
from brackish.scratch import materialize
from brackish.warehouse.model import (
    MEASUREMENT_REQUIRED_COLUMNS,
    PERIOD_COLUMNS,
    STATION_KEY,
)

# Identifies one sensor at one station for one deployment period.
_DEPLOYMENT_KEY = (*STATION_KEY, "sns_id", *PERIOD_COLUMNS)


def compute_coverage(wide_df: DataFrame) -> DataFrame:
    """Compute coverage per deployment: days with data, longest gap and readings outside the deployment period.

    Gaps are computed within each day and then between days, so no window spans all of a deployment's readings.
    """
    ts, day = F.col("mes_timestamp"), F.col("day")
    ts_counts = (
        wide_df.groupBy(*_DEPLOYMENT_KEY, ts)
        .agg(F.count("*").alias("n_rows"), F.count("mes_value").alias("n_values"))
        .withColumn("day", date_of(ts))
    )
    daily_stats = (
        ts_counts.withColumn(
            "silence",
            ts - F.lag(ts).over(Window.partitionBy(*_DEPLOYMENT_KEY, day).orderBy(ts)),
        )
        .groupBy(*_DEPLOYMENT_KEY, day)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_values").alias("n_values"),
            F.min(ts).alias("first_at"),
            F.max(ts).alias("last_at"),
            F.max("silence").alias("silence"),
        )
    )
    cross_day_gap = F.col("first_at") - F.lag("last_at").over(
        Window.partitionBy(*_DEPLOYMENT_KEY).orderBy(day)
    )
    start, end = map(F.col, PERIOD_COLUMNS)
    is_in_period = day.between(start, end)
    return (
        daily_stats.withColumn("silence", F.greatest("silence", cross_day_gap))
        .groupBy(*_DEPLOYMENT_KEY)
        .agg(
            F.greatest(F.datediff(end, start) + 1, F.lit(0))
            .cast("bigint")
            .alias("days_planned"),
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(~is_in_period, F.col("n_rows")).otherwise(0)).alias(
                "n_outside"
            ),
            F.count_if(is_in_period & (F.col("n_values") > 0)).alias("days_with_data"),
            interval_seconds(F.max("silence")).alias("longest_gap_s"),
        )
    )


def find_logging_gaps(wide_df: DataFrame, threshold_days: int = 1) -> DataFrame:
    """Find gaps longer than `threshold_days` between a deployment's readings, with their duration in seconds.

    These gaps always cross a date boundary, so only the first and last reading of each day are needed.
    """
    daily_df = (
        wide_df.filter(filled("mes_timestamp"))
        .groupBy(*_DEPLOYMENT_KEY, date_of("mes_timestamp").alias("day"))
        .agg(
            F.min("mes_timestamp").alias("resumed_at"),
            F.max("mes_timestamp").alias("last_at"),
        )
    )
    gap = F.col("resumed_at") - F.col("paused_at")
    return (
        daily_df.withColumn(
            "paused_at",
            F.lag("last_at").over(Window.partitionBy(*_DEPLOYMENT_KEY).orderBy("day")),
        )
        .filter(gap > timedelta(days=threshold_days))
        .select(
            *_DEPLOYMENT_KEY,
            "paused_at",
            "resumed_at",
            interval_seconds(gap).alias("pause_s")
        )
    )


def find_overlapping_deployments(descriptions: DataFrame) -> DataFrame:
    """Find overlapping deployments of the same sensor at different stations.

    Accepts any DataFrame with warehouse column names, such as a catalogue. Rows the wide view would drop are ignored.
    """
    start, end = PERIOD_COLUMNS
    valid_df = descriptions.filter(
        filled(*MEASUREMENT_REQUIRED_COLUMNS, "sns_id") & (F.col(start) <= F.col(end))
    )
    deployments = valid_df.select("sns_id", *STATION_KEY, *PERIOD_COLUMNS).distinct()
    return find_overlapping_intervals(
        materialize(deployments, "stays"), "sns_id", STATION_KEY, start, end
    )


def detect_flatlines(readings: DataFrame, min_run_length: int = 8) -> DataFrame:
    """Detect runs of at least `min_run_length` identical values, which indicate a stuck sensor.

    Duplicate timestamps use the maximum value. Time gaps between readings do not break a run.
    """
    deduped_df = deduplicate_series(readings, SENSOR_SERIES_KEY)
    runs = merge_runs(
        deduped_df.selectExpr(
            "*", "timestamp AS started_at", "timestamp AS ended_at", "1 AS n_instants"
        ),
        FINGERPRINT_COLUMNS,
        "started_at",
        blocks=[day_bucket("started_at", BLOCK_DAYS)],
        merged={"ended_at": F.max, "n_instants": F.sum},
        alike=["value"],
        keep=F.col("n_instants") >= min_run_length,
    )
    return restore_key(runs, readings, SENSOR_SERIES_KEY)


def detect_spikes(
    readings: DataFrame, threshold: float = 5, half_window: int = 2
) -> DataFrame:
    """Detect temperature readings that deviate from the rolling median by more than `threshold`.

    The window covers the reading itself and `half_window` readings on each side, so the first and last `half_window`
    readings of a series are not evaluated. Duplicate timestamps use the maximum value.
    """
    series_key = ["waterbody", "station", "sensor", "depth"]
    temperatures = readings.filter(F.col("variable") == TEMPERATURE)
    median = F.sort_array("neighbourhood")[half_window]
    spikes = with_neighbours(
        deduplicate_series(temperatures, series_key),
        FINGERPRINT_COLUMNS,
        order="timestamp",
        block=day_bucket("timestamp", BLOCK_DAYS),
        value="value",
        reach=half_window,
        keep=F.abs(F.col("value") - median) > threshold,
    )
    spikes = spikes.select(
        *FINGERPRINT_COLUMNS, "timestamp", "value", median.alias("local_median")
    )
    return restore_key(spikes, temperatures, series_key)
