"""Streaming jobs for incoming readings.

Logger data is often downloaded months after it was recorded, so no job uses a watermark. Late data is never dropped,
and the stored tables don't depend on arrival order or micro-batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.numbers import exact_mean
from brackish.functions.oxygen import BLOOM_ALERT, TEMPERATURE, is_hypoxic
from brackish.functions.times import date_of, reading_year
from brackish.operators.sets import union_labelled
from brackish.sources.keyed import KeyedTable
from brackish.sources.store import Draft, StoredTables
from brackish.streaming.runner import StreamJob, append_batch, compact_batches
from brackish.warehouse.layers import QUARANTINE, STAGED_READINGS
from brackish.warehouse.staging import MEASURE_TYPE, build_transformed_layer

_STATION_KEY = ("waterbody", "station")

RAISED_ALERTS = "live/alerts"
DAILY_MEANS = KeyedTable(
    "live/daily_depth_means", ("waterbody", "depth", "reading_date")
)
SENSOR_STATUS = KeyedTable("live/sensor_status", ("sensor", "variable", "units"))
INCIDENTS = KeyedTable("live/incidents", _STATION_KEY)

INCIDENT_GAP = timedelta(hours=24)


def ingest(readings: DataFrame) -> StreamJob:
    """Append valid rows to the staging table and quarantine invalid rows with their validation errors."""

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        compact_batches(draft, draft.append_routed(build_transformed_layer(batch)))

    return StreamJob("ingest", readings, write_batch)


def ingest_totals(store: StoredTables) -> DataFrame:
    """Return staged and quarantined row counts and the sum of staged values per waterbody and year."""
    columns = ["waterbody", "timestamp", "value"]
    tables = {
        name: store.read(name).select(columns) for name in (STAGED_READINGS, QUARANTINE)
    }
    is_staged = F.col("stored_in") == STAGED_READINGS
    return (
        union_labelled(tables, "stored_in")
        .groupBy("waterbody", reading_year("timestamp").alias("reading_year"))
        .agg(
            F.count_if(is_staged).alias("n_staged"),
            F.count_if(~is_staged).alias("n_quarantined"),
            F.sum(F.when(is_staged, F.col("value").cast("decimal(18,3)"))).alias(
                "value_sum"
            ),
        )
    )


def raise_alerts(readings: DataFrame) -> StreamJob:
    """Append an alert the first time each hypoxic reading arrives. The deduplication state retains every alert.

    Rows are first deduplicated per input partition, so a logger that keeps resending one reading doesn't cause skew
    in the global deduplication step.
    """
    alert_columns = [*_STATION_KEY, "sensor", "depth", "units", "alert_time", "value"]
    alerts = (
        readings.filter(is_hypoxic() & filled(*_STATION_KEY, "timestamp"))
        .withColumns(
            {
                "alert_time": F.col("timestamp"),
                "value": F.col("value").cast(MEASURE_TYPE),
            }
        )
        .select(*alert_columns, F.spark_partition_id().alias("lane"))
        .dropDuplicates()
        .drop("lane")
        .dropDuplicates()
        .withColumn("alert", F.lit(BLOOM_ALERT))
    )
    return StreamJob(
        "alerts",
        alerts,
        lambda draft, batch: append_batch(draft, {RAISED_ALERTS: batch}),
    )


def track_daily_means(readings: DataFrame) -> StreamJob:
    """Upsert the mean temperature for each waterbody, depth and day affected by a micro-batch."""
    means = (
        readings.filter(
            (F.col("variable") == TEMPERATURE)
            & filled("waterbody", "depth", "timestamp", "value")
        )
        .groupBy("waterbody", "depth", date_of("timestamp").alias("reading_date"))
        .agg(
            F.count("value").alias("n_values"),
            exact_mean(F.col("value")).alias("mean_value"),
        )
    )
    return StreamJob("daily_means", means, DAILY_MEANS.upsert, "update")


def track_sensors(readings: DataFrame) -> StreamJob:
    """Upsert each sensor's first-seen time and latest reading, breaking ties by greatest value, then station."""
    status = (
        readings.filter(filled(*SENSOR_STATUS.key, "station", "timestamp", "value"))
        .groupBy(*SENSOR_STATUS.key)
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.expr(
                "max(struct(timestamp AS last_seen, value AS latest_value, station AS latest_station)) AS latest"
            ),
            F.count("*").alias("n_rows"),
        )
        .select(*SENSOR_STATUS.key, "first_seen", "latest.*", "n_rows")
    )
    return StreamJob("sensor_status", status, SENSOR_STATUS.upsert, "update")


def track_incidents(readings: DataFrame) -> StreamJob:
    """Sessionize each station's hypoxic readings into incidents, with at most 24 hours between consecutive readings.

    The incidents table is the only state. Each micro-batch is merged with the existing incidents of its stations, and
    the result replaces those stations' rows, so a late reading that bridges two incidents merges them.
    """
    hypoxic = readings.filter(is_hypoxic() & filled(*_STATION_KEY, "timestamp")).select(
        *_STATION_KEY, "timestamp"
    )
    return StreamJob("incidents", hypoxic, _upsert_incidents)


def _upsert_incidents(draft: Draft, hypoxic: DataFrame) -> None:
    # Readings on the same calendar day always share an incident, so pre-aggregate to one row per station and day.
    intervals = (
        hypoxic.groupBy(*_STATION_KEY, date_of("timestamp").alias("day"))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("n_readings"),
        )
        .drop("day")
    )
    if INCIDENTS.name in draft:
        intervals = intervals.unionByName(
            INCIDENTS.read(draft, keys=hypoxic.select(*_STATION_KEY).distinct())
        )
    INCIDENTS.upsert(draft, _merge_intervals(intervals))


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each station's intervals that overlap or are at most `INCIDENT_GAP` apart."""
    station_window = Window.partitionBy(*_STATION_KEY).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens",
            F.when(
                F.col("started_at") - max_previous_end <= F.lit(INCIDENT_GAP), 0
            ).otherwise(1),
        )
        .withColumn("incident", F.sum("opens").over(station_window))
        .groupBy(*_STATION_KEY, "incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_readings").alias("n_readings"),
        )
        .drop("incident")
    )
