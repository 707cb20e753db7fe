"""Hypoxia analyses: episodes, spatial zones, dashboard totals and lease exposure."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.oxygen import (
    HYPOXIA_LIMITS,
    LOW_OXYGEN_LIMITS,
    OXYGEN,
    is_hypoxic,
    measurement_at_most,
)
from brackish.functions.times import date_of, day_bucket
from brackish.operators.sequences import merge_runs
from brackish.operators.spatial import cluster_by_proximity
from brackish.scratch import materialize
from brackish.warehouse.model import PERIOD_COLUMNS, STATION_KEY

BLOCK_DAYS = 7


def filter_oxygen_readings(readings: DataFrame) -> DataFrame:
    """Filter source rows to dissolved oxygen with a station, timestamp, value and a unit that has a hypoxia limit."""
    is_supported = (F.col("variable") == OXYGEN) & F.col("units").isin(*HYPOXIA_LIMITS)
    return readings.filter(
        is_supported & filled("waterbody", "station", "timestamp", "value")
    )


def find_hypoxia_episodes(
    readings: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find runs of consecutive hypoxic readings per oxygen sensor, with their start, end, length and minimum value.

    Duplicate timestamps use the minimum value. An episode ends at a non-hypoxic reading or a gap longer than `max_gap`.
    Time buckets are longer than `max_gap`, so those with no hypoxic readings can safely be pruned before sorting.
    """
    series_key = ["waterbody", "station", "sensor", "depth", "units"]
    bucket_hash = F.xxhash64(*series_key, day_bucket("timestamp", max_gap.days + 1))
    oxygen_df = (
        filter_oxygen_readings(readings)
        .filter(filled("sensor", "depth"))
        .withColumn("stretch", bucket_hash)
    )
    hypoxic_buckets = materialize(
        oxygen_df.filter(is_hypoxic()).select("stretch").distinct(), "hypoxic-stretches"
    )
    deduped_df = (
        oxygen_df.join(hypoxic_buckets, "stretch", "left_semi")
        .groupBy(*series_key, "timestamp")
        .agg(F.min("value").alias("value"))
        .withColumn("variable", F.lit(OXYGEN))
        .select(
            *series_key,
            F.col("timestamp").alias("started_at"),
            F.col("timestamp").alias("ended_at"),
            F.lit(1).alias("n_instants"),
            F.col("value").alias("min_value"),
            is_hypoxic().alias("hypoxic"),
        )
    )
    return merge_runs(
        deduped_df,
        series_key,
        "started_at",
        blocks=[day_bucket("started_at", BLOCK_DAYS)],
        continues=lambda previous: F.col("started_at") - previous("ended_at")
        <= F.lit(max_gap),
        merged={"ended_at": F.max, "n_instants": F.sum, "min_value": F.min},
        alike=["hypoxic"],
        keep=F.col("hypoxic"),
    ).drop("hypoxic")


def zones(readings: DataFrame, max_distance_km: float = 2.0) -> DataFrame:
    """Assign each site with hypoxic readings to a zone, using single-linkage clustering within `max_distance_km`.

    A zone is identified by its site with the smallest latitude, then longitude. Out-of-range coordinates are excluded.
    """
    has_valid_coords = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    hypoxic_df = readings.filter(is_hypoxic() & has_valid_coords)
    sites = hypoxic_df.groupBy("latitude", "longitude").agg(
        F.count("*").alias("n_readings")
    )
    clustered_df = cluster_by_proximity(sites, "latitude", "longitude", max_distance_km)
    coords = F.struct(
        F.col("latitude").alias("zone_latitude"),
        F.col("longitude").alias("zone_longitude"),
    )
    zones_df = clustered_df.groupBy("group").agg(
        F.min(coords).alias("corner"), F.count("*").alias("zone_sites")
    )
    return clustered_df.join(materialize(zones_df, "zones"), "group").select(
        *sites.columns, "corner.*", "zone_sites"
    )


def dashboard_totals(wide_df: DataFrame) -> DataFrame:
    """Roll up oxygen readings, indicators, alerts and alert days by network, waterbody, station and station-year.

    Readings are pre-aggregated by station and day, so the rollup doesn't expand every reading across four levels.
    """
    daily_counts = (
        wide_df.filter(F.col("var_name") == OXYGEN)
        .groupBy(*STATION_KEY, date_of("mes_timestamp").alias("day"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(measurement_at_most(LOW_OXYGEN_LIMITS)).alias("n_indicators"),
            F.count_if(measurement_at_most(HYPOXIA_LIMITS)).alias("n_alerts"),
        )
        .withColumns(
            {
                "reading_year": F.year("day"),
                "alert_day": F.when(F.col("n_alerts") > 0, F.col("day")),
            }
        )
    )
    count_cols = ["n_readings", "n_indicators", "n_alerts"]
    rollup_level = F.get(
        F.lit(["year", "station", "waterbody", "all"]), F.bit_count(F.grouping_id())
    )
    return (
        daily_counts.rollup(*STATION_KEY, "reading_year")
        .agg(
            rollup_level.alias("total_level"),
            *(F.sum(name).alias(name) for name in count_cols),
            F.count_distinct("alert_day").alias("alert_days"),
        )
        .select("total_level", *STATION_KEY, "reading_year", *count_cols, "alert_days")
    )


def lease_exposure(leases: DataFrame, wide_df: DataFrame) -> DataFrame:
    """Return bloom alert counts and the first and last alert times for each lease assigned to a station."""
    alerts = (
        wide_df.filter(measurement_at_most(HYPOXIA_LIMITS))
        .groupBy(*STATION_KEY)
        .agg(
            F.count("*").alias("n_alerts"),
            F.count_distinct(date_of("mes_timestamp")).alias("alert_days"),
            F.min("mes_timestamp").alias("first_alert"),
            F.max("mes_timestamp").alias("last_alert"),
        )
    )
    exposure = leases.join(alerts, list(STATION_KEY), "left").fillna(
        0, ["n_alerts", "alert_days"]
    )
    return exposure.select("ls_id", *alerts.columns)


def count_suspect_alerts(wide_df: DataFrame) -> DataFrame:
    """Count likely false positives for each station with bloom alerts.

    Negative values are physically impossible and are error codes. Readings outside the deployment period were taken
    on land.
    """
    is_error_code = F.col("mes_value") < 0
    is_out_of_water = ~date_of("mes_timestamp").between(*map(F.col, PERIOD_COLUMNS))
    return (
        wide_df.filter(measurement_at_most(HYPOXIA_LIMITS))
        .groupBy(*STATION_KEY)
        .agg(
            F.count("*").alias("n_alerts"),
            F.count_if(is_error_code).alias("n_impossible"),
            F.count_if(is_out_of_water).alias("n_out_of_water"),
            F.count_if(is_error_code | is_out_of_water).alias("n_doubtful"),
        )
    )
