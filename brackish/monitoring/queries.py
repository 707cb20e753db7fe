"""Named queries over the sensor readings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from brackish.monitoring import oxygen, sensors, series, temperature
from brackish.sources.tables import read_table
from brackish.warehouse.dimensions import placed_leases
from brackish.warehouse.staging import build_sensor_readings, get_valid_descriptions


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _read_wide_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sensor_readings(_read_readings(spark, data_dir))


def bay_temperature_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two bays' 2018 temperatures at each depth."""
    return temperature.compare_bays(_read_wide_readings(spark, data_dir))


def year_temperature_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 2018 and 2022 temperatures by waterbody and depth."""
    return temperature.compare_years(_read_wide_readings(spark, data_dir), 2018, 2022)


def mean_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual mean of each variable by waterbody and depth."""
    return temperature.compute_depth_profiles(_read_wide_readings(spark, data_dir))


def thermal_stratification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily stratification strength and thermocline depth for each station."""
    return temperature.compute_stratification(_read_wide_readings(spark, data_dir))


def daily_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily aggregates per station and variable for charting, with a seven-day rolling mean."""
    return series.aggregate_daily(_read_readings(spark, data_dir))


def hourly_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's readings to a common hourly grid, filling gaps of up to six hours."""
    return series.resample_hourly(_read_readings(spark, data_dir))


def oxygen_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each oxygen reading to the water temperature, since warm water holds less oxygen."""
    return series.pair_oxygen_with_temperature(_read_readings(spark, data_dir))


def hypoxia_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hypoxic readings for each oxygen sensor."""
    return oxygen.find_hypoxia_episodes(_read_readings(spark, data_dir))


def bloom_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites with hypoxic readings into zones by linking sites at most 2 km apart."""
    return oxygen.zones(_read_readings(spark, data_dir))


def oxygen_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count oxygen readings, indicators and alerts at each drill-down level."""
    return oxygen.dashboard_totals(_read_wide_readings(spark, data_dir))


def lease_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the bloom alerts affecting each lease."""
    readings = _read_readings(spark, data_dir)
    return oxygen.lease_exposure(
        placed_leases(get_valid_descriptions(readings)), build_sensor_readings(readings)
    )


def deployment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data coverage for each sensor deployment."""
    return sensors.compute_coverage(_read_wide_readings(spark, data_dir))


def sensor_deployment_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deployments that place the same sensor at two stations on the same day."""
    return sensors.find_overlapping_deployments(
        get_valid_descriptions(_read_readings(spark, data_dir))
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature readings more than five degrees from the rolling median."""
    return sensors.detect_spikes(_read_readings(spark, data_dir))


def stuck_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of eight or more identical values, which indicate a stuck sensor."""
    return sensors.detect_flatlines(_read_readings(spark, data_dir))


def logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start and end of each sensor's logging gaps longer than one day."""
    return sensors.find_logging_gaps(_read_wide_readings(spark, data_dir))


def suspect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's bloom alerts caused by error codes or out-of-water sensors."""
    return oxygen.count_suspect_alerts(_read_wide_readings(spark, data_dir))
