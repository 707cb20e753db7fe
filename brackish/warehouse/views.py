"""Denormalized views of the warehouse, for analyses, SQL users and dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.operators.fingerprints import FINGERPRINT_COLUMNS
from brackish.operators.integrity import Tables
from brackish.operators.joins import join_ancestors
from brackish.warehouse.batch import Batch
from brackish.warehouse.dimensions import KeyMap, sensor_models
from brackish.warehouse.model import (
    KEYS,
    LOCATION,
    MEASUREMENT_REQUIRED_COLUMNS,
    WIDE_COLUMNS,
)

SITE_COLUMNS = (*LOCATION, "dpl_id")
ALERT_COLUMNS = (
    *LOCATION,
    "al_type AS alert",
    "ind_type AS indicant",
    "ind_value_p AS value",
    "ind_timestamp AS alert_time",
)


def wide_view(tables: Tables) -> DataFrame:
    """Return one row per measurement that has a sensor, with location, deployment, sensor, depth, variable and unit."""
    return join_ancestors(tables, KEYS, "measurement").select(*WIDE_COLUMNS)


def sites_view(tables: Tables) -> DataFrame:
    """Return one row per deployment, with its waterbody, station and coordinates."""
    return join_ancestors(tables, KEYS, "deployment").select(*SITE_COLUMNS)


def alerts_view(tables: Tables) -> DataFrame:
    """Return one row per alert, with its waterbody, station and coordinates."""
    return join_ancestors(tables, KEYS, "alert").selectExpr(*ALERT_COLUMNS)


VIEWS = {
    "wide_readings": wide_view,
    "deployment_sites": sites_view,
    "alert_locations": alerts_view,
}


def publish_view(tables: Tables, name: str) -> DataFrame:
    """Register the named entry of `VIEWS` as a temporary view for `spark.sql`, and return it."""
    view_df = VIEWS[name](tables)
    view_df.createOrReplaceTempView(name)
    return view_df.sparkSession.table(name)


def publish_views(tables: Tables) -> dict[str, DataFrame]:
    """Register all `VIEWS` as temporary views and return them by name."""
    return {name: publish_view(tables, name) for name in VIEWS}


def build_wide_from_batch(
    dimensions: Tables, batch: Batch, key_map: KeyMap
) -> DataFrame:
    """Build the wide view of unwritten facts. Descriptions join the dimensions first, so facts need only one join."""
    foreign_keys_df = key_map.link(batch.catalogue, "measurement").select(
        *FINGERPRINT_COLUMNS, *KEYS["measurement"].foreign
    )
    descriptions_df = join_ancestors(
        {**dimensions, "measurement": foreign_keys_df}, KEYS, "measurement"
    )
    return batch.readings_of(descriptions_df).select(*WIDE_COLUMNS)


def build_wide_from_source(readings: DataFrame) -> DataFrame:
    """Build the wide view directly from source readings, with one description lookup instead of ten warehouse joins."""
    batch = Batch.from_source(readings)
    complete_df = batch.catalogue.filter(filled(*MEASUREMENT_REQUIRED_COLUMNS)).drop(
        "m_name"
    )
    return batch.readings_of(
        complete_df.join(sensor_models(batch.catalogue), "sns_id")
    ).select(*WIDE_COLUMNS)


def count_deployments(deployments: DataFrame) -> DataFrame:
    """Count deployments per waterbody, sorted by descending count. Expects one row per deployment."""
    counts_df = deployments.groupBy("wb_name").agg(F.count("*").alias("nr_deployments"))
    return counts_df.orderBy(F.desc("nr_deployments"), "wb_name")
