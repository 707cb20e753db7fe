"""Named warehouse jobs that run on a data directory. Jobs use a fresh store and build only the tables they need."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.oxygen import MILLIGRAMS_PER_LITRE, OXYGEN, TEMPERATURE
from brackish.monitoring.temperature import (
    FIRST_BAY,
    REPORT_YEAR,
    SECOND_BAY,
    compare_bays,
    filter_readings,
)
from brackish.operators.joins import join_ancestors
from brackish.operators.keys import assign_keys
from brackish.operators.profile import row_counts
from brackish.operators.sets import scan_with_children, union_labelled
from brackish.operators.sizes import repartition_if_small
from brackish.parallel import run_in_parallel
from brackish.scratch import materialize
from brackish.sources.store import TableStore
from brackish.sources.tables import read_table
from brackish.warehouse import (
    alerts,
    build,
    corrections,
    deliveries,
    dimensions,
    maintenance,
    snapshot,
    views,
)
from brackish.warehouse.batch import Batch
from brackish.warehouse.dimensions import KeyMap
from brackish.warehouse.incremental import append_files
from brackish.warehouse.layers import qualify_destination_names, read_warehouse
from brackish.warehouse.model import (
    DEPLOYMENT_KEY,
    KEYS,
    LOCATION,
    VALUE_DIMENSIONS,
    get_parent_key_columns,
    get_own_key_columns,
)
from brackish.warehouse.recalibration import correct_warehouse
from brackish.warehouse.staging import (
    build_sensor_readings,
    get_valid_descriptions,
    materialize_staged_readings,
)

_LOCATION_DIMENSIONS = ("waterbody", "station", "location")
_LOCATION_AND_UNIT_DIMENSIONS = (*_LOCATION_DIMENSIONS, "unit")

# Approximate dissolved oxygen concentration of well-aerated water.
_NORMAL_OXYGEN_MG_PER_L = 8


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _load_valid_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_descriptions(_load_readings(spark, data_dir))


def _load_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "reading_lines"), "file_id", "line_no"
    )


def _load_deliveries(store: TableStore, data_dir: str) -> DataFrame:
    with store.draft() as draft:
        return deliveries.load_files(draft, _load_reading_lines(store.spark, data_dir))


def _create_warehouse_store(
    spark: SparkSession, data_dir: str, with_flags: bool = False
) -> TableStore:
    """Create a warehouse for a job to modify. Key integrity checks are skipped because the job runs them afterwards."""
    store = TableStore.fresh(spark)
    with store.draft() as draft:
        tables = build.write_core_tables(
            draft, Batch.from_source(_load_readings(spark, data_dir))
        )
        if with_flags:
            alerts.write_flags(draft, alerts.enrich_measurements(tables))
    return store


def _prepare_flag_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the readings with location and unit foreign keys, and the dimension tables they reference."""
    readings = _load_readings(spark, data_dir)
    descriptions = get_valid_descriptions(readings)
    key_map = KeyMap.build(descriptions, _LOCATION_AND_UNIT_DIMENSIONS)
    keyed_readings = key_map.link(build_sensor_readings(readings), "indicant")
    return keyed_readings, dimensions.build_dimension_tables(
        descriptions, key_map, _LOCATION_AND_UNIT_DIMENSIONS
    )


def _materialize_flags(keyed_readings: DataFrame) -> dict[str, DataFrame]:
    with TableStore.fresh(keyed_readings.sparkSession).draft() as draft:
        alerts.write_flags(draft, keyed_readings)
        return read_warehouse(draft)


def load_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed readings from all delivered files that have no invalid lines."""
    return _load_deliveries(TableStore.fresh(spark), data_dir)


def reading_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line-level validation errors in rejected files so their senders can fix them."""
    invalid_lines = deliveries.bad_lines(_load_reading_lines(spark, data_dir))
    return deliveries.build_error_report(
        read_table(spark, data_dir, "reading_lines"), invalid_lines
    )


def stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleansed and quarantined readings to the transformed layer, and return the cleansed readings."""
    return materialize_staged_readings(
        TableStore.fresh(spark), _load_readings(spark, data_dir)
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the twelve warehouse tables, and return their row counts."""
    with TableStore.fresh(spark).draft() as draft:
        return row_counts(
            build.write_warehouse(
                draft, Batch.from_source(_load_readings(spark, data_dir))
            )
        )


def value_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members and surrogate keys of the six dimensions that have no parent."""
    columns = [
        column for name in VALUE_DIMENSIONS for column in get_own_key_columns(name)
    ]
    key_map = KeyMap.build(_load_valid_descriptions(spark, data_dir), VALUE_DIMENSIONS)
    label = F.coalesce(*(F.col(column).cast("string") for column in columns))
    return key_map.entries.select(
        "dimension", label.alias("label"), F.col("id").alias("value_id")
    )


def location_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location with its station and waterbody, and the surrogate keys of all three."""
    descriptions = _load_valid_descriptions(spark, data_dir)
    tables = dimensions.build_dimension_tables(
        descriptions,
        KeyMap.build(descriptions, _LOCATION_DIMENSIONS),
        _LOCATION_DIMENSIONS,
    )
    return join_ancestors(tables, KEYS, "location").select(
        *LOCATION, "wb_id", "st_id", "lc_id"
    )


def lease_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lease with its station."""
    return dimensions.placed_leases(_load_valid_descriptions(spark, data_dir))


def sensor_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor serial number with its model."""
    catalogue = materialize(
        _load_valid_descriptions(spark, data_dir).select("sns_id", "m_name"),
        "catalogue",
    )
    sensors = KeyMap.build(catalogue, ["model"]).link(
        dimensions.sensor_models(catalogue), "sensor"
    )
    return sensors.select(
        "sns_id", F.col("m_id_fk").alias("m_id"), "m_name", "n_models"
    )


def measurement_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table enriched with station, variable, unit and depth attributes."""
    batch = Batch.from_source(_load_readings(spark, data_dir))
    key_map = KeyMap.build(batch.catalogue)
    enriched = facts = assign_keys(build.measurement_rows(batch, key_map), "mes_id")
    for column, parent in KEYS["measurement"].foreign.items():
        if parent != "sensor":
            enriched = enriched.join(key_map.members(parent, column), column)
    return enriched.select(
        *facts.columns, "st_name", "var_name", "u_name", "dpt_value_mt"
    )


def deployments_per_waterbody(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of deployments per waterbody, in descending order."""
    descriptions = _load_valid_descriptions(spark, data_dir).filter(
        filled(*get_parent_key_columns("deployment"))
    )
    return views.count_deployments(descriptions.select(*DEPLOYMENT_KEY).distinct())


def wide_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the readings, and read them back through the published wide view."""
    batch = Batch.from_source(_load_readings(spark, data_dir))
    key_map = KeyMap.build(batch.catalogue)
    with TableStore.fresh(spark).draft() as draft:
        draft.replace_all(
            qualify_destination_names(
                dimensions.build_dimension_tables(batch.catalogue, key_map)
            )
        )
    views.build_wide_from_batch(
        read_warehouse(draft), batch, key_map
    ).createOrReplaceTempView("wide_readings")
    return spark.table("wide_readings")


def deployment_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three dashboard views, and return the `deployment_sites` view."""
    readings = _load_readings(spark, data_dir)
    batch = Batch.from_source(readings)
    key_map = KeyMap.build(batch.catalogue)
    tables = {
        **dimensions.build_dimension_tables(batch.catalogue, key_map),
        "measurement": build.measurement_rows(batch, key_map),
        "alert": alerts.bloom_alert_rows(
            key_map.link(build_sensor_readings(readings), "alert")
        ),
    }
    return views.publish_views(tables)["deployment_sites"]


def low_oxygen_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an indicator for each reading at or below 75 percent saturation, and list them by place."""
    keyed_readings, tables = _prepare_flag_inputs(spark, data_dir)
    with TableStore.fresh(spark).draft() as draft:
        return alerts.with_location_and_unit(
            alerts.write_indicators(draft, keyed_readings), tables
        )


def bloom_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert for each hypoxic reading, and return them with location and unit."""
    keyed_readings, tables = _prepare_flag_inputs(spark, data_dir)
    return alerts.with_location_and_unit(
        _materialize_flags(keyed_readings)["alert"], tables
    )


def alert_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the view used by the alert map."""
    keyed_readings, tables = _prepare_flag_inputs(spark, data_dir)
    return views.publish_view(
        {**tables, "alert": alerts.bloom_alert_rows(keyed_readings)}, "alert_locations"
    )


def indicators_with_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of indicators and alerts."""
    keyed_readings, tables = _prepare_flag_inputs(spark, data_dir)
    flags = alerts.with_location_and_unit(
        scan_with_children(_materialize_flags(keyed_readings), "indicant", ["alert"]),
        tables,
    )
    return flags.select("ind_id", *flags.drop("ind_id").columns)


def append_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append indicators for readings below 8 mg/L without supplying IDs or timestamps, and return the table's totals."""
    keyed_readings, tables = _prepare_flag_inputs(spark, data_dir)
    is_oxygen_mg_per_l = (F.col("var_name") == OXYGEN) & (
        F.col("u_name") == MILLIGRAMS_PER_LITRE
    )
    batch = alerts.build_indicator_rows(
        keyed_readings,
        is_oxygen_mg_per_l & (F.col("mes_value") < _NORMAL_OXYGEN_MG_PER_L),
        alerts.LOW_OXYGEN,
    )
    with TableStore.fresh(spark).draft() as draft:
        alerts.write_indicators(draft, keyed_readings)
        alerts.append_rows(draft, "indicant", batch.drop("ind_timestamp"))
        return alerts.indicator_totals(
            alerts.with_location_and_unit(read_warehouse(draft)["indicant"], tables)
        )


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's bay comparison in three phases: newly populated, stale after a load, and refreshed."""
    store = TableStore.fresh(spark)
    readings = _load_readings(spark, data_dir)

    def build_report() -> DataFrame:
        row_count = snapshot.read_snapshot(store).agg(F.count("*")).scalar()
        return compare_bays(
            snapshot.read_snapshot(store, FIRST_BAY, SECOND_BAY)
        ).withColumn("snapshot_rows", row_count)

    wide_df = views.build_wide_from_source(readings)
    snapshot.define_snapshot(store, wide_df)
    snapshot.refresh_snapshot(store, wide_df)
    reports_by_phase = {"filled": build_report()}
    all_readings = readings.unionByName(
        _load_deliveries(store, data_dir).select(readings.columns)
    )
    reports_by_phase["stale"] = build_report()
    snapshot.refresh_snapshot(store, views.build_wide_from_source(all_readings))
    reports_by_phase["refreshed"] = build_report()
    return union_labelled(reports_by_phase, "phase")


def snapshot_waterbody_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot, and read one bay's 2018 temperatures from its partition."""
    store = TableStore.fresh(spark)
    snapshot.refresh_snapshot(
        store, views.build_wide_from_source(_load_readings(spark, data_dir))
    )
    return filter_readings(
        snapshot.read_snapshot(store, FIRST_BAY), REPORT_YEAR, TEMPERATURE, FIRST_BAY
    )


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, incrementally load the delivered files, and count the rows added to each table."""
    with _create_warehouse_store(spark, data_dir).draft() as draft:
        return append_files(draft, _load_reading_lines(spark, data_dir))


def reading_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered readings into a table of current values, and return the outcome for each."""
    target_store = TableStore.fresh(spark)
    delivery_store = TableStore.fresh(spark)
    init_target = partial(
        corrections.store_current_values, target_store, _load_readings(spark, data_dir)
    )
    _, delivered = run_in_parallel(
        spark, [init_target, partial(_load_deliveries, delivery_store, data_dir)]
    )
    return corrections.apply_corrections(target_store, delivered)


def warehouse_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, apply the delivered corrections, and return the measurements that changed."""
    create_store = partial(_create_warehouse_store, spark, data_dir, with_flags=True)
    store, delivered = run_in_parallel(
        spark,
        [create_store, partial(_load_deliveries, TableStore.fresh(spark), data_dir)],
    )
    with store.draft() as draft:
        return correct_warehouse(draft, delivered)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deletion requests, and count the rows deleted from each table."""
    with _create_warehouse_store(spark, data_dir, with_flags=True).draft() as draft:
        return maintenance.apply_deletions(
            draft, read_table(spark, data_dir, "warehouse_edits")
        )


def cascade_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested serial number changes, and return the outcome for each sensor."""
    with _create_warehouse_store(spark, data_dir).draft() as draft:
        return maintenance.apply_rekeys(
            draft, read_table(spark, data_dir, "warehouse_edits")
        )


def serial_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final serial number of each rekey chain, flagging chains that lead to a cycle."""
    return maintenance.resolve_final_serials(
        read_table(spark, data_dir, "warehouse_edits")
    )
