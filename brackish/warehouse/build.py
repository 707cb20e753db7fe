"""Build the warehouse with write-audit-publish: tables are audited in a draft, so a failed audit commits nothing."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.operators.integrity import IntegrityError, require_integrity
from brackish.operators.keys import assign_keys
from brackish.parallel import run_in_parallel
from brackish.sources.store import Draft
from brackish.warehouse.batch import Batch
from brackish.warehouse.dimensions import KeyMap, build_dimension_tables, key_conflicts
from brackish.warehouse.layers import (
    KEY_CONFLICTS,
    RECONCILIATION,
    destination,
    qualify_destination_names,
    record_last_id,
    read_warehouse,
)
from brackish.warehouse.model import (
    CORE_TABLES,
    FLAG_TABLES,
    KEYS,
    MEASUREMENT_REQUIRED_COLUMNS,
)


def measurement_rows(batch: Batch, key_map: KeyMap) -> DataFrame:
    """Build fact rows with foreign keys in place of descriptions and no surrogate key yet. Duplicates are kept."""
    readings = batch.readings_of(key_map.link(batch.catalogue, "measurement"))
    return readings.select(*KEYS["measurement"].foreign, "mes_value", "mes_timestamp")


def write_core_tables(draft: Draft, batch: Batch) -> dict[str, DataFrame]:
    """Replace the dimension and measurement tables and return all twelve.

    Indicators and alerts from the previous build are dropped, since they reference its IDs.
    """
    key_map = KeyMap.build(batch.catalogue)
    draft.withdraw(*map(destination, FLAG_TABLES))
    measurements, _ = run_in_parallel(
        draft.spark,
        [
            lambda: draft.replace(
                destination("measurement"),
                assign_keys(measurement_rows(batch, key_map), "mes_id"),
            ),
            lambda: draft.replace_all(
                qualify_destination_names(
                    build_dimension_tables(batch.catalogue, key_map)
                )
            ),
        ],
    )
    record_last_id(draft, "mes_id", measurements.count())
    return read_warehouse(draft, CORE_TABLES)


def reconcile_measurement_counts(batch: Batch, measurements: DataFrame) -> DataFrame:
    """Return one row with the counts of staged readings, readings missing required columns, and measurements."""
    counts = batch.catalogue.agg(
        F.zeroifnull(F.sum("n_readings")).alias("n_staged"),
        F.zeroifnull(
            F.sum(F.when(~filled(*MEASUREMENT_REQUIRED_COLUMNS), F.col("n_readings")))
        ).alias("n_incomplete"),
    )
    return counts.withColumn("n_measurements", measurements.agg(F.count("*")).scalar())


def require_all_loaded(draft: Draft, batch: Batch, measurements: DataFrame) -> None:
    """Write the batch's reconciliation report and raise `IntegrityError` if the row counts don't reconcile."""
    counts = draft.replace(
        RECONCILIATION, reconcile_measurement_counts(batch, measurements)
    ).first()
    if counts.n_staged != counts.n_incomplete + counts.n_measurements:
        raise IntegrityError(
            f"Staged readings and measurements don't add up: {counts.asDict()}"
        )


def write_warehouse(draft: Draft, batch: Batch) -> dict[str, DataFrame]:
    """Write the core tables, then audit keys and row counts and report key conflicts."""
    tables = write_core_tables(draft, batch)
    run_in_parallel(
        draft.spark,
        [
            partial(require_integrity, tables, KEYS),
            partial(require_all_loaded, draft, batch, tables["measurement"]),
            lambda: draft.replace(KEY_CONFLICTS, key_conflicts(batch.catalogue)),
        ],
    )
    return tables
