"""The water-quality job: delivered CSV files to a layered warehouse with alerts, views, a snapshot and two reports."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.monitoring.temperature import FIRST_BAY, SECOND_BAY, compare_bays
from brackish.operators.integrity import require_integrity
from brackish.operators.profile import row_counts
from brackish.plans.steps import Step, run_steps, parallel_step
from brackish.scratch import materialize
from brackish.sources.files import folder_fingerprint, read_numbered_lines
from brackish.sources.store import Draft, StoredTables, TableStore
from brackish.sources.tables import SCHEMAS
from brackish.warehouse import corrections, layers, publishing, views
from brackish.warehouse.alerts import enrich_measurements, write_flags
from brackish.warehouse.batch import Batch
from brackish.warehouse.build import write_warehouse
from brackish.warehouse.deliveries import (
    filter_accepted_lines,
    bad_lines,
    load_files,
    parse_readings,
)
from brackish.warehouse.incremental import append_files
from brackish.warehouse.layers import read_warehouse
from brackish.warehouse.maintenance import apply_deletions, apply_rekeys
from brackish.warehouse.model import CORE_TABLES, FLAG_TABLES, KEYS
from brackish.warehouse.recalibration import correct_warehouse
from brackish.warehouse.snapshot import read_snapshot, write_snapshot
from brackish.warehouse.staging import write_transformed

DEPLOYMENT_REPORT = "reports/deployments_per_waterbody"
BAY_REPORT = "reports/bay_temperature_by_depth"
REJECTED_CORRECTIONS = "rejected/correction_lines"


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Process the CSV files under `input_dir` into the store at `output_dir`, and return each table's row count.

    A rerun on unchanged files skips completed steps.
    """
    version = folder_fingerprint(spark, input_dir)
    return process(
        TableStore(spark, output_dir),
        lambda: read_numbered_lines(spark, input_dir),
        version,
    )


def process(
    store: TableStore,
    read_lines: Callable[[], DataFrame],
    input_version: str | None = None,
) -> DataFrame:
    """Run the job. `read_lines` returns `(file_id, line_no, line)` rows and is called only if the load step runs."""
    return _rebuild(store, lambda draft: load_files(draft, read_lines()), input_version)


def process_readings(store: TableStore, readings: DataFrame) -> DataFrame:
    """Run the job on source readings that are already parsed and typed."""
    return _rebuild(
        store, lambda draft: draft.replace(layers.SOURCE_READINGS, readings), None
    )


def _rebuild(store: TableStore, load: Step, input_version: str | None) -> DataFrame:
    def reset_and_load(draft: Draft) -> None:
        draft.withdraw(corrections.CURRENT_VALUES.name)
        load(draft)

    steps = {
        "load": reset_and_load,
        "stage": lambda draft: write_transformed(
            draft, draft.read(layers.SOURCE_READINGS)
        ),
        "normalise": lambda draft: write_warehouse(
            draft, Batch.from_staged(draft.read(layers.STAGED_READINGS))
        ),
    }
    return _run_and_publish(
        store, steps, input_version, _refresh_snapshot_and_bay_report, _flag_low_oxygen
    )


def add_deliveries(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Incrementally load new files under `input_dir` into an existing warehouse, with their indicators and alerts."""

    def append_new_files(draft: Draft) -> None:
        loaded_files = (
            draft.read(layers.LOADED_FILES) if layers.LOADED_FILES in draft else None
        )
        append_files(draft, read_numbered_lines(spark, input_dir, skipped=loaded_files))

    version = f"add {folder_fingerprint(spark, input_dir)}"
    return _run_and_publish(
        TableStore(spark, output_dir),
        {"add": append_new_files},
        version,
        _write_bay_report,
    )


def apply_edits(spark: SparkSession, edits_path: str, output_dir: str) -> DataFrame:
    """Apply a Parquet table of maintenance requests to an existing warehouse: deletions, then serial number updates."""
    edits = spark.read.schema(SCHEMAS["warehouse_edits"]).parquet(edits_path)
    steps = {
        "delete": lambda draft: apply_deletions(draft, edits),
        "rekey": lambda draft: apply_rekeys(draft, edits),
    }
    version = f"edit {folder_fingerprint(spark, edits_path)}"
    return _run_and_publish(
        TableStore(spark, output_dir), steps, version, _refresh_snapshot_and_bay_report
    )


def correct_readings(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Apply CSV correction files to the current-values table and the warehouse, and count the readings by outcome.

    Corrections are upserted into the current-values table, which is initialised from the source layer. In the
    warehouse, existing measurements are updated and their indicators and alerts created, updated or removed, but no
    measurements are inserted; use add-deliveries for that. The source and transformed layers are not modified, so a
    full rebuild reverts all corrections. Files with an invalid line are rejected.
    """
    store = TableStore(spark, output_dir)
    lines = read_numbered_lines(spark, input_dir)
    if corrections.CURRENT_VALUES.name not in store:
        corrections.store_current_values(store, store.read(layers.SOURCE_READINGS))
    accepted = filter_accepted_lines(
        lines, store.save(REJECTED_CORRECTIONS, bad_lines(lines))
    )
    updates = materialize(parse_readings(accepted), "resent")
    if layers.destination("alert") in store:
        steps = {"correct": lambda draft: correct_warehouse(draft, updates)}
        _run_and_publish(store, steps, None, _refresh_snapshot_and_bay_report)
    return corrections.apply_corrections(store, updates).groupBy("outcome").count()


def publish_to_catalog(spark: SparkSession, output_dir: str) -> DataFrame:
    """Register an existing warehouse's layers and views in the session catalog, and return their row counts."""
    publishing.publish(TableStore(spark, output_dir))
    return publishing.count_published_rows(spark)


def query_views(spark: SparkSession, output_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL against an existing warehouse, exposing its tables by name, its three views, and `snapshot`."""
    store = TableStore(spark, output_dir)
    tables = read_warehouse(store)
    for name, table in {**tables, "snapshot": read_snapshot(store)}.items():
        table.createOrReplaceTempView(name)
    views.publish_views(tables)
    return spark.sql(statement)


def _run_and_publish(
    store: TableStore,
    steps: Mapping[str, Step],
    input_version: str | None,
    *downstream_steps: Step,
) -> DataFrame:
    """Run the steps that modify the warehouse, then refresh the derived tables and publish the views."""
    derive_step = parallel_step(_write_deployment_report, *downstream_steps)
    run_steps(store, "water_quality", {**steps, "derive": derive_step}, input_version)
    views.publish_views(read_warehouse(store))
    return count_table_rows(store)


def _flag_low_oxygen(draft: Draft) -> None:
    write_flags(draft, enrich_measurements(read_warehouse(draft)))
    require_integrity(
        read_warehouse(
            draft, ("waterbody", "station", "location", "unit", *FLAG_TABLES)
        ),
        KEYS,
    )


def _refresh_snapshot_and_bay_report(draft: Draft) -> None:
    write_snapshot(draft, views.wide_view(read_warehouse(draft, CORE_TABLES)))
    _write_bay_report(draft)


def _write_bay_report(draft: Draft) -> None:
    draft.replace(BAY_REPORT, compare_bays(read_snapshot(draft, FIRST_BAY, SECOND_BAY)))


def _write_deployment_report(draft: Draft) -> None:
    draft.replace(
        DEPLOYMENT_REPORT,
        views.count_deployments(views.sites_view(read_warehouse(draft, CORE_TABLES))),
    )


def count_table_rows(store: StoredTables) -> DataFrame:
    """Return the row count of each table in the three layers."""
    layer, table = (F.split("table_name", "/")[index] for index in (0, 1))
    counts = row_counts({name: store.read(name) for name in layers.LAYER_TABLES})
    return counts.select(layer.alias("layer"), table.alias("table_name"), "n_rows")
