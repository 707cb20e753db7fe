"""Incrementally load newly delivered files into an existing warehouse.

Loads are append-only: each table gets a folder of new rows, and existing rows are never rewritten. The new rows and
their file IDs are committed in one draft, so an interrupted load commits nothing and is safe to retry.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.operators.integrity import require_incremental_integrity
from brackish.operators.joins import anti_join
from brackish.operators.profile import reconcile_counts
from brackish.parallel import run_in_parallel
from brackish.sources.store import Draft, StoredTables
from brackish.warehouse.alerts import append_flags, enrich_measurements
from brackish.warehouse.batch import Batch
from brackish.warehouse.build import measurement_rows, require_all_loaded
from brackish.warehouse.corrections import extend_current_values
from brackish.warehouse.deliveries import (
    filter_accepted_lines,
    bad_lines,
    get_file_ids,
    parse_readings,
)
from brackish.warehouse.dimensions import KeyMap, build_dimension_tables
from brackish.warehouse.layers import (
    LOADED_FILES,
    REJECTED_LINES,
    SOURCE_READINGS,
    STAGED_READINGS,
    append_with_surrogate_keys,
    qualify_destination_names,
    read_warehouse,
)
from brackish.warehouse.model import CORE_TABLES, FLAG_TABLES, KEYS, NATURAL_KEYS
from brackish.warehouse.snapshot import extend_snapshot
from brackish.warehouse.staging import build_label_lookups, build_transformed_layer
from brackish.warehouse.views import wide_view


def filter_unloaded_lines(store: StoredTables, lines: DataFrame) -> DataFrame:
    """Return lines from files that are not yet recorded as loaded."""
    if LOADED_FILES not in store:
        return lines
    loaded_files = store.read(LOADED_FILES).toDF("loaded_id")
    return lines.join(
        loaded_files, F.col("file_id").cast("string") == F.col("loaded_id"), "left_anti"
    )


def _append_deliveries(draft: Draft, lines: DataFrame) -> DataFrame:
    """Append the valid files to the source and transformed layers, and return their staged rows.

    A file's rejected lines are retained until the file is resubmitted.
    """
    rejected = bad_lines(lines)
    if REJECTED_LINES in draft:
        rejected = rejected.unionByName(
            anti_join(draft.read(REJECTED_LINES), lines, "file_id")
        )
    accepted = filter_accepted_lines(lines, draft.replace(REJECTED_LINES, rejected))
    appended = draft.append_all(
        {
            SOURCE_READINGS: parse_readings(accepted),
            LOADED_FILES: get_file_ids(accepted),
        }
    )
    extend_current_values(draft, appended[SOURCE_READINGS])
    readings = appended[SOURCE_READINGS]
    return draft.append_routed(
        build_transformed_layer(readings, build_label_lookups(readings))
    )[STAGED_READINGS]


def append_staged(draft: Draft, staged: DataFrame) -> dict[str, DataFrame]:
    """Append staged rows to the warehouse, preserving existing member IDs and existing lease and sensor parents.

    Also appends to the indicators, alerts and snapshot if they exist. Returns the appended rows by table.
    """
    existing_tables = read_warehouse(draft)
    batch, existing_keys = run_in_parallel(
        draft.spark,
        [
            partial(Batch.from_staged, staged),
            partial(KeyMap.of_tables, existing_tables),
        ],
    )
    new_keys = existing_keys.additions(batch.catalogue)

    def append_measurements() -> DataFrame:
        appended = append_with_surrogate_keys(
            draft, "measurement", measurement_rows(batch, existing_keys + new_keys)
        )
        require_all_loaded(draft, batch, appended)
        return appended

    def append_dimensions() -> dict[str, DataFrame]:
        tables = build_dimension_tables(
            batch.catalogue, existing_keys + new_keys, only=new_keys
        )
        for name in tables.keys() - NATURAL_KEYS.keys():
            tables[name] = tables[name].join(
                existing_tables[name], KEYS[name].primary, "left_anti"
            )
        return dict(
            zip(tables, draft.append_all(qualify_destination_names(tables)).values())
        )

    measurements, appended = run_in_parallel(
        draft.spark, [append_measurements, append_dimensions]
    )
    tables_with_new_facts = {**read_warehouse(draft), "measurement": measurements}
    if existing_tables.keys() >= set(FLAG_TABLES):
        appended |= append_flags(draft, enrich_measurements(tables_with_new_facts))
    extend_snapshot(draft, wide_view(tables_with_new_facts))
    return {**appended, "measurement": measurements}


def append_files(draft: Draft, lines: DataFrame) -> DataFrame:
    """Load the new files in `lines` and return each table's row counts: before, added and after.

    Rejected files aren't recorded as loaded, so they can be fixed and resubmitted.
    """
    before = read_warehouse(draft)
    if not before.keys() >= set(CORE_TABLES):
        raise ValueError(
            f"No warehouse is stored under {draft.root}; build one before adding to it."
        )
    appended = append_staged(
        draft, _append_deliveries(draft, filter_unloaded_lines(draft, lines))
    )
    require_incremental_integrity(before, appended, KEYS)
    counts = reconcile_counts(before, appended).withColumnRenamed("n_after", "n_added")
    return counts.withColumn("n_after", F.col("n_before") + F.col("n_added"))
