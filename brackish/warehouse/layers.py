"""Warehouse storage layout: the source, transformed and destination layers, plus rejected records and reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from brackish.operators.integrity import Tables
from brackish.operators.keys import assign_keys, get_max_key
from brackish.sources.store import Draft, StoredTables
from brackish.warehouse.model import KEYS

SOURCE_READINGS = "source/readings"
LOADED_FILES = "source/loaded_files"
REJECTED_LINES = "rejected/reading_lines"
STAGED_READINGS = "transformed/readings"
QUARANTINE = "transformed/quarantine"
SNAPSHOT = "destination/snapshot"
KEY_CONFLICTS = "reports/key_conflicts"
RECONCILIATION = "reports/reconciliation"


def destination(table: str) -> str:
    """Return a warehouse table's qualified name in the destination layer."""
    return f"destination/{table}"


LAYER_TABLES = (
    SOURCE_READINGS,
    STAGED_READINGS,
    QUARANTINE,
    *map(destination, KEYS),
    SNAPSHOT,
)


def qualify_destination_names(tables: Tables) -> dict[str, DataFrame]:
    """Return the tables keyed by their qualified names in the destination layer."""
    return {destination(name): df for name, df in tables.items()}


def read_warehouse(
    store: StoredTables, names: Iterable[str] = KEYS
) -> dict[str, DataFrame]:
    """Read the warehouse tables that exist in the store, keyed by unqualified name."""
    return {
        name: store.read(destination(name))
        for name in names
        if destination(name) in store
    }


def record_last_id(draft: Draft, key_column: str, last_id: int | None) -> None:
    """Record the last ID assigned for a key column. None means it must be recomputed from the tables."""
    draft.set_note(f"last_id/{key_column}", last_id)


def append_with_surrogate_keys(draft: Draft, table: str, df: DataFrame) -> DataFrame:
    """Append and return rows with new surrogate keys, continuing the sequence shared by tables with that primary key."""
    key_column = KEYS[table].primary
    last_id = draft.note(f"last_id/{key_column}")
    if last_id is None:
        tables_sharing_key = read_warehouse(
            draft, (name for name in KEYS if KEYS[name].primary == key_column)
        )
        last_id = max(
            get_max_key(existing, key_column)
            for existing in tables_sharing_key.values()
        )
    appended = draft.append(destination(table), assign_keys(df, key_column, last_id))
    record_last_id(draft, key_column, last_id + appended.count())
    return appended
