"""A materialized snapshot of the wide view, partitioned so that reads can be pruned by waterbody.

The partition key is a hash of the waterbody name. The raw name would make a poor directory name: it may be empty,
too long for the file system, or differ from another only in case, and the number of partitions would be unbounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.operators.sizes import rebalance_for_write
from brackish.sources.store import Draft, StoredTables, TableStore
from brackish.warehouse.layers import SNAPSHOT

NUM_WATERBODY_PARTITIONS = 4096
_PARTITION_COLUMN = "wb_folder"


def _compute_partition(wb_name: Column) -> Column:
    return F.pmod(F.xxhash64(wb_name), F.lit(NUM_WATERBODY_PARTITIONS))


def _partition_and_sort(wide_df: DataFrame) -> DataFrame:
    rebalanced_df = rebalance_for_write(
        wide_df.withColumn(_PARTITION_COLUMN, _compute_partition(F.col("wb_name"))),
        _PARTITION_COLUMN,
    )
    # Sorting lets a scan skip the row groups of other variables and years, and of other waterbodies in the partition.
    return rebalanced_df.sortWithinPartitions(
        _PARTITION_COLUMN, "wb_name", "var_name", "mes_timestamp"
    )


def write_snapshot(draft: Draft, wide_df: DataFrame) -> None:
    """Overwrite the snapshot with the given wide view rows, as part of the changes in `draft`."""
    draft.replace(
        SNAPSHOT, _partition_and_sort(wide_df), partition_by=[_PARTITION_COLUMN]
    )


def extend_snapshot(draft: Draft, wide_df: DataFrame) -> None:
    """Append the wide view rows of new measurements to the snapshot, if it exists."""
    if SNAPSHOT in draft:
        draft.append(SNAPSHOT, _partition_and_sort(wide_df))


def refresh_snapshot(store: TableStore, wide_df: DataFrame) -> None:
    """Overwrite the snapshot atomically. Readers see the previous version until the write completes."""
    with store.draft() as draft:
        write_snapshot(draft, wide_df)


def define_snapshot(store: TableStore, wide_df: DataFrame) -> None:
    """Create an empty snapshot with the wide view's schema, if it doesn't already exist."""
    if SNAPSHOT not in store:
        refresh_snapshot(store, wide_df.limit(0))


def read_snapshot(store: StoredTables, *waterbodies: str) -> DataFrame:
    """Read the snapshot as of its last refresh, optionally filtered to `waterbodies` with partition pruning."""
    snapshot_df = store.read(SNAPSHOT)
    if waterbodies:
        partitions = [_compute_partition(F.lit(name)) for name in waterbodies]
        snapshot_df = snapshot_df.filter(
            F.col(_PARTITION_COLUMN).isin(partitions)
            & F.col("wb_name").isin(*waterbodies)
        )
    return snapshot_df.drop(_PARTITION_COLUMN)
