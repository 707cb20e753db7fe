"""Maintain a table with one current value per reading by upserting resent and recalibrated readings.

The string columns in a reading's key are many times larger than its timestamp and value. Stored readings are therefore
shuffled with a fingerprint in place of those columns, into enough partitions to aggregate or sort each in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.times import day_bucket
from brackish.operators.fingerprints import (
    FINGERPRINT_COLUMNS,
    replace_key_with_fingerprint,
    restore_key,
    with_fingerprint,
)
from brackish.operators.keys import keep_latest_per_key
from brackish.operators.sizes import fits_broadcast, estimate_partition_count
from brackish.scratch import materialize
from brackish.sources.keyed import KeyedTable
from brackish.sources.store import Draft, StoredTables, TableStore

_SERIES_KEY = ("waterbody", "station", "sensor", "depth", "variable", "units")
READING_KEY = (*_SERIES_KEY, "timestamp")
_HASHED_READING_KEY = [*FINGERPRINT_COLUMNS, "timestamp"]
# Each series is clustered into time buckets of this many days, which compress far better than scattered readings.
_RUN_DAYS = 14

CURRENT_VALUES = KeyedTable("corrected/current_values", READING_KEY)
NULL_KEY_READINGS = "rejected/unidentified_readings"
NULL_KEY_CORRECTIONS = "rejected/unidentified_corrections"
OUTCOMES = "reports/corrections"


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by key, keeping the maximum value. Rows with a null key column are dropped."""
    keyed_readings = readings.filter(filled(*READING_KEY)).select(*READING_KEY, "value")
    deduplicated = (
        replace_key_with_fingerprint(keyed_readings, _SERIES_KEY)
        .withColumn("run", day_bucket("timestamp", _RUN_DAYS))
        .repartition(
            estimate_partition_count(readings, readings.count()),
            *FINGERPRINT_COLUMNS,
            "run",
        )
        .groupBy(*_HASHED_READING_KEY, "run")
        .agg(F.max("value").alias("value"))
        .drop("run")
    )
    return restore_key(deduplicated, keyed_readings, _SERIES_KEY)


def _read_current_values(store: StoredTables, keys: DataFrame) -> tuple[DataFrame, int]:
    """Return a superset of the current values for `keys`, and the number of partitions needed to join the two.

    The table is only prefiltered by a broadcast join: on the reading keys if they fit, or else on their time buckets.
    A shuffle join would move the whole table, including its wide key columns.
    """
    if fits_broadcast(keys):
        return CURRENT_VALUES.read(store, keys=keys), estimate_partition_count(
            keys, 2 * keys.count()
        )
    current = CURRENT_VALUES.read(store)
    bucket_hash = F.xxhash64(*_SERIES_KEY, day_bucket("timestamp", _RUN_DAYS))
    if fits_broadcast(
        buckets := materialize(keys.select(bucket_hash.alias("run")).distinct(), "runs")
    ):
        current = current.join(
            F.broadcast(buckets), bucket_hash == F.col("run"), "left_semi"
        )
    return current, estimate_partition_count(
        keys, keys.count() + store.read(CURRENT_VALUES.name).count()
    )


def _join_current_values(
    incoming: DataFrame, current: DataFrame, how: str, n_partitions: int | None
) -> DataFrame:
    """Join incoming rows on the reading key to the current values, exposed as `old_value` and a `known` flag."""
    stored = current.select(
        *READING_KEY, F.col("value").alias("old_value"), F.lit(True).alias("known")
    )
    incoming, stored = with_fingerprint(
        incoming, _SERIES_KEY
    ), replace_key_with_fingerprint(stored.filter(filled(*_SERIES_KEY)), _SERIES_KEY)
    if n_partitions:
        incoming, stored = (
            df.repartition(n_partitions, *_HASHED_READING_KEY)
            for df in (incoming, stored)
        )
    # Force a sort-merge join: without the wide key columns, Spark could underestimate the stored side and broadcast it.
    return incoming.join(stored.hint("merge"), _HASHED_READING_KEY, how)


def store_current_values(store: TableStore, readings: DataFrame) -> None:
    """Initialise the current values table from source readings."""
    null_key_readings = readings.filter(~filled(*READING_KEY))
    with store.draft() as draft:
        draft.replace_all(
            {
                CURRENT_VALUES.name: _deduplicate_readings(readings),
                NULL_KEY_READINGS: null_key_readings,
            }
        )


def extend_current_values(draft: Draft, readings: DataFrame) -> None:
    """Insert newly loaded source readings into the table, if it exists. Existing keys keep their value."""
    if CURRENT_VALUES.name in draft:
        incoming = materialize(_deduplicate_readings(readings), "first-values")
        current, n_partitions = _read_current_values(draft, incoming)
        CURRENT_VALUES.upsert(
            draft,
            _join_current_values(incoming, current, "left_anti", n_partitions).select(
                incoming.columns
            ),
        )
        draft.append(NULL_KEY_READINGS, readings.filter(~filled(*READING_KEY)))


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest `value` for each reading key, as determined by `file_id` and then `line_no`."""
    keyed_corrections = corrections.filter(filled(*READING_KEY))
    return keep_latest_per_key(
        keyed_corrections, READING_KEY, ["file_id", "line_no"]
    ).select(*READING_KEY, "value")


def classify_corrections(
    current: DataFrame, latest: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Return the `old_value`, `new_value` and `outcome` for each row from `get_latest_corrections`."""
    outcome = (
        F.when(F.isnull("known"), "inserted")
        .when(F.equal_null("old_value", "value"), "unchanged")
        .otherwise("updated")
    )
    return _join_current_values(latest, current, "left", n_partitions).select(
        *READING_KEY,
        "old_value",
        F.col("value").alias("new_value"),
        outcome.alias("outcome"),
    )


def apply_corrections(store: TableStore, corrections: DataFrame) -> DataFrame:
    """Upsert loaded corrections into the current values table and return their outcomes.

    Only changed readings are written, and the stored table isn't shuffled as long as the batch of corrections is small.
    """
    latest = materialize(get_latest_corrections(corrections), "corrections")
    current, n_partitions = _read_current_values(store, latest)
    with store.draft() as draft:
        outcomes = draft.replace_all(
            {
                OUTCOMES: classify_corrections(current, latest, n_partitions),
                NULL_KEY_CORRECTIONS: corrections.filter(~filled(*READING_KEY)),
            }
        )[OUTCOMES]
        changes = outcomes.filter(F.col("outcome") != "unchanged")
        CURRENT_VALUES.upsert(
            draft, changes.select(*READING_KEY, F.col("new_value").alias("value"))
        )
    return outcomes
