"""Apply recalibrated values to the warehouse's measurements and the flags derived from them.

Dimension keys are resolved before the corrections are joined to the fact table, and only files containing changed rows
are rewritten. All writes are committed in one draft, so an interrupted run leaves the warehouse unchanged.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions.oxygen import HYPOXIA_LIMITS, LOW_OXYGEN_LIMITS, oxygen_at_most
from brackish.operators.integrity import Tables
from brackish.operators.joins import join_ancestors
from brackish.operators.keys import keep_latest_per_key
from brackish.scratch import materialize
from brackish.sources.store import Draft
from brackish.warehouse.alerts import append_rows, bloom_alert_rows, low_oxygen_rows
from brackish.warehouse.layers import destination, read_warehouse
from brackish.warehouse.model import KEYS, STATION_KEY
from brackish.warehouse.staging import build_sensor_readings

MEASUREMENT_KEY = [
    *STATION_KEY,
    "sns_id",
    "dpt_value_mt",
    "var_name",
    "u_name",
    "mes_timestamp",
]
UNMATCHED_CORRECTIONS = "rejected/unmatched_corrections"
CORRECTED_MEASUREMENTS = "reports/corrected_measurements"

# Flag table -> (oxygen limits, row builder, report column for the flag's change type).
_FLAG_SPECS = {
    "indicant": (LOW_OXYGEN_LIMITS, low_oxygen_rows, "indicator_change"),
    "alert": (HYPOXIA_LIMITS, bloom_alert_rows, "alert_change"),
}


def correct_warehouse(draft: Draft, delivered: DataFrame) -> DataFrame:
    """Update measurements to the latest value delivered for their `MEASUREMENT_KEY`, and return those that changed.

    Measurements and retained flags keep their IDs. Corrections with no match are written to `UNMATCHED_CORRECTIONS`.
    """
    corrections = build_sensor_readings(delivered, "file_id", "line_no").select(
        *MEASUREMENT_KEY, "mes_value", "file_id", "line_no"
    )
    latest = materialize(
        keep_latest_per_key(corrections, MEASUREMENT_KEY, ["file_id", "line_no"]),
        "corrections",
    )
    matched = materialize(_match_measurements(read_warehouse(draft), latest), "matched")
    changed = matched.filter("NOT old_value <=> mes_value").withColumns(
        {
            change_column: _classify_flag_change(limits)
            for limits, _, change_column in _FLAG_SPECS.values()
        }
    )

    _apply_column_changes(
        draft,
        "measurement",
        "mes_value",
        changed.selectExpr("mes_id", "mes_value", "true"),
    )
    for table, (_, build_flag_rows, change_column) in _FLAG_SPECS.items():
        # Append before deleting so that new flags can't reuse a deleted flag's ID.
        affected_flags = materialize(
            _find_affected_flags(
                draft.read(destination(table)), changed, change_column
            ),
            "outdated-flags",
        )
        append_rows(
            draft,
            table,
            build_flag_rows(changed.filter(F.col(change_column) == "raised")),
        )
        _apply_column_changes(draft, table, "ind_value_p", affected_flags)

    report = changed.selectExpr(
        *MEASUREMENT_KEY,
        "old_value",
        "mes_value AS new_value",
        "indicator_change",
        "alert_change"
    )
    return draft.replace_all(
        {
            CORRECTED_MEASUREMENTS: report,
            UNMATCHED_CORRECTIONS: latest.join(matched, MEASUREMENT_KEY, "left_anti"),
        }
    )[CORRECTED_MEASUREMENTS]


def _match_measurements(tables: Tables, corrections: DataFrame) -> DataFrame:
    """Join each correction to all matching measurements, adding their IDs, location and `old_value`."""
    keyed_corrections = (
        corrections.join(
            tables["variable"].withColumnRenamed("var_id", "var_id_fk"), "var_name"
        )
        .join(tables["unit"].withColumnRenamed("u_id", "u_id_fk"), "u_name")
        .join(tables["depth"].withColumnRenamed("dpt_id", "dpt_id_fk"), "dpt_value_mt")
        .withColumn("sns_id_fk", F.col("sns_id"))
    )
    deployment_locations = join_ancestors(tables, KEYS, "deployment").selectExpr(
        "dpl_id AS dpl_id_fk", "lc_id_fk", *STATION_KEY
    )
    return (
        tables["measurement"]
        .withColumnRenamed("mes_value", "old_value")
        .join(
            materialize(keyed_corrections, "keyed"),
            ["sns_id_fk", "var_id_fk", "u_id_fk", "dpt_id_fk", "mes_timestamp"],
        )
        .join(deployment_locations, ["dpl_id_fk", *STATION_KEY])
    )


def _classify_flag_change(limits: Mapping[str, float]) -> Column:
    was_flagged, is_flagged = (
        oxygen_at_most(limits, F.col("var_name"), F.col("u_name"), F.col(value_column))
        for value_column in ("old_value", "mes_value")
    )
    return (
        F.when(was_flagged & is_flagged, "revised")
        .when(was_flagged, "withdrawn")
        .when(is_flagged, "raised")
        .otherwise("none")
    )


def _find_affected_flags(
    flags: DataFrame, changed_measurements: DataFrame, change_column: str
) -> DataFrame:
    """Return `(ind_id, mes_value, stays)` for the existing flags of the changed measurements.

    Flags have no foreign key to their measurement, but those with the same location, unit, timestamp and value are
    interchangeable. Within each such group, flags and measurements are therefore matched one-to-one in ID order.
    """
    join_keys = ["lc_id_fk", "u_id_fk", "mes_timestamp", "old_value"]
    previously_flagged = changed_measurements.filter(
        F.col(change_column).isin("revised", "withdrawn")
    )
    existing_flags = flags.withColumnsRenamed(
        {"ind_timestamp": "mes_timestamp", "ind_value_p": "old_value"}
    )

    def with_row_number(df: DataFrame, order_column: str) -> DataFrame:
        return df.withColumn(
            "turn",
            F.row_number().over(Window.partitionBy(*join_keys).orderBy(order_column)),
        )

    candidates = with_row_number(
        existing_flags.join(previously_flagged, join_keys, "left_semi"), "ind_id"
    )
    pairs = candidates.join(
        with_row_number(previously_flagged, "mes_id"), [*join_keys, "turn"]
    )
    return pairs.select(
        "ind_id", "mes_value", (F.col(change_column) == "revised").alias("stays")
    )


def _apply_column_changes(
    draft: Draft, table: str, column: str, changes: DataFrame
) -> None:
    """Apply `(key, new_value, stays)` changes: update `column` where `stays` is true, and delete rows where it is false."""
    key_column = KEYS[table].primary
    changes = changes.toDF(key_column, "new_value", "stays")

    def apply_changes(df: DataFrame) -> DataFrame:
        retained = df.join(changes, key_column, "left").filter("stays IS NOT FALSE")
        return retained.withColumn(
            column, F.when(F.col("stays"), F.col("new_value")).otherwise(F.col(column))
        )

    draft.rewrite_files(destination(table), changes.select(key_column), apply_changes)
