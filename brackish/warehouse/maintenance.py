"""Apply warehouse maintenance requests: delete waterbodies, stations and sensors, and update serial numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.operators.graphs import resolve_chains
from brackish.operators.integrity import (
    Tables,
    cascade_delete,
    cascade_rekey,
    require_integrity,
)
from brackish.operators.joins import join_ancestors
from brackish.operators.profile import reconcile_counts
from brackish.scratch import materialize
from brackish.sources.store import Draft
from brackish.warehouse.layers import qualify_destination_names, read_warehouse
from brackish.warehouse.model import KEYS, STATION_KEY

REJECTED_REKEYS = "reports/refused_rekeys"


def _filter_requests(edits: DataFrame, request_type: str) -> DataFrame:
    return edits.filter(F.col("request") == request_type)


def find_deletion_targets(tables: Tables, edits: DataFrame) -> dict[str, DataFrame]:
    """Return the waterbodies, stations and sensors to delete. Unknown and null targets match nothing."""
    requests = edits.withColumnsRenamed(
        {"waterbody": "wb_name", "station": "st_name", "serial_no": "sns_id"}
    )
    join_keys_by_table = {
        "waterbody": ["wb_name"],
        "station": list(STATION_KEY),
        "sensor": ["sns_id"],
    }
    return {
        table: join_ancestors(tables, KEYS, table).join(
            _filter_requests(requests, f"delete_{table}"), join_keys, "left_semi"
        )
        for table, join_keys in join_keys_by_table.items()
    }


def apply_deletions(draft: Draft, edits: DataFrame) -> DataFrame:
    """Cascade-delete the requested rows and return each table's row counts: before, deleted and after."""
    before = read_warehouse(draft)
    draft.replace_all(
        qualify_destination_names(
            cascade_delete(before, KEYS, find_deletion_targets(before, edits))
        )
    )
    after = read_warehouse(draft)
    require_integrity(after, KEYS)
    return reconcile_counts(before, after).selectExpr(
        "table_name", "n_before", "n_before - n_after AS n_deleted", "n_after"
    )


def get_latest_rekeys(edits: DataFrame) -> DataFrame:
    """Return the `new_serial_no` and `edit_id` of the latest complete rekey request for each `serial_no`."""
    return (
        _filter_requests(edits, "rekey_sensor")
        .filter(filled("serial_no", "new_serial_no"))
        .groupBy("serial_no")
        .agg(
            F.max_by("new_serial_no", "edit_id").alias("new_serial_no"),
            F.max("edit_id").alias("edit_id"),
        )
    )


def validate_rekeys(sensors: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the latest request per existing sensor, with a `refusal` reason if its new serial wouldn't be unique."""
    requests = get_latest_rekeys(edits).join(
        sensors.select(F.col("sns_id").alias("serial_no")), "serial_no", "left_semi"
    )
    target_uniqueness = (
        requests.groupBy("new_serial_no")
        .agg(
            F.min("serial_no").alias("serial_no"),
            (F.count("*") == 1).alias("sole_claim"),
        )
        .drop("new_serial_no")
    )
    existing_serials = sensors.select(
        F.col("sns_id").alias("new_serial_no"), F.lit(True).alias("in_use")
    )
    rejection_reason = (
        F.when(F.col("in_use"), "serial_in_use")
        .when(F.col("sole_claim"), None)
        .otherwise("serial_contested")
    )
    return (
        requests.join(existing_serials, "new_serial_no", "left")
        .join(target_uniqueness, "serial_no", "left")
        .select(
            "edit_id", "serial_no", "new_serial_no", rejection_reason.alias("refusal")
        )
    )


def apply_rekeys(draft: Draft, edits: DataFrame) -> DataFrame:
    """Update sensor serial numbers, cascade the changes to measurements, and record the rejected requests.

    Returns one row per sensor with its old and new serial numbers, the outcome, and its resulting measurement count.
    """
    before = read_warehouse(draft)
    requests = materialize(validate_rekeys(before["sensor"], edits), "rekeys")
    is_accepted = F.isnull("refusal")
    key_changes = requests.filter(is_accepted).selectExpr(
        "serial_no AS old_key", "new_serial_no AS new_key"
    )
    rekeyed_tables = qualify_destination_names(
        cascade_rekey(before, KEYS, "sensor", key_changes)
    )
    draft.replace_all(
        {**rekeyed_tables, REJECTED_REKEYS: requests.filter(~is_accepted)}
    )
    after = read_warehouse(draft)
    require_integrity(after, KEYS)

    outcomes = (
        before["sensor"]
        .join(requests, F.col("sns_id") == F.col("serial_no"), "left")
        .select(
            F.col("sns_id").alias("old_sns_id"),
            F.coalesce(F.when(is_accepted, F.col("new_serial_no")), "sns_id").alias(
                "sns_id"
            ),
            F.when(F.isnull("serial_no"), "untouched")
            .when(is_accepted, "rekeyed")
            .otherwise("refused")
            .alias("outcome"),
        )
    )
    counts = after["measurement"].groupBy(F.col("sns_id_fk").alias("sns_id")).count()
    return outcomes.join(counts, "sns_id", "left").select(
        "old_sns_id", "sns_id", "outcome", F.zeroifnull("count").alias("n_measurements")
    )


def resolve_final_serials(edits: DataFrame) -> DataFrame:
    """Return the final serial number and length of each rekey chain, flagging chains that lead to a cycle."""
    resolved_chains = resolve_chains(
        get_latest_rekeys(edits).select("serial_no", "new_serial_no")
    )
    return resolved_chains.toDF("serial_no", "final_serial_no", "n_changes", "endless")
