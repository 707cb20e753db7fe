"""Low-oxygen indicators and algae-bloom alerts. An alert is an indicator with an extra column; both share an ID sequence."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.oxygen import (
    BLOOM_ALERT,
    HYPOXIA_LIMITS,
    LOW_OXYGEN_LIMITS,
    measurement_at_most,
)
from brackish.operators.integrity import Tables
from brackish.operators.joins import join_ancestors
from brackish.operators.keys import assign_keys, get_max_key
from brackish.operators.sets import conform_to_schema
from brackish.parallel import run_in_parallel
from brackish.scratch import materialize
from brackish.sources.store import Draft
from brackish.warehouse.layers import (
    append_with_surrogate_keys,
    destination,
    record_last_id,
)
from brackish.warehouse.model import KEYS, LOCATION

LOW_OXYGEN = "below avg DO"
HYPOXIA = "hypoxia"


def enrich_measurements(tables: Tables) -> DataFrame:
    """Return the measurements that have a sensor, enriched with variable name, unit name and location ID.

    The two small dimensions are joined first, so a filter on their names reduces the rows before the deployment join.
    """
    return (
        tables["measurement"]
        .filter(filled("sns_id_fk"))
        .join(tables["variable"], F.col("var_id_fk") == F.col("var_id"))
        .join(tables["unit"], F.col("u_id_fk") == F.col("u_id"))
        .join(tables["deployment"], F.col("dpl_id_fk") == F.col("dpl_id"))
    )


def build_indicator_rows(
    located: DataFrame, condition: Column, ind_type: str
) -> DataFrame:
    """Build an indicator, without an ID, for each matching denormalised row. Requires `lc_id_fk` and `u_id_fk`."""
    return located.filter(condition).select(
        *KEYS["indicant"].foreign,
        F.lit(ind_type).alias("ind_type"),
        F.col("mes_value").alias("ind_value_p"),
        F.col("mes_timestamp").alias("ind_timestamp"),
    )


def low_oxygen_rows(
    located: DataFrame, limits: Mapping[str, float] = LOW_OXYGEN_LIMITS
) -> DataFrame:
    """Build an indicator, without an ID, for each oxygen reading at or below the threshold for its unit."""
    return build_indicator_rows(located, measurement_at_most(limits), LOW_OXYGEN)


def bloom_alert_rows(
    located: DataFrame, limits: Mapping[str, float] = HYPOXIA_LIMITS
) -> DataFrame:
    """Build an alert, without an ID, for each hypoxic reading."""
    return build_indicator_rows(
        located, measurement_at_most(limits), HYPOXIA
    ).withColumn("al_type", F.lit(BLOOM_ALERT))


def write_indicators(
    draft: Draft, located: DataFrame, limits: Mapping[str, float] = LOW_OXYGEN_LIMITS
) -> DataFrame:
    """Replace the indicator table with one row per low-oxygen reading, assigning IDs from 1."""
    record_last_id(draft, "ind_id", None)
    return draft.replace(
        destination("indicant"), assign_keys(low_oxygen_rows(located, limits), "ind_id")
    )


def write_flags(
    draft: Draft,
    located: DataFrame,
    indicator_limits: Mapping[str, float] = LOW_OXYGEN_LIMITS,
    alert_limits: Mapping[str, float] = HYPOXIA_LIMITS,
) -> None:
    """Replace the indicator and alert tables. Each hypoxic reading gets an alert, with IDs following the indicators'.

    A single scan selects the small subset of readings that either table needs.
    """
    flagged = located.filter(
        measurement_at_most(indicator_limits) | measurement_at_most(alert_limits)
    )
    required_columns = (
        *KEYS["indicant"].foreign,
        "var_name",
        "u_name",
        "mes_value",
        "mes_timestamp",
    )
    flagged = materialize(flagged.select(*required_columns), "flagged")
    indicators, alerts = run_in_parallel(
        draft.spark,
        [
            lambda: write_indicators(draft, flagged, indicator_limits),
            lambda: assign_keys(bloom_alert_rows(flagged, alert_limits), "ind_id"),
        ],
    )
    alert_id = F.col("ind_id") + get_max_key(indicators, "ind_id")
    draft.replace(destination("alert"), alerts.withColumn("ind_id", alert_id))


def append_rows(draft: Draft, table: str, batch: DataFrame) -> DataFrame:
    """Append rows to the stored 'indicant' or 'alert' table, matching columns by name and casting to its schema.

    The rows get IDs above those of all stored indicators and alerts. If the batch has no `ind_timestamp` column, it
    defaults to the load time. Returns the appended rows.
    """
    schema = draft.read(destination(table)).drop("ind_id").schema
    return append_with_surrogate_keys(
        draft,
        table,
        conform_to_schema(batch, schema, {"ind_timestamp": F.localtimestamp()}),
    )


def append_flags(draft: Draft, located: DataFrame) -> dict[str, DataFrame]:
    """Append indicators and alerts for new readings and return the appended rows by table."""
    rows_by_table = {
        "indicant": low_oxygen_rows(located),
        "alert": bloom_alert_rows(located),
    }
    return {table: append_rows(draft, table, df) for table, df in rows_by_table.items()}


def with_location_and_unit(flags: DataFrame, tables: Tables) -> DataFrame:
    """Resolve the location and unit foreign keys of indicators or alerts to names and coordinates."""
    attributes_by_fk = {"lc_id_fk": LOCATION, "u_id_fk": ("u_name",)}
    columns = [
        name
        for column in flags.columns
        for name in attributes_by_fk.get(column, (column,))
    ]
    return join_ancestors({**tables, "indicant": flags}, KEYS, "indicant").select(
        columns
    )


def indicator_totals(indicators: DataFrame) -> DataFrame:
    """Return control totals (rows, IDs, timestamps and values) per waterbody and unit for validating an append."""
    return indicators.groupBy("wb_name", "u_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("ind_id").alias("n_ids"),
        F.count("ind_timestamp").alias("n_timed"),
        F.count_distinct("ind_timestamp").alias("n_times"),
        F.sum(F.col("ind_value_p").cast("decimal(18,2)")).alias("value_sum"),
    )
