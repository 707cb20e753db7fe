"""Cleanse source readings: split compound columns and quarantine rows that fail validation."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import any_of, filled, null_sentinel
from brackish.functions.readings import (
    is_lease_number,
    is_period,
    is_sensor_label,
    longer_than,
    split_period,
    split_sensor,
)
from brackish.functions.reuse import built_once
from brackish.operators.costly import filter_without_pushdown
from brackish.operators.sizes import fits_broadcast
from brackish.parallel import run_in_parallel
from brackish.scratch import materialize
from brackish.sources.store import Draft, MultiTableRows, TableStore
from brackish.sources.tables import READING_COLUMNS
from brackish.warehouse.layers import QUARANTINE, STAGED_READINGS

# Maximum lengths of the warehouse's text columns, in code points.
MAX_TEXT_LENGTHS = {
    "waterbody": 250,
    "station": 250,
    "units": 250,
    "variable": 150,
    "mooring": 50,
}
MAX_MODEL_NAME_LENGTH = 250

COORDINATE_TYPE = "decimal(8,5)"
MEASURE_TYPE = "decimal(8,2)"

# A reading's value and timestamp columns, and the expressions that map them to the warehouse schema.
OBSERVATION_COLUMNS = {name: READING_COLUMNS[name] for name in ("value", "timestamp")}
OBSERVATION_EXPRS = (
    f"cast(value AS {MEASURE_TYPE}) AS mes_value",
    "timestamp AS mes_timestamp",
)
# The remaining source columns, which describe where, how and what a sensor measured. Only these are validated.
DESCRIPTION_COLUMNS = tuple(
    name for name in READING_COLUMNS if name not in OBSERVATION_COLUMNS
)
# Description columns that must be non-null for a valid row to be loaded as a measurement.
LOOKUP_COLUMNS = tuple(
    name for name in DESCRIPTION_COLUMNS if name not in ("lease", "sensor")
)


class ValidationRule(NamedTuple):
    """A data quality check on one source column. `offends` is the condition that identifies an invalid value."""

    column: str
    reason: str
    offends: Column

    def broken(self) -> Column:
        """Return whether a source row violates this rule. Null values always pass."""
        return F.isnotnull(self.column) & self.offends

    @property
    def flag(self) -> str:
        """The name of the flag column that holds the result of `broken`."""
        return f"_{self.column}_{self.reason}"

    def flagged(self) -> Column:
        """Return whether a row is flagged as violating this rule; never null."""
        return F.col(self.flag).eqNullSafe(True)


@built_once
def reading_rules() -> list[ValidationRule]:
    """Return the validation rules that a source row must pass to be staged."""
    sensor, lease = F.col("sensor"), F.col("lease")
    model, _ = split_sensor(sensor)
    numeric_types = {
        "latitude": COORDINATE_TYPE,
        "longitude": COORDINATE_TYPE,
        "depth": MEASURE_TYPE,
    }
    return [
        *(
            ValidationRule(name, "too_long", longer_than(F.col(name), limit))
            for name, limit in MAX_TEXT_LENGTHS.items()
        ),
        ValidationRule(
            "sensor",
            "too_long",
            longer_than(sensor, MAX_MODEL_NAME_LENGTH)
            & longer_than(model, MAX_MODEL_NAME_LENGTH),
        ),
        *(
            ValidationRule(
                name, "out_of_range", F.col(name).try_cast(data_type).isNull()
            )
            for name, data_type in numeric_types.items()
        ),
        ValidationRule("lease", "malformed", (lease != "NA") & ~is_lease_number(lease)),
        ValidationRule(
            "deployment_period", "malformed", ~is_period(F.col("deployment_period"))
        ),
        ValidationRule("sensor", "malformed", ~is_sensor_label(sensor)),
    ]


@built_once
def is_faulty() -> Column:
    """Return whether a source row violates any validation rule; never null."""
    return any_of(rule.broken() for rule in reading_rules())


@built_once
def _collect_violations(broken: Callable[[ValidationRule], Column]) -> Column:
    violations = (
        F.when(
            broken(rule),
            F.expr(
                f"struct('{rule.column}' AS column_name, '{rule.reason}' AS reason)"
            ),
        )
        for rule in reading_rules()
    )
    # Avoid `array_compact`: it has no codegen support, which would slow down every other column in the projection.
    return F.array_except(F.array(*violations), F.array(F.lit(None)))


@built_once
def _split_compound_columns() -> dict[str, dict[str, Column]]:
    """Map each compound source column to the staged columns parsed from it."""
    start, end = split_period(F.col("deployment_period"))
    model, serial = split_sensor(F.col("sensor"))
    return {
        "deployment_period": {"deployment_start": start, "deployment_end": end},
        "sensor": {"sns_id": serial, "sns_name": model},
    }


@built_once
def _build_staged_columns() -> list[Column | str]:
    parsed_columns = {
        column: [expr.alias(name) for name, expr in exprs.items()]
        for column, exprs in _split_compound_columns().items()
    }
    return [
        "waterbody",
        "station",
        null_sentinel(F.col("lease")).alias("lease"),
        "latitude",
        "longitude",
        *parsed_columns["deployment_period"],
        "timestamp",
        *parsed_columns["sensor"],
        "depth",
        "variable",
        "value",
        "units",
        "mooring",
    ]


def stage(readings: DataFrame, *carried: str) -> DataFrame:
    """Return valid rows with the 15 staged columns plus any `carried` columns. Duplicates and nulls are kept."""
    return filter_without_pushdown(readings, ~is_faulty()).select(
        *_build_staged_columns(), *carried
    )


def get_quarantined_rows(readings: DataFrame) -> DataFrame:
    """Return the rows that `stage` rejects, unchanged, with every violation in `faults` as `(column_name, reason)`."""
    return readings.filter(is_faulty()).withColumn(
        "faults", _collect_violations(ValidationRule.broken)
    )


def _parse_compound_column(df: DataFrame, column: str) -> DataFrame:
    """Add a compound column's violation flags and its parsed columns, which are null if the value is invalid."""
    flags = {
        rule.flag: rule.broken() for rule in reading_rules() if rule.column == column
    }
    is_valid = ~any_of(map(F.col, flags))
    parsed_columns = {
        name: F.when(is_valid, expr)
        for name, expr in _split_compound_columns()[column].items()
    }
    return df.withColumns(flags).withColumns(parsed_columns)


def build_label_lookups(readings: DataFrame) -> dict[str, DataFrame]:
    """Validate and parse each compound column's distinct values into a lookup. Omit lookups too large to broadcast."""
    lookups = {
        column: _parse_compound_column(readings.select(column).distinct(), column)
        for column in _split_compound_columns()
    }
    materialized_dfs = run_in_parallel(
        readings.sparkSession,
        [partial(materialize, df, column) for column, df in lookups.items()],
    )
    return {
        column: df
        for column, df in zip(lookups, materialized_dfs)
        if fits_broadcast(df)
    }


def build_transformed_layer(
    readings: DataFrame, lookups: Mapping[str, DataFrame] | None = None
) -> MultiTableRows:
    """Build the outputs of `stage` and `get_quarantined_rows` in a single scan, validating each row once.

    `lookups` is the result of `build_label_lookups` for these readings. The columns it covers are resolved with a
    broadcast join instead of being parsed row by row.
    """
    df = readings
    rules = reading_rules()
    compound_columns = _split_compound_columns()
    lookups = lookups or {}
    for column in compound_columns:
        df = (
            df.join(F.broadcast(lookups[column]), column, "left")
            if column in lookups
            else _parse_compound_column(df, column)
        )
    flagged_df = df.withColumns(
        {
            rule.flag: rule.broken()
            for rule in rules
            if rule.column not in compound_columns
        }
    )
    flagged_df = flagged_df.withColumn(
        "_faulty", any_of(rule.flagged() for rule in rules)
    )
    is_invalid = F.col("_faulty")
    lease = F.col("lease")
    output_exprs = {
        # Both tables' files contain every column, but only the quarantine table reads the raw compound columns.
        **{column: F.when(is_invalid, F.col(column)) for column in compound_columns},
        "lease": F.when(is_invalid, lease).otherwise(null_sentinel(lease)),
        "faults": F.when(is_invalid, _collect_violations(ValidationRule.flagged)),
        "table_no": is_invalid.cast("int"),
    }
    columns_by_table = {
        STAGED_READINGS: readings.select(_build_staged_columns()).columns,
        QUARANTINE: [*readings.columns, "faults"],
    }
    return MultiTableRows(
        flagged_df.withColumns(output_exprs).drop(
            "_faulty", *(rule.flag for rule in rules)
        ),
        columns_by_table,
    )


def write_transformed(draft: Draft, readings: DataFrame) -> None:
    """Overwrite the transformed layer from stored readings, parsing each distinct period and sensor label once."""
    draft.replace_routed(
        build_transformed_layer(readings, build_label_lookups(readings))
    )


def materialize_staged_readings(store: TableStore, readings: DataFrame) -> DataFrame:
    """Overwrite the transformed layer from stored readings and return its staged rows."""
    with store.draft() as draft:
        write_transformed(draft, readings)
    return store.read(STAGED_READINGS)


def in_warehouse_terms(staged: DataFrame, *carried: str) -> DataFrame:
    """Rename and cast staged columns to the warehouse schema, rounding depth and value to two decimal places."""
    return staged.selectExpr(
        "waterbody AS wb_name",
        "station AS st_name",
        "try_cast(lease AS bigint) AS ls_id",
        f"try_cast(latitude AS {COORDINATE_TYPE}) AS lc_latitude",
        f"try_cast(longitude AS {COORDINATE_TYPE}) AS lc_longitude",
        "mooring AS mo_type",
        "deployment_start AS dpl_start_date",
        "deployment_end AS dpl_end_date",
        "sns_id",
        "sns_name AS m_name",
        f"try_cast(depth AS {MEASURE_TYPE}) AS dpt_value_mt",
        "variable AS var_name",
        "units AS u_name",
        *OBSERVATION_EXPRS,
        *carried,
    )


def sound_rows(readings: DataFrame, *carried: str) -> DataFrame:
    """Stage source readings and convert them to the warehouse schema, without writing anything."""
    return in_warehouse_terms(stage(readings, *carried), *carried)


def build_sensor_readings(readings: DataFrame, *carried: str) -> DataFrame:
    """Build the warehouse's wide view, without `m_name`, directly from source readings.

    Normalizing and joining back only changes the model name, so an analysis that doesn't need it can skip both
    steps and have its filters pushed down to the scan.
    """
    return sound_rows(
        readings.filter(filled(*LOOKUP_COLUMNS, "sensor")), *carried
    ).drop("ls_id", "m_name")


def deduplicate_descriptions(readings: DataFrame) -> DataFrame:
    """Aggregate source or staged rows to one per description, with `n_readings` and a null value and timestamp."""
    counts_df = readings.groupBy(readings.drop(*OBSERVATION_COLUMNS).columns).agg(
        F.count("*").alias("n_readings")
    )
    return counts_df.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in OBSERVATION_COLUMNS.items()
        }
    )


def get_valid_descriptions(readings: DataFrame) -> DataFrame:
    """Return `sound_rows` without value and timestamp, validating once per description rather than per reading."""
    return sound_rows(deduplicate_descriptions(readings.select(*READING_COLUMNS))).drop(
        "mes_value", "mes_timestamp"
    )
