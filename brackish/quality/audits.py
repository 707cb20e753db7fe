"""Data quality audits of the readings: validation errors, ambiguous keys, duplicates and row count reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.readings import format_sensor_label
from brackish.functions.times import reading_year
from brackish.operators.integrity import find_key_violations
from brackish.operators.profile import list_distinct_values
from brackish.operators.sets import union_labelled
from brackish.scratch import materialize
from brackish.warehouse.corrections import READING_KEY
from brackish.warehouse.model import STATION_KEY
from brackish.warehouse.staging import (
    DESCRIPTION_COLUMNS,
    LOOKUP_COLUMNS,
    is_faulty,
    reading_rules,
)

# Columns informally used as keys, each paired with the columns it should functionally determine.
CANDIDATE_KEYS = {
    "lease": (("ls_id",), STATION_KEY),
    "serial": (("sns_id",), ("m_name",)),
    "station_name": (("st_name",), ("wb_name",)),
    "position": (("lc_latitude", "lc_longitude"), STATION_KEY),
}


def summarize_validation_errors(quarantined: DataFrame) -> DataFrame:
    """Count quarantined rows and distinct invalid values per column and failure reason."""
    columns = dict.fromkeys(rule.column for rule in reading_rules())
    invalid_value = F.coalesce(
        *(
            F.when(F.col("column_name") == name, F.col(name).cast("string"))
            for name in columns
        )
    )
    return (
        quarantined.select(*columns, F.inline("faults"))
        .groupBy("column_name", "reason")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(invalid_value).alias("n_values"),
        )
    )


def find_ambiguous_keys(catalogue: DataFrame, comments: DataFrame) -> DataFrame:
    """Find candidate key values that map to multiple (`n`) entities, and duplicate or null comment IDs."""
    violations = {}
    for name, (key, dependent_cols) in CANDIDATE_KEYS.items():
        mappings = (
            catalogue.filter(filled(*key, *dependent_cols))
            .select(*key, *dependent_cols)
            .distinct()
        )
        key_value = F.concat_ws(",", *(F.col(column).cast("string") for column in key))
        violations[name] = find_key_violations(mappings, key).select(
            key_value.alias("key_value"), "n"
        )
    violations["comment_id"] = find_key_violations(comments, ["id"]).withColumnRenamed(
        "id", "key_value"
    )
    return union_labelled(violations, "key_name")


def reconcile_row_counts(readings: DataFrame) -> DataFrame:
    """Count, per waterbody, the source rows that reach the staged table, the fact table and the wide view.

    A row's outcome depends only on its description columns, so one scan groups by them and validates each group once.
    """
    is_staged = F.col("staged")
    is_complete = filled(*LOOKUP_COLUMNS)
    conditions = {
        "n_source": F.lit(True),
        "n_quarantined": ~is_staged,
        "n_staged": is_staged,
        "n_lost": is_staged & ~is_complete,
        "n_facts": is_staged & is_complete,
        "n_wide": is_staged & is_complete & filled("sensor"),
    }
    return (
        readings.groupBy(*DESCRIPTION_COLUMNS)
        .count()
        .withColumn("staged", ~is_faulty())
        .groupBy("waterbody")
        .agg(
            *(
                F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def compare_sensor_labels(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compare source sensor labels with those built from stored models and serials, reporting where each is found."""
    source_labels = (
        readings.filter(filled("sensor"))
        .groupBy(F.col("sensor").alias("label"))
        .count()
    )
    warehouse_labels = sensors.select(
        format_sensor_label(F.col("m_name"), F.col("sns_id")).alias("label"), "sns_id"
    )
    found_in = (
        F.when(F.isnull("sns_id"), "source")
        .when(F.isnull("count"), "warehouse")
        .otherwise("both")
    )
    return source_labels.join(warehouse_labels, "label", "full").select(
        "label", found_in.alias("found_in"), F.zeroifnull("count").alias("n_rows")
    )


def list_source_values(readings: DataFrame) -> DataFrame:
    """List the distinct station-lease pairs, positions, sensor labels and years, as they appear in the raw source."""
    return list_distinct_values(
        readings,
        {
            "station_lease": [F.col("station"), F.col("lease")],
            "position": [F.col("latitude"), F.col("longitude")],
            "sensor": [F.col("sensor")],
            "year": [reading_year("timestamp")],
        },
    )


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find readings with duplicate keys. `n_values` above one means the duplicates have conflicting values.

    A first pass counts key hashes, so only the few rows with a repeated hash are grouped by the full key.
    """
    hashed = readings.filter(filled(*READING_KEY)).withColumn(
        "hash", F.xxhash64(*READING_KEY)
    )
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter("count > 1").select("hash"),
        "recurring-hashes",
    )
    return (
        hashed.join(duplicate_hashes, "hash", "left_semi")
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(F.col("n_rows") > 1)
    )
