"""Named data quality and profiling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.functions.times import reading_year
from brackish.operators.profile import profile_tables
from brackish.operators.sets import union_labelled
from brackish.operators.sizes import repartition_if_small
from brackish.parallel import run_in_parallel
from brackish.quality import audits, estimates
from brackish.quality.references import check_references
from brackish.scratch import materialize
from brackish.sources.headers import records_from_contents, records_from_lines
from brackish.sources.inference import infer_schemas
from brackish.sources.store import TableStore
from brackish.sources.tables import read_table
from brackish.warehouse.batch import Batch
from brackish.warehouse.deliveries import (
    filter_accepted_lines,
    bad_lines,
    parse_readings,
)
from brackish.warehouse.dimensions import sensor_models
from brackish.warehouse.layers import QUARANTINE
from brackish.warehouse.staging import get_quarantined_rows, get_valid_descriptions


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def reading_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine readings that fail warehouse validation and return error counts by column and reason."""
    return audits.summarize_validation_errors(
        TableStore.fresh(spark).save(
            QUARANTINE, get_quarantined_rows(_read_readings(spark, data_dir))
        )
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leases, serials, station names, positions and comment ids that would cause fan-out as join keys."""
    catalogue = materialize(
        get_valid_descriptions(_read_readings(spark, data_dir)), "catalogue"
    )
    return audits.find_ambiguous_keys(
        catalogue, read_table(spark, data_dir, "forum_comments")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count the incoming rows that have no parent in the stored readings."""

    def build_incoming_batch() -> Batch:
        lines = repartition_if_small(
            read_table(spark, data_dir, "reading_lines"), "file_id", "line_no"
        )
        accepted = filter_accepted_lines(
            lines, materialize(bad_lines(lines), "bad-lines")
        )
        return Batch.from_source(materialize(parse_readings(accepted), "delivered"))

    incoming_batch, stored_batch = run_in_parallel(
        spark,
        [
            build_incoming_batch,
            lambda: Batch.from_source(_read_readings(spark, data_dir)),
        ],
    )
    return check_references(
        TableStore.fresh(spark), incoming_batch, stored_batch.catalogue
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source row counts with load outcomes for each waterbody."""
    return audits.reconcile_row_counts(_read_readings(spark, data_dir))


def sensor_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which sensor labels round-trip when parsed into model and serial and then rebuilt."""
    readings = _read_readings(spark, data_dir)
    return audits.compare_sensor_labels(
        readings, sensor_models(get_valid_descriptions(readings))
    )


def distinct_source_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct source values for validating the dimension tables."""
    return audits.list_source_values(_read_readings(spark, data_dir))


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings and report whether their values match."""
    return audits.find_duplicate_readings(_read_readings(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column types and completeness for the four raw input tables."""
    table_names = ("readings", "forum_comments", "microblog_posts", "roster_lines")
    return profile_tables(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each forum export and each incoming readings file."""
    records_by_source = {
        "forum": records_from_contents(
            repartition_if_small(
                read_table(spark, data_dir, "comment_exports"), "export_id"
            )
        ),
        "readings": records_from_lines(read_table(spark, data_dir, "reading_lines")),
    }
    return union_labelled(
        {
            source: infer_schemas(records)
            for source, records in records_by_source.items()
        },
        "source",
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles per waterbody for evaluating the alert thresholds."""
    return estimates.estimate_quantiles(_read_readings(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each source column, by year and overall."""
    year = F.coalesce(reading_year("timestamp").cast("string"), F.lit("unknown"))
    return estimates.estimate_distinct_counts(_read_readings(spark, data_dir), year)
