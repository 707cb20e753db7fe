"""Load forum comments from CSV exports with multiline quoted fields. A malformed record does not affect others."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.operators.records import (
    cast_fields,
    with_validation_error,
    with_field_texts,
)
from brackish.operators.sizes import repartition_if_small
from brackish.sources.headers import NULL_VALUES, load_by_header, records_from_contents
from brackish.sources.multiline import read_csv_records
from brackish.sources.store import Draft, MultiTableRows

# The second column is named 'community.name' in the CSV header.
EXPORT_COLUMNS = {
    "id": "string",
    "community": "string",
    "created_utc": "bigint",
    "body": "string",
    "votes": "bigint",
}
# Maps CSV headers to the column names required by the text jobs.
COMMENT_HEADERS = {"id": "id", "community.name": "community", "body": "body"}

COMMENTS = "source/comments"
REJECTED_RECORDS = "rejected/comment_records"


def read_export_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read non-header records as `(export_id, record_no, record, unclosed)`. Supports files of any size."""
    return read_csv_records(spark, export_dir).withColumnRenamed("file_id", "export_id")


def parse_export_records(exports: DataFrame) -> DataFrame:
    """Split a table of whole files `(export_id, content)` into records with the `read_export_files` schema.

    After an unclosed quote, the rest of the file becomes one record, which fails validation without the `unclosed` flag.
    """
    records = records_from_contents(exports.select("export_id", "content")).filter(
        "NOT is_header"
    )
    records = records.selectExpr(
        "file_id AS export_id", "record_no", "record", "false AS unclosed"
    )
    return repartition_if_small(records, "export_id", "record_no")


def load_exports(draft: Draft, records: DataFrame) -> DataFrame:
    """Overwrite the comments table with valid records, quarantine invalid ones, and return the comments."""
    validated = with_validation_error(
        with_field_texts(records, "record", EXPORT_COLUMNS, NULL_VALUES),
        "record",
        EXPORT_COLUMNS,
    )
    parsed = validated.withColumn(
        "fault", F.when(F.col("unclosed"), "quoting").otherwise(F.col("fault"))
    )
    is_invalid = F.isnotnull("fault")
    key_cols = ["export_id", "record_no"]
    rejected_record = F.when(is_invalid, F.col("record")).alias("record")
    table_no = is_invalid.cast("int").alias("table_no")
    routed_rows = parsed.select(
        *key_cols, *cast_fields(EXPORT_COLUMNS), "fault", rejected_record, table_no
    )
    columns_by_table = {
        COMMENTS: [*key_cols, *EXPORT_COLUMNS],
        REJECTED_RECORDS: [*key_cols, "fault", "record"],
    }
    return draft.replace_routed(MultiTableRows(routed_rows, columns_by_table))[COMMENTS]


def load_exports_by_header(draft: Draft, export_dir: str) -> DataFrame:
    """Load comments like `load_exports`, from files of any column layout whose headers include `COMMENT_HEADERS`."""
    return load_by_header(
        draft, export_dir, COMMENT_HEADERS, COMMENTS, REJECTED_RECORDS
    )


def with_export_row_number(comments: DataFrame) -> DataFrame:
    """Combine the first two columns of loaded comments (file id, record number) into the `row_no` sort key."""
    return comments.select(
        F.struct(*comments.columns[:2]).alias("row_no"), *comments.columns[2:]
    )
