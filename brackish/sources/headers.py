"""Read CSV files with arbitrary layouts, resolving columns by name from each file's header.

Each record is a row `(file_id, record_no, record, is_header)`, so a single large file can be processed in parallel.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.csv import split_fields_lenient, split_records, unquoted
from brackish.operators.costly import with_column_once
from brackish.scratch import materialize
from brackish.sources.multiline import read_with_headers
from brackish.sources.store import Draft, MultiTableRows

# Values that represent null in CSV exports, whether quoted or not.
NULL_VALUES = ("", "NA")


def field_value(field: Column) -> Column:
    """Return the unquoted field value, or null if it is one of `NULL_VALUES`."""
    return F.when(
        ~field.isin([*NULL_VALUES, *(f'"{value}"' for value in NULL_VALUES)]),
        unquoted(field),
    )


def records_from_contents(files: DataFrame) -> DataFrame:
    """Split whole files `(file_id, content)` into records. An unclosed quote makes the rest of the file one record."""
    records = files.toDF("file_id", "content").select(
        "file_id", F.posexplode(split_records(F.col("content")))
    )
    return records.selectExpr(
        "file_id",
        "bigint(pos + 1) AS record_no",
        "col AS record",
        "pos = 0 AS is_header",
    )


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Convert `(file_id, line_no, line)` rows to records, assuming one record per line."""
    first_lines = materialize(
        lines.groupBy("file_id").agg(F.min("line_no").alias("first_no")), "file-starts"
    )
    return lines.join(first_lines, "file_id").selectExpr(
        "file_id",
        "line_no AS record_no",
        "line AS record",
        "line_no = first_no AS is_header",
    )


def select_columns_by_header(
    records: DataFrame, aliases: Mapping[str, str], required: bool = True
) -> DataFrame:
    """Parse the data records from `read_with_headers` into `(file_id, record_no, fault, record, values)`.

    `aliases` maps header names to string fields of the `values` struct; duplicate headers resolve to the first match.
    `fault` is null for a valid record, 'missing_column' for every record of a file that lacks a `required` column,
    'quoting' for an unclosed quote, or 'field_count' if the record's field count differs from its header's.
    """
    parsed = with_column_once(records, "fields", split_fields_lenient(F.col("record")))
    indices = F.array(
        *(
            F.array_position(F.transform("fields", unquoted), name).cast("int") - 1
            for name in aliases
        )
    )
    layouts = parsed.filter("is_header AND NOT unclosed").select(
        "file_id", F.size("fields"), indices
    )
    data_rows = parsed.filter("NOT is_header OR unclosed").join(
        materialize(layouts.toDF("file_id", "n_fields", "places"), "layouts"),
        "file_id",
        "left",
    )
    error = (
        F.when(F.array_contains("places", -1) & F.lit(required), "missing_column")
        .when(F.col("unclosed"), "quoting")
        .when(F.size("fields") != F.col("n_fields"), "field_count")
    )
    values = (
        field_value(F.get("fields", F.get("places", i))).alias(name)
        for i, name in enumerate(aliases.values())
    )
    return data_rows.select(
        "file_id",
        "record_no",
        error.alias("fault"),
        "record",
        F.struct(*values).alias("values"),
    )


def load_by_header(
    draft: Draft, path: str, aliases: Mapping[str, str], table: str, reject_table: str
) -> DataFrame:
    """Overwrite `table` with the mapped columns of the CSV files under `path`, and `reject_table` with invalid records.

    Returns the loaded rows, with `file_id` and `record_no` as the first columns.
    """
    parsed = select_columns_by_header(
        materialize(read_with_headers(draft.spark, path), "records"), aliases
    )
    is_invalid = F.isnotnull("fault")
    key_cols = ["file_id", "record_no"]
    raw_record = F.when(is_invalid, F.col("record")).alias("record")
    table_no = is_invalid.cast("int").alias("table_no")
    rows = parsed.select(*key_cols, "values.*", "fault", raw_record, table_no)
    columns_by_table = {
        table: [*key_cols, *aliases.values()],
        reject_table: [*key_cols, "fault", "record"],
    }
    return draft.replace_routed(MultiTableRows(rows, columns_by_table))[table]
