"""Load delivered CSV files of readings, accepting or rejecting each file as a whole.

Input rows are `(file_id, line_no, line)`, so validation of a large file is distributed across tasks. Only the IDs
of rejected files are exchanged between tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.operators.joins import anti_join
from brackish.operators.records import (
    cast_fields,
    with_validation_error,
    with_field_texts,
)
from brackish.scratch import materialize
from brackish.sources.store import Draft
from brackish.sources.tables import READING_COLUMNS
from brackish.warehouse.layers import LOADED_FILES, REJECTED_LINES, SOURCE_READINGS

HEADER_LINE_NO = 1


def _drop_header_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") != HEADER_LINE_NO)


def _parse_field_texts(lines: DataFrame) -> DataFrame:
    return with_field_texts(_drop_header_lines(lines), "line", READING_COLUMNS)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return lines that fail validation, with their `fault` and, for invalid values, the `column_name`."""
    validated = with_validation_error(
        _parse_field_texts(lines), "line", READING_COLUMNS
    )
    return validated.filter(F.isnotnull("fault")).select(
        "file_id", "line_no", "fault", "column_name", "line"
    )


def build_error_report(lines: DataFrame, invalid_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with `lines_rejected`, the total number of data lines in their file."""
    line_counts = (
        _drop_header_lines(lines)
        .groupBy("file_id")
        .agg(F.count("*").alias("lines_rejected"))
    )
    return invalid_lines.join(materialize(line_counts, "file-sizes"), "file_id")


def filter_accepted_lines(lines: DataFrame, invalid_lines: DataFrame) -> DataFrame:
    """Return all lines from files that have no invalid lines."""
    return anti_join(lines, invalid_lines, "file_id")


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse the data lines of accepted files into `file_id`, `line_no` and the 13 typed source columns."""
    return _parse_field_texts(lines).select(
        "file_id", "line_no", *cast_fields(READING_COLUMNS)
    )


def get_file_ids(lines: DataFrame) -> DataFrame:
    """Return the distinct file IDs, cast to string to match the `LOADED_FILES` schema."""
    return lines.select("file_id").distinct().select(F.col("file_id").cast("string"))


def load_files(draft: Draft, lines: DataFrame) -> DataFrame:
    """Overwrite the source layer with the valid files, record the invalid lines, and return the loaded readings."""
    accepted = filter_accepted_lines(
        lines, draft.replace(REJECTED_LINES, bad_lines(lines))
    )
    draft.replace_all(
        {
            SOURCE_READINGS: parse_readings(accepted),
            LOADED_FILES: get_file_ids(accepted),
        }
    )
    return draft.read(SOURCE_READINGS)
