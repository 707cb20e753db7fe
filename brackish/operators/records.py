"""Schema validation and type casting for CSV records. A schema maps column names to Spark types."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.csv import (
    fails_to_convert,
    unquote_field,
    is_well_quoted,
    split_fields,
)
from brackish.functions.reuse import built_once
from brackish.operators.costly import with_column_once


@built_once
def _extract_field_text(index: int, missing: tuple[str, ...]) -> Column:
    field = F.get("fields", index)
    null_markers = [
        variant for marker in missing for variant in (marker, f'"{marker}"')
    ]
    return (
        F.when(~field.isin(null_markers), unquote_field(field))
        if missing
        else unquote_field(field)
    )


def with_field_texts(
    df: DataFrame,
    record_col: str,
    schema: Mapping[str, str],
    missing: tuple[str, ...] = (),
) -> DataFrame:
    """Add a `fields` array and one string column per schema field. Values listed in `missing` become null."""
    split_df = with_column_once(df, "fields", split_fields(F.col(record_col)))
    return split_df.withColumns(
        {name: _extract_field_text(index, missing) for index, name in enumerate(schema)}
    )


def with_validation_error(
    parsed_df: DataFrame, record_col: str, schema: Mapping[str, str]
) -> DataFrame:
    """Add `fault` and `column_name` to the output of `with_field_texts`. Both are null for valid records.

    `fault` is the first failed check among 'quoting', 'field_count' and 'value'. For 'value', `column_name` is the
    leftmost column whose value can't be cast to, or doesn't fit, its declared type.
    """
    error = F.when(
        ~is_well_quoted(F.col(record_col), F.col("fields")), F.lit(["quoting"])
    )
    error = error.when(F.size("fields") != len(schema), F.lit(["field_count"]))
    for name, data_type in schema.items():
        if data_type != "string":
            error = error.when(
                fails_to_convert(F.col(name), data_type), F.lit(["value", name])
            )
    validated_df = with_column_once(parsed_df, "_verdict", error)
    return validated_df.withColumns(
        {"fault": F.get("_verdict", 0), "column_name": F.get("_verdict", 1)}
    ).drop("_verdict")


def cast_fields(schema: Mapping[str, str]) -> list[Column]:
    """Return expressions that cast the string fields of valid records to their declared types."""
    return [
        F.col(name).try_cast(data_type).alias(name)
        for name, data_type in schema.items()
    ]
