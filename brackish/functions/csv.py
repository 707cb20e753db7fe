"""Column expressions for strict CSV parsing.

Spark's CSV reader is permissive: it accepts stray quotes, exponents and padded numbers, and it skips empty
lines. A load that reports validation errors to the sender needs to detect these cases.

The patterns use possessive quantifiers, so they run in linear time and constant stack space on any input length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
# When splitting records, a quote is special only at the start of a field. An unclosed one consumes the remaining input.
_UNQUOTED_RUN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_LENIENT_FIELD = rf'(?:"{_QUOTED_TEXT}(?:"|\z))?+{_UNQUOTED_RUN}'

# The only accepted format for each data type.
_TYPE_PATTERNS = {
    "bigint": r"^-?[0-9]++\z",
    "decimal": r"^[+-]?[0-9]++(?:\.[0-9]++)?\z",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def split_records(content: Column) -> Column:
    """Split file content into records on LF or CRLF, skipping empty lines. Quoted fields may span lines."""
    return F.regexp_extract_all(
        content,
        F.lit(rf"\G(?:\r?\n)*+(?!\z)({_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+)"),
        1,
    )


def leaves_quote_open(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, so the record continues on the next line."""
    return line.rlike(rf'^(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z')


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. The result is valid only if the record `is_well_quoted`."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def split_fields_lenient(record: Column) -> Column:
    """Split any record with no unclosed quotes into fields. A quote is special only at the start of a field."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f',((?:"{_QUOTED_TEXT}")?+[^,]*+)'), 1
    )


def unquoted(field: Column) -> Column:
    """Unquote a fully quoted field, leaving any other field unchanged."""
    return F.when(
        field.startswith('"') & field.endswith('"'), unquote_field(field)
    ).otherwise(field)


def is_well_quoted(record: Column, fields: Column) -> Column:
    """Check whether every field is quote-free or fully quoted. If not, splitting has dropped part of the record."""
    return F.concat_ws(",", fields) == record


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. An unquoted empty field becomes null; a quoted one becomes an empty string."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def fails_to_convert(text: Column, data_type: str) -> Column:
    """Check whether a non-null string is malformed or out of range for a Spark type. Decimals are rounded to scale."""
    matches_format = text.rlike(_TYPE_PATTERNS[data_type.partition("(")[0]])
    return text.isNotNull() & ~(matches_format & text.try_cast(data_type).isNotNull())
