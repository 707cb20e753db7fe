"""Clean, validate and parse staff rosters `(list_id, line_no, line)` with the line format 'First - Last; email'."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import all_of
from brackish.functions.text import SPACE, lowercase
from brackish.operators.costly import with_column_once
from brackish.operators.sequences import merge_runs
from brackish.operators.sizes import repartition_if_small

FIRST_STEM_LETTERS = 2
LAST_STEM_LETTERS = 5

# Bucket line numbers into blocks of 2^21, then into groups of 2^21 blocks, regardless of how sparse they are.
_BLOCK_BITS = (21, 42)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines as `clean_line`, lowercased and trimmed of spaces, tabs and carriage returns."""
    trimmed = F.btrim("line", F.lit(" \t\r"))
    return lines.filter(trimmed != "").select(
        "list_id", "line_no", lowercase(trimmed).alias("clean_line")
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate cleaned lines within each roster, whether or not they are adjacent."""
    return (
        clean_lines(lines)
        .groupBy("list_id", "clean_line")
        .agg(F.count("*").alias("n"), F.min("line_no").alias("first_line_no"))
        .filter(F.col("n") > 1)
    )


def find_adjacent_duplicates(lines: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive identical raw lines."""
    return merge_runs(
        lines.select(
            "list_id",
            F.col("line_no").alias("first_line_no"),
            "line",
            F.lit(1).alias("n"),
        ),
        series=["list_id"],
        start="first_line_no",
        blocks=[F.shiftright("first_line_no", bits) for bits in _BLOCK_BITS],
        merged={"n": F.sum},
        alike=["line"],
        keep=F.col("n") > 1,
    )


def _split_once(text: Column, separator: Column) -> tuple[Column, Column]:
    """Split `text` on the first separator. The second part is empty if the separator is absent."""
    separator_pos = F.position(separator, F.concat(text, separator))
    return F.left(text, separator_pos - 1), F.substr(
        text, separator_pos + F.length(separator)
    )


def _first_letters(text: Column, count: int) -> Column:
    return F.substring(F.regexp_replace(text, r"\P{L}++", ""), 1, count)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Clean and parse lines into `first_stem`, `last_stem` and `email`; all are null unless `well_formed` is true.

    Names are split on the first ' - ', falling back to the first '-', to preserve hyphenated names where possible.
    """
    full_name, raw_email = _split_once(F.col("clean_line"), F.lit(";"))
    lines_with_name = clean_lines(
        repartition_if_small(lines, "list_id", "line_no")
    ).withColumn("name", full_name)
    first_name, last_name = _split_once(
        F.col("name"), F.when(F.col("name").contains(" - "), " - ").otherwise("-")
    )
    fields = {
        "first_stem": _first_letters(first_name, FIRST_STEM_LETTERS),
        "last_stem": _first_letters(last_name, LAST_STEM_LETTERS),
        "email": F.regexp_replace(raw_email, f"[;{SPACE}]++", ""),
    }
    parsed = with_column_once(
        lines_with_name,
        "entry",
        F.struct(*(value.alias(field) for field, value in fields.items())),
    )
    well_formed = all_of(F.col("entry")[field] != "" for field in fields)
    return parsed.select(
        "list_id",
        "line_no",
        "clean_line",
        *(F.when(well_formed, F.col("entry")[field]).alias(field) for field in fields),
        well_formed.alias("well_formed"),
    )
