"""Read CSV files with multiline quoted fields, parallelizing within each file.

Spark's built-in reader uses one task per multiline file, because parsing a line depends on all preceding lines. The
only state that carries over, though, is whether the line starts inside quotes. Each block of lines is therefore
evaluated for both initial states, and only the per-block results are propagated through the file.

For a segment of lines, `from_closed` and `from_open` indicate whether it ends inside quotes when it starts outside or
inside quotes, respectively.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from brackish.functions.csv import leaves_quote_open
from brackish.scratch import materialize
from brackish.sources.files import read_numbered_lines, strip_carriage_return

BLOCK_LINES = 2**16

_BLOCK_KEY = ["file_id", "block"]


def read_csv_records(
    spark: SparkSession, path: str, lines_per_block: int = BLOCK_LINES
) -> DataFrame:
    """Return the records from `read_with_headers`, excluding header rows."""
    return (
        read_with_headers(spark, path, lines_per_block)
        .filter("NOT is_header")
        .drop("is_header")
    )


def read_with_headers(
    spark: SparkSession, path: str, lines_per_block: int = BLOCK_LINES
) -> DataFrame:
    """Read all records under `path` as `(file_id, record_no, record, unclosed, is_header)`, skipping empty lines.

    `record_no` is the record's last line number. An unclosed quote consumes the rest of the file; those lines are
    returned as separate rows flagged `unclosed`, since they may not fit in a single value.
    """
    line = F.col("line")
    lines = read_numbered_lines(spark, path, keep_returns=True).withColumns(
        {
            "block": F.floor(F.col("line_no") / lines_per_block),
            "from_closed": leaves_quote_open(line),
            "from_open": leaves_quote_open(F.concat(F.lit('"'), line)),
        }
    )
    lines = materialize(
        _propagate_quote_state(
            lines, Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
        ),
        "csv-lines",
    )

    is_record_end = ~F.when(F.col("starts_open"), F.col("from_open")).otherwise(
        F.col("from_closed")
    )
    end_in_block = _first_line(is_record_end).over(
        Window.partitionBy(*_BLOCK_KEY).orderBy(F.desc("line_no"))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    return (
        lines.join(materialize(_block_contexts(lines), "csv-blocks"), _BLOCK_KEY)
        .withColumn("end", F.coalesce(end_in_block, "next_end"))
        .groupBy(
            "file_id",
            F.coalesce("end", "line_no").alias("record_no"),
            F.isnull("end").alias("unclosed"),
        )
        .agg(
            strip_carriage_return(F.array_join(sorted_lines["line"], "\n")).alias(
                "record"
            ),
            F.bool_or(F.col("line_no") == F.col("header_start")).alias("is_header"),
        )
        .filter("record != ''")
        .select("file_id", "record_no", "record", "unclosed", "is_header")
    )


def _first_line(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("line_no")))


def _propagate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert `from_closed` and `from_open` from per-segment values to cumulative values over `window`.

    Each segment preserves the quote state, flips it, or resets it to a fixed value. The cumulative state is therefore
    the most recent reset value with any subsequent flips applied.
    """
    from_closed = F.col("from_closed")
    from_open = F.col("from_open")
    flipped = F.col("flipped")
    return (
        segments.withColumn(
            "flipped", F.count_if(from_closed & ~from_open).over(window) % 2 == 1
        )
        .withColumn(
            "settled",
            F.last(
                F.when(from_closed == from_open, from_closed != flipped),
                ignorenulls=True,
            ).over(window),
        )
        .withColumn("from_closed", F.coalesce("settled", F.lit(False)) != flipped)
        .withColumn("from_open", F.coalesce("settled", F.lit(True)) != flipped)
        .drop("flipped", "settled")
    )


def _block_contexts(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state (`starts_open`), next record end (`next_end`) and `header_start`."""
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        F.max_by("from_closed", "line_no").alias("from_closed"),
        F.max_by("from_open", "line_no").alias("from_open"),
        _first_line(~F.col("from_closed")).alias("end_from_closed"),
        _first_line(~F.col("from_open")).alias("end_from_open"),
        _first_line(~F.col("line").isin("", "\r")).alias("first_filled"),
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    lookahead_window = (
        Window.partitionBy("file_id")
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_end = F.when(F.col("starts_open"), F.col("end_from_open")).otherwise(
        F.col("end_from_closed")
    )
    return (
        _propagate_quote_state(blocks, file_window)
        .withColumn(
            "starts_open", F.lag("from_closed", default=False).over(file_window)
        )
        .withColumn("header_start", F.min("first_filled").over(file_window))
        .select(
            *_BLOCK_KEY,
            "starts_open",
            "header_start",
            F.min(first_end).over(lookahead_window).alias("next_end")
        )
    )
