"""Table profiling: row counts, non-null counts, distinct values, and row lookup by position."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions.nulls import any_of
from brackish.operators.sets import union_all, union_labelled

# A block of 2^14 consecutive values of a unique integer column contains at most that many rows.
POSITION_BLOCK_BITS = 14


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `(table_name, n_rows)` for every table, including empty ones, counted in a single stage."""
    # Group by table index, which is much faster to hash than a name.
    ones = union_all(
        df.selectExpr(f"{index} AS table_no", "1 AS n")
        for index, df in enumerate(tables.values())
    )
    zeros = ones.sparkSession.range(0, len(tables), numPartitions=1).selectExpr(
        "int(id)", "0"
    )
    counts = ones.union(zeros).groupBy("table_no").agg(F.sum("n").alias("n_rows"))
    return counts.select(
        F.lit(list(tables))[F.col("table_no")].alias("table_name"), "n_rows"
    )


def reconcile_counts(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return row counts `(table_name, n_before, n_after)` for two versions of the same tables."""
    counts = union_labelled(
        {"before": row_counts(before), "after": row_counts(after)}, "state"
    )
    count_exprs = (
        F.expr(f"sum(if(state = '{state}', n_rows, 0)) AS n_{state}")
        for state in ("before", "after")
    )
    return counts.groupBy("table_name").agg(*count_exprs)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, data type, the table's row count and its non-null count."""
    safe_names = [f"column_{index}" for index in range(len(df.columns))]
    count_exprs = ", ".join(f"count({name})" for name in safe_names)
    types = [data_type for _, data_type in df.dtypes]
    return (
        df.toDF(*safe_names)
        .selectExpr("count(*) AS n_rows", f"array({count_exprs}) AS counts")
        .selectExpr("n_rows", "posexplode(counts) AS (index, non_null)")
        .withColumns({"names": F.lit(df.columns), "types": F.lit(types)})
        .selectExpr(
            "names[index] AS column_name",
            "index + 1 AS column_no",
            "types[index] AS data_type",
            "n_rows",
            "non_null",
        )
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `profile_table` on each table and union the results with a `table_name` column."""
    return union_labelled(
        {name: profile_table(df) for name, df in tables.items()}, "table_name"
    )


def list_distinct_values(
    df: DataFrame, column_groups: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return each column group's distinct values as strings, in a single scan: `(listing, value_1, value_2, ...)`."""
    width = max(map(len, column_groups.values()))
    padded_cols = [
        column.alias(f"slot_{group_index}_{position}")
        for group_index, columns in enumerate(column_groups.values())
        for position, column in enumerate(
            [*columns, *[F.lit(None).cast("string")] * (width - len(columns))]
        )
    ]
    stack_args = [
        arg
        for group_index, group_name in enumerate(column_groups)
        for arg in (
            F.lit(group_name),
            *(
                F.col(f"slot_{group_index}_{position}").cast("string")
                for position in range(width)
            ),
        )
    ]
    output_cols = ["listing", *(f"value_{position + 1}" for position in range(width))]
    return (
        df.select(padded_cols)
        .distinct()
        .select(F.stack(F.lit(len(column_groups)), *stack_args).alias(*output_cols))
        .distinct()
    )


def get_rows_at(df: DataFrame, order_col: str, positions: Sequence[int]) -> DataFrame:
    """Return the rows at the given zero-based positions, ranked by a unique integer column, with their `row_index`.

    Rows are counted per block. At most one block per position is then reread, using a pushed-down range filter.
    """
    block = F.shiftright(order_col, POSITION_BLOCK_BITS)
    block_counts = (
        df.groupBy(block.alias("block"))
        .agg(F.count("*").alias("n"))
        .orderBy("block")
        .limit(max(positions) + 1)
    )
    block_start = F.col("first_index")
    matching_blocks = (
        block_counts.withColumn(
            "first_index", F.sum("n").over(Window.orderBy("block")) - F.col("n")
        )
        .filter(
            F.exists(
                F.lit(list(positions)),
                lambda position: position.between(
                    block_start, block_start + F.col("n") - 1
                ),
            )
        )
        .collect()
    )
    block_size = 2**POSITION_BLOCK_BITS
    range_filters = [
        F.col(order_col).between(
            row.block * block_size, (row.block + 1) * block_size - 1
        )
        for row in matching_blocks
    ]
    first_index = F.coalesce(
        *(
            F.when(in_range, row.first_index)
            for in_range, row in zip(range_filters, matching_blocks)
        ),
        F.lit(0),
    )
    row_index = (
        first_index.cast("bigint")
        + F.row_number().over(Window.partitionBy(block).orderBy(order_col))
        - 1
    )
    indexed_df = df.filter(any_of(range_filters)).select(
        row_index.alias("row_index"), *df.columns
    )
    return indexed_df.filter(F.col("row_index").isin(*positions))
