"""Infer the schemas of CSV files from a full scan of their records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.functions.csv import is_well_quoted, split_fields, unquoted
from brackish.operators.costly import with_column_once
from brackish.scratch import materialize
from brackish.sources.headers import field_value, select_columns_by_header
from brackish.sources.multiline import read_with_headers

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
TYPES = ["bigint", "double", "string"]
MAX_COLUMNS = 10_000


def _narrowest_type(value: Column) -> Column:
    """Return the index in `TYPES` of the narrowest type that can represent `value`, or null for null input."""
    is_numeric = value.rlike(r"^[+-]?[0-9]++(?:\.[0-9]++)?\z")
    is_bigint = ~value.contains(".") & value.try_cast("bigint").isNotNull()
    return F.when(is_numeric, F.when(is_bigint, 0).otherwise(1)).when(
        value.isNotNull(), 2
    )


def infer_schemas(records: DataFrame) -> DataFrame:
    """Return `(file_id, column_no, column_name, data_type, n_rows, non_null)` for each column in each file's header.

    Only records with valid quoting and the same field count as the header are used; all-null columns get a null type.
    Header and data fields are aggregated together by field count, which takes a single scan and no join.
    """
    parsed = with_column_once(records, "fields", split_fields(F.col("record")))
    fields = parsed.filter(is_well_quoted(F.col("record"), F.col("fields"))).select(
        "file_id",
        "is_header",
        F.size("fields").alias("n_fields"),
        F.posexplode("fields").alias("index", "field"),
    )
    is_header = F.col("is_header")
    field = F.col("field")
    # Include the name in the first grouping key: a string in the aggregation buffer would force a sort-based aggregate.
    field_stats = (
        fields.withColumn(
            "type_no", F.when(~is_header, _narrowest_type(field_value(field)))
        )
        .groupBy(
            "file_id",
            "n_fields",
            "index",
            F.when(is_header, unquoted(field)).alias("name"),
        )
        .agg(
            F.max("type_no").alias("type_no"),
            F.count_if(~is_header).alias("n"),
            F.count("type_no").alias("filled"),
        )
    )
    return (
        field_stats.groupBy(
            "file_id", "n_fields", (F.col("index") + 1).alias("column_no")
        )
        .agg(
            F.max("name").alias("column_name"),
            F.get(F.lit(TYPES), F.max("type_no")).alias("data_type"),
            F.sum("n").alias("n_rows"),
            F.sum("filled").alias("non_null"),
        )
        .filter("column_name IS NOT NULL")
        .drop("n_fields")
    )


def infer_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the schema of each CSV file under a directory. Quoted fields may span multiple lines."""
    return infer_schemas(
        read_with_headers(spark, input_dir).filter("NOT unclosed")
    ).orderBy("file_id", "column_no")


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid records from CSV files of any size, inferring a schema from the union of their headers.

    Each column is cast to the narrowest of `TYPES` that fits all its values. Empty fields, 'NA' and columns missing
    from a file are read as null. Dots in column names are replaced with underscores so the names need no quoting.
    """
    records = materialize(
        read_with_headers(spark, path).filter("NOT unclosed"), "records"
    )
    type_no = F.max(F.array_position(F.lit(TYPES), F.col("data_type"))).alias("type_no")
    columns = (
        infer_schemas(records)
        .groupBy("column_name")
        .agg(type_no, F.min("column_no").alias("column_no"))
    )
    columns = columns.orderBy("column_no", "column_name").take(MAX_COLUMNS + 1)
    if not 0 < len(columns) <= MAX_COLUMNS:
        raise ValueError(
            f"The headers under {path} must name from 1 to {MAX_COLUMNS} columns."
        )
    valid = records.filter(
        is_well_quoted(F.col("record"), split_fields(F.col("record")))
    )
    parsed = select_columns_by_header(
        valid,
        {row.column_name: f"c{i}" for i, row in enumerate(columns)},
        required=False,
    )
    casts = [
        F.col(f"values.c{i}").try_cast(TYPES[(row.type_no or len(TYPES)) - 1])
        for i, row in enumerate(columns)
    ]
    return (
        parsed.filter("fault IS NULL")
        .select(casts)
        .toDF(*(row.column_name.replace(".", "_") for row in columns))
    )
