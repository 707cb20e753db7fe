"""Helpers for building small tables and for comparing Spark's results with DuckDB's."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brackish.plain_sql import load_plain_sql
from brackish.sources.tables import SCHEMAS, table_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Simulate cluster-scale input: every table is too large for a broadcast, small-input repartition or single-task read.
LARGE_INPUT_CONF = {**NO_BROADCAST_CONF, "spark.sql.files.maxPartitionBytes": "4k"}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _split(row: tuple) -> tuple[tuple, tuple]:
    """Split a row into hashable values for exact comparison and floats for approximate comparison."""
    exact = tuple(
        tuple(value) if isinstance(value, list) else value
        for value in row
        if not isinstance(value, float)
    )
    return exact, tuple(value for value in row if isinstance(value, float))


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections of rows match, ignoring order and comparing floats within a small tolerance."""
    actual = [
        _split(row)
        for row in (collect_rows(actual) if isinstance(actual, DataFrame) else actual)
    ]
    expected = [
        _split(row)
        for row in (
            collect_rows(expected) if isinstance(expected, DataFrame) else expected
        )
    ]
    actual_counts = Counter(exact for exact, _ in actual)
    expected_counts = Counter(exact for exact, _ in expected)
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    order = {exact: index for index, exact in enumerate(actual_counts)}
    sorted_rows = (
        sorted(rows, key=lambda row: (order[row[0]], row[1]))
        for rows in (actual, expected)
    )
    for (exact, actual_floats), (_, expected_floats) in zip(*sorted_rows):
        all_close = all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            for a, b in zip(actual_floats, expected_floats, strict=True)
        )
        assert all_close, f"{exact}: {actual_floats} is not {expected_floats}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement_name: str) -> int:
    """Assert that column names, types and rows match the named SQL statement's DuckDB result. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_plain_sql(statement_name))
        types = [
            SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} against {expected.columns} {types}"
        expected_rows = expected.fetchall()
    assert_same_rows(df, expected_rows)
    return len(expected_rows)


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        parquet.write_table(
            _to_arrow_table(tables.get(name, []), SCHEMAS[name]),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pyarrow.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pyarrow.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. `schema` is either a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_reading(**overrides) -> tuple:
    """Build a valid source row with optional field overrides. Numeric fields and the timestamp may be strings."""
    values = {
        "waterbody": "Shad Bay",
        "station": "Ledge",
        "lease": "NA",
        "latitude": "44.5",
        "longitude": "-63.5",
        "deployment_period": "2018-01-01 to 2018-12-31",
        "timestamp": "2018-06-01 00:00",
        "sensor": "probe-1",
        "depth": "2",
        "variable": "Temperature",
        "value": "10",
        "units": "degrees Celsius",
        "mooring": "fixed",
        **overrides,
    }
    for name in ("latitude", "longitude", "depth", "value"):
        values[name] = None if values[name] is None else Decimal(str(values[name]))
    if isinstance(values["timestamp"], str):
        values["timestamp"] = datetime.fromisoformat(values["timestamp"])
    return tuple(values.values())


def oxygen(value, **overrides) -> tuple:
    return make_reading(
        **{
            "variable": "Dissolved Oxygen",
            "units": "percent saturation",
            "value": value,
            **overrides,
        }
    )


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: list,
    data_type="string",
) -> list:
    """Apply a column expression to `values` and return the results in input order."""
    df = make_df(spark, enumerate(values), f"position int, value {data_type}")
    return [
        result
        for _, result in sorted(
            collect_rows(df.select("position", expression(df["value"])))
        )
    ]


def column(df: DataFrame, name: str) -> list:
    """Return the sorted values of a column. The column must not contain nulls."""
    return sorted(row[0] for row in df.select(name).collect())


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
