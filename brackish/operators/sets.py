"""Unions and schema alignment by column name."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name. With `fill_missing`, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def union_labelled(
    dfs: Mapping[str, DataFrame], label_col: str, fill_missing: bool = False
) -> DataFrame:
    """Union the DataFrames, adding a leading `label_col` column with the name of each row's source."""
    return union_all(
        (df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()),
        fill_missing,
    )


def scan_with_children(
    tables: Mapping[str, DataFrame], parent: str, children: Iterable[str] = ()
) -> DataFrame:
    """Union a table with its child tables, projected to the parent's columns. `stored_in` names each row's table."""
    columns = tables[parent].columns
    return union_labelled(
        {name: tables[name].select(columns) for name in (parent, *children)},
        "stored_in",
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select and cast columns by name to match `schema`. Missing columns get their default, or null."""
    unknown_cols = sorted(set(df.columns) - set(schema.names))
    if unknown_cols:
        raise ValueError(f"The table has no columns {unknown_cols}.")
    values = {**(defaults or {}), **{name: F.col(name) for name in df.columns}}
    return df.select(
        *(
            values.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
