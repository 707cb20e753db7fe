"""Primary and foreign key validation, and cascading deletes and updates, for tables that cannot enforce constraints."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.operators.sets import union_all
from brackish.operators.sizes import coalesce_if_tiny
from brackish.scratch import materialize

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class TableKeys:
    """A table's integer primary key, and its foreign keys as a mapping from column name to parent table."""

    primary: str
    foreign: Mapping[str, str] = field(default_factory=dict)


# Key definitions by table name, in topological order (parents before children).
KeyModel = Mapping[str, TableKeys]


class IntegrityError(Exception):
    """Raised when tables fail an integrity check and must not be published."""


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the candidate key values that are duplicated or contain a null, with their row count `n`."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("n"))
        .filter((F.col("n") > 1) | ~filled(*key))
    )


def find_orphan_rows(
    child: DataFrame, parent: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Return child rows whose non-null foreign key matches no parent. `on` maps child columns to parent columns."""
    parent_keys = parent.select(
        *(F.col(parent_col).alias(child_col) for child_col, parent_col in on.items())
    )
    return (
        child.filter(filled(*on))
        .join(parent_keys, list(on), "left_anti")
        .select(child.columns)
    )


def summarize_key_violations(tables: Tables, model: KeyModel) -> DataFrame:
    """Count null, duplicate, and referenced but missing primary keys, returning one row per table with violations.

    Each key column is read once, with no joins. Every 64 consecutive keys share a bitmask, so the shuffle is a small
    fraction of the keys, and a parent with very many children causes no skew.
    """
    key_masks = union_all(
        masks
        for name, df in tables.items()
        for masks in _build_key_bitmasks(name, df, model[name])
    )
    masks = key_masks.groupBy("table_name", "block").agg(
        *(F.sum(name).alias(name) for name in ("n_null", "n_defined")),
        *(F.bit_or(name).alias(name) for name in ("defined", "referenced")),
    )
    return (
        masks.groupBy("table_name")
        .agg(
            F.sum("n_null").alias("n_null"),
            F.zeroifnull(F.sum(F.col("n_defined") - F.bit_count("defined"))).alias(
                "n_repeated"
            ),
            F.zeroifnull(F.sum(F.bit_count(F.expr("referenced & ~defined")))).alias(
                "n_missing"
            ),
        )
        .filter("n_null + n_repeated + n_missing > 0")
    )


def _build_key_bitmasks(
    table_name: str, df: DataFrame, keys: TableKeys
) -> Iterator[DataFrame]:
    """Yield bitmasks of the keys that a table defines and references, with 64 keys per `block`."""
    df = coalesce_if_tiny(df)
    block_expr = "shiftright(key, 6) AS block"
    bit_expr = "ifnull(shiftleft(1L, int(key & 63)), 0L)"
    agg_exprs = (
        "count_if(key IS NULL) AS n_null",
        "count(key) AS n_defined",
        f"bit_or({bit_expr}) AS defined",
    )
    primary_key_masks = (
        df.selectExpr(f"bigint(`{keys.primary}`) AS key")
        .groupBy(F.expr(block_expr))
        .agg(*map(F.expr, agg_exprs))
    )
    yield primary_key_masks.selectExpr(
        f"'{table_name}' AS table_name", "*", "0L AS referenced"
    )
    if keys.foreign:
        # Fact tables have few distinct foreign key combinations, so deduplicate before unpivoting.
        combinations = df.select(*keys.foreign).distinct()
        stack_args = ", ".join(
            f"'{parent}', bigint(`{column}`)" for column, parent in keys.foreign.items()
        )
        references = combinations.selectExpr(
            f"stack({len(keys.foreign)}, {stack_args}) AS (table_name, key)"
        )
        yield references.selectExpr(
            "table_name",
            block_expr,
            "0L AS n_null",
            "0L AS n_defined",
            "0L AS defined",
            f"{bit_expr} AS referenced",
        )


def require_integrity(tables: Tables, model: KeyModel) -> None:
    """Raise `IntegrityError` unless every primary key is unique and non-null and every foreign key matches a parent."""
    violations = summarize_key_violations(tables, model).collect()
    if violations:
        raise IntegrityError(
            "; ".join(
                f"{row.table_name} has {row.n_null} null, {row.n_repeated} repeated and {row.n_missing} missing keys"
                for row in sorted(violations)
            )
        )


def require_incremental_integrity(
    existing_tables: Tables, new_rows: Tables, model: KeyModel
) -> None:
    """Run `require_integrity` on rows appended to valid tables, without revalidating the existing rows.

    Only the primary key is read from existing parent tables. For other tables, only keys at or above the smallest new
    key are read, pruned by Parquet statistics; with monotonically increasing ids there are none.
    """
    parents = {parent for name in new_rows for parent in model[name].foreign.values()}
    tables_to_validate = {}
    for name in parents | new_rows.keys():
        primary_key = F.col(model[name].primary)
        existing_keys = existing_tables[name].select(primary_key)
        if name not in parents:
            existing_keys = existing_keys.filter(
                primary_key >= new_rows[name].agg(F.min(primary_key)).first()[0]
            )
        tables_to_validate[name] = union_all(
            [new_rows.get(name, existing_tables[name].limit(0)), existing_keys],
            fill_missing=True,
        )
    require_integrity(tables_to_validate, model)


def cascade_delete(
    tables: Tables, model: KeyModel, targets: Tables
) -> dict[str, DataFrame]:
    """Delete rows and, transitively, all rows that reference them. Returns the tables that may be affected.

    `targets` maps table names to DataFrames of primary keys to delete. Children are joined against the deleted keys
    rather than the remaining ones, so a small deletion doesn't shuffle a large table.
    """
    parents = {parent for name in tables for parent in model[name].foreign.values()}
    deleted_keys: dict[str, DataFrame] = {}
    updated_tables: dict[str, DataFrame] = {}
    for name, keys in model.items():
        delete_filters = [
            (column, deleted_keys[parent])
            for column, parent in keys.foreign.items()
            if parent in deleted_keys
        ]
        if name in targets:
            delete_filters.append((keys.primary, targets[name].select(keys.primary)))
        if name not in tables or not delete_filters:
            continue
        df = tables[name]
        if name in parents:
            matches = (
                df.join(keys_df.toDF(column), column, "left_semi").select(keys.primary)
                for column, keys_df in delete_filters
            )
            deleted_keys[name] = materialize(union_all(matches), f"deleted-{name}")
            delete_filters = [(keys.primary, deleted_keys[name])]
        for column, keys_df in delete_filters:
            df = df.join(keys_df.toDF(column), column, "left_anti")
        updated_tables[name] = df.select(tables[name].columns)
    return updated_tables


def cascade_rekey(
    tables: Tables, model: KeyModel, table_name: str, key_mapping: DataFrame
) -> dict[str, DataFrame]:
    """Update primary keys of `table_name` and every foreign key that references them. Returns the updated tables.

    `key_mapping` has one row `(old_key, new_key)` per key to update. Updates apply simultaneously, not transitively.
    """
    key_columns = [(table_name, model[table_name].primary)] + [
        (name, column)
        for name in tables
        for column, parent in model[name].foreign.items()
        if parent == table_name
    ]
    updated_tables: dict[str, DataFrame] = {}
    for name, column in key_columns:
        new_keys = key_mapping.select(
            F.col("old_key").alias(column), F.col("new_key").alias("_new_key")
        )
        updated_tables[name] = (
            updated_tables.get(name, tables[name])
            .join(new_keys, column, "left")
            .withColumn(column, F.coalesce("_new_key", column))
            .select(tables[name].columns)
        )
    return updated_tables
