"""Build the eleven dimension tables and assign their surrogate keys.

Every dimension is derived from a catalogue: the readings' distinct attribute combinations, mapped to warehouse
columns. All surrogate keys are assigned in a single pass over it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.operators.integrity import Tables
from brackish.operators.joins import join_ancestors
from brackish.operators.keys import assign_keys_by_group
from brackish.operators.sets import union_labelled
from brackish.scratch import materialize
from brackish.warehouse.model import (
    DIMENSIONS,
    KEYS,
    NATURAL_KEYS,
    STATION_KEY,
    get_parent_key_columns,
    get_own_key_columns,
)


def extract_dimension_members(
    rows: DataFrame, dimensions: Sequence[str] = tuple(NATURAL_KEYS)
) -> DataFrame:
    """Return one row per `dimension` and member. Columns outside the member's natural key are null.

    Parent key columns must be non-null. In a member's own key columns, null is treated as a regular value.
    """
    columns = list(
        dict.fromkeys(column for name in dimensions for column in NATURAL_KEYS[name])
    )
    eligible_dimensions = F.array(
        *(F.when(filled(*get_parent_key_columns(name)), name) for name in dimensions)
    )

    def build_key_expr(column: str) -> str:
        dimension_names = ", ".join(
            f"'{name}'" for name in dimensions if column in NATURAL_KEYS[name]
        )
        return f"if(dimension IN ({dimension_names}), {column}, NULL) AS {column}"

    members = rows.withColumn("dimension", F.explode(eligible_dimensions)).filter(
        filled("dimension")
    )
    return members.selectExpr("dimension", *map(build_key_expr, columns)).distinct()


@dataclass(frozen=True)
class KeyMap:
    """Mapping from each member's natural key to its surrogate `id`, in the layout of `extract_dimension_members`."""

    entries: DataFrame

    @classmethod
    def build(
        cls, catalogue: DataFrame, dimensions: Sequence[str] = tuple(NATURAL_KEYS)
    ) -> KeyMap:
        """Assign surrogate keys to the members of each dimension, starting at 1."""
        keyed_members = assign_keys_by_group(
            extract_dimension_members(catalogue, dimensions),
            "id",
            "dimension",
            dict.fromkeys(dimensions, 0),
        )
        return cls(materialize(keyed_members, "key-map"))

    @classmethod
    def of_tables(cls, tables: Tables) -> KeyMap:
        """Rebuild the key map from existing dimension tables."""
        members_by_dimension = {
            name: join_ancestors(tables, KEYS, name).select(
                F.col(KEYS[name].primary).alias("id"), *natural_key
            )
            for name, natural_key in NATURAL_KEYS.items()
        }
        return cls(
            materialize(
                union_labelled(members_by_dimension, "dimension", fill_missing=True),
                "key-map",
            )
        )

    def additions(self, catalogue: DataFrame) -> KeyMap:
        """Return a key map of the catalogue's new members, with IDs above each dimension's current maximum."""
        incoming_members = extract_dimension_members(catalogue)
        new_members = incoming_members.subtract(
            self.entries.select(incoming_members.columns)
        )
        max_ids = dict(self.entries.groupBy("dimension").agg(F.max("id")).collect())
        id_offsets = {name: max_ids.get(name, 0) for name in NATURAL_KEYS}
        return KeyMap(
            materialize(
                assign_keys_by_group(new_members, "id", "dimension", id_offsets),
                "key-map",
            )
        )

    def __add__(self, other: KeyMap) -> KeyMap:
        return KeyMap(self.entries.unionByName(other.entries))

    def members(self, dimension: str, id_column: str | None = None) -> DataFrame:
        """Return the surrogate key and natural key of each member of a dimension."""
        id_expr = f"id AS {id_column or KEYS[dimension].primary}"
        return self.entries.filter(f"dimension = '{dimension}'").selectExpr(
            id_expr, *NATURAL_KEYS[dimension]
        )

    def link(self, rows: DataFrame, table: str) -> DataFrame:
        """Add the foreign keys of `table` by natural key lookup. Rows with a null join key are dropped."""
        for column, parent in KEYS[table].foreign.items():
            if parent in NATURAL_KEYS:
                rows = rows.join(
                    self.members(parent, column), list(NATURAL_KEYS[parent])
                )
            else:
                rows = rows.withColumn(column, F.col(KEYS[parent].primary))
        return rows


def placed_leases(rows: DataFrame) -> DataFrame:
    """Return each lease number with its first station in name order and its distinct station count, `n_stations`."""
    return (
        rows.filter(filled("ls_id", *STATION_KEY))
        .select("ls_id", *STATION_KEY)
        .distinct()
        .groupBy("ls_id")
        .agg(
            F.min(F.struct(*STATION_KEY)).alias("place"),
            F.count("*").alias("n_stations"),
        )
        .select("ls_id", "place.*", "n_stations")
    )


def sensor_models(rows: DataFrame) -> DataFrame:
    """Return each serial number with its first model in name order and its distinct model count, `n_models`."""
    return (
        rows.filter(filled("sns_id"))
        .select("sns_id", "m_name")
        .distinct()
        .groupBy("sns_id")
        .agg(F.min("m_name").alias("m_name"), F.count("*").alias("n_models"))
    )


def key_conflicts(rows: DataFrame) -> DataFrame:
    """Return leases with multiple stations and sensors with multiple models, along with the parent chosen for each."""
    leases = placed_leases(rows).select(
        "ls_id", F.concat_ws(" / ", *STATION_KEY), "n_stations"
    )
    conflicts = {
        name: df.toDF("key_value", "chosen_parent", "n_parents")
        for name, df in {"lease": leases, "sensor": sensor_models(rows)}.items()
    }
    return union_labelled(conflicts, "table_name").filter(F.col("n_parents") > 1)


def build_dimension_tables(
    catalogue: DataFrame,
    key_map: KeyMap,
    names: Iterable[str] = DIMENSIONS,
    only: KeyMap | None = None,
) -> dict[str, DataFrame]:
    """Build dimension tables in their storage schema: primary key, foreign keys, then attributes.

    If `only` is given, tables with surrogate keys are limited to its members. Parents are still looked up in `key_map`.
    """
    natural_key_builders = {"lease": placed_leases, "sensor": sensor_models}
    tables = {}
    for name in names:
        members = (
            natural_key_builders[name](catalogue)
            if name in natural_key_builders
            else (only or key_map).members(name)
        )
        tables[name] = key_map.link(members, name).select(
            KEYS[name].primary, *KEYS[name].foreign, *get_own_key_columns(name)
        )
    return tables
