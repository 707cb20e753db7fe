"""Publish the warehouse to the Spark catalog so any session can query its tables and views by name.

Each layer is a schema of external tables backed by the store's folders. Republishing after a load only updates
their locations. A session that has read a table keeps a consistent view of that version until it runs `REFRESH TABLE`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.operators.profile import row_counts
from brackish.sources.filesystem import SharedPath
from brackish.sources.store import TableStore
from brackish.warehouse.layers import LAYER_TABLES, destination
from brackish.warehouse.model import KEYS, WIDE_COLUMNS
from brackish.warehouse.views import ALERT_COLUMNS, SITE_COLUMNS

SCHEMAS = {
    "source": "data_source",
    "transformed": "data_transf",
    "destination": "data_dest",
}

# View name -> (base table that defines the view's grain, output columns).
VIEWS = {
    "vw_all_data_all_deployments": ("measurement", WIDE_COLUMNS),
    "vw_all_deployments": ("deployment", SITE_COLUMNS),
    "vw_algae_bloom_locations": ("alert", ALERT_COLUMNS),
}


def get_catalog_name(stored_name: str) -> str:
    """Return the schema-qualified catalog name of a stored table."""
    layer, table = stored_name.split("/")
    return f"{SCHEMAS[layer]}.{table}"


def publish(store: TableStore) -> None:
    """Register the current version of all three layers, and define the views over them.

    A catalog table has a single location, so tables split across folders by incremental loads are compacted first.
    """
    spark = store.spark
    if fragmented_tables := [
        name for name in LAYER_TABLES if len(store.folders(name)) > 1
    ]:
        with store.draft() as draft:
            for name in fragmented_tables:
                draft.merge_latest(name, len(draft.folders(name)))
    for schema in SCHEMAS.values():
        location = _location(spark, f"{store.root}/_catalog/{schema}")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
    for name in LAYER_TABLES:
        _register_table(store, name)
    for view, (table, columns) in VIEWS.items():
        statement = f"SELECT {', '.join(columns)} FROM {_build_from_clause(table)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {get_catalog_name(destination(view))} AS {statement}"
        )


def count_published_rows(spark: SparkSession) -> DataFrame:
    """Refresh every published object in this session and return its `(schema_name, object_name, kind, n_rows)`."""
    names = [
        get_catalog_name(name) for name in (*LAYER_TABLES, *map(destination, VIEWS))
    ]
    for name in names:
        spark.catalog.refreshTable(name)
    views = [name for name in names if spark.catalog.getTable(name).tableType == "VIEW"]
    return row_counts({name: spark.table(name) for name in names}).select(
        F.substring_index("table_name", ".", 1).alias("schema_name"),
        F.substring_index("table_name", ".", -1).alias("object_name"),
        F.when(F.col("table_name").isin(views), "view")
        .otherwise("table")
        .alias("kind"),
        "n_rows",
    )


def _location(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as an escaped SQL string literal."""
    escaped = (
        SharedPath(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"'{escaped}'"


def _register_table(store: TableStore, stored_name: str) -> None:
    spark = store.spark
    name = get_catalog_name(stored_name)
    df = store.read(stored_name).drop(*store.partition_columns(stored_name))
    location = _location(spark, store.folders(stored_name)[0])
    if spark.catalog.tableExists(name):
        # Dropping a managed table would delete data files that this store doesn't own.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"The catalog has a {name} that is not an external table.")
        if [
            row[:2] for row in spark.sql(f"DESCRIBE TABLE {name}").collect()
        ] == df.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        spark.sql(f"DROP TABLE {name}")
    options = "USING parquet OPTIONS (recursiveFileLookup true)"
    spark.sql(
        f"CREATE TABLE {name} ({df.schema.toNullable().toDDL()}) {options} LOCATION {location}"
    )


def _build_from_clause(table: str) -> str:
    """Build a nested FROM clause that joins each parent to its own ancestors before joining it to `table`."""
    joins = (
        f" JOIN ({_build_from_clause(parent)}) ON {column} = {KEYS[parent].primary}"
        for column, parent in KEYS[table].foreign.items()
    )
    return get_catalog_name(destination(table)) + "".join(joins)
