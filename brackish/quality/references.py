"""Pre-load referential integrity checks that find incoming rows whose parents are not yet in the warehouse.

Incoming rows have no surrogate keys yet, so parents are matched on their natural keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.nulls import filled
from brackish.functions.oxygen import (
    HYPOXIA_LIMITS,
    LOW_OXYGEN_LIMITS,
    measurement_at_most,
)
from brackish.operators.integrity import find_orphan_rows
from brackish.operators.profile import row_counts
from brackish.operators.sets import union_labelled
from brackish.scratch import materialize
from brackish.sources.store import TableStore
from brackish.warehouse.batch import Batch
from brackish.warehouse.dimensions import placed_leases, sensor_models
from brackish.warehouse.model import (
    KEYS,
    MEASUREMENT_REQUIRED_COLUMNS,
    NATURAL_KEYS,
    get_parent_key_columns,
)

ORPHANS = "reports/orphans"

RELATIONSHIPS = [
    (child, parent) for child, keys in KEYS.items() for parent in keys.foreign.values()
]
_PARENT_KEYS = {**NATURAL_KEYS, "sensor": ("sns_id",)}


def _build_child_rows(batch: Batch) -> dict[str, DataFrame]:
    """Build the batch's rows for each child table, with natural keys in place of surrogate keys."""
    catalogue = batch.catalogue
    measurements = materialize(
        batch.readings_of(catalogue.filter(filled(*MEASUREMENT_REQUIRED_COLUMNS))),
        "delivered",
    )
    return {
        **{
            name: catalogue.filter(filled(*get_parent_key_columns(name)))
            .select(*NATURAL_KEYS[name])
            .distinct()
            for name in ("station", "location", "deployment")
        },
        "lease": placed_leases(catalogue).drop("n_stations"),
        "sensor": sensor_models(catalogue).drop("n_models"),
        "measurement": measurements,
        "indicant": measurements.filter(
            filled("sns_id") & measurement_at_most(LOW_OXYGEN_LIMITS)
        ),
        "alert": measurements.filter(
            filled("sns_id") & measurement_at_most(HYPOXIA_LIMITS)
        ),
    }


def check_references(
    store: TableStore, incoming_batch: Batch, stored_catalogue: DataFrame
) -> DataFrame:
    """Write the orphan rows and return child and orphan counts for each foreign key relationship.

    `stored_catalogue` describes the readings that are already in the warehouse.
    """
    child_tables = _build_child_rows(incoming_batch)
    referencing_rows, orphan_rows = {}, {}
    for child, parent in RELATIONSHIPS:
        join_keys = _PARENT_KEYS[parent]
        relationship = f"{child}>{parent}"
        referencing_rows[relationship] = child_tables[child].filter(filled(*join_keys))
        parents = stored_catalogue.select(*join_keys).distinct()
        orphan_rows[relationship] = find_orphan_rows(
            child_tables[child], parents, dict(zip(join_keys, join_keys))
        )

    table_names = F.split("relationship", ">")
    table_name_cols = {"child_table": table_names[0], "parent_table": table_names[1]}
    saved_orphans = store.save(
        ORPHANS,
        union_labelled(orphan_rows, "relationship", fill_missing=True).withColumns(
            table_name_cols
        ),
    )
    return (
        row_counts(referencing_rows)
        .toDF("relationship", "n_children")
        .join(saved_orphans.groupBy("relationship").count(), "relationship", "left")
        .withColumns(table_name_cols)
        .select(
            *table_name_cols, "n_children", F.zeroifnull("count").alias("n_orphans")
        )
    )
