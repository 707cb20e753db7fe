"""Joins between a large table and its dimension or lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.operators.integrity import KeyModel, Tables
from brackish.operators.sizes import fits_broadcast, input_bytes
from brackish.scratch import materialize

# A materialized lookup is broadcast in full up to the byte limit; above it, only its most frequent entries are.
MAX_LOOKUP_BYTES = 2**24
MAX_FREQUENT_ENTRIES = 2**17


def join_ancestors(tables: Tables, model: KeyModel, name: str) -> DataFrame:
    """Denormalize a table by joining all its ancestors. Rows with a null or orphaned foreign key are dropped.

    Each parent is joined to its own ancestors first, so the table itself needs one join per foreign key. Those joins
    add no rows to the parent, which Spark's size estimate cannot know, so the broadcast decision uses the parent's own
    size at the joined row width. Above the threshold a shuffle join is used, where AQE splits skewed partitions.
    """
    df = tables[name]
    for column, parent in model[name].foreign.items():
        parent_df = join_ancestors(tables, model, parent)
        if model[parent].foreign and fits_broadcast(tables[parent], widened=parent_df):
            parent_df = F.broadcast(parent_df)
        df = df.join(parent_df, F.expr(f"`{column}` = `{model[parent].primary}`"))
    return df


def anti_join(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key doesn't occur in `excluded_df`.

    Key sets that may be too large to broadcast are materialized first, since Spark won't apply skew join optimization
    against an aggregate.
    """
    keys = excluded_df.select(key).distinct()
    return df.join(
        keys if fits_broadcast(keys) else materialize(keys, "excluded"),
        key,
        "left_anti",
    )


def join_skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], frequency_col: str
) -> DataFrame:
    """Left-join rows with a highly skewed key, such as words, to a materialized lookup table with unique keys.

    `frequency_col` holds each key's frequency and is omitted from the result. If the lookup is too large to broadcast,
    its frequent entries are still broadcast and only rows with rare keys are shuffled, so no hot key overloads a task.
    """
    if input_bytes(lookup_df) <= MAX_LOOKUP_BYTES:
        return df.join(F.broadcast(lookup_df.drop(frequency_col)), list(key), "left")
    # At most n keys can each account for more than 1/n of the total frequency.
    frequency_threshold = (
        lookup_df.agg(F.sum(frequency_col)).first()[0] or 0
    ) / MAX_FREQUENT_ENTRIES
    frequent_entries = F.broadcast(
        lookup_df.filter(F.col(frequency_col) > frequency_threshold).drop(frequency_col)
    )
    rare_joined_df = df.join(frequent_entries, list(key), "left_anti").join(
        lookup_df.drop(frequency_col), list(key), "left"
    )
    return df.join(frequent_entries, list(key)).unionByName(rare_joined_df)
