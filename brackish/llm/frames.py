"""DataFrame helpers shared by several operators."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.operators.sizes import repartition_if_small
from brackish.scratch import materialize_measured

# Maximum size worth broadcasting to avoid shuffling full document texts.
LOOKUP_BYTES = 2**26
LOOKUP_ROW_BYTES = 64


def materialize_lookup(
    df: DataFrame, label: str, extra_bytes: Column | None = None
) -> DataFrame:
    """Materialize a narrow lookup table for joining to documents, with a broadcast hint if its measured size allows.

    `extra_bytes` is the size of a row's strings and arrays. Above `LOOKUP_BYTES`, or if the session has disabled
    broadcasts, the join falls back to a shuffle, and adaptive query execution handles skewed keys.
    """
    row_bytes = (
        F.lit(LOOKUP_ROW_BYTES)
        if extra_bytes is None
        else F.zeroifnull(extra_bytes) + LOOKUP_ROW_BYTES
    )
    lookup, metrics = materialize_measured(
        df, label, size=F.zeroifnull(F.sum(row_bytes))
    )
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        F.broadcast(lookup)
        if broadcast_enabled and metrics["size"] <= LOOKUP_BYTES
        else lookup
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(df: DataFrame, key: Column, lookup: DataFrame) -> tuple[DataFrame, str]:
    """Left-join a `(key, value)` lookup to a DataFrame of any schema. Returns the result and its value column name."""
    key_name = unique_column_name(df, "key")
    value_name = unique_column_name(df, "value")
    lookup = lookup.toDF(key_name, value_name)
    return df.join(lookup, key == F.col(key_name), "left").drop(key_name), value_name


def version_key() -> Column:
    """Build a composite join key from the id and text hash, to distinguish rows with null or duplicate ids."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a corpus with very few input splits across all cores. Larger corpora are returned unchanged."""
    return repartition_if_small(docs, "doc_id")


def as_ratio(threshold: float) -> tuple[int, int]:
    """Convert a decimal threshold to `(numerator, denominator)` for use in exact integer arithmetic."""
    return Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
