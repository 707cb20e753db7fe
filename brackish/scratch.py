"""Materialize intermediate tables in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from brackish.operators.sizes import coalesce_if_tiny
from brackish.sources.filesystem import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="brackish-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's directory under the checkpoint root."""
    with _run_folders_lock:
        root = get_checkpoint_root(spark)
        if root not in _run_folders:
            _run_folders[root] = str(
                SharedPath(spark, root).make_temporary_child("brackish")
            )
    return f"{_run_folders[root]}/{label}-{uuid.uuid4().hex[:12]}"


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once, write it to scratch storage, and read it back.

    This truncates lineage and gives Spark accurate size statistics. Joins against the result use a broadcast join if
    it is under the session's broadcast threshold, and otherwise a plain shuffle join in which adaptive query
    execution splits skewed partitions. Joining an unmaterialized aggregate would get neither optimization.
    """
    return coalesce_if_tiny(
        materialize_to_parquet(df, new_scratch_path(df.sparkSession, label))
    )


def materialize_measured(
    df: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with the values of `aggregates`, observed during the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        label,
    )
    return materialized, observation.get
