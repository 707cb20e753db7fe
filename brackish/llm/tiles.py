"""Split pairwise comparisons within buckets into bounded-size tiles, so no task processes an entire skewed bucket.

Each bucket is hash-partitioned into slices, and a tile is a pair of slices. Every required pair of rows is compared
in exactly one tile. A typical bucket has one slice per side.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.llm.arrays import min_reachable_nodes
from brackish.llm.batches import Batches, map_groups
from brackish.operators.graphs import connected_components
from brackish.scratch import materialize

# Bucket sides. HOST rows are compared with all other rows. SETTLED-SETTLED and GUEST-GUEST pairs are skipped.
HOST, SETTLED, GUEST = range(3)

TILE_KEYS = ["bucket", "low_slice", "high_slice"]
LINK_SUMMARY_SCHEMA = "key long, node long, root long, n_links long"

TileKernel = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], Iterable[pa.RecordBatch]
]


def assign_tiles(members: DataFrame, target_load: int) -> DataFrame:
    """Replicate each `(bucket, side, key, load, ...)` row once per tile it belongs to.

    Rows are hash-partitioned by `key` into enough slices to keep each slice's total `load` near `target_load`.
    `members` is evaluated twice, so it should be cheap to compute.
    """
    slice_counts = [
        F.ceil(
            F.sum(F.when(F.col("side") == side, F.col("load")).otherwise(0))
            / target_load
        )
        .cast("int")
        .alias(name)
        for side, name in ((HOST, "hosts"), (SETTLED, "settled"), (GUEST, "guests"))
    ]
    layout = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n_rows"), *slice_counts)
        .filter("n_rows > 1 AND (hosts > 0 OR settled > 0 AND guests > 0)")
        .selectExpr(
            "bucket",
            "array(0, hosts, hosts + settled, hosts + settled + guests) AS side_starts",
        )
    )
    side_starts = F.col("side_starts")
    side = F.col("side")
    start = side_starts[side]
    end = side_starts[side + 1]
    partners = F.filter(
        F.sequence(F.lit(0), side_starts[3] - 1),
        lambda i: (side == HOST) | (i < start) | (i >= end),
    )
    return (
        members.join(materialize(layout, "tile-layout"), "bucket")
        .withColumn(
            "slice", (start + F.pmod(F.xxhash64("key"), end - start)).cast("int")
        )
        .withColumn("partner", F.explode(partners))
        .withColumns(
            {
                "low_slice": F.least("slice", "partner"),
                "high_slice": F.greatest("slice", "partner"),
            }
        )
        .drop("side_starts", "partner", "load")
    )


def map_tiles(tiled_df: DataFrame, kernel: TileKernel, schema: str) -> DataFrame:
    """Call `kernel(batch, left, right)` per tile with the row indices of its two slices, which may be identical."""

    def process_tile(batch: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
        slice_ids = batch["slice"].to_numpy()
        left, right = (
            np.flatnonzero(slice_ids == batch[name][0].as_py())
            for name in TILE_KEYS[1:]
        )
        return kernel(batch, left, right) if len(left) and len(right) else ()

    return map_groups(tiled_df, TILE_KEYS, process_tile, schema)


def summarise_links(batch: pa.RecordBatch, src: np.ndarray, dst: np.ndarray) -> Batches:
    """Aggregate a tile's links into one `LINK_SUMMARY_SCHEMA` row per endpoint.

    `src` and `dst` index the `(key, node, copies)` rows of `batch`. `root` is a node reachable from the row within the
    tile, and `n_links` is the row's degree, weighted by each neighbour's `copies`.
    """
    if len(src):
        keys, nodes, copies = (
            batch[name].to_numpy() for name in ("key", "node", "copies")
        )
        n_links = np.bincount(src, copies[dst], len(keys)) + np.bincount(
            dst, copies[src], len(keys)
        )
        roots = nodes[min_reachable_nodes(len(keys), src, dst)]
        summary = pa.record_batch(
            {
                "key": keys,
                "node": nodes,
                "root": roots,
                "n_links": n_links.astype(np.int64),
            }
        )
        yield summary.filter(n_links > 0)


def assign_class_components(classes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return `(key, component_id, n_links)` for each duplicate class `(key, node, copies)` whose members have links."""
    summaries = materialize(summaries, "tile-links")
    components = materialize(
        connected_components(summaries.select("node", "root")), "components"
    )
    within_class = classes.filter("copies > 1").selectExpr(
        "key", "node", "copies - 1 AS n_links"
    )
    totals = (
        summaries.drop("root")
        .union(within_class)
        .groupBy("key", "node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    joined_df = totals.join(components, "node", "left")
    return materialize(
        joined_df.selectExpr(
            "key", "coalesce(component, node) AS component_id", "n_links"
        ),
        "linked",
    )
