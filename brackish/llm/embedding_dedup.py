"""Near-duplicate detection for embeddings using lattice LSH, with every link verified by cosine similarity.

Exact duplicates are merged first. Only cell hashes are shuffled to find the buckets with collisions, and vectors are
joined to those buckets alone. Oversized buckets are split into tiles. A pair may collide in several buckets; its link
is counted only in the first, which can be determined locally, so links are counted without materializing all pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.llm.batches import Batches
from brackish.llm.lattice import LatticeHash
from brackish.llm.tiles import (
    GUEST,
    HOST,
    LINK_SUMMARY_SCHEMA,
    assign_tiles,
    assign_class_components,
    map_tiles,
    summarise_links,
)
from brackish.llm.vectors import (
    as_matrix,
    is_valid_embedding,
    paired_cosines,
    unit_rows,
)
from brackish.scratch import materialize

SLICE_ROWS = 512
HASHED_ROWS = 1024
# Cosines from a matrix product that fall within this margin of the threshold are recomputed pair by pair.
ROUNDING_MARGIN = 1e-12


def embedding_components(
    vectors: DataFrame,
    hashing: LatticeHash = LatticeHash(),
    within: str | None = "label",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Find connected components of `(vec_id, embedding)` rows, linking pairs with cosine >= `hashing.threshold`.

    Returns `(vec_id, n_links, component_id, kept)`; a component's smallest id is its label and is flagged `kept`. There
    are no false positives, and the default hashing misses fewer than 0.1% of the pairs right at the threshold.

    Vectors are compared only if they have the same dimension and the same non-null value in the `within` column. Null
    vectors, zero vectors and vectors with a null or non-finite element have no links. Rows with a null id are dropped.
    Every other row gets a result, and duplicate rows link to each other. Extra columns are ignored, and empty input
    returns no rows. Exact duplicates are identified by 64-bit hashes.
    """
    scope = F.col(within) if within else F.lit(0)
    group_key = F.xxhash64(scope, F.size("embedding"))
    keyed = vectors.filter("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"),
        F.when(
            scope.isNotNull() & is_valid_embedding(), F.xxhash64(group_key, "embedding")
        ).alias("key"),
        group_key.alias("group"),
        "embedding",
    )
    deduped = keyed.filter("key IS NOT NULL").groupBy("key", "group", "embedding")
    deduped = materialize(
        deduped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "vectors",
    )

    index = materialize(_cell_members(deduped, hashing, HOST), "cells")
    probes = materialize(
        _cell_members(deduped, hashing, GUEST).join(
            _occupied_buckets(index), "bucket", "left_semi"
        ),
        "probes",
    )
    tiled = assign_tiles(
        index.unionByName(probes).withColumn("load", F.lit(1)), slice_rows
    ).join(deduped, "key")
    components = assign_class_components(
        deduped, map_tiles(tiled, partial(_verify_tile, hashing), LINK_SUMMARY_SCHEMA)
    )

    # Replace null join keys with a hash of the id to avoid skewing the join onto a single task.
    return (
        keyed.select("vec_id", F.coalesce("key", F.xxhash64("vec_id")).alias("key"))
        .join(components, "key", "left")
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


def _occupied_buckets(index: DataFrame) -> DataFrame:
    return materialize(index.select("bucket").distinct(), "occupied-cells")


def _cell_members(vectors: DataFrame, hashing: LatticeHash, side: int) -> DataFrame:
    """Return `(bucket, table, key, side)` for the cells each vector is indexed in (`HOST`) or probes (`GUEST`)."""

    def hash_vectors(batches: Batches) -> Batches:
        for batch in _batch_by_dimension(batches):
            unit_vecs, groups = (
                unit_rows(as_matrix(batch["embedding"])),
                batch["group"].to_numpy(),
            )
            by_table = [
                hashing.cells(unit_vecs, groups, table, side == GUEST)
                for table in range(hashing.n_tables)
            ]
            cells = np.stack(by_table, axis=1)[:, :, int(side == GUEST) :]
            row_idx, tables, _ = np.indices(cells.shape, np.int32).reshape(
                3, cells.size
            )
            yield pa.record_batch(
                {
                    "bucket": cells.ravel(),
                    "table": tables,
                    "key": batch["key"].take(row_idx),
                }
            )

    members = vectors.select("key", "group", "embedding").mapInArrow(
        hash_vectors, "bucket long, table int, key long"
    )
    return members.withColumn("side", F.lit(side))


def _batch_by_dimension(batches: Batches) -> Batches:
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            rows = batch.filter(dimensions == dimension)
            yield from (
                rows[start : start + HASHED_ROWS]
                for start in range(0, len(rows), HASHED_ROWS)
            )


def _verify_tile(
    hashing: LatticeHash, rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> Batches:
    matrix = as_matrix(rows["embedding"])
    unit_vecs = unit_rows(matrix)
    cosines = unit_vecs[left] @ unit_vecs[right].T
    is_candidate = (cosines >= hashing.threshold - ROUNDING_MARGIN) & (
        (left[0] != right[0]) | (left[:, None] < right)
    )
    if not is_candidate.any():
        return
    src, dst = np.nonzero(is_candidate)
    src = left[src]
    dst = right[dst]
    is_match = cosines[is_candidate] > hashing.threshold + ROUNDING_MARGIN
    borderline = np.flatnonzero(~is_match)
    for start in range(0, len(borderline), HASHED_ROWS):
        pairs = borderline[start : start + HASHED_ROWS]
        is_match[pairs] = (
            paired_cosines(matrix[src[pairs]], matrix[dst[pairs]]) >= hashing.threshold
        )
    yield from summarise_links(
        rows,
        *_deduplicate_pairs(hashing, rows, unit_vecs, src[is_match], dst[is_match])
    )


def _deduplicate_pairs(
    hashing: LatticeHash,
    rows: pa.RecordBatch,
    unit_vecs: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that collided in an earlier table. For mutual probes, keep the pair in the smaller key's cell."""
    keys = rows["key"].to_numpy()
    groups = rows["group"].to_numpy()
    current_table = rows["table"][0].as_py()
    for table in range(current_table + 1):
        if not len(src):
            break
        cells = hashing.cells(unit_vecs, groups, table)
        is_duplicate = (cells[src, 1:] == cells[dst, :1]).any(axis=1)
        if table < current_table:
            is_duplicate |= (cells[dst] == cells[src, :1]).any(axis=1)
        else:
            is_duplicate &= keys[dst] < keys[src]
        src, dst = src[~is_duplicate], dst[~is_duplicate]
    return src, dst
