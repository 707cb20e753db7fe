"""Approximate nearest neighbour search by cosine, using an inverted file (IVF) index and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid, and each query probes the lists of its nearest
centroids. The number of probes needed depends on the data, so it is calibrated against brute-force search. Lists are
grouped into shards, and a query is sent once to each shard it probes. Large shards and large query sets are split
into tiles.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.llm.arrays import (
    to_list_column,
    from_list_column,
    lengths_to_row_indices,
    run_offsets,
)
from brackish.llm.batches import Batches
from brackish.llm.dimension_scan import (
    DimensionScan,
    critical_distance_ratio,
    random_rotation,
)
from brackish.llm.tiles import GUEST, SETTLED, assign_tiles, map_tiles
from brackish.llm.vectors import as_matrix, is_valid_embedding, unit_rows
from brackish.scratch import materialize

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
CENTROID_ITERATIONS = 8
PRODUCT_CELLS = 2**21
SCAN_ROWS = 256
# Cosine differences below this tolerance are treated as rounding error.
TIE_MARGIN = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    Centroids are fitted on at most `sample_rows` vectors, and the probe count is calibrated on `calibration_queries`
    queries. `list_recall` is the fraction of those queries' true neighbours that the probed lists must contain.
    `significance` is the probability that a single test prunes a candidate exactly as close as the k-th best. There
    is at most one list per `sample_rows_per_list` sampled rows, which also bounds the size of the broadcast centroids.
    """

    sample_rows: int = 2**15
    sample_rows_per_list: int = 8
    calibration_queries: int = 256
    list_recall: float = 0.97
    significance: float = 0.002
    block_columns: int = 16
    slice_values: int = 2**20
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for the k nearest vectors found per query, or all if there are fewer.

    Both inputs have columns `(vec_id, embedding)`, and a query never matches its own id. `score` is the exact cosine
    similarity, with ties broken by the smaller id. Rows are skipped if the id is null, or if the vector is null, is
    zero, has a null or non-finite component, or doesn't have the most common dimension in `vectors`. Duplicate ids
    count once, using one of their vectors. Extra columns are ignored. If either input is empty, so is the result.
    """
    vectors, queries, dimension, n_vectors = _prepare_search_inputs(vectors, queries)
    if not (n_queries := queries.count()):
        return vectors.sparkSession.createDataFrame([], RESULT_SCHEMA)

    sample = _sample(vectors, n_vectors, settings.sample_rows, settings.seed)
    n_lists = max(
        1, min(math.isqrt(n_vectors), len(sample) // settings.sample_rows_per_list)
    )
    centroids = vectors.sparkSession.sparkContext.broadcast(
        fit_centroids(_unit_vectors(sample), n_lists)
    )
    query_sample = _sample(
        queries, n_queries, settings.calibration_queries, settings.seed
    )
    # Lists are never empty, so probing k + 1 of them yields at least k candidates besides the query itself.
    n_probes = max(
        _calibrate_probes(
            vectors, query_sample, centroids.value, k, settings.list_recall
        ),
        k + 1,
    )

    slice_rows = max(1, settings.slice_values // dimension)
    n_shards = min(len(centroids.value), math.ceil(2 * n_vectors / slice_rows))
    routed_vectors = _route_to_shards(vectors, centroids, 1, n_shards).withColumn(
        "side", F.lit(SETTLED)
    )
    routed_queries = _route_to_shards(
        queries, centroids, n_probes, n_shards
    ).withColumn("side", F.lit(GUEST))
    members = materialize(
        routed_vectors.union(routed_queries), "inverted-file"
    ).withColumn("load", F.lit(1))

    blocks = [
        slice(start, start + settings.block_columns)
        for start in range(0, dimension, settings.block_columns)
    ]
    tests = [
        (block, critical_distance_ratio(block.stop, dimension, settings.significance))
        for block in blocks
    ]
    search = partial(_search_tile, k, random_rotation(dimension, settings.seed), tests)
    candidates = map_tiles(
        assign_tiles(members, slice_rows),
        search,
        "query_id long, vec_id long, score double",
    )
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return _top_k(deduplicated, k).select("query_id", "rank", "vec_id", "score")


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    results: DataFrame,
    k: int = 5,
    sample_queries: int = 256,
    seed: int = 1,
) -> float | None:
    """Estimate the recall@k of `results` against a brute-force search on a sample of the queries.

    Use a different seed from the search to avoid evaluating on its calibration sample. A result counts as a hit if it
    is at least as close as the k-th true neighbour, so duplicate vectors are interchangeable.
    """
    vectors, queries, _, _ = _prepare_search_inputs(vectors, queries)
    if not (n_queries := queries.count()):
        return None
    query_sample = _sample(queries, n_queries, sample_queries, seed)
    query_id = F.get(
        F.lit(query_sample["vec_id"].to_numpy()), F.col("query_id").cast("int")
    ).alias("query_id")
    exact = _exact_neighbours(vectors, query_sample, k).select(query_id, "score")
    cutoffs = exact.groupBy("query_id").agg(
        F.count("*").alias("n_true"), (F.min("score") - TIE_MARGIN).alias("bar")
    )
    hits = (
        cutoffs.join(results, "query_id", "left")
        .groupBy("query_id", "n_true")
        .agg(F.expr("count_if(score >= bar) AS n"))
    )
    return hits.selectExpr("sum(least(n, n_true)) / sum(n_true)").first()[0]


def _prepare_search_inputs(
    vectors: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame, int, int]:
    """Return the valid vectors, the valid queries, their dimension and the number of valid vectors."""
    vectors, queries = (
        df.select(F.col("vec_id").cast("long"), "embedding").filter(
            F.col("vec_id").isNotNull() & is_valid_embedding()
        )
        for df in (vectors, queries)
    )
    dimension_counts = vectors.groupBy(F.size("embedding").alias("dimension")).count()
    dimension, n_vectors = dimension_counts.orderBy(
        F.desc("count"), "dimension"
    ).first() or (0, 0)
    return (
        *(df.filter(F.size("embedding") == dimension) for df in (vectors, queries)),
        dimension,
        n_vectors,
    )


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    return unit_rows(as_matrix(rows["embedding"]))


def _sample(rows: DataFrame, n_rows: int, max_rows: int, seed: int) -> pa.RecordBatch:
    """Collect up to `max_rows` rows with the smallest hashes. A loose prefilter limits the extra rows tasks send."""
    hash_fraction = (
        F.pmod(F.xxhash64("vec_id", "embedding", F.lit(seed)), F.lit(2**52)) / 2**52
    )
    for threshold in ((1.25 * max_rows + 64) / n_rows, 1):
        if len(
            sampled := rows.filter(hash_fraction < threshold)
            .orderBy(hash_fraction)
            .limit(max_rows)
            .toArrow()
        ):
            break
    return sampled.combine_chunks().to_batches()[0]


def _nearest_lists(
    unit_vectors: np.ndarray, centroids: np.ndarray, n_lists: int
) -> np.ndarray:
    """Return the indices of each vector's nearest centroids, nearest first."""
    nearest = []
    for chunk in np.array_split(
        unit_vectors, math.ceil(len(unit_vectors) * len(centroids) / PRODUCT_CELLS)
    ):
        cosines = chunk @ centroids.T
        ranked = (
            cosines.argmax(axis=1)[:, None]
            if n_lists == 1
            else np.argsort(-cosines, axis=1, kind="stable")
        )
        nearest.append(ranked[:, :n_lists].astype(np.int32))
    return np.concatenate(nearest)


def fit_centroids(unit_vectors: np.ndarray, n_lists: int) -> np.ndarray:
    """Run spherical k-means on randomly ordered unit vectors, dropping the centroids of empty clusters."""
    centroids = unit_vectors[:n_lists]
    for _ in range(CENTROID_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_lists(unit_vectors, centroids, 1)[:, 0], unit_vectors)
        centroids = unit_rows(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids[np.unique(_nearest_lists(unit_vectors, centroids, 1))]


def _exact_neighbours(
    vectors: DataFrame, query_sample: pa.RecordBatch, k: int
) -> DataFrame:
    """Find the exact k nearest neighbours for a small query sample. `query_id` is the query's index in the sample."""
    ids = query_sample["vec_id"].to_numpy()
    queries = _unit_vectors(query_sample)

    def brute_force_search(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            cosines = np.where(
                ids[:, None] != batch["vec_id"].to_numpy(),
                queries @ _unit_vectors(batch).T,
                -np.inf,
            )
            top_idx = np.argpartition(-cosines, min(k, len(batch)) - 1, axis=1)[:, :k]
            query_idx = np.indices(top_idx.shape)[0].ravel()
            top_idx = top_idx.ravel()
            matches = batch.take(top_idx).append_column("query_id", pa.array(query_idx))
            yield matches.append_column(
                "score", pa.array(cosines[query_idx, top_idx])
            ).filter(cosines[query_idx, top_idx] > -np.inf)

    schema = f"{vectors.schema.toNullable().toDDL()}, query_id long, score double"
    return _top_k(vectors.mapInArrow(brute_force_search, schema), k)


def _calibrate_probes(
    vectors: DataFrame,
    query_sample: pa.RecordBatch,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Return the number of lists the sampled queries must probe to reach the target recall."""
    if not len(exact := _exact_neighbours(vectors, query_sample, k).toArrow()):
        return len(centroids)
    exact = exact.combine_chunks().to_batches()[0]
    list_ranks = np.argsort(
        _nearest_lists(_unit_vectors(query_sample), centroids, len(centroids)), axis=1
    )
    probe_ranks = list_ranks[
        exact["query_id"].to_numpy(),
        _nearest_lists(_unit_vectors(exact), centroids, 1)[:, 0],
    ]
    return int(np.quantile(probe_ranks, recall, method="higher")) + 1


def _route_to_shards(
    rows: DataFrame, centroids: Broadcast, n_lists: int, n_shards: int
) -> DataFrame:
    """Emit each row as `(bucket, key, embedding, lists)`, once per shard that contains any of its nearest lists."""
    chunk_size = max(1, PRODUCT_CELLS // (n_lists * centroids.value.shape[1]))

    def route(batches: Batches) -> Batches:
        for chunk in (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            list_ids = np.sort(
                _nearest_lists(_unit_vectors(chunk), centroids.value, n_lists), axis=1
            )
            row_indices = np.indices(list_ids.shape)[0].ravel()
            list_ids = list_ids.ravel()
            shards = list_ids.astype(np.int64) * n_shards // len(centroids.value)
            runs = run_offsets(row_indices, shards)
            routed = chunk.take(row_indices[runs[:-1]]).append_column(
                "bucket", pa.array(shards[runs[:-1]])
            )
            yield routed.append_column("lists", to_list_column(list_ids, runs))

    schema = f"{rows.schema.toNullable().toDDL()}, bucket long, lists array<int>"
    return rows.mapInArrow(route, schema).withColumnRenamed("vec_id", "key")


def _unique_id_mask(
    row_indices: np.ndarray, ids: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Return a mask that deduplicates the given rows by id, independent of row order."""
    sorted_indices = row_indices[
        np.lexsort([matrix[row_indices].sum(axis=1), ids[row_indices]])
    ]
    return np.isin(
        np.arange(len(ids)), sorted_indices[run_offsets(ids[sorted_indices])[:-1]]
    )


def _search_tile(
    k: int,
    rotation: np.ndarray,
    tests: list,
    rows: pa.RecordBatch,
    filed: np.ndarray,
    queries: np.ndarray,
) -> Batches:
    """Scan a tile's inverted lists sequentially, so that each query's search radius shrinks during the scan."""
    ids, (list_ids, offsets) = rows["key"].to_numpy(), from_list_column(rows["lists"])
    matrix = as_matrix(rows["embedding"])
    scanner = DimensionScan(matrix, ids, k, rotation, tests)
    is_indexed, is_query = (
        _unique_id_mask(side, ids, matrix) for side in (filed, queries)
    )
    row_indices = lengths_to_row_indices(np.diff(offsets))
    order = np.lexsort([ids[row_indices], list_ids])
    for members in np.split(row_indices[order], run_offsets(list_ids[order])[1:-1]):
        candidates = members[is_indexed[members]]
        list_queries = members[is_query[members]]
        for start in range(0, len(candidates), SCAN_ROWS):
            for query_start in range(0, len(list_queries), SCAN_ROWS):
                scanner.scan(
                    list_queries[query_start : query_start + SCAN_ROWS],
                    candidates[start : start + SCAN_ROWS],
                )
    scores = scanner.scores[queries].ravel()
    results = {
        "query_id": np.repeat(ids[queries], k),
        "vec_id": scanner.neighbours[queries].ravel(),
        "score": scores,
    }
    yield pa.record_batch(results).filter(scores > -np.inf)
