"""Compare lattice hashing and nearest-neighbour search with brute force on synthetic vectors."""

import math

import numpy as np
import pytest

from brackish.llm import queries
from brackish.llm.dimension_scan import (
    DimensionScan,
    critical_distance_ratio,
    random_rotation,
)
from brackish.llm.embedding_dedup import embedding_components
from brackish.llm.lattice import NEIGHBOUR_OFFSETS, LatticeHash, nearest_lattice_points
from brackish.llm.neighbours import (
    RESULT_SCHEMA,
    SearchSettings,
    measure_recall,
    nearest_neighbours,
)
from brackish.llm.vectors import unit_rows
from brackish.session import session_settings
from tests.llm.support import (
    NO_BROADCAST_CONF,
    SMALL_BATCH_CONF,
    brute_force_components,
    sample_rows,
    table,
)
from tests.support import assert_same_rows, make_df, collect_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 24,
    [None] + [1.0] * 23,
    [math.nan] * 24,
    [math.inf] + [1.0] * 23,
]


def compute_cosine_matrix(rows: list[tuple]) -> np.ndarray:
    unit_vectors = unit_rows(
        np.array([row[1] for row in rows], np.float32).astype(float)
    )
    return np.array([(unit_vectors * vector).sum(axis=1) for vector in unit_vectors])


def expected_components(rows: list[tuple]) -> list[tuple]:
    cosines = compute_cosine_matrix(rows)
    labels = [row[2] for row in rows]

    def is_near_duplicate(i: int, j: int) -> bool:
        return (
            labels[i] is not None and labels[i] == labels[j] and cosines[i, j] >= 0.98
        )

    links = brute_force_components([row[0] for row in rows], is_near_duplicate)
    return [
        (row[0], n_links, component, row[0] == component)
        for row, (n_links, component) in zip(rows, links)
    ]


def assert_valid_neighbours(
    actual: list[tuple], rows: list[tuple], every: int
) -> float:
    """Validate each query's top-5 ranks and scores, then return the recall, which must be at least 0.9."""
    cosines = compute_cosine_matrix(rows)
    index_by_id = {row[0]: i for i, row in enumerate(rows)}
    hits = []
    for query in (vec_id for vec_id in index_by_id if vec_id % every == 0):
        scores = {
            vec_id: cosines[index_by_id[query], i]
            for vec_id, i in index_by_id.items()
            if vec_id != query
        }
        top_k = sorted(row[1:] for row in actual if row[0] == query)
        assert [rank for rank, _, _ in top_k] == [1, 2, 3, 4, 5]
        assert top_k == sorted(top_k, key=lambda row: (-row[2], row[1]))
        assert [score for _, _, score in top_k] == pytest.approx(
            [scores[vec_id] for _, vec_id, _ in top_k], abs=1e-14
        )
        expected_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:5]
        hits += [vec_id in expected_ids for _, vec_id, _ in top_k]
    assert len(hits) == len(actual) and np.mean(hits) >= 0.9
    return np.mean(hits)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(8).normal(0, 3, (2000, 8))
    centres = nearest_lattice_points(points)
    assert len(NEIGHBOUR_OFFSETS) == 240 and set(
        (NEIGHBOUR_OFFSETS**2).sum(axis=1)
    ) == {2}
    assert (
        not (centres.sum(axis=1) % 2).any()
        and not ((centres - centres[:, :1]) % 1).any()
    )
    assert ((points - centres) @ NEIGHBOUR_OFFSETS.T).max() <= 1


def test_hashes_collide_at_similarity_threshold_but_not_for_orthogonal_pairs():
    rng = np.random.default_rng(9)
    hasher = LatticeHash()
    groups = np.zeros(4000, np.int64)
    vectors = unit_rows(rng.normal(size=(4000, 64)))
    orthogonal = rng.normal(size=(4000, 64))
    orthogonal = unit_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )

    def compute_collision_rate(others: np.ndarray) -> float:
        tables = (
            (hasher.cells(vectors, groups, n), hasher.cells(others, groups, n))
            for n in range(hasher.n_tables)
        )
        return np.any(
            [((a == b[:, :1]) | (b == a[:, :1])).any(axis=1) for a, b in tables], axis=0
        ).mean()

    assert (
        compute_collision_rate(0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal)
        > 0.999
    )
    assert compute_collision_rate(orthogonal) < 0.001


@pytest.mark.parametrize(
    ("slice_rows", "settings"), [(512, {}), (24, NO_BROADCAST_CONF | SMALL_BATCH_CONF)]
)
def test_links_and_components_match_brute_force(spark, slice_rows, settings):
    rng = np.random.default_rng(10)
    cluster = rng.normal(size=24) + rng.normal(0, 0.12, (70, 24))
    chain = rng.normal(size=24) + rng.normal(0, 0.12, (25, 24)).cumsum(axis=0)
    vectors = np.concatenate(
        [cluster, cluster[:5], 1e30 * cluster[:3], chain, rng.normal(size=(40, 24))]
    )
    labels = [1] * len(vectors) + [2, 2, None, None]
    vectors = [*vectors.tolist(), *[cluster[0].tolist()] * 4]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors, labels))
    rows.append(rows[0])
    invalid = [(-i, vector, 1) for i, vector in enumerate(INVALID_VECTORS * 2, start=3)]
    edge_cases = [(None, vectors[0], 1), (-1, [1.0, 2.0], 1), (-2, [1.0, 2.1], 1)]
    expected = (
        expected_components(rows)
        + [(row[0], 0, row[0], True) for row in invalid]
        + expected_components(edge_cases[1:])
    )
    with session_settings(spark, settings):
        actual = embedding_components(
            table(spark, rows + invalid + edge_cases, "embeddings"),
            slice_rows=slice_rows,
        )
        assert_same_rows(actual, expected)


def test_false_pruning_rate_matches_significance_level():
    unit_vectors = unit_rows(np.random.default_rng(11).normal(size=(50_000, 40)))
    for n_dims_read in (1, 16, 39):
        ratios = (unit_vectors[:, :n_dims_read] ** 2).sum(axis=1)
        assert (
            ratios > critical_distance_ratio(n_dims_read, 40, 0.05)
        ).mean() == pytest.approx(0.05, abs=0.006)


def test_scan_skips_most_blocks_with_high_recall():
    rng = np.random.default_rng(12)
    matrix = rng.normal(size=(20, 128))[rng.integers(20, size=3000)] + rng.normal(
        0, 0.3, (3000, 128)
    )
    thresholds = [
        (slice(end - 16, end), critical_distance_ratio(end, 128, 0.002))
        for end in range(16, 129, 16)
    ]
    scan = DimensionScan(
        matrix, np.arange(3000), 5, random_rotation(128, 0), thresholds
    )
    for candidates in np.array_split(np.arange(3000), 30):
        scan.scan(np.arange(40), candidates)
    expected_ids = np.argsort(-unit_rows(matrix[:40]) @ unit_rows(matrix).T)[:, 1:6]
    assert (scan.neighbours[:40, :, None] == expected_ids[:, None]).any(
        axis=2
    ).mean() > 0.97
    assert scan.n_blocks_read < 0.3 * 40 * 3000 * len(thresholds)


def test_finds_neighbours_across_tiles_with_duplicate_and_invalid_rows(spark):
    rng = np.random.default_rng(13)
    vectors = np.concatenate(
        [rng.normal(size=(800, 24)), np.tile(rng.normal(size=24), (400, 1))]
    )
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in zip(rng.permutation(1200).tolist(), vectors.tolist())
    ]
    invalid = [
        (-10 * i, vector, 1)
        for i, vector in enumerate([*INVALID_VECTORS, [1.0]], start=1)
    ]
    embeddings = table(
        spark, [*rows, *invalid, (None, rows[0][1], 1), *rows[-100:] * 6], "embeddings"
    )
    settings = SearchSettings(
        sample_rows=300, calibration_queries=60, slice_values=24 * 100
    )
    actual = nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 10 = 0"), settings=settings
    )
    assert_valid_neighbours(collect_rows(actual), rows, every=10)


def test_returns_each_candidate_once_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0], 1),
        (1, [-1.0, 0.0], 1),
        (3, [0.0, 2.0], 1),
        *[(2, [0.0, 1.0], 1)] * 9,
    ]
    embeddings = table(spark, rows, "embeddings")
    actual = nearest_neighbours(embeddings, embeddings.filter("vec_id = 0"))
    assert_same_rows(actual, [(0, 1, 2, 0.0), (0, 2, 3, 0.0), (0, 3, 1, -1.0)])


def test_recall_counts_ties_but_not_more_distant_neighbours(spark):
    rows = [(vec_id, [3.0, 4.0], 1) for vec_id in range(200)] + [(200, [1.0, 0.0], 1)]
    embeddings = table(spark, rows, "embeddings")
    neighbours = make_df(
        spark,
        [(0, 1, 77, 1.0), (0, 2, 123, 1.0), (1, 1, 88, 1.0), (1, 2, 200, 0.6)],
        RESULT_SCHEMA,
    )
    assert (
        measure_recall(embeddings, embeddings.filter("vec_id < 3"), neighbours, k=2)
        == 3 / 6
    )


def test_empty_tables_return_empty_results(spark):
    empty_df = table(spark, [], "embeddings")
    assert (
        embedding_components(empty_df).isEmpty()
        and nearest_neighbours(empty_df, empty_df).isEmpty()
    )


def test_sample_embedding_queries_match_brute_force(spark, sample_dir):
    rows = sample_rows(sample_dir, "embeddings")
    assert_same_rows(
        queries.embedding_duplicates(spark, sample_dir), expected_components(rows)
    )
    embeddings = table(spark, rows, "embeddings")
    neighbours = queries.embedding_neighbours(spark, sample_dir)
    recall = assert_valid_neighbours(collect_rows(neighbours), rows, every=50)
    assert measure_recall(
        embeddings, embeddings.filter("vec_id % 50 = 0"), neighbours
    ) == pytest.approx(recall)
