"""Compare DimensionScan's top-k tracking with brute force, using thresholds too loose to prune a true neighbour."""

import numpy as np
import pytest

from brackish.llm.dimension_scan import DimensionScan, random_rotation
from brackish.llm.vectors import unit_rows


@pytest.mark.parametrize("k", [1, 5])
@pytest.mark.parametrize("n_lists", [1, 4, 50])
def test_top_k_matches_brute_force_for_unordered_queries(k, n_lists):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(140, 8))
    ids = np.arange(140)
    queries, candidates = np.split(rng.permutation(140), [40])
    scan = DimensionScan(
        matrix,
        ids,
        k,
        random_rotation(8, seed=0),
        [(slice(0, 4), 1.0), (slice(4, 8), 1.0)],
    )
    for candidate_batch in np.split(candidates, n_lists):
        scan.scan(queries, candidate_batch)

    cosines = unit_rows(matrix[queries]) @ unit_rows(matrix[candidates]).T
    assert np.array_equal(
        scan.neighbours[queries], candidates[np.argsort(-cosines, axis=1)[:, :k]]
    )
