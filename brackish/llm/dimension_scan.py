"""Nearest-neighbour scan that compares one block of dimensions at a time and prunes distant candidates early.

After a random rotation, the fraction of a squared distance that falls in the first d of D dimensions follows a
Beta(d/2, (D-d)/2) distribution. A partial distance can therefore reject the hypothesis that a candidate is nearer than
the current k-th neighbour (Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search", 2023).
"""

import numpy as np

from brackish.llm.arrays import lengths_to_row_indices, concat_ranges, run_offsets
from brackish.llm.vectors import paired_cosines, unit_rows

# Tolerance for float32 rounding error in distances, so that ties are never pruned.
DISTANCE_MARGIN = 1e-5
VALUES_PER_STEP = 2**20


def random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Generate a random orthogonal matrix."""
    return np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimension, dimension))
    )[0]


def critical_distance_ratio(
    n_scanned: int, dimension: int, significance: float
) -> float:
    """Return the squared-distance fraction that the first `n_scanned` dimensions exceed with probability `significance`."""
    if n_scanned >= dimension:
        return 1.0
    angles = np.linspace(0, np.pi / 2, 4097)[1:-1]
    log_density = (n_scanned - 1) * np.log(np.sin(angles)) + (
        dimension - n_scanned - 1
    ) * np.log(np.cos(angles))
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.sin(
            angles[
                np.searchsorted(
                    cumulative_mass, (1 - significance) * cumulative_mass[-1]
                )
            ]
        )
        ** 2
    )


class DimensionScan:
    """Track the running top-k neighbours of each query. Queries and candidates are row indices into one matrix."""

    def __init__(
        self,
        matrix: np.ndarray,
        ids: np.ndarray,
        k: int,
        rotation: np.ndarray,
        block_ratios: list[tuple[slice, float]],
    ) -> None:
        rotated = (unit_rows(matrix) @ rotation).astype(np.float32)
        self._blocks = [
            (np.ascontiguousarray(rotated[:, columns]), ratio)
            for columns, ratio in block_ratios
        ]
        self._matrix, self._ids, self._k = matrix, ids, k
        self.scores = np.full((len(matrix), k), -np.inf)
        self.neighbours = np.zeros((len(matrix), k), np.int64)
        self.n_blocks_read = 0

    def scan(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Compare every candidate with every query and update the top-k neighbours."""
        (first_block, first_ratio), *remaining_blocks = self._blocks
        query_vecs = first_block[queries]
        cand_vecs = first_block[candidates]
        partial_dists = (
            (query_vecs**2).sum(axis=1)[:, None]
            + (cand_vecs**2).sum(axis=1)
            - 2 * query_vecs @ cand_vecs.T
        )
        in_range = (
            partial_dists
            <= first_ratio * self._radii(queries)[:, None] + DISTANCE_MARGIN
        )
        in_range &= self._ids[queries, None] != self._ids[candidates]
        self.n_blocks_read += partial_dists.size
        rows, columns = np.nonzero(in_range)
        queries = queries[rows]
        candidates = candidates[columns]
        partial_dists = partial_dists[in_range]
        for block, ratio in remaining_blocks:
            differences = block.take(queries, axis=0) - block.take(candidates, axis=0)
            partial_dists += np.einsum("ij,ij->i", differences, differences)
            self.n_blocks_read += partial_dists.size
            in_range = partial_dists <= ratio * self._radii(queries) + DISTANCE_MARGIN
            queries = queries[in_range]
            candidates = candidates[in_range]
            partial_dists = partial_dists[in_range]
        if len(queries):
            self._keep_nearest(queries, candidates, partial_dists)

    def _radii(self, queries: np.ndarray) -> np.ndarray:
        """Return the squared distance to each query's k-th neighbour, or infinity if it has fewer than k."""
        return 2 - 2 * self.scores[queries, -1]

    def _keep_nearest(
        self, queries: np.ndarray, candidates: np.ndarray, distances: np.ndarray
    ) -> None:
        # Each query's pairs are contiguous, but the queries are not necessarily sorted.
        offsets = run_offsets(queries)
        run_ids = lengths_to_row_indices(np.diff(offsets))
        kth_dists = distances[np.lexsort([distances, run_ids])][
            np.minimum(offsets[:-1] + self._k, offsets[1:]) - 1
        ]
        shortlist = np.flatnonzero(
            distances <= kth_dists[run_ids] + 2 * DISTANCE_MARGIN
        )
        chunks = np.array_split(
            shortlist, -(-len(shortlist) * self._matrix.shape[1] // VALUES_PER_STEP)
        )
        cosines = [
            paired_cosines(
                self._matrix[queries[chunk]], self._matrix[candidates[chunk]]
            )
            for chunk in chunks
        ]

        unique_queries = queries[offsets[:-1]]
        query_idx = np.concatenate(
            [np.repeat(unique_queries, self._k), queries[shortlist]]
        )
        scores = np.concatenate([self.scores[unique_queries].ravel(), *cosines])
        ids = np.concatenate(
            [self.neighbours[unique_queries].ravel(), self._ids[candidates[shortlist]]]
        )
        order = np.lexsort([ids, -scores, query_idx])
        top_k = order[
            concat_ranges(
                run_offsets(query_idx[order])[:-1],
                np.full(len(unique_queries), self._k),
            )
        ].reshape(-1, self._k)
        self.scores[query_idx[top_k[:, 0]]], self.neighbours[query_idx[top_k[:, 0]]] = (
            scores[top_k],
            ids[top_k],
        )
