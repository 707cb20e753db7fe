"""Locality-sensitive hashing of unit vectors to cells of the E8 lattice, the densest packing in eight dimensions.

E8 consists of the integer points with an even sum, together with the same points shifted by 1/2 in every coordinate
(Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice Quantizers and Codes", 1982).
"""

import math
from dataclasses import dataclass, field
from itertools import product

import numpy as np

from brackish.llm.arrays import splitmix64

# The 240 lattice points nearest to the origin. Each corresponds to one facet of a Voronoi cell.
NEIGHBOUR_OFFSETS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if np.count_nonzero(point) == 2]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each coordinate; if the sum is odd, round the one with the largest rounding error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dims = np.abs(points - rounded)[odd_rows].argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        points[odd_rows, max_error_dims] >= rounded[odd_rows, max_error_dims], 1, -1
    )
    return rounded


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row."""
    integers = _nearest_even_sum(points)
    half_integers = _nearest_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integers, half_integers)


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.ldexp(np.rint(np.ldexp(values, bits)), -bits)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH. Each table randomly projects a vector to `n_lattices` 8-D blocks and decodes each block to E8.

    Projections are scaled so that a pair at the cosine `threshold` differs by `jitter` in a typical coordinate. Besides
    its own cell, a vector probes the `n_probes` neighbouring cells with the nearest boundaries. Each additional lattice
    makes random collisions about a thousand times rarer, and requires about twice as many tables.
    """

    threshold: float = 0.98
    n_tables: int = 12
    n_lattices: int = 2
    n_probes: int = 6
    jitter: float = 0.14
    seed: int = 0
    _tables: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def _table(
        self, table: int, dimension: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a table's cached projection, linear cell hash coefficients, and hash delta for each neighbour."""
        if (table, dimension) not in self._tables:
            rng = np.random.default_rng([self.seed, table, dimension])
            scale = self.jitter / max(math.sqrt(2 - 2 * self.threshold), 1e-3)
            projection = _quantize(
                rng.normal(0, scale, (dimension, 8 * self.n_lattices)), 10
            )
            coefficients = rng.integers(2**63, size=(self.n_lattices, 8))
            hash_deltas = coefficients @ (2 * NEIGHBOUR_OFFSETS).astype(np.int64).T
            self._tables[table, dimension] = (
                projection,
                coefficients.ravel(),
                hash_deltas.ravel(),
            )
        return self._tables[table, dimension]

    def cells(
        self,
        unit_vecs: np.ndarray,
        groups: np.ndarray,
        table: int,
        multi_probe: bool = True,
    ) -> np.ndarray:
        """Return each unit vector's own cell hash, followed by its probe hashes. Different groups share no cells.

        Vectors and projections are quantized to fixed point so that all sums are exact: a vector gets the same cells in
        any batch and on any machine.
        """
        projection, coefficients, hash_deltas = self._table(table, unit_vecs.shape[1])
        points = (_quantize(unit_vecs, 18) @ projection).reshape(-1, 8)
        centres = nearest_lattice_points(points)
        cells = (2 * centres).astype(np.int64).reshape(
            len(unit_vecs), -1
        ) @ coefficients + splitmix64(groups + table)
        if not (multi_probe and self.n_probes):
            return cells[:, None]
        tie_breakers = np.ldexp(np.arange(len(hash_deltas)), -44)
        probe_scores = ((centres - points) @ NEIGHBOUR_OFFSETS.T).reshape(
            len(unit_vecs), -1
        ) + tie_breakers
        nearest = np.argpartition(probe_scores, self.n_probes - 1, axis=1)[
            :, : self.n_probes
        ]
        return np.column_stack([cells, cells[:, None] + hash_deltas[nearest]])
