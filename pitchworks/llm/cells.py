"""Partition vectors into Voronoi cells around k-means centroids and prune cells for radius searches."""

from __future__ import annotations

import numpy as np

# Maximum number of pairwise distances held in memory at once.
MAX_PAIRS_PER_BATCH = 1 << 20

_KMEANS_ITERATIONS = 8
_ROUNDING_TOLERANCE = 1e-7


class VoronoiCells:
    """Up to `count` k-means cells fitted on a sample. Each vector belongs to its nearest centroid's cell."""

    def __init__(self, sample: np.ndarray, count: int, seed: int):
        # Centre the data on its median to reduce floating-point error in the dot products.
        self._origin = np.median(sample, axis=0)
        self.centres = np.random.default_rng(seed).permutation(
            np.unique(sample, axis=0)
        )[:count]
        for _ in range(_KMEANS_ITERATIONS):
            _, cell_ids, cell_sizes = np.unique(
                self.of(sample), return_inverse=True, return_counts=True
            )
            self.centres = np.zeros((len(cell_sizes), sample.shape[1]))
            np.add.at(self.centres, cell_ids, sample / cell_sizes[cell_ids, None])

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        return np.concatenate(
            [
                self._squared_distances(batch).argmin(axis=1)
                for batch in self._parts(vectors)
            ]
        )

    def within(self, vectors: np.ndarray, radii: np.ndarray) -> list[np.ndarray]:
        """Return, for each vector, the cells that may contain a neighbour within its radius (inclusive).

        Every other cell lies beyond the hyperplane halfway between its centroid and the vector's own
        centroid, so a cell is pruned if that hyperplane is farther away than the radius.
        """
        candidate_cells = []
        for batch, batch_radii in zip(
            self._parts(vectors), self._parts(radii[:, None])
        ):
            sq_dists = self._squared_distances(batch)
            centroid_dists = np.sqrt(
                self._squared_distances(self.centres[sq_dists.argmin(axis=1)])
            )
            tolerance = _ROUNDING_TOLERANCE * (
                sq_dists + ((batch - self._origin) ** 2).sum(axis=1, keepdims=True)
            )
            with np.errstate(invalid="ignore"):
                is_pruned = (
                    sq_dists - sq_dists.min(axis=1, keepdims=True)
                    > 2 * centroid_dists * batch_radii + tolerance
                )
            candidate_cells += map(np.flatnonzero, ~is_pruned)
        return candidate_cells

    def _parts(self, rows: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            rows,
            min(len(rows) * len(self.centres) // MAX_PAIRS_PER_BATCH + 1, len(rows)),
        )

    def _squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        points = vectors - self._origin
        centroids = self.centres - self._origin
        return (
            (points**2).sum(axis=1, keepdims=True)
            + (centroids**2).sum(axis=1)
            - 2 * points @ centroids.T
        ).clip(0)
