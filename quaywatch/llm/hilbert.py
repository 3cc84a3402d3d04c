"""Order vectors along multiple Hilbert curves, each with its own random projection and shifted grid."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from quaywatch.llm.arrays import find_run_bounds

AXES = 12
BITS = 5

# Half-width of the grid in standard deviations. Values outside it are clipped to the edge.
_GRID_DEVIATIONS = 4


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates (Skilling, 2004)."""
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_bits
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """Hilbert orderings for maximum inner product search, range-partitioned into *windows* of similar size.

    Vectors with a large inner product tend to be close on each curve. An extra coordinate lifts every vector
    onto a sphere, and queries are scaled onto its equator, which reduces the problem to nearest-neighbour
    search (Neyshabur and Srebro, 2015). Window ids are consecutive across curves, in key order within each.
    """

    radius: float
    projections: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_curves: int, n_windows: int, seed: int
    ) -> HilbertCurves:
        """Generate random projections and shifts, and estimate grid scales and window boundaries from a sample."""
        rng = np.random.default_rng(seed)
        radius = float(np.linalg.norm(sample, axis=1).max())
        projections = rng.standard_normal((sample.shape[1] + 1, n_curves * AXES))
        for start in range(0, n_curves * AXES, len(projections)):
            block = projections[:, start : start + len(projections)]
            block[:] = np.linalg.qr(block).Q
        projected = _lift_to_sphere(sample, radius) @ projections
        std = np.maximum(projected.std(axis=0), 1e-9 * radius)
        origins = projected.mean(axis=0) / std + rng.uniform(-0.5, 0.5, n_curves * AXES)
        unpartitioned = cls(
            radius, projections / std, origins, np.empty((0, n_curves), np.int64)
        )
        keys = np.sort(unpartitioned._keys(_lift_to_sphere(sample, radius)), axis=0)
        return replace(
            unpartitioned, bounds=keys[np.arange(1, n_windows) * len(keys) // n_windows]
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.projections) - 1

    @property
    def shape(self) -> tuple[int, int]:
        """The number of curves and the number of windows per curve."""
        return self.bounds.shape[1], len(self.bounds) + 1

    def windows(self, vectors: np.ndarray) -> np.ndarray:
        """Return the window id of each indexed vector on each curve."""
        return self._windows(_lift_to_sphere(vectors, self.radius))

    def query_windows(self, queries: np.ndarray) -> np.ndarray:
        """Return the id of the window to search around for each query on each curve."""
        scaled = queries * (
            self.radius / np.linalg.norm(queries, axis=1, keepdims=True)
        )
        return self._windows(np.pad(scaled, ((0, 0), (0, 1))))

    def _windows(self, points: np.ndarray) -> np.ndarray:
        n_curves, n_windows = self.shape
        local_ids = np.column_stack(
            list(map(np.searchsorted, self.bounds.T, self._keys(points).T))
        )
        return (local_ids + np.arange(n_curves) * n_windows).astype(np.int32)

    def _keys(self, points: np.ndarray) -> np.ndarray:
        normalized = (points @ self.projections - self.origins) / (
            2 * _GRID_DEVIATIONS
        ) + 0.5
        grid_coords = np.clip(normalized * (1 << BITS), 0, (1 << BITS) - 1)
        return hilbert_keys(grid_coords.reshape(-1, AXES), BITS).reshape(
            len(points), -1
        )


@dataclass(frozen=True)
class WindowDirectory:
    """Per-window vector ``counts`` and centroids (``centres``), used to select the windows a query probes."""

    curves: HilbertCurves
    counts: np.ndarray
    centres: np.ndarray

    @property
    def size(self) -> int:
        """The number of indexed vectors."""
        return int(self.counts.sum()) // self.curves.shape[0]

    def promise(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Score every window by the inner product of its centroid with each query.

        The window containing the query's key scores ``inf``, as do enough adjacent windows to cover more than
        ``k`` vectors on each side. Empty windows score ``-inf``.
        """
        scores = queries @ self.centres.T
        n_windows = self.curves.shape[1]
        query_windows = self.curves.query_windows(queries).T % n_windows
        for curve, (local_ids, starts, ends) in enumerate(
            zip(query_windows, *self._spans())
        ):
            is_nearby = (ends >= starts[local_ids, None] - k) & (
                starts <= ends[local_ids, None] + k
            )
            scores[:, curve * n_windows : (curve + 1) * n_windows][is_nearby] = np.inf
        scores[:, self.counts == 0] = -np.inf
        return scores

    def visited(self, queries: np.ndarray, k: int, n_probes: int) -> np.ndarray:
        """Return a boolean mask of the windows each query probes.

        Selects all non-empty windows around the query's keys, then the top-scoring ones up to ``n_probes`` in total.
        """
        scores = self.promise(queries, k)
        return (scores >= np.partition(scores, -n_probes, axis=1)[:, [-n_probes]]) & (
            self.counts > 0
        )

    def range_bounds(self, target_rows: int) -> np.ndarray:
        """Return offsets that split each curve's windows into contiguous ranges of about ``target_rows`` vectors."""
        starts, _ = self._spans()
        return find_run_bounds(
            np.arange(starts.size) // starts.shape[1], starts.ravel() // target_rows
        )

    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each window's vectors in its curve's sort order."""
        counts = self.counts.reshape(self.curves.shape)
        ends = counts.cumsum(axis=1)
        return ends - counts, ends


def _lift_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    return np.column_stack(
        (vectors, np.sqrt(np.maximum(radius**2 - (vectors**2).sum(axis=1), 0)))
    )
