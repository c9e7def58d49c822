"""Shifted Hilbert curves over random projections of vectors, for maximum inner product search."""

from dataclasses import dataclass
from typing import Self

import numpy as np

N_AXES = 10
BITS_PER_AXIS = 6

# Grid width in standard deviations of each projection. Each curve shifts the grid by up to one standard deviation.
GRID_STDS = 8.0


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each with its own low-dimensional projection and shift.

    An extra coordinate lifts all vectors onto a sphere, where a query's nearest neighbor is the vector with the
    largest inner product (Bachrach et al., 2014).
    """

    radius: float
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, radius: float, n_curves: int, seed: int) -> Self:
        """Center and scale the grids on `sample`. `radius` is the maximum vector norm in the full dataset."""
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(n_curves, sample.shape[1] + 1, N_AXES))
        projected = _lift_to_sphere(sample / radius) @ directions
        span = GRID_STDS * np.maximum(projected.std(axis=1, keepdims=True), 1e-12)
        shifts = rng.uniform(-0.5, 0.5, span.shape) / GRID_STDS
        return cls(
            radius,
            directions / span,
            0.5 + shifts - projected.mean(axis=1, keepdims=True) / span,
        )

    def vector_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys of indexed vectors, one row per curve."""
        return self._keys(vectors / self.radius)

    def query_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys of queries, which are normalized to unit length first."""
        return self._keys(queries / np.linalg.norm(queries, axis=1, keepdims=True))

    def _keys(self, scaled_vectors: np.ndarray) -> np.ndarray:
        grid_size = 2**BITS_PER_AXIS
        cells = np.clip(
            (_lift_to_sphere(scaled_vectors) @ self.projections + self.shifts)
            * grid_size,
            0,
            grid_size - 1,
        )
        return np.array(
            [hilbert_keys(curve_cells, BITS_PER_AXIS) for curve_cells in cells]
        )


def _lift_to_sphere(scaled_vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [scaled_vectors, np.sqrt(np.maximum(1 - (scaled_vectors**2).sum(axis=1), 0))]
    )
