"""Shifted Hilbert curves over random projections of a vector space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 63
_MAX_AXIS_BITS = 31

# Maximum shift of a curve's grid along each axis, in quantile space.
_MAX_SHIFT = 1 / 3

# Rescaled tanh(0.85 z) approximates the normal CDF, so points spread about evenly across cells.
_NORMAL_SLOPE = 0.85


@dataclass(frozen=True)
class Curves:
    """Projection directions (scaled to the data's spread) and grid shifts for each curve."""

    center: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, n_axes: int, seed: int) -> Curves:
        """Generate random curves, using the sample only to estimate the center and scale."""
        rng = np.random.default_rng(seed)
        n_dims = sample.shape[1]
        directions, _ = np.linalg.qr(
            rng.normal(size=(n_curves, n_dims, min(n_axes, n_dims)))
        )
        center = np.median(sample, axis=0)
        scale = np.quantile(
            np.abs((sample - center) @ directions), 0.68, axis=1, keepdims=True
        )
        shifts = rng.uniform(0, _MAX_SHIFT, scale.shape)
        return cls(center, directions / np.where(scale > 0, scale, 1), shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return Hilbert indices with one row per vector and one column per curve."""
        bits = min(_KEY_BITS // self.directions.shape[2], _MAX_AXIS_BITS)
        keys = []
        for directions, shifts in zip(self.directions, self.shifts, strict=True):
            quantiles = (
                1 + np.tanh(_NORMAL_SLOPE * (vectors - self.center) @ directions)
            ) / 2
            cells = (quantiles + shifts) / (1 + _MAX_SHIFT) * 2**bits
            keys.append(hilbert_index(cells.astype(np.int64), bits))
        return np.stack(keys, axis=1)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = cells.T.copy()
    # From the most significant bit down, invert or swap the lower bits into their sub-cube's frame.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask | is_bit_set * low_mask

    # The interleaved bits now form the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
