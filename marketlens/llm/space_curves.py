"""Places of vectors along Hilbert curves, so that a sort puts near vectors side by side.

Each curve orders the vectors by a few random projections of its own. A
projection's cells hold equally many vectors of a sample, and the grid of each
curve is shifted, so that vectors split by one curve's cells share one of another.
"""

from __future__ import annotations

import numpy as np

DIMENSIONS, BITS = 4, 12


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where the Hilbert curve reaches each row of integer coordinates below ``2**bits``.

    Works from the coarsest cubes to the finest: the cube a point is in decides
    how the curve inside is turned, and the turned coordinates read as a Gray code.
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axis ^= swapped
            axes[0] ^= np.where(upper, below, swapped)
    code = np.bitwise_xor.accumulate(axes, axis=0)
    # The last coordinate's higher bits flip all lower ones.
    flips, rest = np.zeros_like(code[-1]), code[-1] >> 1
    while rest.any():
        flips ^= rest
        rest >>= 1
    code ^= flips
    places = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in code:
            places = places << 1 | (axis >> level & 1)
    return places


class Curves:
    """Several Hilbert curves through the space that a sample of vectors spans."""

    def __init__(self, sample: np.ndarray, count: int):
        self._projections, self._levels, self._shifts = [], [], []
        for seed in range(count):
            random = np.random.default_rng(seed)
            self._projections.append(random.normal(size=(sample.shape[1], DIMENSIONS)))
            self._levels.append(np.sort(sample @ self._projections[-1], axis=0))
            self._shifts.append(random.random(DIMENSIONS))

    def places(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Each curve's places of all ``vectors``."""
        found = []
        for projection, levels, shifts in zip(self._projections, self._levels, self._shifts):
            at = np.stack([np.searchsorted(levels[:, i], column) for i, column in enumerate((vectors @ projection).T)], axis=1)
            # Shares of the sample from 0 to 1, moved by up to 1 and halved to fit the grid.
            cells = (at / len(levels) + shifts) / 2 * (1 << BITS)
            found.append(hilbert_places(cells.astype(np.int64).clip(max=(1 << BITS) - 1), BITS))
        return found
