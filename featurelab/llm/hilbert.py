"""Hilbert curve indexing (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`, a matrix of grid coordinates with `bits` bits each.

    Consecutive keys map to adjacent cells, which plain bit interleaving (Z-order) does not guarantee.
    """
    if cells.shape[1] * bits > 63:
        raise ValueError("A key has at most 63 bits")
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - reflect)
            axes[0] ^= swap_mask | low_mask * reflect
            axis ^= swap_mask
    gray = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | (axis >> level) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray
