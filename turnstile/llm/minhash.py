"""MinHash values of shingle sets."""

from __future__ import annotations

import numpy as np

ODD = np.random.default_rng(97).integers(1, 1 << 62, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(shingles: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` 32-bit minimum hashes for each text that has shingles; zeros for the others."""
    out = np.zeros((len(first) - 1, size), np.uint32)
    filled = np.flatnonzero(np.diff(first) > 0)
    if len(filled):
        at = first[:-1][filled]
        for k in range(size):
            out[filled, k] = np.minimum.reduceat(((shingles * ODD[k]) >> np.uint64(32)).astype(np.uint32), at)
    return out
