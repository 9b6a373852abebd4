"""Words of whole texts as hashes, and windows of words that repeat."""

from __future__ import annotations

import numpy as np


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word; only compared within one process."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def in_repeated_window(hashes: np.ndarray, width: int) -> np.ndarray:
    """True for the words that a window of ``width`` words covers which occurs twice or more."""
    covered = np.zeros(len(hashes), bool)
    n = len(hashes) - width + 1
    if n < 2:
        return covered
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if same.any():
        repeated = np.zeros(n, bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        for k in range(width):
            covered[k : k + n] |= repeated
    return covered
