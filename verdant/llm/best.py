"""Keep the best entries of many lists while their candidates stream by."""

from __future__ import annotations

import numpy as np


def best_of_each(of: np.ndarray, score: np.ndarray, found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k entries with the highest score for every value of `of`, best first, ties to the smaller `found`."""
    order = np.lexsort((found, -score, of))
    of, score, found = of[order], score[order], found[order]
    kept = np.arange(len(of)) - np.searchsorted(of, of) < k
    return of[kept], score[kept], found[kept]


def floors(of: np.ndarray, score: np.ndarray, k: int, n: int) -> np.ndarray:
    """For each of n lists the k-th score of `best_of_each`'s result, -inf while a list is shorter."""
    out = np.full(n, -np.inf)
    last = np.arange(len(of)) - np.searchsorted(of, of) == k - 1
    out[of[last]] = score[last]
    return out
