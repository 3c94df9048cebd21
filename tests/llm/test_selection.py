"""Search, mixing, packing, rules and preference formatting on small rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
from verdant.llm.packing import optimal_boundaries


def test_bucket_boundaries_are_optimal():
    lengths, counts = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 1, 7, 2, 2, 1])

    def padding(ends):
        return sum(n * (min(e for e in ends if e >= x) - x) for x, n in zip(lengths, counts))

    best = min(padding([*ends, 30]) for ends in itertools.combinations(lengths[:-1], 2))
    assert padding(optimal_boundaries(lengths, counts, lengths * counts, 3)) == best
