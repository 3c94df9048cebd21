"""De-duplication against brute force on small texts made up for the tests."""

from __future__ import annotations

import random
from verdant.llm.neardup import least_matches

SCHEMA = "doc_id bigint, text string, n bigint, cuts string"


def sentence(rng, n, size=500):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def test_pruning_keeps_likely_pairs():
    least = least_matches(0.8, 1e-4)
    assert least == sorted(least)
    assert 0.4 * 128 < least[-1] < 0.8 * 128


def cut_by_hand(rows):
    seen, expected = set(), {}
    for i, text in rows:
        w = (text or "").split()
        keep = [True] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                keep[k : k + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(w), keep.count(False), " ".join(x for x, k in zip(w, keep) if k))
    return expected
