"""String functions: LCS similarity, accent folding and mass labels."""

from __future__ import annotations

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from verdant.functions.text import lcs_length, similarity


def lcs_brute(a: str, b: str) -> int:
    dp = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            dp[i][j] = dp[i - 1][j - 1] + 1 if a[i - 1] == b[j - 1] else max(dp[i - 1][j], dp[i][j - 1])
    return dp[-1][-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcAB é", max_size=40), st.text(alphabet="abcAB é", max_size=40))
def test_bit_parallel_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == lcs_brute(a, b)


def test_similarity_examples():
    assert similarity("Poultry Meat", "Meat Poultry") == pytest.approx(100.0)
    assert similarity("Palm Oil", "Palmkernel Oil") == pytest.approx(72.7272, abs=1e-3)
    # case matters, so the token order differs after sorting
    assert similarity("Sugar cane", "Cane Sugar") == pytest.approx(50.0)
