"""Statistics operators against textbook values and brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from verdant.functions.distributions import chi2_upper, f_upper, t_two_sided
import verdant.operators.ranks as rank_operators


def test_tail_probabilities_match_closed_forms():
    # chi-square with 2 degrees of freedom has survival exp(-x/2)
    assert chi2_upper(6.712644, 2) == pytest.approx(math.exp(-6.712644 / 2), rel=1e-9)
    # t with 1 degree of freedom is Cauchy: P(|T|>t) = 1 - 2 atan(t)/pi
    assert t_two_sided(1.7, 1) == pytest.approx(1 - 2 * math.atan(1.7) / math.pi, rel=1e-9)
    assert f_upper(14.866667, 2, 6) == pytest.approx(0.004734, abs=1e-6)
    assert t_two_sided(0.0, 10) == pytest.approx(1.0)
