"""Held-out accuracy of the trained classifiers, and their answers for odd texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from verdant.llm.quality import corpus_quality
from verdant.llm.toxicity import corpus_toxicity, fit_toxicity


def separation(rows, labels, name):
    """The chance that a good example scores above a bad one, over held-out rows."""
    known = {r["doc_id"]: r[name] for r in labels}
    pairs = [(r["score"], known[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in known]
    high, low = (np.array([s for s, y in pairs if y == k]) for k in (1, 0))
    return (high[:, None] > low).mean() + (high[:, None] == low).mean() / 2


def test_insults_are_found_with_inserted_characters():
    # Made-up texts; the insult is an ordinary dictionary word.
    rng = np.random.default_rng(0)
    words = np.array("river stone garden window letter summer morning paper bridge silver candle yellow".split())
    clean = [" ".join(rng.choice(words, 30)) for _ in range(120)]
    toxic = [f"{t} idiot {t} idiot" for t in clean[:40]]
    model = fit_toxicity(clean + toxic, np.array([0] * 120 + [1] * 40))
    plain, gapped, inserted, none, empty = model.score(
        pa.array([f"{clean[50]} idiot idiot", f"{clean[50]} i.d.i.o.t id-iot", f"{clean[50]} idxiot idiiot", clean[50], None])
    )
    assert min(plain, gapped) > 0.5 > max(none, empty)
    assert inserted > none
