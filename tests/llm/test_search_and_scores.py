"""Ranked search, hard negatives and language-model scores against plain versions, on made-up rows and the test tables."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from verdant.llm import context_mixing, hard_negatives, text_scan

JOBS = {"hard_negatives.sql": hard_negatives.embedding_negatives, "ranked_documents.sql": text_scan.rank_for_benchmark}


def test_segment_bounds_hold():
    rng = np.random.default_rng(5)
    a, b = rng.normal(0.3, 1, (40, 32)), rng.normal(-0.1, 2, (50, 32))
    for x, y in ((f(hard_negatives.summaries(a)), f(hard_negatives.summaries(b))) for f in (lambda s: s, hard_negatives.coarser)):
        half = x.shape[1] // 2
        middle, reach = x[:, :half] @ y[:, :half].T, x[:, half:] @ y[:, half:].T
        assert (np.abs(a @ b.T - middle) <= reach + 1e-9).all()


def test_class_probabilities_add_up():
    """Over all classes the next word's probabilities sum to one, whatever the mixer has learned."""
    rng = np.random.default_rng(1)
    words = rng.integers(0, 2**64, 300, dtype=np.uint64)[rng.integers(0, 40, 5000)]
    bounds = np.arange(0, 5001, 50)
    seen = np.zeros(2 * context_mixing.SLOTS)
    totals = np.bincount(context_mixing.word_classes(words), minlength=context_mixing.CLASSES).astype(float)
    frequent = np.unique(words)[:5]
    for _, classes, lines in context_mixing.steps(words, bounds, frequent):
        np.add.at(seen, ((lines << 5)[:, :, None] + context_mixing._PLACE[:, :, classes]).ravel(), 1)
    weights = rng.uniform(0, 1, (context_mixing.CONTEXTS, 48)).astype(np.float32)
    refined = np.log10((np.arange(context_mixing.LEVELS) + 1) / (context_mixing.LEVELS + 1))
    model = context_mixing.MixingModel(frequent, totals, np.ones(context_mixing.CLASSES), seen, weights, refined)
    model.prepare()
    every = np.arange(context_mixing.CLASSES, dtype=np.uint64) << np.uint64(52)
    pairs = np.stack([np.full(len(every), words[0]), every], axis=1).ravel()
    scores = model.class_scores(pairs, np.arange(0, len(pairs) + 1, 2))[1::2]
    assert abs((10**scores).sum() - 1) < 1e-3
