"""Toxicity scores from a subsequence string-kernel support vector machine."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.words import text_slices, word_spans

# The kernel compares three-letter subsequences; letters may lie this far apart, at a cost per skipped letter.
REACH, DECAY = 4, 0.6
PATTERNS = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]
START, END = 62, 63
LANDMARKS = 160


def _letter_codes() -> np.ndarray:
    """A code under 62 for each byte: letters without case, then the second bytes of accented letters, else 0."""
    code = np.zeros(256, dtype=np.int32)
    for i in range(26):
        code[[65 + i, 97 + i]] = i + 1
    for b in range(0x80, 0xC0):
        code[b] = 27 + (b | 0x20) % 32
    return code


_CODE = _letter_codes()


def encode(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(letter codes, word bounds, text bounds) of slices of a string column.

    Each word stands between two markers and keeps only its letters, so that
    symbols put between or around them change nothing.
    """
    for _, data, bounds in text_slices(texts):
        starts, _, words = word_spans(data, bounds)
        letters = _CODE[data]
        known = letters > 0
        edges = np.concatenate([[0], np.cumsum(known)])[np.append(starts, len(data))]
        marked = np.insert(letters[known], np.repeat(edges, 2)[1:-1], np.tile([START, END], len(starts)))
        yield marked, edges + 2 * np.arange(len(edges)), words


def kernel(codes: np.ndarray, bounds: np.ndarray, table: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """Sum of `table` over each word's gapped letter triples, over the word's own length in that space.

    `rows` gives each triple's row in the table, by default its own number.
    """
    if len(bounds) < 2:
        return np.zeros((0, *table.shape[1:]))
    size = np.diff(bounds)
    total = np.zeros((len(codes), *table.shape[1:]), dtype=np.float32)
    norm = np.zeros(len(size))
    left = np.repeat(bounds[1:], size) - np.arange(len(codes))
    high, middle = codes << 12, codes << 6
    for a, b in PATTERNS:
        weight = DECAY ** (b - 2)
        norm += weight**2 * np.maximum(size - b, 0)
        n = max(len(codes) - b, 0)
        triple = high[:n] | middle[a : a + n] | codes[b : b + n]
        value = table[triple if rows is None else rows[triple]]
        inside = (left[:n] > b) * np.float32(weight)
        total[:n] += value * (inside if value.ndim == 1 else inside[:, None])
    norm = np.sqrt(np.maximum(norm, 1)).reshape(-1, *[1] * (total.ndim - 1))
    return np.add.reduceat(total, bounds[:-1], axis=0) / norm


def landmark_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(table, rows): one column per landmark with its share of each letter triple, and each triple's row.

    Only the triples of some landmark have a row of their own; row 0 is empty.
    """
    found: dict[tuple[int, int], float] = {}
    for j, word in enumerate(words):
        for codes, _, _ in encode(pa.array([word])):
            for a, b in PATTERNS:
                for i in range(len(codes) - b):
                    triple = int(codes[i]) << 12 | int(codes[i + a]) << 6 | int(codes[i + b])
                    found[triple, j] = found.get((triple, j), 0) + DECAY ** (b - 2)
    rows = np.zeros(1 << 18, dtype=np.int32)
    used = np.unique([triple for triple, _ in found]).astype(int)
    rows[used] = np.arange(1, len(used) + 1)
    table = np.zeros((len(used) + 1, len(words)), dtype=np.float32)
    for (triple, j), value in found.items():
        table[rows[triple], j] = value
    return table / np.maximum(np.sqrt((table**2).sum(0)), 1e-9), rows


def _evidence(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text: the best word score, the number of words above 0, and that number for the text's length."""
    out = np.zeros((len(bounds) - 1, 3))
    out[:, 0] = -1
    size = np.diff(bounds)
    full = np.flatnonzero(size)
    if len(full):
        hits = np.add.reduceat(np.clip(2 * scores, 0, 1), bounds[full])
        best = np.maximum.reduceat(scores, bounds[full])
        out[full] = np.column_stack([np.clip(best, -1, 1), np.log1p(hits), hits / np.sqrt(size[full] + 50)])
    return out


@dataclass
class ToxicityModel:
    """Word weights of the machine, folded over its landmarks into one value per letter triple."""

    table: np.ndarray
    offset: float
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        parts = [_evidence(kernel(codes, edges, self.table) + self.offset, words) for codes, edges, words in encode(texts)]
        return np.concatenate(parts) if parts else np.zeros((0, 3))

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text to be toxic."""
        return 1 / (1 + np.exp(-(self.evidence(texts) @ self.weights[:-1] + self.weights[-1])))


def _hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss by Newton steps, both classes weighing the same."""
    share = weight * np.where(y > 0, 0.5 / max(weight[y > 0].sum(), 1), 0.5 / max(weight[y < 0].sum(), 1))
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        on = y * (x @ w) < 1
        weighted = x[on] * share[on, None]
        new = np.linalg.solve(weighted.T @ x[on] + penalty * np.eye(len(w)), weighted.T @ y[on])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], w[-1]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression weights, the constant last, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ w)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - 0.05 * w)
    return w


def fit_toxicity(texts: list[str], labels: np.ndarray, rounds: int = 4) -> ToxicityModel:
    """Learn from whole texts which words make them toxic.

    Only texts are labelled, so each round takes the three words of every text
    that now look most toxic: in toxic texts they are the examples, in clean
    texts the counterexamples. The first round ranks words by how much more
    often they occur in toxic texts.
    """
    labels = np.asarray(labels, dtype=float)
    ids: dict[str, int] = {}
    bare: dict[str, int] = {}

    def word_id(word: str) -> int:
        if word not in bare:
            letters = re.sub(r"[\W\d_]+", "", word.lower()) or "-"
            bare[word] = ids.setdefault(letters, len(ids))
        return bare[word]

    members = [np.unique([word_id(w) for w in t.split()] or [word_id("-")]) for t in texts]
    vocabulary = list(ids)
    toxic, clean = (np.zeros(len(vocabulary)) for _ in range(2))
    for at, y in zip(members, labels):
        (toxic if y else clean)[at] += 1
    prior = max(toxic.sum(), 1) / max(toxic.sum() + clean.sum(), 1)
    rank = (toxic - prior * (toxic + clean)) / np.sqrt(prior * (1 - prior) * (toxic + clean) + 1)
    order = np.argsort(-rank, kind="stable")
    common = np.argsort(-clean, kind="stable")[: LANDMARKS // 4]
    landmarks, rows = landmark_table([vocabulary[i] for i in np.unique(np.concatenate([order[: LANDMARKS - len(common)], common]))])
    values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3))
    scores, table, offset = rank, landmarks[:, 0][rows], 0.0
    for _ in range(rounds):
        best = [at[np.argsort(-scores[at], kind="stable")[:3]] for at in members]
        bad = np.unique(np.concatenate([b for b, y in zip(best, labels) if y and len(b)] or [[0]])).astype(int)
        bad = bad[toxic[bad] > clean[bad] * prior / (1 - prior) * 2]
        good = np.unique(np.concatenate([b for b, y in zip(best, labels) if not y] + [common])).astype(int)
        good = np.setdiff1d(good, bad)
        chosen = np.concatenate([bad, good])
        parts = np.array_split(chosen, 1 + len(chosen) // 2000)
        slices = (piece for part in parts for piece in encode(pa.array([vocabulary[i] for i in part])))
        x = np.concatenate([kernel(codes, edges, landmarks, rows) for codes, edges, _ in slices]) @ whiten
        # A word weighs as much as the texts that contain it.
        weight = np.concatenate([toxic[bad], 1 + clean[good]])
        w, offset = _hinge(x, np.where(np.arange(len(chosen)) < len(bad), 1.0, -1.0), weight)
        table = (landmarks @ (whiten @ w)).astype(np.float32)[rows]
        scores = np.concatenate([kernel(c, e, table) for c, e, _ in encode(pa.array(vocabulary))]) + offset
    model = ToxicityModel(table, float(offset), np.zeros(4))
    model.weights = _logistic(model.evidence(pa.array(texts, pa.string())), labels)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> ToxicityModel:
    """Fit on at most `max_documents` labelled rows of `docs`, chosen by a hash of doc_id.

    Without any labelled text no word is known to be toxic, and all texts score alike.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").where("text is not null").select("doc_id", "text", "toxic")
    sample = [(r["text"], r["toxic"]) for r in sorted(rows.collect())] or [("", 0)]
    return fit_toxicity([text for text, _ in sample], np.array([toxic for _, toxic in sample]))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's probability for whole texts; null and empty texts get that of a text without any toxic word."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text)


def corpus_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids, by checksum, takes no part in training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held)
    scored = docs.select("doc_id", held.alias("held_out"), toxicity_score(train_toxicity(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
