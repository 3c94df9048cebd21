"""Document quality from random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.words import span_hashes, text_slices

# Tokens share this many vectors by hash, so the table has one size for every corpus.
ROWS, WIDTH = 1 << 15, 32
MARKS, NEIGHBOURS = 4, 2
CHUNK = 512
_rng = np.random.default_rng(11)
_PLACES = np.argsort(_rng.random((ROWS, WIDTH)), axis=1)[:, :MARKS].astype(np.int64)
_SIGNS = _rng.choice([-1.0, 1.0], (ROWS, MARKS))

_KIND = np.full(256, 3, dtype=np.uint8)
_KIND[[*range(97, 123), *range(128, 256)]] = 1
_KIND[65:91] = 2
_KIND[[0x20, *range(0x09, 0x0E)]] = 0


def token_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(vector row of each token, text bounds) of slices of a string column.

    A token is a run of letters, or of other visible characters; a capital
    starts a new one unless it follows a capital.
    """
    for _, data, bounds in text_slices(texts):
        kind = _KIND[data]
        before = np.concatenate([[0], kind[:-1]]).astype(np.uint8)
        before[bounds[:-1][bounds[:-1] < len(data)]] = 0
        joined = (kind == 1) & (before == 2)
        starts = np.flatnonzero((kind > 0) & (kind != before) & ~joined)
        limit = np.append(np.flatnonzero(((kind != before) & ~joined) | (kind == 0)), len(data))
        ends = limit[np.searchsorted(limit, starts, side="right")]
        rows = (span_hashes(data, starts, ends) % np.uint64(ROWS)).astype(np.int64)
        yield rows, np.searchsorted(starts, bounds)


def context_vectors(docs: DataFrame) -> np.ndarray:
    """The vector table: every token's sum of the random index vectors of its neighbours in all of `docs` (text).

    Each task adds up its part of the fixed-size table; the parts are summed in
    chunks of rows, and the finished table comes to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(ROWS * WIDTH)
        for batch in batches:
            for rows, bounds in token_rows(batch["text"]):
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                for gap in range(1, NEIGHBOURS + 1):
                    near = text[gap:] == text[:-gap]
                    a, b = rows[:-gap][near], rows[gap:][near]
                    for x, y in ((a, b), (b, a)):
                        for k in range(MARKS):
                            table += np.bincount(x * WIDTH + _PLACES[y, k], _SIGNS[y, k], ROWS * WIDTH)
        parts = table.astype(np.float32).reshape(-1, CHUNK * WIDTH)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, blob in zip(batch["part"].to_pylist(), batch["sums"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(blob, dtype=np.float32).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "sums"])

    schema = "part int, sums binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    table = np.zeros((ROWS // CHUNK, CHUNK * WIDTH))
    for row in parts:
        table[row["part"]] = np.frombuffer(row["sums"])
    table = table.reshape(ROWS, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Each text's mean token vector, the mean of its squares and its log length; zeros without tokens."""
    out = []
    for rows, bounds in token_rows(texts):
        size = np.diff(bounds)
        sums = np.zeros((len(size), 2 * WIDTH + 1))
        full = np.flatnonzero(size)
        if len(full):
            found = vectors[rows]
            sums[full, :WIDTH] = np.add.reduceat(found, bounds[full], axis=0) / size[full, None]
            sums[full, WIDTH:-1] = np.add.reduceat(found**2, bounds[full], axis=0) / size[full, None]
            sums[full, -1] = np.log1p(size[full])
        out.append(sums)
    return np.concatenate(out) if out else np.zeros((0, 2 * WIDTH + 1))


@dataclass
class QualityModel:
    """Two layers over standardised pooled vectors, with a temperature that calibrates the probability."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        first, bias, last, offset = self.layers
        return np.tanh((x - self.centre) / self.scale @ first + bias) @ last + offset[0]

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text to be of good quality."""
        return 1 / (1 + np.exp(-self.logits(pool(texts, self.vectors)) / self.temperature))


def fit_quality(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, hidden: int = 24, epochs: int = 120, seed: int = 3) -> QualityModel:
    """Train on pooled vectors; every eighth row only sets the temperature."""
    rng = np.random.default_rng(seed)
    aside = np.arange(len(x)) % 8 == 7
    train, labels = x[~aside], y[~aside].astype(float)
    model = QualityModel(vectors, train.mean(0), train.std(0) + 1e-6, [])
    model.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    speed, spread = ([np.zeros_like(p) for p in model.layers] for _ in range(2))
    scaled, step = (train - model.centre) / model.scale, 0
    for _ in range(epochs):
        order = rng.permutation(len(scaled))
        for k in range(0, len(order), 128):
            at, step = order[k : k + 128], step + 1
            first, bias, last, offset = model.layers
            inner = np.tanh(scaled[at] @ first + bias)
            error = (1 / (1 + np.exp(-(inner @ last + offset[0]))) - labels[at]) / len(at)
            back = np.outer(error, last) * (1 - inner**2)
            slopes = [scaled[at].T @ back + 1e-3 * first, back.sum(0), inner.T @ error + 1e-3 * last, np.array([error.sum()])]
            for p, g, m, v in zip(model.layers, slopes, speed, spread):
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if aside.any():
        z, t = model.logits(x[aside]), np.geomspace(0.25, 8, 60)
        loss = [np.logaddexp(0, -np.where(y[aside] > 0, 1, -1) * z / k).mean() for k in t]
        model.temperature = float(t[int(np.argmin(loss))])
    return model


def train_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 20000) -> QualityModel:
    """Word vectors from all of `docs`; the network from at most `max_documents` labelled rows, chosen by a hash of doc_id."""
    vectors = context_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<double>")
    def pooled(texts: pa.Array) -> pa.Array:
        return pa.array(list(pool(texts, shared.value)), pa.list_(pa.float64()))

    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", pooled("text").alias("x"))
    rows = sorted(rows.collect(), key=lambda r: (r["doc_id"], r["x"]))
    x = np.array([r["x"] for r in rows]).reshape(-1, 2 * WIDTH + 1)
    if len(x) == 0:
        x, rows = np.zeros((1, 2 * WIDTH + 1)), [{"quality": 0}]
    return fit_quality(x, np.array([r["quality"] for r in rows]), vectors)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The model's probability for whole texts; null and empty texts get that of a text without tokens."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text)


def corpus_quality(spark, sf_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the ids, by checksum, takes no part in training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held)
    scored = docs.select("doc_id", held.alias("held_out"), quality_score(train_quality(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
