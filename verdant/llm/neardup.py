"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact confirmation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.linking import crowded_buckets, link_buckets, remaining_pairs
from verdant.llm.words import window_hashes, word_hashes

BANDS, BAND_ROWS, BATCH = 25, 5, 32
SIGNATURE = 128
_rng = np.random.default_rng(7)
_FACTOR = _rng.integers(1, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _rng.integers(0, 2**63, SIGNATURE, dtype=np.uint64)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `words` words.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    for _, hashes, bounds in word_hashes(texts, lower=True):
        runs = window_hashes(hashes, words)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= words:
                yield np.unique(runs[start : end - words + 1])
            elif end > start:
                yield window_hashes(hashes[start:end], int(end - start))
            else:
                yield np.zeros(0, dtype=np.uint64)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the signature's hash functions over a shingle set."""
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 1024):
        np.minimum(low, (shingles[k : k + 1024, None] * _FACTOR + _SHIFT).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each batch end n, the fewest equal signature values that keep a pair.

    With a uniform prior, P(J >= t | m of n equal) is the chance that a
    binomial(n + 1, t) count is at most m. A pair is pruned once that chance is
    under `miss`, shared out over the batches.
    """
    ends = range(BATCH, SIGNATURE + 1, BATCH)
    out = []
    for n in ends:
        below, m = 0.0, -1
        while below < miss / len(ends):
            m += 1
            below += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature) of every document; key and signature are null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, marks = [], [], []
            last: dict[bytes, bytes] = {}
            for s in shingle_sets(batch["text"], words):
                sizes.append(len(s))
                key = blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                if key is not None and key not in last:
                    last[key] = minhash(s).tobytes()
                keys.append(key)
                marks.append(last.get(key))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(marks, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    schema = "doc_id bigint, n_shingles bigint, set_key binary, signature binary"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def _likely(pairs: DataFrame, signatures: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The pairs (a, b) that their signatures do not rule out, compared batch by batch."""
    least = least_matches(similarity, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x, y = (
                np.frombuffer(b"".join(batch[c].to_pylist()), dtype=np.uint32).reshape(-1, SIGNATURE)
                for c in ("sig_a", "sig_b")
            )
            alive, equal = np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
            for k, floor in enumerate(least):
                part = slice(k * BATCH, (k + 1) * BATCH)
                equal[alive] += (x[alive, part] == y[alive, part]).sum(axis=1)
                alive = alive[equal[alive] >= floor]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    left = signatures.select(F.col("rep").alias("a"), F.col("signature").alias("sig_a"))
    right = signatures.select(F.col("rep").alias("b"), F.col("signature").alias("sig_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sig_a", "sig_b").mapInArrow(run, "a bigint, b bigint")


def _shingles_of(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """(id, shingles) of the documents listed in `ids` (rep)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch["text"], words)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            values = pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(pa.array(ends), values)], ["id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    return texts.join(ids.select(F.col("rep").alias("id")).distinct(), "id", "left_semi").mapInArrow(
        sets, "id bigint, shingles array<bigint>"
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    percent = round(similarity * 100)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            (va, ea), (vb, eb) = ((c.flatten().to_numpy(), np.cumsum([0, *c.value_lengths().to_pylist()])) for c in (batch["set_a"], batch["set_b"]))
            for i in range(batch.num_rows):
                x, y = va[ea[i] : ea[i + 1]], vb[eb[i] : eb[i + 1]]
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, miss: float = 1e-4) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text).

    Two documents are linked when the Jaccard similarity of their sets of
    `words`-word shingles (A-Z folded) reaches `similarity`. A component is
    what links connect, named by its smallest doc_id, whose document is kept.

    1. Documents with equal shingle sets form one class, seen through its
       smallest doc_id from here on.
    2. Every signature band puts a class in a bucket. Each bucket compares its
       members with one hub: the class that shares most buckets, which is the
       text that the others are variants of. So a bucket of n makes n - 1 pairs.
    3. Signatures are compared in batches; a pair is dropped once the posterior
       chance of reaching the similarity is below `miss`. The full sets of the
       survivors decide.
    4. Buckets that still hold several components go through an exact join on
       rare shingles, so no link is lost to the choice of hubs.

    Null and empty texts have no shingles and stay alone. Rows without doc_id
    stay alone with a null component and are kept. Rows repeating a doc_id
    share its component. Extra columns of `docs` are ignored.
    """
    marks = _signatures(docs, words).checkpoint()
    known = marks.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
    classes = known.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature"))
    signatures = classes.groupBy("rep").agg(F.first("signature").alias("signature")).checkpoint()
    width = 4 * BAND_ROWS
    keys = [F.xxhash64(F.lit(i), F.substring("signature", 1 + i * width, width)) for i in range(BANDS)]
    bands = signatures.select("rep", F.explode(F.array(*keys)).alias("bucket"))
    bands = crowded_buckets(bands).checkpoint()
    sets = _shingles_of(bands, docs, words).checkpoint()
    found = link_buckets(
        bands,
        lambda pairs: _confirmed(_likely(pairs, signatures, similarity, miss), sets, similarity),
        lambda members: remaining_pairs(members, sets, similarity),
    )

    classed = classes.select("set_key", "rep").join(found.withColumnRenamed("node", "rep"), "rep", "left")
    classed = classed.select("set_key", F.coalesce("component", "rep").alias("component"))
    return marks.join(classed, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def corpus_near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table by four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4)
