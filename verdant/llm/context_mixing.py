"""Log probability of texts from hashed-context bit predictors mixed by gated logistic weights.

A word's hash gives it one of 4096 classes. The 12 bits of its class are
predicted one by one: each context (none, the word before, the last frequent
word) has counts of the bits that followed it, and a mixer adds up their
logits with weights that depend on how much each context has seen. A last
table turns the mixer's logit into the probability it proved to have. Within
its class a word has the share of its count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.words import mix, span_hashes, text_slices, word_spans

BITS = 12
CLASSES = 1 << BITS
# Four bits share a line of 16 counters; the two hashed contexts have this many lines each.
LINES = 1 << 16
SLOTS = 2 * 16 * LINES
CONTEXTS = 3
# Slopes and curvatures of a gate's weights.
SUMS = CONTEXTS + CONTEXTS * (CONTEXTS + 1) // 2
FREQUENT = 256
LEVELS = 257
STEP_WORDS = 2048
# Counts travel in parts of the table.
PART = 1 << 16
# The most frequent words are looked up in each task, the others by a join.
HOT_WORDS = 1 << 17
# Mixing weights start here and take at most this many steps, each over all counted texts; caution holds back gates with few words.
START_WEIGHT, NEWTON_STEPS, CAUTION = 0.4, 8, 50.0
END = np.uint64(0x5851F42D4C957F2D)
START = np.uint64(0x14057B7EF767814F)

_codes = np.arange(CLASSES)
_BIT = np.array([_codes >> (BITS - 1 - d) & 1 for d in range(BITS)]).reshape(3, 4, -1)
_SIGN = (2 * _BIT - 1).astype(np.float32)
_NODE = np.array([(1 << d % 4) + (_codes >> (BITS - d) & ((1 << d % 4) - 1)) for d in range(BITS)]).reshape(3, 4, -1)
_PLACE = 2 * _NODE + _BIT
_LINE = np.array([np.zeros(CLASSES, int), 1 + (_codes >> 8), 17 + (_codes >> 4)])
_PREFIX = mix(np.arange(17 + 256, dtype=np.uint64) + np.uint64(1))
_TRUST = np.minimum(np.log2(np.arange(256) + 1.0) / 2 + 0.5, 3).astype(np.int64)
_GROUP = 16 * np.arange(3)[:, None]
_GATES = 48


def word_stream(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes of lower-cased words, row bounds) of slices of a string column; every text ends in one END."""
    for _, data, bounds in text_slices(texts):
        starts, ends, rows = word_spans(data, bounds)
        yield np.insert(span_hashes(data, starts, ends, lower=True), rows[1:], END), rows + np.arange(len(rows))


def word_classes(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BITS)).astype(np.int64)


def steps(words: np.ndarray, bounds: np.ndarray, frequent: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(words of the step, their classes, counter line of both hashed contexts, group of four bits and word)."""
    first = np.zeros(len(words), dtype=bool)
    first[bounds[:-1]] = True
    before = np.roll(words, 1)
    before[first] = START
    known = first | np.isin(before, frequent)
    last = before[np.maximum.accumulate(np.where(known, np.arange(len(words)), 0))]
    hashed = (mix(before), mix(last * np.uint64(5)))
    for at in range(0, len(words), STEP_WORDS):
        part = slice(at, min(at + STEP_WORDS, len(words)))
        classes = word_classes(words[part])
        salt = _PREFIX[_LINE[:, classes]]
        lines = np.empty((2, 3, len(classes)), dtype=np.int64)
        for k, context in enumerate(hashed):
            lines[k] = ((context[part] ^ salt) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.int64) + k * LINES
        yield part, classes, lines


def levels(z: np.ndarray) -> np.ndarray:
    """The refinement's entry for the logit of a bit that came; that of -z mirrors it."""
    return np.clip(np.rint(z * 16) + LEVELS // 2, 0, LEVELS - 1).astype(np.int64)


def class_tree(totals: np.ndarray) -> np.ndarray:
    """Counts of zeros and ones at every counter of the context "none", from the count of every class."""
    tree = np.zeros(2 * 16 * (17 + 256))
    for group in range(3):
        for bit in range(4):
            np.add.at(tree, 32 * _LINE[group] + _PLACE[group, bit], totals)
    return tree


@dataclass
class MixingModel:
    """Counts of bits by context, mixing weights by gate, and the refined log10 probability of every level."""

    frequent: np.ndarray
    totals: np.ndarray
    outcomes: np.ndarray
    seen: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def prepare(self) -> None:
        """Turn counts into logits and gates, once in each task."""
        both = np.concatenate([self.seen, class_tree(self.totals)]).astype(np.float32).reshape(-1, 16, 2)
        self.logits = (np.log(both[..., 1] + np.float32(0.4)) - np.log(both[..., 0] + np.float32(0.4))).ravel()
        self.trust = _TRUST[np.minimum(both[:, 1].sum(1), 255).astype(np.int64)]

    def class_scores(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 of each word's class probability, given the words before it, over the outcomes in its class."""
        out = np.empty(len(words))
        share = np.log10(self.outcomes)
        for part, classes, lines in steps(words, bounds, self.frequent):
            gate = self.trust[lines[0]] * 4 + self.trust[lines[1]] + _GROUP
            node = np.take(_NODE, classes, axis=2)
            z = np.zeros(node.shape, dtype=np.float32)
            for k, line in enumerate((*lines, _LINE[:, classes] + 2 * LINES)):
                x = np.take(self.logits, (line << 4)[:, None] + node)
                x *= np.take(self.weights[k], gate)[:, None]
                z += x
            z *= np.take(_SIGN, classes, axis=2)
            out[part] = np.take(self.refined, levels(z)).sum((0, 1)) - share[classes]
        return out


def mixer_sums(seen: np.ndarray, totals: np.ndarray, frequent: np.ndarray, weights: np.ndarray, texts: Iterator[pa.Array]) -> np.ndarray:
    """Sums over every bit of counted texts, at these weights; no bit is judged by its own count.

    The rows of the first part are the slopes of the log likelihood and its
    curvatures (the lower triangle) by gate; the rest says how often a bit of
    each level came.
    """
    # What the model says of each bit, and how often its context came, if this one time had not been counted.
    both = np.concatenate([seen, class_tree(totals)]).astype(np.float32).reshape(-1, 2)
    logits = (np.log(np.maximum(both - 1, 0) + np.float32(0.4)) - np.log(both[:, ::-1] + np.float32(0.4))).ravel()
    trusts = _TRUST[np.clip(both.sum(1) - 1, 0, 255).astype(np.int64)]
    weights = weights.astype(np.float32)
    sums, hits = np.zeros((SUMS, _GATES)), np.zeros(LEVELS)
    for column in texts:
        for words, bounds in word_stream(column):
            for _, classes, lines in steps(words, bounds, frequent):
                lines = np.concatenate([lines, (_LINE[:, classes] + 2 * LINES)[None]])
                x = np.take(logits, (lines << 5)[:, :, None] + np.take(_PLACE, classes, axis=2))
                # The first counter of a line counts all that came in its context.
                trust = np.take(trusts, (lines[:2] << 4) + 1)
                gate = trust[0] * 4 + trust[1] + _GROUP
                z = (weights[:, gate][:, :, None] * x).sum(0)
                hits += np.bincount(levels(z).ravel(), minlength=LEVELS)
                missed = 1 / (1 + np.exp(z))
                parts = [missed * x[j] for j in range(CONTEXTS)]
                totalled = [part.sum(1) for part in parts]
                for j in range(CONTEXTS):
                    parts[j] *= 1 - missed
                    totalled += [np.einsum("gbw,gbw->gw", parts[j], x[k]) for k in range(j + 1)]
                for row, part in zip(sums, totalled):
                    row += np.bincount(gate.ravel(), part.ravel(), _GATES)
    return np.append(sums, hits)


def fit_mixer(docs: DataFrame, seen: np.ndarray, totals: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixing weights and refinement of the counted texts `docs`, by Newton steps on the likelihood of all their words."""
    shared = docs.sparkSession.sparkContext.broadcast(seen)

    def passed(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = mixer_sums(shared.value, totals, frequent, weights, (batch["text"] for batch in batches))
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], ["sums"])

        rows = docs.select("text").mapInArrow(add, "sums binary").collect()
        total = sum((np.frombuffer(row["sums"]) for row in rows), np.zeros(SUMS * _GATES + LEVELS))
        return total[:-LEVELS].reshape(-1, _GATES), total[-LEVELS:]

    weights = np.full((CONTEXTS, _GATES), START_WEIGHT)
    for _ in range(NEWTON_STEPS):
        sums, hits = passed(weights)
        # Gates with few words stay near the start.
        slopes = sums[:CONTEXTS] - CAUTION * (weights - START_WEIGHT)
        curves = np.zeros((_GATES, CONTEXTS, CONTEXTS))
        low, high = np.tril_indices(CONTEXTS)
        curves[:, low, high] = curves[:, high, low] = sums[CONTEXTS:].T
        curves += CAUTION * np.eye(CONTEXTS)
        step = np.linalg.solve(curves, slopes.T[..., None])[..., 0].T
        weights = weights + step
        # What is left after a step is about the square of it, so the levels of the last pass serve as well.
        if np.abs(step).max() < 0.1:
            break
    hits = hits + 50 / (1 + np.exp(-(np.arange(LEVELS) - LEVELS // 2) / 16))
    return weights.astype(np.float32), np.log10(hits / (hits + hits[::-1]))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count) of all texts; the word is its 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in word_stream(batch["text"]):
                distinct, n = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["word", "count"])

    return docs.select("text").mapInArrow(count, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def bit_counts(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """The zeros and ones after every hashed context in all of `docs`.

    Each task sends the counters it touched; they are added up part by part,
    and the finished table of fixed size comes to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * SLOTS, dtype=np.uint32)
        for batch in batches:
            for words, bounds in word_stream(batch["text"]):
                for _, classes, lines in steps(words, bounds, frequent):
                    np.add.at(seen, ((lines << 5)[:, :, None] + np.take(_PLACE, classes, axis=2)).ravel(), np.uint32(1))
        touched = [np.flatnonzero(part) for part in seen.reshape(-1, PART)]
        places = [at.astype(np.uint16).tobytes() for at in touched]
        counts = [part[at].tobytes() for part, at in zip(seen.reshape(-1, PART), touched)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(touched)), pa.int32()), pa.array(places, pa.binary()), pa.array(counts, pa.binary())], ["part", "places", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
                total = sums.setdefault(part, np.zeros(PART))
                total[np.frombuffer(places, dtype=np.uint16)] += np.frombuffer(counts, dtype=np.uint32)
        parts = [total.astype(np.float32).tobytes() for total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])

    counted = docs.select("text").mapInArrow(count, "part int, places binary, counts binary")
    table = np.zeros((2 * SLOTS // PART, PART), dtype=np.float32)
    for row in counted.repartition("part").mapInArrow(add, "part int, sums binary").collect():
        table[row["part"]] = np.frombuffer(row["sums"], dtype=np.float32)
    return table.ravel()


def train_mixing(docs: DataFrame, counts: DataFrame, frequent: np.ndarray) -> MixingModel:
    """A model of all texts of `docs`, whose word counts are `counts`, with its most frequent words."""
    in_class = F.shiftrightunsigned("word", 64 - BITS).alias("class")
    totals, outcomes = np.zeros(CLASSES), np.ones(CLASSES)
    for row in counts.groupBy(in_class).agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        totals[row["class"]] = row["n"]
        outcomes[row["class"]] += row["n"] + row["words"]
    seen = bit_counts(docs, frequent)
    weights, refined = fit_mixer(docs, seen, totals, frequent)
    return MixingModel(frequent, totals, outcomes, seen, weights, refined)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """log10 probabilities of the whole texts of `docs` (doc_id, text), by what `training` (text) holds.

    Returns a row for each row of `docs`: doc_id, n_tokens, n_known,
    train_tokens, base_score, score and bits_per_byte. Tokens are the words,
    A-Z lower-cased, and one end. `base_score` adds up the words' smoothed
    shares (count + 1) / (tokens + distinct tokens + 1); `score` also uses the
    words before. A word that `training` lacks counts as one more outcome, once
    seen.

    Null and empty texts hold the end alone. Repeated rows are scored and
    learned from as often as they stand there; a null doc_id stays null. With
    an empty `training` all base scores are zero. Extra columns are ignored.
    """
    training, docs = training.select("text"), docs.select("doc_id", "text")
    counts = word_counts(training).checkpoint()
    # Words that are about equally frequent are hot together, so that no task sends a list of its own.
    band = F.floor(8 * F.log2("count"))
    bands = counts.groupBy(band.alias("band")).agg(F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("words")).orderBy(F.desc("band")).collect()
    tokens, distinct = sum(row["tokens"] for row in bands), sum(row["words"] for row in bands)
    within = [row["band"] for row, n in zip(bands, accumulate(row["words"] for row in bands)) if n <= HOT_WORDS]
    top = counts.where(band >= min(within, default=1 << 10)).toPandas().sort_values("word")
    hot, often = np.append(top["word"], 2**63 - 1).astype(np.int64), np.append(top["count"], 0).astype(float)
    frequent = top.sort_values(["count", "word"], ascending=[False, True])["word"].to_numpy(np.int64)[:FREQUENT]
    shared = docs.sparkSession.sparkContext.broadcast((train_mixing(training, counts, frequent.view(np.uint64)), hot, often))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hot, often = shared.value
        model.prepare()
        for batch in batches:
            row = 0
            for words, bounds in word_stream(batch["text"]):
                keys = words.view(np.int64)
                place = np.searchsorted(hot, keys)
                place[place == len(hot)] = 0
                found = hot[place] == keys
                count = np.where(found, often[place], 0)
                before = np.append(0, np.cumsum(~found))[bounds]
                columns = [
                    batch["doc_id"].slice(row, len(bounds) - 1),
                    pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), bounds[:-1])),
                    pa.array(np.add.reduceat(np.log10(count + 1), bounds[:-1])),
                    pa.array(np.add.reduceat(model.class_scores(words, bounds), bounds[:-1])),
                    pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(keys[~found])),
                    pc.binary_length(batch["text"].slice(row, len(bounds) - 1)).cast(pa.int64()),
                ]
                row += len(bounds) - 1
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "known", "shares", "class_score", "rare", "n_bytes"])

    schema = "doc_id bigint, n_tokens bigint, known bigint, shares double, class_score double, rare array<bigint>, n_bytes bigint"
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, schema)
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("also_known"), F.sum(F.log10(F.col("count") + 1)).alias("also_shares"))
    shares = F.col("shares") + F.coalesce("also_shares", F.lit(0.0))
    total = F.col("class_score") + shares
    return rows.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (shares - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"),
        total.alias("score"),
        F.when(F.col("n_bytes") > 0, -total * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def corpus_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of the ids, by checksum, takes no part in the counts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(docs, docs.where(~held)).withColumn("held_out", held)
