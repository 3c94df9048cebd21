"""Hard negatives for contrastive training, found through bounds on vector segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from verdant.llm.best import best_of_each, floors

# Segments of 16 components are bounded first, then their quarters.
COARSE, FINE = 16, 4
# Anchors are searched in blocks of at most this many bytes; each block is one pass over the table.
BLOCK_BYTES = 16 << 20
TILE = 1024


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    """A list column as a matrix; short vectors end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dim))
    out[np.arange(dim) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Mean and deviation of every fine segment, scaled so that both sides' products bound the inner product.

    For two segments x and y of length n, x.y lies within
    n mean(x) mean(y) plus or minus |x - mean(x)| |y - mean(y)|.
    """
    parts = vectors.reshape(len(vectors), -1, FINE)
    mean = parts.mean(2)
    return np.concatenate([mean * FINE**0.5, np.linalg.norm(parts - mean[..., None], axis=2)], axis=1)


def coarser(fine: np.ndarray) -> np.ndarray:
    """The summaries of the coarse segments from those of their quarters."""
    mean, spread = (half.reshape(len(fine), -1, COARSE // FINE) for half in np.split(fine, 2, axis=1))
    middle = mean.mean(2)
    wide = np.sqrt((spread**2).sum(2) + ((mean - middle[..., None]) ** 2).sum(2))
    return np.concatenate([middle * (COARSE // FINE) ** 0.5, wide], axis=1)


def products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the rows a[i] and b[j]: pair by pair when few are asked for."""
    if 8 * len(i) > len(a) * len(b):
        return (a @ b.T)[i, j]
    return np.einsum("ij,ij->i", a[i], b[j])


class Segments:
    """Vectors with the summaries of their segments, coarse first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, fine: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.levels = [coarser(fine), fine]

    def part(self, at: np.ndarray | slice) -> Segments:
        some = object.__new__(Segments)
        some.ids, some.labels, some.vectors, some.levels = self.ids[at], self.labels[at], self.vectors[at], [level[at] for level in self.levels]
        return some


def scores_between(anchors: Segments, rows: Segments, allowed: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, row, score) of the allowed pairs whose score can lie from the anchor's `low` to its `high`.

    Each level of segments drops pairs by their bounds; the survivors are scored exactly.
    """
    i, j = np.nonzero(allowed)
    for a, b in zip(anchors.levels, rows.levels):
        half = a.shape[1] // 2
        middle = products(a[:, :half], b[:, :half], i, j)
        reach = products(a[:, half:], b[:, half:], i, j)
        slack = 1e-6 * (1 + np.abs(middle) + reach)
        near = (middle + reach + slack >= low[i]) & (middle - reach - slack <= high[i])
        i, j = i[near], j[near]
    return i, j, products(anchors.vectors, rows.vectors, i, j)


def _rows(batch: pa.RecordBatch, dim: int) -> Segments:
    ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
    return Segments(ids, labels, _matrix(batch["vector"], dim), _matrix(batch["summary"], dim // FINE * 2))


def _positives(shared: Broadcast, dim: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        for batch in batches:
            rows = _rows(batch, dim)
            for label in np.intersect1d(rows.labels, anchors.labels):
                mine = np.flatnonzero(anchors.labels == label)
                others = np.flatnonzero(rows.labels == label)
                for a in (mine[s : s + TILE] for s in range(0, len(mine), TILE)):
                    for r in (others[s : s + TILE] for s in range(0, len(others), TILE)):
                        low = floors(best[0], best[1], k, len(anchors.ids))[a]
                        x, y = anchors.part(a), rows.part(r)
                        i, j, score = scores_between(x, y, x.ids[:, None] != y.ids, low, np.full(len(a), np.inf))
                        top = score >= low[i]
                        new = (a[i[top]], score[top], y.ids[j[top]])
                        best = best_of_each(*(np.concatenate(pair) for pair in zip(best, new)), k)
        columns = [pa.array(anchors.ids[best[0]]), pa.array(best[2]), pa.array(best[1])]
        yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "vec_id", "score"])

    return run


def _negatives(shared: Broadcast, dim: int, k: int, low: float, high: float):
    """The k best rows of other labels for every (anchor, positive) pair; the pairs lie in order of their anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, owner, positive, target = shared.value
        least, most = low * target, high * target
        best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        starts = np.searchsorted(owner, np.arange(len(anchors.ids) + 1))
        for batch in batches:
            rows = _rows(batch, dim)
            for a in range(0, len(anchors.ids), TILE):
                x, pairs = anchors.part(slice(a, a + TILE)), slice(starts[a], starts[min(a + TILE, len(anchors.ids))])
                mine = owner[pairs] - a
                top = np.full(len(x.ids), -np.inf)
                np.maximum.at(top, mine, most[pairs] / 100)
                for r in range(0, len(rows.ids), TILE):
                    y = rows.part(slice(r, r + TILE))
                    floor = np.maximum(floors(best[0], best[1], k, len(owner))[pairs], least[pairs] / 100)
                    bottom = np.full(len(x.ids), np.inf)
                    np.minimum.at(bottom, mine, floor)
                    i, j, score = scores_between(x, y, x.labels[:, None] != y.labels, bottom, top)
                    order = np.argsort(i, kind="stable")
                    i, j, score = i[order], j[order], score[order]
                    # Every score meets all positives of its anchor.
                    n = np.bincount(mine, minlength=len(x.ids))[i]
                    entry = np.repeat(np.arange(len(i)), n)
                    pair = np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n) + starts[a + i[entry]]
                    value = score[entry]
                    fits = (100 * value >= least[pair]) & (100 * value <= most[pair]) & (value >= floor[pair - pairs.start])
                    new = (pair[fits], value[fits], y.ids[j[entry[fits]]])
                    best = best_of_each(*(np.concatenate(both) for both in zip(best, new)), k)
        pair = best[0]
        columns = [anchors.ids[owner[pair]], positive[pair], best[2], target[pair], best[1]]
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return run


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: float = 50, high: float = 95) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of other labels that are not too close.

    `vectors` holds vec_id, label and vector (list of double), `anchors` the
    vec_id of those to mine for. An anchor's positives are the rows of its own
    label with the highest inner products. Negatives are the rows of other
    labels with the highest scores between `low` and `high` percent of the
    positive's score; a negative positive score admits none. Ties go to the
    smaller vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    The table stays where it is, each row with the mean and deviation of its
    segments. Blocks of anchors are sent to it. Bounds from the segments rule out
    pairs before they are scored in full: many where neighbouring components are
    alike, few where they are independent. Vectors of whole numbers are ranked exactly
    while scores stay below 2^46.

    Rows without vec_id, label or vector, or with a null or non-finite
    component take no part. Of rows repeating a vec_id the largest (label,
    vector) counts. Shorter vectors count as ending in zeros. Extra columns are
    ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    result = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score double, negative_score double"
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.struct(F.col("label").cast("bigint").alias("label"), F.col("vector").cast("array<double>").alias("vector")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.label", "row.vector")
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).checkpoint()
    dim = max(-(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // COARSE), 1) * COARSE

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(summaries(_matrix(batch["vector"], dim))))], ["vec_id", "label", "vector", "summary"])

    # Rows of one label lie together, so that a batch meets few labels.
    index = rows.mapInArrow(summarise, "vec_id bigint, label bigint, vector array<double>, summary array<double>").sortWithinPartitions("label", "vec_id").checkpoint()
    chosen = index.join(anchors.select(F.col("vec_id").cast("bigint")).distinct(), "vec_id").checkpoint()
    blocks = -(-chosen.count() * dim * 8 // BLOCK_BYTES)
    found = spark.createDataFrame([], result)
    for block in range(blocks):
        table = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks().sort_by("vec_id")
        if not len(table):
            continue
        mine = _rows(table.combine_chunks().to_batches()[0], dim)
        near = index.mapInArrow(_positives(spark.sparkContext.broadcast(mine), dim, positives), "anchor_id bigint, vec_id bigint, score double")
        order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
        pairs = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives).toPandas().sort_values(["anchor_id", "rank"])
        owner = np.searchsorted(mine.ids, pairs["anchor_id"].to_numpy(np.int64))
        shared = spark.sparkContext.broadcast((mine, owner, pairs["vec_id"].to_numpy(np.int64), pairs["score"].to_numpy(np.float64)))
        found = found.union(index.mapInArrow(_negatives(shared, dim, negatives, low, high), result))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, sf_dir: str, scale: int = 256) -> DataFrame:
    """Hard negatives for every fiftieth embedding, on components rounded down to 1/`scale`, with each seventh label moved on by one."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    vector = F.transform(scaled, lambda x: F.when(F.abs(x) < F.lit(float("inf")), F.floor(x).cast("double")).otherwise(x))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", label.alias("label"), vector.alias("vector"))
    mined = mine_hard_negatives(rows, rows.where("vec_id % 50 = 0"))
    return mined.withColumns({c: F.col(c).cast("bigint") for c in ("positive_score", "negative_score")})
