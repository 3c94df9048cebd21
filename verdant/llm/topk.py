"""Exact top-k search by inner product over a pivot-distance index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS, RINGS = 16, 16
CELL_ROWS = 4096
QUERY_BLOCK = 1024
SLICE_ROWS = 16384


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    """A list column as a matrix; short vectors end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dim))
    out[np.arange(dim) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray, extra: np.ndarray, pivot_extra: np.ndarray) -> np.ndarray:
    """Distances to the pivots after `extra` was added to each vector as one more component."""
    square = ((vectors**2).sum(1) + extra**2)[:, None] + (pivots**2).sum(1) + pivot_extra**2
    return np.sqrt(np.maximum(square - 2 * (vectors @ pivots.T + np.outer(extra, pivot_extra)), 0))


def _best(query: np.ndarray, score: np.ndarray, found: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best (query, score, id) entries of every query, best first, ties to the smaller id."""
    order = np.lexsort((found, -score, query))
    query, score, found = query[order], score[order], found[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], score[rank < k], found[rank < k]


def _search(dim: int, k: int, reach: float):
    """Walk each query block's cells from near to far, keeping every query's best k.

    A query skips a cell once the triangle inequality puts all of the cell's
    scores under the query's k-th best.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, best, state = None, None, None

        def result() -> pa.RecordBatch:
            query, score, found = best
            return pa.RecordBatch.from_arrays(
                [pa.array(state["ids"][query]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"]
            )

        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i] for c in batch.schema.names}
                rows = row["rows"].values
                ids, vectors = rows.field("vec_id").to_numpy(), _matrix(rows.field("vector"), dim)
                key = (row["block"].as_py(), row["slice"].as_py())
                if row["pivot"].as_py() < 0:
                    if group is not None:
                        yield result()
                    group = key
                    state = {"ids": ids, "vectors": vectors, "norm": (vectors**2).sum(1), "to": np.array(rows.field("to_pivots").to_pylist())}
                    best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
                    floor = np.full(len(ids), -np.inf)
                    continue
                gap = state["to"][:, row["pivot"].as_py()]
                gap = np.maximum(np.maximum(gap - row["hi"].as_py(), row["lo"].as_py() - gap), 0)
                top = (state["norm"] + reach - gap**2) / 2
                active = np.flatnonzero(top + 1e-6 * (reach + state["norm"]) >= floor)
                scores = state["vectors"][active] @ vectors.T
                q, v = np.nonzero((scores >= floor[active, None]) & (state["ids"][active, None] != ids))
                new = (active[q], scores[q, v], ids[v])
                best = _best(*(np.concatenate(pair) for pair in zip(best, new)), k)
                count = np.bincount(best[0], minlength=len(floor))
                full = count >= k
                floor[full] = best[1][np.cumsum(count)[full] - 1]
        if group is not None:
            yield result()

    return run


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of `vectors` with the largest inner product for each query.

    Both tables hold vec_id and vector (list of double). The result is exact;
    ties go to the smaller vec_id, and a query never finds its own vec_id. With
    fewer than k other vectors, all are returned.

    One more component gives all vectors the same length, which turns the
    largest inner product into the smallest distance. Vectors are keyed by
    their nearest pivot and their distance to it; a ring of one pivot is cut
    into cells of a few thousand vectors. Queries are searched in blocks, each
    split over several tasks, from the nearest ring outwards. The pivots are a
    fixed-size sample; they only steer the order and the bounds.

    Vectors that are null or hold a null or non-finite component take no part,
    as do rows without vec_id. Of rows repeating a vec_id the largest vector
    counts. Shorter vectors count as ending in zeros. Extra columns are ignored.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))

    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
        return rows.where(F.col("vec_id").isNotNull() & usable).groupBy("vec_id").agg(F.max("vector").alias("vector"))

    vectors, queries = clean(vectors).checkpoint(), clean(queries).checkpoint()
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("reach"), F.max(F.size("vector")).alias("dim")).first()
    longest = queries.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("dim")).first()
    if not size["n"] or not longest["n"]:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    reach, dim = size["reach"], max(size["dim"], longest["dim"], 1)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()
    pivots = np.zeros((len(sample), dim))
    for i, row in enumerate(sample):
        pivots[i, : len(row["vector"])] = row["vector"]
    pivot_extra = np.sqrt(np.maximum(reach - (pivots**2).sum(1), 0))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["vector"], dim)
            far = _pivot_distances(x, pivots, np.sqrt(np.maximum(reach - (x**2).sum(1), 0)), pivot_extra)
            near = far.argmin(1)
            columns = [*batch.columns, pa.array(near.astype(np.int32)), pa.array(far[np.arange(len(x)), near])]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "pivot", "distance"])

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["vector"], dim)
            far = _pivot_distances(x, pivots, np.zeros(len(x)), pivot_extra)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(far)), pa.array(far.argmin(1).astype(np.int32))],
                ["vec_id", "vector", "to_pivots", "pivot"],
            )

    index = vectors.mapInArrow(keyed, "vec_id bigint, vector array<double>, pivot int, distance double").checkpoint()
    widest = index.agg(F.min("distance"), F.max("distance")).first()
    width = max((widest[1] - widest[0]) / RINGS, 1e-9)
    index = index.withColumn("ring", F.floor((F.col("distance") - widest[0]) / width))
    rings = index.groupBy("pivot", "ring").agg(
        F.count(F.lit(1)).alias("n"), F.min("distance").alias("lo"), F.max("distance").alias("hi")
    )
    part = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / CELL_ROWS))
    slices = math.ceil(size["n"] / SLICE_ROWS)
    no_distances = F.lit(None).cast("array<double>").alias("to_pivots")
    cells = (
        index.join(rings, ["pivot", "ring"])
        .groupBy("pivot", "ring", part.alias("part"))
        .agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.collect_list(F.struct("vec_id", "vector", no_distances)).alias("rows"))
        .withColumn("slice", F.pmod(F.xxhash64("pivot", "ring", "part"), F.lit(slices)))
    )

    # Blocks of about equal size that follow the pivots, so that a block's queries lie together.
    placed = queries.mapInArrow(located, "vec_id bigint, vector array<double>, to_pivots array<double>, pivot int").checkpoint()
    before, starts = 0, {}
    for row in placed.groupBy("pivot").count().orderBy("pivot").collect():
        starts[row["pivot"]] = (before, row["count"])
        before += row["count"]
    start = F.element_at(F.array(*(F.lit(float(starts.get(p, (0, 0))[0])) for p in range(len(pivots)))), F.col("pivot") + 1)
    share = F.element_at(F.array(*(F.lit(float(starts.get(p, (0, 0))[1])) for p in range(len(pivots)))), F.col("pivot") + 1)
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    placed = placed.withColumn("block", F.floor((start + share * spread) / QUERY_BLOCK))
    blocks = placed.groupBy("block").agg(F.collect_list(F.struct("vec_id", "vector", "to_pivots")).alias("rows"))
    nearest = placed.select("block", F.posexplode("to_pivots").alias("pivot", "d")).groupBy("block", "pivot").agg(
        F.min("d").alias("d_lo"), F.max("d").alias("d_hi")
    )
    gap = F.greatest(F.col("d_lo") - F.col("hi"), F.col("lo") - F.col("d_hi"), F.lit(0.0))
    visits = nearest.join(cells, "pivot").select("block", "slice", gap.alias("gap"), "pivot", "lo", "hi", "rows")
    heads = blocks.select(
        "block",
        F.explode(F.expr(f"sequence(0L, {slices - 1}L)")).alias("slice"),
        F.lit(-1.0).alias("gap"),
        F.lit(-1).alias("pivot"),
        F.lit(0.0).alias("lo"),
        F.lit(0.0).alias("hi"),
        "rows",
    )
    found = (
        heads.union(visits)
        .repartition("block", "slice")
        .sortWithinPartitions("block", "slice", "gap")
        .mapInArrow(_search(dim, k, reach), "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, sf_dir: str, k: int = 20, step: int = 64) -> DataFrame:
    """The k best matches among all embeddings for every twentieth one, on components rounded down to 1/`step`."""

    def rounded(x: Column) -> Column:
        scaled = x.cast("double") * step
        return F.when(F.abs(scaled) < F.lit(float("inf")), F.floor(scaled).cast("double")).otherwise(scaled)

    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.transform("embedding", rounded).alias("vector"))
    best = top_k_inner_product(rows, rows.where("vec_id % 20 = 0"), k)
    return best.withColumn("score", F.col("score").cast("bigint"))
