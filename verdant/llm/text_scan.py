"""Ranked lexical search: one scan of the texts counts all query terms with an Aho-Corasick automaton."""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from verdant.llm.best import best_of_each, floors
from verdant.llm.words import text_slices

# Spark SQL pattern of a term: ASCII letters, digits and everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Items are searched in blocks of about this many bytes of terms, which bounds the automaton.
BLOCK_BYTES = 4 << 20
# Scores are added up in matrices of at most this many documents times items.
MATRIX = 1 << 21

# Terms in lower case, one space in place of every other byte.
_CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Finds terms between spaces; its outputs are positions in `terms`. Bytes stand as Latin-1 letters."""
    found = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        found.add_word(f" {term.encode().decode('latin-1')} ", i)
    found.make_automaton()
    return found


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term), each pair once; rows of one item_id belong together."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    return items.where("item_id is not null").select("item_id", F.explode(words).alias("term")).distinct()


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """(doc_id, n, term, tf) of every text that has a term: its length in terms, which of `terms` it holds and how often."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = automaton(terms).iter
        for batch in batches:
            lengths, at, tf, bounds = [], [], [], [0]
            for _, data, rows in text_slices(batch["text"]):
                clean = data.tobytes().translate(_CLEAN)
                for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
                    text = clean[start:end]
                    lengths.append(len(text.split()))
                    hits = np.array([i for _, i in find(f" {text.decode('latin-1')} ")], dtype=np.int32)
                    held, times = np.unique(hits, return_counts=True)
                    at.append(held)
                    tf.append(times)
                    bounds.append(bounds[-1] + len(held))
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(x or [[]]), kind)) for x, kind in ((at, pa.int32()), (tf, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "term", "tf"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(scan, "doc_id bigint, n bigint, term array<int>, tf array<bigint>").where("n > 0")


def _rank(k: int, items: np.ndarray, weights: np.ndarray, starts: np.ndarray, owners: np.ndarray, documents: int, length: int):
    """Scores of counted documents, each task keeping every item's k best. `owners` lists the items of term after term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        for batch in batches:
            step = max(1, MATRIX // len(items))
            for part in (batch.slice(i, step) for i in range(0, len(batch), step)):
                sizes = part["term"].value_lengths().to_numpy(zero_copy_only=False)
                term, tf = (part[c].flatten().to_numpy(zero_copy_only=False) for c in ("term", "tf"))
                m = np.array([10 + 90 * n * documents // length for n in part["n"].to_pylist()], dtype=np.int64)
                doc = np.repeat(np.arange(len(part)), sizes)
                value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
                shared = starts[term + 1] - starts[term]
                entry = np.repeat(np.arange(len(term)), shared)
                place = np.arange(len(entry)) - np.repeat(np.cumsum(shared) - shared, shared) + starts[term][entry]
                cell = doc[entry] * len(items) + owners[place]
                total = np.bincount(cell, value[entry], len(part) * len(items)).reshape(len(part), -1)
                least = floors(best[0], best[1], k, len(items))
                if len(part) > k:
                    least = np.maximum(least, np.partition(total, -k, axis=0)[-k])
                d, i = np.nonzero((total > 0) & (total >= least))
                new = (i, total[d, i], part["doc_id"].to_numpy(zero_copy_only=False)[d])
                best = best_of_each(*(np.concatenate(pair) for pair in zip(best, new)), k)
        columns = [pa.array(items[best[0]]), pa.array(best[2].astype(np.int64)), pa.array(best[1].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents for each item, by term frequency, rarity and length.

    A term is a run of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. A term in df of the N documents that have terms weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))) and adds
    w * (10^9 tf div (1000 tf + 8 m)) to a document that holds it tf times; m is
    10 plus 90 times the document's length over the mean length. Equal scores
    go by doc_id.

    The texts are scanned once for each block of items, as a rule once in all,
    and no index of them is kept: the automaton of the block's terms gives the
    counts. Null and empty texts have no terms. Rows of one item_id are one
    item; repeated documents are ranked each for itself. Documents without
    doc_id count in the statistics but are not returned. Extra columns are
    ignored.
    """
    spark = docs.sparkSession
    terms = item_terms(items.select(F.col("item_id").cast("bigint"), "text")).checkpoint()
    size = terms.agg(F.sum(F.octet_length("term") + 8)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        if rows.empty:
            continue
        known, of_term = np.unique(rows["term"].to_numpy(str), return_inverse=True)
        ids, of_item = np.unique(rows["item_id"].to_numpy(np.int64), return_inverse=True)
        counted = count_terms(docs, known.tolist()).checkpoint()
        documents, length = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        df = np.zeros(len(known), dtype=np.int64)
        for term, n in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():
            df[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
        owners = of_item[np.argsort(of_term, kind="stable")]
        starts = np.append(0, np.cumsum(np.bincount(of_term, minlength=len(known))))
        run = _rank(k, ids, weights, starts, owners, documents, length or 1)
        found = found.union(counted.where("doc_id is not null").mapInArrow(run, "item_id bigint, doc_id bigint, score bigint"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def rank_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, where leaked passages show first."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
