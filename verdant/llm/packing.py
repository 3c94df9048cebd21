"""Packing documents into padded batches with optimal length buckets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.words import WORD_PATTERN

# Lengths up to this one are told apart exactly; longer ones in steps of under one percent.
EXACT_LENGTHS = 1024
STEPS_PER_DOUBLING = 128
# Documents of a bucket are numbered in groups of about this many batches.
GROUP_BATCHES = 200


def optimal_boundaries(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Upper bucket lengths that minimise padding.

    `lengths` are the ascending upper ends of the histogram's steps, `counts`
    and `totals` the documents and tokens in each. best[j] is the least padding
    of the first j steps with the buckets used so far; one more bucket ending
    at j pads everything since its start i to lengths[j].
    """
    n = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    s = np.concatenate([[0], np.cumsum(totals)]).astype(float)
    best = np.full(len(lengths) + 1, np.inf)
    best[0] = 0
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        new, cut = np.full_like(best, np.inf), np.zeros(len(best), dtype=int)
        new[0] = 0
        for j in range(1, len(best)):
            padding = best[:j] + lengths[j - 1] * (n[j] - n[:j]) - (s[j] - s[:j])
            cut[j] = int(padding.argmin())
            new[j] = padding[cut[j]]
        best = new
        cuts.append(cut)
    out, j = [], len(lengths)
    for cut in reversed(cuts):
        if j == 0:
            break
        out.append(int(lengths[j - 1]))
        j = cut[j]
    return out[::-1]


def pack_documents(docs: DataFrame, batch_tokens: int = 8192, buckets: int = 16, length: Column | None = None) -> DataFrame:
    """(doc_id, text, n_tokens, bucket_tokens, batch_id) of every row of `docs` (doc_id, text).

    A batch pads its documents to bucket_tokens, the upper length of their
    bucket, and holds at most `batch_tokens` tokens with padding. A document
    longer than that is a batch of its own. The bucket lengths minimise the
    padding of the whole table; they come from one histogram whose size depends
    on the longest text, not on the number of documents.

    `length` counts a row's tokens, by default the words of the text; null
    counts as 0. Rows without tokens form batches in a bucket of their own with
    length 0, as many to a batch as it has tokens. Equal rows are packed like
    any others. Other columns are dropped. Within a bucket, documents are
    spread over groups by hash, so no task numbers a whole bucket; only a
    group's last batch may be short.
    """
    tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if length is None else length
    sized = docs.select("doc_id", "text", F.coalesce(tokens, F.lit(0)).cast("bigint").alias("n_tokens"))
    step = F.when(F.col("n_tokens") <= EXACT_LENGTHS, F.col("n_tokens")).otherwise(
        EXACT_LENGTHS + F.floor(F.log2(F.col("n_tokens") / EXACT_LENGTHS) * STEPS_PER_DOUBLING) + 1
    )
    histogram = (
        sized.where("n_tokens > 0")
        .groupBy(step.alias("step"))
        .agg(F.max("n_tokens").alias("length"), F.count(F.lit(1)).alias("n"), F.sum("n_tokens").alias("total"))
        .orderBy("step")
        .collect()
    )
    columns = np.array([[r["length"], r["n"], r["total"]] for r in histogram], dtype=np.int64).reshape(-1, 3)
    ends = optimal_boundaries(*columns.T, buckets) if len(columns) else []
    bucket, groups = F.lit(0), F.lit(1)
    for end in reversed(ends):
        inside = columns[(columns[:, 0] <= end) & (columns[:, 0] > max([0, *(e for e in ends if e < end)])), 1].sum()
        bucket = F.when(F.col("n_tokens") <= end, end).otherwise(bucket)
        groups = F.when(F.col("n_tokens") <= end, -(-int(inside) // (GROUP_BATCHES * max(1, batch_tokens // end)))).otherwise(groups)
    empty = F.col("n_tokens") == 0
    bucket = F.when(empty, 0).otherwise(bucket).cast("bigint")
    groups = F.when(empty, 64).otherwise(groups)
    fits = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("bucket_tokens", F.lit(1))), F.lit(1))
    number = F.row_number().over(Window.partitionBy("bucket_tokens", "group").orderBy("doc_id")) - 1
    return (
        sized.withColumn("bucket_tokens", bucket)
        .withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), groups))
        .withColumn("batch_id", F.concat_ws("-", "bucket_tokens", "group", F.floor(number / fits)))
        .select("doc_id", "text", "n_tokens", "bucket_tokens", "batch_id")
    )


def corpus_batches(spark, sf_dir: str) -> DataFrame:
    """Padded training batches of the documents table."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
