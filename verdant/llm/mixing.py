"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.words import WORD_PATTERN

BINS = 1 << 16
# Source tables up to this many rows are broadcast; larger ones take an ordinary join.
BROADCAST_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, spread, target) of each source of `sizes` (source, size).

    Sources in code-point order, null last, take the weights in turn. They
    share `share` times all words by weight; no target exceeds `most` times its
    source, and the excess goes to the others by weight. Sources are visited by
    how soon they fill up, so one pass settles who is capped.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        (F.sum(F.col("size") * F.sqrt("size")) / F.greatest(F.sum("size"), F.lit(1))).alias("spread"),
    )
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    every = Window.partitionBy()
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    shared = (
        totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", left / weight_left)
        .withColumn("capped", F.col("level") * F.col("weight") >= F.col("cap"))
    )
    # The level of the first source that does not fill up holds for all that follow.
    level = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(every)["level"]
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", level * F.col("weight")))
    return shared.select("source", "source_size", "spread", target.alias("target"))


def _rank(chance: Column, size: Column, spread: Column, part: Column) -> Column:
    """Random odds over inclusion odds; inclusion grows with the square root of a document's size."""
    include = F.least(part * F.sqrt(size) / spread, F.lit(0.999))
    return (chance / (1 - chance)) / (include / (1 - include))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """`docs` (doc_id, text, source, ...) with size, source_size, target and copies.

    Each source should give `target` words (see `source_targets`). Its documents
    are first taken whole as often as the target holds the source. For the rest
    they are ranked by random odds divided by inclusion odds, and the first ones
    that make up the missing words are taken once more. Inclusion odds grow with
    size. Random numbers come from doc_id and text, so reruns agree.

    A document's size is its number of words; null and empty texts have size 0
    and are never drawn for a partial copy. Null is a source of its own. Equal
    rows are drawn together. A source is never gathered in one task: its ranks
    are summed in bins, and only the bin where the target falls is sorted. Other
    columns pass through, except those named like the four new ones.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
    chance = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = docs.select("source", size.alias("size"), chance.alias("chance")).checkpoint()
    targets = source_targets(drawn, weights, share, most)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = targets.withColumn("whole", whole).withColumn("missing", F.col("target") - whole * F.col("source_size")).checkpoint()
    targets = F.broadcast(targets) if targets.count() <= BROADCAST_SOURCES else targets

    def ranked(rows: DataFrame) -> DataFrame:
        part = F.col("missing") / F.greatest("source_size", F.lit(1))
        joined = rows.alias("d").join(targets.withColumnRenamed("source", "of"), F.col("d.source").eqNullSafe(F.col("of")))
        return joined.withColumn("rank", F.when((F.col("size") > 0) & (part > 0), _rank(F.col("chance"), F.col("size"), F.col("spread"), part)))

    rows = ranked(drawn).where("rank is not null").select("source", "size", "missing", "rank")
    rows = rows.withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS))
    so_far = Window.partitionBy("source").orderBy("bin")
    bins = (
        rows.groupBy("source", "missing", "bin").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
        .where("before < missing and before + words >= missing")
        .select(F.col("source").alias("of"), F.col("bin").alias("cut"), "before")
    )
    within = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        rows.join(bins, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("cut")))
        .withColumn("words", F.col("before") + F.sum("size").over(within))
        # The draw ends with the document that brings the words nearest to the target.
        .groupBy("source")
        .agg(
            F.min(F.struct(F.abs(F.col("words") - F.col("missing")), "rank"))["rank"].alias("nearest"),
            F.min(F.abs(F.col("words") - F.col("missing"))).alias("off"),
            F.min(F.col("missing") - F.col("before")).alias("none"),
            F.min("cut").alias("cut"),
        )
        .select(
            F.col("source").alias("drawn_from"),
            F.when(F.col("off") <= F.col("none"), F.col("nearest")).otherwise(F.lit(-1.0)).alias("nearest"),
            "cut",
        )
        .checkpoint()
    )
    last = F.broadcast(last) if last.count() <= BROADCAST_SOURCES else last
    sized = docs.select(F.struct(*docs.columns).alias("row"), "source", size.alias("size"), chance.alias("chance"))
    made = ["size", "source_size", "target", "copies"]
    rank_bin = F.floor(F.col("rank") / (1 + F.col("rank")) * BINS)
    extra = F.coalesce((rank_bin < F.col("cut")) | ((rank_bin == F.col("cut")) & (F.col("rank") <= F.col("nearest"))), F.lit(False))
    return (
        ranked(sized)
        .join(last, F.col("source").eqNullSafe(F.col("drawn_from")), "left")
        .select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in made), *made[:-1], (F.col("whole") + extra.cast("int")).alias("copies"))
    )


def corpus_mix(spark, sf_dir: str) -> DataFrame:
    """How many words the mix takes from each document of the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
