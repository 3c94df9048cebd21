"""From raw documents to padded training batches: filter, de-duplicate, mix and pack a corpus."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.lines import remove_repeated_lines
from verdant.llm.mixing import mix_sources
from verdant.llm.neardup import near_duplicates
from verdant.llm.packing import pack_documents
from verdant.llm.toxicity import toxicity_score, train_toxicity
from verdant.session import checkpoint_root

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carried(docs: DataFrame, *needed: str) -> DataFrame:
    """The `needed` columns beside whole rows in `row`, so that no other column can clash with those of a stage."""
    return docs.select(*needed, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def unpacked(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of `row` as they were, but for the `changed` ones."""
    return [changed.get(c, F.col("row")[c]).alias(c) for c in docs.schema["row"].dataType.names]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under 0.7, by a model of the labels table. Null and empty texts stay."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(model, F.col("text")) < 0.7)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier in the corpus; a document that loses all its text goes."""
    cut = remove_repeated_lines(carried(docs, "doc_id", "text")).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("row.n_chars"))
    return cut.select(unpacked(cut, **changed))


def with_row_id(docs: DataFrame) -> DataFrame:
    """`docs` with a row_id: the doc_id, or a hash for the further texts of a doc_id that stands for several."""
    key = F.xxhash64("text")
    keys = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"))
    several = keys.where("first_key < last_key").select("doc_id", "first_key").checkpoint()
    if several.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id").cast("bigint"))
    # The second highest bit keeps the hashes above usual ids, so that the text with the smallest doc_id stays.
    other = F.xxhash64("doc_id", "text").bitwiseAND(2**62 - 1).bitwiseOR(2**62)
    own = F.when(key != F.col("first_key"), other).otherwise(F.col("doc_id").cast("bigint"))
    return docs.join(several, "doc_id", "left").withColumn("row_id", own).drop("first_key")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Rows without doc_id stay; of rows equal in doc_id and text, one stays."""
    rows = with_row_id(carried(docs, "doc_id", "text"))
    found = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"))
    copies = found.where("not kept").select(F.col("doc_id").alias("row_id")).distinct()
    alone = F.when(F.col("row_id").isNull(), F.monotonically_increasing_id()).otherwise(0)
    rest = rows.join(copies, "row_id", "left_anti").withColumn("own_row", alone)
    return rest.dropDuplicates(["row_id", "own_row"]).select(unpacked(rest))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it."""
    mixed = mix_sources(carried(docs, "doc_id", "text", "source")).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(unpacked(mixed))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Padded batches of the mix."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is a Parquet table in the shared folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
