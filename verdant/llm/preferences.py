"""Preference pairs of conversations as one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a turn is written out: its role between marks, then its text.
TURN = "<|{role}|>\n{text}\n"


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """(pair_id, part, position, role, text, trained) segments from two tables of turns (pair_id, turn, role, text).

    The turns that both conversations begin with, equal in role and text, are
    the prompt; it is rendered once per pair, as part `prompt`. The remaining
    turns follow as parts `chosen` and `rejected`. Segments in the order of
    position form the text of a part. Only what the assistant says after the
    prompt is trained on; role headers and other turns are masked.

    Turns are compared in the order of `turn`. Null texts count as empty and
    null roles as "user". Equal repeated rows count once; of different rows for
    one turn the smallest (role, text) counts. A pair of equal conversations is
    all prompt, and one that lacks a side has an empty prompt. Rows without
    pair_id or turn are left out. Extra columns are ignored. Turns stay rows, so
    a conversation of any length is never gathered in one place.
    """

    def turns(df: DataFrame, side: str) -> DataFrame:
        said = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        rows = df.where("pair_id is not null and turn is not null")
        return rows.groupBy("pair_id", "turn").agg(F.min(said).alias(side))

    both = turns(chosen, "chosen").join(turns(rejected, "rejected"), ["pair_id", "turn"], "full").checkpoint()
    split = (
        both.where(~F.col("chosen").eqNullSafe(F.col("rejected")))
        .groupBy("pair_id")
        .agg(F.min("turn").alias("split"))
    )
    placed = both.join(split, "pair_id", "left").withColumn("shared", F.coalesce(F.col("turn") < F.col("split"), F.lit(True)))
    sides = F.when(F.col("shared"), F.array(F.struct(F.lit("prompt").alias("part"), F.col("chosen").alias("said")))).otherwise(
        F.array(*(F.struct(F.lit(s).alias("part"), F.col(s).alias("said")) for s in ("chosen", "rejected")))
    )
    rows = placed.select("pair_id", "turn", F.explode(sides).alias("s")).where("s.said is not null")
    head, tail = TURN.split("{text}")
    header = F.replace(F.lit(head), F.lit("{role}"), F.col("s.said.role"))
    answer = (F.col("s.part") != "prompt") & (F.col("s.said.role") == "assistant")
    pieces = F.array(
        F.struct(header.alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat("s.said.text", F.lit(tail)).alias("text"), answer.alias("trained")),
    )
    return rows.select("pair_id", "turn", "s", F.posexplode(pieces).alias("k", "piece")).select(
        "pair_id",
        "s.part",
        (F.col("turn") * 2 + F.col("k")).cast("bigint").alias("position"),
        "s.said.role",
        "piece.text",
        "piece.trained",
    )
