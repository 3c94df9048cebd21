"""Components of similar items that share buckets, without comparing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.components import connected_components


def crowded_buckets(bands: DataFrame) -> DataFrame:
    """(bucket, rep, n) of `bands` (bucket, rep) for the buckets with n > 1 members."""
    return bands.join(bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket")


def hub_pairs(members: DataFrame, order: Column) -> DataFrame:
    """Each bucket's members paired with its hub, the largest by `order`, where their components differ."""
    hubs = members.groupBy("bucket").agg(F.max(F.struct(order.alias("o"), "rep", "component")).alias("hub"))
    return (
        members.join(hubs, "bucket")
        .where("component != hub.component")
        .select(F.least("rep", "hub.rep").alias("a"), F.greatest("rep", "hub.rep").alias("b"))
        .distinct()
    )


def open_buckets(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members with their components so far, of the buckets that hold more than one component."""
    placed = members.join(found.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep")
    )
    split = placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    return placed.join(split.select("bucket"), "bucket")


def remaining_pairs(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different components among `members` that may reach the similarity; none that does is missing.

    With all sets ordered from rare to common shingles, two similar sets share
    one of their first few, at a place that leaves enough shingles after it.
    Variants of one text that are too far apart share only common shingles,
    too late in the order, so the join makes no row for them.
    """
    docs = members.select(F.col("rep").alias("id"), "component").distinct()
    rows = docs.join(sets, "id").select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
    common = rows.groupBy("s").agg(F.count(F.lit(1)).alias("f")).where("f > 1")
    own = Window.partitionBy("id")
    placed = (
        rows.join(common, "s")
        .withColumn("place", F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("f", "s")))
        .where(F.col("n") - F.col("place") + 1 >= F.floor(F.col("n") * similarity))
        .select("s", "id", "component", "n", (F.col("n") - F.col("place") + 1).alias("left"))
        .checkpoint()
    )
    x, y = placed.alias("x"), placed.alias("y")
    enough = F.least("x.left", "y.left") + 0.001 >= (F.col("x.n") + F.col("y.n")) * (similarity / (1 + similarity))
    return (
        x.join(y, (F.col("x.s") == F.col("y.s")) & (F.col("x.component") < F.col("y.component")) & enough)
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
    )


def link_buckets(
    bands: DataFrame, confirm: Callable[[DataFrame], DataFrame], remaining: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """(node, component) of the items that confirmed links connect.

    `bands` holds (bucket, rep, n) as `crowded_buckets` returns it; `confirm`
    returns those of the given pairs (a, b) that reach the similarity.

    Each bucket first compares its members with one hub: the item that shares
    most buckets, which is the text that the others are variants of. A bucket of
    n so makes n - 1 pairs. The members (bucket, rep, n, component) of buckets
    that then hold several components go to `remaining`, which returns all pairs
    of different components that may reach the similarity, so no link is lost to
    the choice of hubs.
    """
    weight = bands.groupBy("rep").agg(F.sum("n").alias("weight"))
    members = bands.join(weight, "rep").select("bucket", "rep", "n", "weight").checkpoint()
    links = confirm(hub_pairs(members.withColumn("component", F.col("rep")), F.col("weight"))).checkpoint()
    found = connected_components(links).checkpoint()
    # The hub of a bucket of two has been compared with its only other member.
    links = links.union(confirm(remaining(open_buckets(members.where("n > 2"), found))))
    return connected_components(links).checkpoint()
