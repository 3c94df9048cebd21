"""Distributed union-find: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)")).alias("h"),
    ).first()
    return row["n"], row["h"]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link to another; component is its smallest reachable node.

    Alternates the large-star and small-star steps until the links no longer
    change: each step hangs a node's neighbours under the smallest node it
    knows, so every component ends as one star. Each round is checkpointed in
    the session's shared folder, and only a count and a checksum reach the
    driver. Links with a null end and links of a node to itself are ignored.
    """
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
        .distinct()
        .checkpoint()
    )
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.select(F.col("child").alias("u"), F.col("parent").alias("v")).union(
            edges.select(F.col("parent").alias("u"), F.col("child").alias("v"))
        )
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            both.where(F.col("v") > F.col("u"))
            .join(lowest, "u")
            .select(F.col("v").alias("child"), F.col("m").alias("parent"))
            .distinct()
        )
        parent = large.groupBy("child").agg(F.min("parent").alias("m"))
        small = (
            large.join(parent, "child")
            .select(F.explode(F.array("child", "parent")).alias("child"), F.col("m").alias("parent"))
            .where(F.col("child") != F.col("parent"))
            .distinct()
        )
        edges = small.checkpoint()
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("parent").alias("node")).distinct()
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
