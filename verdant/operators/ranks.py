"""Exact order statistics at scale: positions, average ranks and quantiles.

Spark's `percentile` keeps every distinct value of a group in one task, and a
global rank window runs on a single partition. Here values are first counted
(`groupBy(value)`, combined map-side, so a value repeated a billion times is
one row), then distinct values are cut into range buckets by approximate
edges. Bucket totals (groups x buckets rows) give each bucket its offset, and
a window inside each bucket gives each value the number of rows before it.

From those positions follow, exactly:
  * average ranks for ties (Spearman, Kruskal-Wallis),
  * quantiles with linear interpolation between order statistics,
  * tie-correction terms sum(t^3 - t).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct values of a group that one task may sort.
RANGE_VALUES = 200_000
_ONE = "_one_group"


def _keys(by: Sequence[str]) -> list[str]:
    return list(by) if by else [_ONE]


def _with_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn(_ONE, F.lit(0))


def value_positions(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (by..., value) with `cnt`, `before` (rows of the group with a smaller
    value) and `n` (non-null rows of the group). Nulls are ignored."""
    keys = _keys(by)
    base = _with_group(df, by).where(F.col(value).isNotNull())
    counts = base.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))
    sizes = counts.groupBy(*keys).count() if by else counts.agg(F.count(F.lit(1)).alias("count"))
    buckets = -(-(sizes.agg(F.max("count")).first()[0] or 1) // RANGE_VALUES)
    if buckets > 1:
        # The edges' ranks are off by a tenth of a bucket at most, so no bucket is crowded.
        accuracy = max(10_000, 10 * buckets)
        probs = [i / buckets for i in range(1, buckets)]
        if by:
            edges = counts.groupBy(*keys).agg(F.percentile_approx(value, probs, accuracy).alias("_edges"))
            counts = counts.join(edges, keys)
        else:
            # one group: the edges are a bounded list, read once and inlined
            row = counts.agg(F.percentile_approx(value, probs, accuracy).alias("e")).first()
            edge_list = [e for e in (row["e"] or [])]
            counts = counts.withColumn("_edges", F.array(*[F.lit(e) for e in edge_list]) if edge_list else F.array())
        counts = counts.withColumn(
            "_bucket", F.size(F.filter("_edges", lambda e: e < F.col(value)))
        ).drop("_edges")
    else:
        counts = counts.withColumn("_bucket", F.lit(0))
    totals = counts.groupBy(*keys, "_bucket").agg(F.sum("cnt").alias("_bt"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(wb), F.lit(0))).withColumn(
        "n", F.sum("_bt").over(Window.partitionBy(*keys))
    )
    pos = counts.join(totals.drop("_bt"), [*keys, "_bucket"])
    wv = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    pos = pos.withColumn("before", F.col("_off") + F.coalesce(F.sum("cnt").over(wv), F.lit(0)))
    return pos.select(*keys, value, "cnt", "before", "n")


def average_ranks(df: DataFrame, value: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Add `out`: the 1-based rank of `value` within its group, ties sharing the mean rank."""
    keys = _keys(by)
    pos = value_positions(df, value, by).select(
        *keys, value, (F.col("before") + (F.col("cnt") + 1) / 2.0).alias(out)
    )
    joined = _with_group(df, by).join(pos, [*keys, value], "left")
    return joined.drop(_ONE) if not by else joined


def tie_term(pos: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """sum(t^3 - t) over tied values, per group, from `value_positions` output."""
    keys = _keys(by)
    t = F.col("cnt").cast("double")
    return pos.groupBy(*keys).agg(F.sum(t * t * t - t).alias("ties"), F.first("n").alias("n"))


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """(by..., p, q): quantiles with linear interpolation between order statistics.

    Matches numpy's default: h = (n - 1) p, q = x[floor h] + (h - floor h)(x[ceil h] - x[floor h]).
    """
    keys = _keys(by)
    pos = value_positions(df, value, by)
    inside_lo = (F.col("before") <= F.col("_lo")) & (F.col("_lo") < F.col("before") + F.col("cnt"))
    inside_hi = (F.col("before") <= F.col("_hi")) & (F.col("_hi") < F.col("before") + F.col("cnt"))
    if by:
        groups = pos.select(*keys, "n").distinct()
        targets = groups.select(*keys, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
        h = (F.col("n") - 1) * F.col("p")
        targets = targets.select(
            *keys, "p", F.floor(h).cast("long").alias("_lo"), F.ceil(h).cast("long").alias("_hi"), (h - F.floor(h)).alias("_frac")
        )
        # targets has (groups x probs) rows: broadcast, and stream the distinct values past it
        hit = pos.join(targets, keys).where(inside_lo | inside_hi)
    else:
        # one group: the target positions are a few numbers computed from n
        n = pos.agg(F.max("n")).first()[0] or 0
        wanted = []
        for p in probs:
            h = (n - 1) * float(p)
            lo, hi = int(np.floor(h)), int(np.ceil(h))
            wanted.append(F.struct(F.lit(float(p)).alias("p"), F.lit(lo).alias("_lo"), F.lit(hi).alias("_hi"), F.lit(h - lo).alias("_frac")))
        # One pass over the positions looks up all quantiles.
        end = F.col("before") + F.col("cnt")
        here = F.filter(F.array(*wanted), lambda t: (t["_hi"] >= F.col("before")) & (t["_lo"] < end))
        hit = pos.select(*keys, value, "cnt", "before", F.inline(here)).where(inside_lo | inside_hi)
    lo_v = F.max(F.when(inside_lo, F.col(value)))
    hi_v = F.max(F.when(inside_hi, F.col(value)))
    q = hit.groupBy(*keys, "p").agg(lo_v.alias("_lv"), hi_v.alias("_hv"), F.first("_frac").alias("_frac"))
    q = q.select(*keys, "p", (F.col("_lv") + F.col("_frac") * (F.col("_hv") - F.col("_lv"))).alias("q"))
    return q.drop(_ONE) if not by else q


def quantile_columns(
    df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """One row per group with one column per named quantile."""
    long = exact_quantiles(df, value, list(probs.values()), by)
    keys = list(by)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name) for name, p in probs.items()]
    if keys:
        return long.groupBy(*keys).agg(*aggs)
    return long.agg(*aggs)


def bucket_by_edges(value: str, edges_col: str) -> F.Column:
    """1 plus the number of edges strictly below the value (right-closed buckets)."""
    return (F.size(F.filter(edges_col, lambda e: e < F.col(value))) + 1).cast("int")
