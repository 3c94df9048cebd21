"""Reshaping operators: wide years to long rows, first row per key, keyword rules,
interior interpolation and null-aware row totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.session import MAX_BROADCAST_ROWS, require_bounded
from verdant.sources.raw import year_columns


def unpivot_years(
    df: DataFrame,
    ids: Sequence[str],
    min_year: int | None = None,
    max_year: int | None = None,
    value: str = "value",
) -> DataFrame:
    """Melt `y<yyyy>` columns into (ids..., year, value) rows.

    Only columns named y plus exactly four digits count; flag columns such as
    `y2014f` are ignored. A narrow transformation: no shuffle.
    """
    cols = [
        c
        for c, y in year_columns(df)
        if (min_year is None or y >= min_year) and (max_year is None or y <= max_year)
    ]
    if not cols:
        raise ValueError("no year columns in range")
    long = df.select(*ids, *cols).unpivot(list(ids), cols, "year_column", value)
    return long.select(
        *ids,
        F.substring("year_column", 2, 4).cast("int").alias("year"),
        F.col(value),
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], columns: Sequence[str]) -> DataFrame:
    """Keep one row per key: the smallest by `order`, then by the remaining columns.

    Expressed as a `min(struct)` aggregate, so Spark combines map-side before
    the shuffle and a hot key costs one row per task, not a sorted window.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in columns])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def categorize(
    df: DataFrame,
    text: str,
    rules: DataFrame,
    priority: str = "priority",
    keywords: str = "keywords",
    outputs: Sequence[str] = ("category", "subcategory"),
    default: Sequence[str | None] = ("Other", None),
) -> DataFrame:
    """`df` with the outputs of the first rule (smallest priority) that has a keyword contained in `text`.

    Case matters; no match gives `default`. Any number of rules will do: the
    distinct texts are cut into substrings as long as some keyword, and these
    are joined to the keywords.
    """
    words = rules.select(F.explode(keywords).alias("_word"), priority, *outputs).where(F.col("_word").isNotNull())
    words = words.groupBy("_word").agg(F.min(F.struct(priority, *outputs)).alias("_rule"))
    lengths = [r[0] for r in words.select(F.length("_word")).distinct().collect()]
    texts = df.select(F.col(text).alias("_text")).where(F.col("_text").isNotNull()).distinct()

    def cut(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length("_text") - n + 1)
        return F.when(F.length("_text") >= n, F.transform(starts, lambda at: F.substring(F.col("_text"), at, F.lit(n))))

    cuts = [cut(n) for n in lengths]
    parts = F.array_distinct(F.flatten(F.filter(F.array(*cuts), lambda c: c.isNotNull()))) if cuts else F.array(F.lit(None).cast("string"))
    found = texts.select("_text", F.explode(parts).alias("_word")).join(words, "_word").groupBy("_text").agg(F.min("_rule").alias("_rule"))
    kept = df.drop(*outputs)
    joined = kept.join(found, kept[text] == found["_text"], "left")
    chosen = [F.when(F.col("_rule").isNull(), F.lit(d)).otherwise(F.col(f"_rule.{o}")).alias(o) for o, d in zip(outputs, default)]
    return joined.select(*[kept[c] for c in kept.columns], *chosen)


def interpolate_inside(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Fill interior nulls linearly by row position within each key, in `order`.

    Leading and trailing nulls stay null. Each series is one entity's years, so
    the window partitions are small and bounded by the number of years.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    out = df.withColumn("_pos", F.row_number().over(w))
    for c in cols:
        known_pos = F.when(F.col(c).isNotNull(), F.col("_pos"))
        pv = F.last(c, ignorenulls=True).over(before)
        pp = F.last(known_pos, ignorenulls=True).over(before)
        nv = F.first(c, ignorenulls=True).over(after)
        np_ = F.first(known_pos, ignorenulls=True).over(after)
        filled = F.when(
            F.col(c).isNull() & pp.isNotNull() & np_.isNotNull(),
            pv + (nv - pv) * (F.col("_pos") - pp) / (np_ - pp),
        ).otherwise(F.col(c))
        out = out.withColumn(c, filled)
    return out.drop("_pos")


def row_total(cols: Sequence[str]) -> Column:
    """Sum across columns skipping nulls; null only when every column is null."""
    total = None
    for c in cols:
        term = F.coalesce(F.col(c), F.lit(0.0))
        total = term if total is None else total + term
    return F.when(F.coalesce(*[F.col(c) for c in cols]).isNotNull(), total)


def pivot_values(
    df: DataFrame,
    key: Sequence[str],
    pivot: str,
    value: str,
    values: Sequence[object],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One column per listed pivot value holding its value (one value per cell expected).

    Written as conditional aggregates so the plan stays a single hash aggregate.
    """
    names = list(names) if names else [str(v) for v in values]
    aggs = [F.max(F.when(F.col(pivot) == F.lit(v), F.col(value))).alias(n) for v, n in zip(values, names)]
    return df.groupBy(*key).agg(*aggs)


def lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, what: str = "lookup") -> DataFrame:
    """Mark a size-checked lookup table for broadcasting."""
    require_bounded(df, max_rows, what)
    return F.broadcast(df)


def one_row(*parts: DataFrame) -> DataFrame:
    """Columns of several single-row aggregates side by side in one row.

    Each part is a global aggregate (exactly one row); they are stacked and
    folded with `first(ignorenulls)`, so no join is needed.
    """
    cols: list[str] = []
    for p in parts:
        cols += [c for c in p.columns if c not in cols]
    stacked = None
    for p in parts:
        full = p.select(*[F.col(c) if c in p.columns else F.lit(None).alias(c) for c in cols])
        stacked = full if stacked is None else stacked.unionByName(full)
    # carry each part's types through the union
    for p in parts:
        for f in p.schema.fields:
            stacked = stacked.withColumn(f.name, F.col(f.name).cast(f.dataType))
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
