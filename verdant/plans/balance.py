"""Balance-sheet jobs: the spliced long table and its quality reports and profiles.

Pooled statistics over the wide history unpivot its year columns (a narrow
step) and use the distributed exact quantiles of `verdant.operators.ranks`,
so no task ever holds all values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.operators.ranks import quantile_columns
from verdant.operators.reshape import one_row, unpivot_years
from verdant.plans.context import raw_tables, warehouse_for
from verdant.plans.warehouse import BALANCE_IDS, splice_rows
from verdant.session import checkpoint_root
from verdant.sources.raw import YEAR_COLUMN


def splice_balance_sheets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """History and recent release as one long table of area, item, element, year and value."""
    return warehouse_for(spark, raw_dir).splice


def reconcile_overlap(
    spark: SparkSession, raw_dir: str, year: int = 2013, element_code: int = 7101, tolerance: float = 10.0
) -> DataFrame:
    """Gap in percent between the two sources' Food totals in their shared year."""
    raw = raw_tables(spark, raw_dir)
    h, r = raw.balance_history, raw.balance_recent
    col = f"y{year}"
    ht = h.where(F.col("element_code") == element_code).agg(F.sum(col).alias("history_total"))
    rt = (
        r.where(F.col("element_code") == element_code)
        .join(h.select("area").distinct(), "area", "left_semi")
        .agg(F.sum(col).alias("recent_total"))
    )
    both = one_row(ht, rt)
    gap = F.when(
        F.coalesce(F.col("history_total"), F.lit(0.0)) == 0, F.lit(0.0)
    ).otherwise(F.lit(100.0) * F.abs(F.col("recent_total") - F.col("history_total")) / F.col("history_total"))
    return both.select(
        F.lit(year).alias("year"), "history_total", "recent_total", gap.alias("gap_pct"), (gap < tolerance).alias("passed")
    )


def seam_continuity(
    spark: SparkSession, raw_dir: str, first: int = 2011, last: int = 2016, seam: int = 2014, tolerance: float = 20.0
) -> DataFrame:
    """Rows per year around the seam between sources and whether the seam step stays small."""
    s = warehouse_for(spark, raw_dir).splice.where(F.col("year").between(first, last))
    c = s.groupBy("year").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_n = F.lag("n_rows").over(w)
    pct = F.when((prev_year == F.col("year") - 1) & (F.col("year") > first), F.lit(100.0) * F.abs(F.col("n_rows") - prev_n) / prev_n)
    out = c.select("year", "n_rows", pct.alias("pct_change"))
    passed = F.when(F.col("year") == seam, F.coalesce(F.col("pct_change") < tolerance, F.lit(False)))
    return out.select("year", "n_rows", "pct_change", passed.alias("passed"))


def duplicate_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated (area, item, element, year) keys of the long rows before de-duplication."""
    raw = raw_tables(spark, raw_dir)
    rows = splice_rows(raw.balance_history, raw.balance_recent)
    key = ["area", "item", "element", "year"]
    per_key = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("c"))
    dup_rows = rows.join(per_key.where(F.col("c") > 1).select(*key), key, "left_semi")
    all_cols = BALANCE_IDS + ["year", "value", "source"]
    a = rows.agg(F.count(F.lit(1)).alias("n_rows"))
    b = per_key.agg(F.count(F.lit(1)).alias("n_keys"), F.sum(F.when(F.col("c") > 1, F.col("c")).otherwise(0)).alias("rows_involved"))
    c = dup_rows.agg(F.countDistinct("item_code").alias("item_codes_involved"))
    d = rows.select(*all_cols).distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
    return one_row(a, b, c, d).select(
        "n_rows", "n_keys", (F.col("n_rows") - F.col("n_keys")).alias("surplus_rows"),
        F.col("rows_involved").cast("bigint").alias("rows_involved"),
        F.col("item_codes_involved").cast("bigint").alias("item_codes_involved"),
        (F.col("n_rows") - F.col("n_distinct")).alias("exact_repeats"),
    )


def compare_area_sets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Area names in both sources, only in the history, or only in the recent release."""
    raw = raw_tables(spark, raw_dir)
    h = raw.balance_history.groupBy("area").agg(F.count(F.lit(1)).alias("n_history"))
    r = raw.balance_recent.groupBy("area").agg(F.count(F.lit(1)).alias("n_recent"))
    j = h.join(r, "area", "full")
    status = (
        F.when(F.col("n_history").isNotNull() & F.col("n_recent").isNotNull(), F.lit("both"))
        .when(F.col("n_history").isNotNull(), F.lit("history_only"))
        .otherwise(F.lit("recent_only"))
    )
    return j.select(
        "area", status.alias("status"),
        F.coalesce("n_history", F.lit(0)).cast("bigint").alias("n_history"),
        F.coalesce("n_recent", F.lit(0)).cast("bigint").alias("n_recent"),
    )


def wheat_annual_trace(spark: SparkSession, raw_dir: str, keywords: tuple[str, ...] = ("wheat",)) -> DataFrame:
    """Yearly total of spliced values for items naming any keyword, to spot breaks at the seam."""
    s = warehouse_for(spark, raw_dir).splice
    cond = None
    for k in keywords:
        c = F.lower(F.col("item")).contains(k.lower())
        cond = c if cond is None else cond | c
    return s.where(cond).groupBy("year").agg(F.sum("value").alias("value_total"), F.count(F.lit(1)).alias("n_rows"))


def top_areas_for_item(
    spark: SparkSession, raw_dir: str, pattern: str = "%Wheat%", year: int = 2020, k: int = 5
) -> DataFrame:
    """The k areas with the largest Food quantity of items matching a LIKE pattern in a year."""
    s = warehouse_for(spark, raw_dir).splice
    s = s.where((F.col("element") == "Food") & (F.col("year") == year) & F.col("item").ilike(pattern))
    g = s.groupBy("area").agg(F.sum("value").alias("total_kt"))
    order = [F.desc("total_kt"), F.asc("area")]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "area", "total_kt")


# --- profiles of the raw wide tables --------------------------------------------------------------


def null_profile_of(df: DataFrame) -> DataFrame:
    """Null count, share and all-null flag of every column, from one aggregate pass."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_{i}").alias("null_count")) for i, c in enumerate(cols)])
    )
    long = one.select("_n", stack.alias("s")).select("_n", "s.*")
    return long.select(
        "column_name", F.col("position").cast("int").alias("position"), F.col("null_count").cast("bigint").alias("null_count"),
        F.when(F.col("_n") > 0, F.lit(100.0) * F.col("null_count") / F.col("_n")).alias("null_pct"),
        (F.col("null_count") == F.col("_n")).alias("all_null"),
    )


def null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Null profile of every column of the wide history."""
    return null_profile_of(raw_tables(spark, raw_dir).balance_history)


def categorical_profile(spark: SparkSession, raw_dir: str, columns=("area", "item", "element", "unit"), k: int = 5) -> DataFrame:
    """Cardinality and the k most frequent values of text columns of the recent release."""
    r = raw_tables(spark, raw_dir).balance_recent
    long = r.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("s")
    ).select("s.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n_rows"), F.asc("value"))
    card = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("cardinality"))
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(card, "column_name").select("column_name", "rank", "value", "n_rows", "cardinality")


def pooled_history_values(history: DataFrame) -> DataFrame:
    """Every non-null year value of the wide history as one `value` column."""
    return unpivot_years(history, ["area"]).where(F.col("value").isNotNull()).select("value")


def describe_pooled_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of all pooled history values."""
    v = pooled_history_values(raw_tables(spark, raw_dir).balance_history)
    base = v.agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = quantile_columns(v, "value", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return one_row(base, q).select(
        "count", "mean", "std", "min", "q25", "median", "q75", "max"
    )


def iqr_outliers_of(v: DataFrame, k: float = 1.5) -> DataFrame:
    """Fences k x IQR beyond the quartiles, and the values strictly outside them.

    The two quartiles are a bounded summary read once; the count is then one
    more pass over the values with the fences as constants.
    """
    q = quantile_columns(v, "value", {"q1": 0.25, "q3": 0.75}).first()
    q1, q3 = q["q1"], q["q3"]
    if q1 is None:
        lower = upper = iqr = None
    else:
        iqr = q3 - q1
        lower, upper = q1 - k * iqr, q3 + k * iqr
    outside = (F.col("value") < F.lit(lower)) | (F.col("value") > F.lit(upper))
    out = v.agg(F.count(F.lit(1)).alias("n_values"), F.count_if(outside).alias("n_outside"))
    return out.select(
        "n_values",
        F.lit(q1).cast("double").alias("q1"),
        F.lit(q3).cast("double").alias("q3"),
        F.lit(iqr).cast("double").alias("iqr"),
        F.lit(lower).cast("double").alias("lower_fence"),
        F.lit(upper).cast("double").alias("upper_fence"),
        F.col("n_outside").cast("bigint").alias("n_outside"),
        F.when(F.col("n_values") > 0, F.lit(100.0) * F.col("n_outside") / F.col("n_values")).alias("pct_outside"),
    )


def iqr_outliers(spark: SparkSession, raw_dir: str, k: float = 1.5) -> DataFrame:
    """Interquartile fences over pooled history values and the share strictly outside them."""
    return iqr_outliers_of(pooled_history_values(raw_tables(spark, raw_dir).balance_history), k)


def approx_history_quartiles(spark: SparkSession, raw_dir: str, accuracy: int = 10_000, k: float = 1.5) -> DataFrame:
    """Approximate quartiles of pooled history values (rank error n/accuracy) and exact outlier share."""
    v = pooled_history_values(raw_tables(spark, raw_dir).balance_history)
    qs = v.agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("qs")).first()["qs"]
    q1, med, q3 = qs if qs else (None, None, None)
    lo = hi = None
    if q1 is not None:
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    outside = (F.col("value") < F.lit(lo)) | (F.col("value") > F.lit(hi))
    out = v.agg(F.count(F.lit(1)).alias("n"), F.count_if(outside).alias("_out"))
    return out.select(
        "n",
        F.lit(q1).cast("double").alias("q1"),
        F.lit(med).cast("double").alias("median"),
        F.lit(q3).cast("double").alias("q3"),
        F.when(F.col("n") > 0, F.lit(100.0) * F.col("_out") / F.col("n")).alias("pct_outside"),
    )


def dataset_summary_of(history: DataFrame) -> DataFrame:
    ycols = [c for c in history.columns if YEAR_COLUMN.match(c)]
    base = history.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("area").alias("n_areas"),
        F.countDistinct("item").alias("n_items"),
        F.countDistinct("element").alias("n_elements"),
    )
    keys = history.select("area", "item", "element").distinct().agg(F.count(F.lit(1)).alias("_keys"))
    out = iqr_outliers_of(pooled_history_values(history)).select(F.col("pct_outside").alias("outlier_pct"))
    return one_row(base, keys, out).select(
        "n_rows", F.lit(len(history.columns)).cast("int").alias("n_columns"), "n_areas", "n_items", "n_elements",
        (F.col("n_rows") - F.col("_keys")).alias("duplicate_keys"), F.lit(len(ycols)).cast("int").alias("year_columns"),
        "outlier_pct",
    )


def dataset_summary(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Rows, columns, distinct keys, duplicated keys and outlier share of the wide history, also written as one JSON document."""
    summary = dataset_summary_of(raw_tables(spark, raw_dir).balance_history)
    path = target or f"{checkpoint_root(spark)}/results/dataset_summary-{uuid.uuid4().hex}"
    summary.coalesce(1).write.mode("overwrite" if target else "error").json(path)
    return spark.read.schema(summary.schema).json(path)


def flag_balance_breaks_of(splice: DataFrame, k: float = 1.5) -> DataFrame:
    """Changes from one year to the next that lie outside the interquartile fences of their own series.

    A change is relative to the sum of both values, so it lies between -1 and 1.
    A series holds a value per year at most, so its window stays small.
    """
    series = ["area", "item", "element"]
    by_year = Window.partitionBy(*series).orderBy("year")
    before = F.lag(F.struct("year", "value", "source")).over(by_year)
    rows = splice.select(*series, "year", "value", "source", before.alias("before")).where(F.col("before.year") == F.col("year") - 1)
    size = F.abs("value") + F.abs("before.value")
    rows = rows.withColumn("change", F.when(size == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("before.value")) / size))
    own = Window.partitionBy(*series)
    q1, q3 = (F.percentile("change", F.lit(p)).over(own) for p in (0.25, 0.75))
    rows = rows.withColumns({"q1": q1, "q3": q3})
    reach = k * (F.col("q3") - F.col("q1")) + 1e-9
    return rows.where((F.col("change") < F.col("q1") - reach) | (F.col("change") > F.col("q3") + reach)).select(
        *series, "year", F.col("before.value").alias("previous_value"), "value", "change", (F.col("source") != F.col("before.source")).alias("source_changed")
    )


def flag_balance_breaks(spark: SparkSession, raw_dir: str, k: float = 1.5) -> DataFrame:
    """Sudden jumps in single food series: typing errors, or seams between sources."""
    return flag_balance_breaks_of(warehouse_for(spark, raw_dir).splice, k)


def peak_history_rows(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """The k wide-history rows with the largest single-year value (copies counted once)."""
    h = raw_tables(spark, raw_dir).balance_history
    ycols = [c for c in h.columns if YEAR_COLUMN.match(c)]
    rows = h.distinct().select("area", "item", "element", "item_code", F.greatest(*[F.col(c) for c in ycols]).alias("peak_kt"))
    rows = rows.where(F.col("peak_kt").isNotNull())
    order = [F.desc("peak_kt"), F.asc("area"), F.asc("item"), F.asc("element"), F.asc("item_code")]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "area", "item", "element", "item_code", "peak_kt")


def factor_extremes(spark: SparkSession, raw_dir: str, k: int = 5, total: str = "total_emissions_kg_co2e_per_kg") -> DataFrame:
    """The k factor lines with the highest and the k with the lowest total emissions per kg."""
    f = raw_tables(spark, raw_dir).impact_factors.distinct().where(F.col(total).isNotNull())
    f = f.select(F.col("food_product").alias("product"), F.col(total).alias("co2_per_kg"))
    hi_order = [F.desc("co2_per_kg"), F.asc("product")]
    lo_order = [F.asc("co2_per_kg"), F.asc("product")]
    hi = f.orderBy(*hi_order).limit(k).select(
        F.lit("highest").alias("end"), F.row_number().over(Window.orderBy(*hi_order)).cast("int").alias("rank"), "product", "co2_per_kg"
    )
    lo = f.orderBy(*lo_order).limit(k).select(
        F.lit("lowest").alias("end"), F.row_number().over(Window.orderBy(*lo_order)).cast("int").alias("rank"), "product", "co2_per_kg"
    )
    return hi.unionByName(lo)
