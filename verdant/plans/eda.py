"""Exploratory statistics: correlations, rank tests, ANOVA and principal components.

Spark computes every sufficient statistic (counts, sums, correlations, rank
sums, covariance entries) as aggregates; ranks come from the distributed
`average_ranks`, so ties get mean ranks without a global sort. A p-value is a
scalar function of the one result row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.functions.distributions import chi2_upper_p, f_upper_p, t_two_sided_p
from verdant.operators.ranks import average_ranks, tie_term, value_positions
from verdant.operators.reshape import one_row
from verdant.plans.analytics import eda_panel_of, gdp_quartile_groups, products_with_co2, urban_quartile_rows
from verdant.plans.context import warehouse_for
from verdant.plans.results import written


def _correlation_row(df: DataFrame, x: str, y: str, name: str = "r") -> DataFrame:
    """n, correlation, t, df and two-sided p of two columns (null r when a side is constant or n < 3)."""
    a = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.corr(x, y).alias("_r"),
        F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"),
    )
    r = F.when((F.col("n") >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_r"))
    a = a.select("n", r.alias(name))
    a = a.select("n", name, t_statistic(F.col(name), F.col("n")).alias("t"), (F.col("n") - 2).cast("bigint").alias("df"))
    return a.select("n", name, "t", "df", t_two_sided_p(F.col("t"), F.col("df").cast("double")).alias("p"))


def t_statistic(r: F.Column, n: F.Column) -> F.Column:
    """r sqrt((n - 2) / (1 - r^2)); a perfect correlation gives an infinite t."""
    inf = F.lit(float("inf"))
    return F.when(F.abs(r) >= 1, F.signum(r) * inf).otherwise(
        r * F.sqrt(F.try_divide((n - 2).cast("double"), F.lit(1.0) - r * r))
    )


def pearson(df: DataFrame, x: str, y: str, log: bool = False) -> DataFrame:
    """Pearson correlation with its Student t test, optionally on log1p values."""
    if log:
        df = df.select(F.log1p(x).alias(x), F.log1p(y).alias(y))
    return _correlation_row(df.select(x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull()), x, y, "r")


def pearson_gdp_co2(spark: SparkSession, raw_dir: str, log: bool = True) -> DataFrame:
    """Pearson correlation of log1p GDP per head and log1p CO2 per head over country-years."""
    p = eda_panel_of(warehouse_for(spark, raw_dir))
    return pearson(p, "gdp_per_head", "co2_per_capita", log)


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Spearman rank correlation with average ranks for ties, and its t-test p-value."""
    rows = df.select(x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    ranked = ranked_columns(rows, [x, y]).select(F.col(x).alias("_rx"), F.col(y).alias("_ry"))
    return _correlation_row(ranked, "_rx", "_ry", "rho")


def spearman_gdp_co2(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spearman correlation of GDP per head and CO2 per head over country-years."""
    return spearman(eda_panel_of(warehouse_for(spark, raw_dir)), "gdp_per_head", "co2_per_capita")


MATRIX_COLUMNS = ("co2_kg", "water_l", "land_m2", "quantity_kt", "gdp_per_head", "urban_pct", "population", "farmland_pct")


def ranked_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each column by its average rank over all rows.

    Each column is ranked from the same base rows and joined back once, so the
    plan grows linearly with the number of columns.
    """
    out = df
    for c in cols:
        pos = value_positions(df, c).select(c, (F.col("before") + (F.col("cnt") + 1) / 2.0).alias(f"_r_{c}"))
        out = out.join(pos, c, "left")
    return out.select(*[F.col(f"_r_{c}").alias(c) for c in cols])


def spearman_matrix_of(df: DataFrame, cols: Sequence[str] = MATRIX_COLUMNS) -> DataFrame:
    cols = list(cols)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna(subset=cols)
    # every column's ranking reads these rows: write them once instead of rebuilding the joins per column
    rows = rows.checkpoint(eager=True)
    ranked = ranked_columns(rows, cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    for i, c in enumerate(cols):
        aggs.append(F.stddev_pop(c).alias(f"_s{i}"))
    for k, (a, b) in enumerate(pairs):
        aggs.append(F.corr(a, b).alias(f"_c{k}"))
    one = ranked.agg(*aggs)
    idx = {c: i for i, c in enumerate(cols)}
    structs = [
        F.struct(
            F.lit(a).alias("col_a"),
            F.lit(b).alias("col_b"),
            F.when((F.col(f"_s{idx[a]}") > 0) & (F.col(f"_s{idx[b]}") > 0), F.col(f"_c{k}")).alias("rho"),
        )
        for k, (a, b) in enumerate(pairs)
    ]
    return one.select("n", F.explode(F.array(*structs)).alias("s")).select("s.col_a", "s.col_b", "s.rho", "n")


def spearman_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spearman correlation of every pair of eight product-row measures."""
    return spearman_matrix_of(products_with_co2(warehouse_for(spark, raw_dir)))


FEATURES = ("quantity_kt", "gdp_per_head", "urban_pct", "population", "farmland_pct")


def screen_features_of(df: DataFrame, features: Sequence[str] = FEATURES, target: str = "co2_kg") -> DataFrame:
    m = spearman_matrix_of(df, [target, *features]).where(F.col("col_a") == target)
    p = t_two_sided_p(t_statistic(F.col("rho"), F.col("n")), (F.col("n") - 2).cast("double"))
    out = m.select(F.col("col_b").alias("feature"), "rho", p.alias("p"), "n")
    stars = (
        F.when(F.col("p") < 0.001, F.lit("***")).when(F.col("p") < 0.01, F.lit("**")).when(F.col("p") < 0.05, F.lit("*")).otherwise(F.lit(""))
    )
    return out.select("feature", "rho", "p", stars.alias("stars"), "n")


def screen_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spearman correlation of each model feature with product-row CO2, p-value and stars."""
    return screen_features_of(products_with_co2(warehouse_for(spark, raw_dir)))


def anova(df: DataFrame, group: str, value: str) -> DataFrame:
    """One-way F test from per-group count, mean and squared deviations."""
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    g = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("ng"), F.avg(value).alias("mg"), (F.var_pop(value) * F.count(F.lit(1))).alias("ssw")
    )
    # the group table has k rows: the grand mean over it is a tiny window
    everything = Window.partitionBy()
    g = g.withColumn("grand", F.sum(F.col("ng") * F.col("mg")).over(everything) / F.sum("ng").over(everything))
    tot = g.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("ng").alias("n"),
        F.sum("ssw").alias("ssw"),
        F.sum(F.col("ng") * (F.col("mg") - F.col("grand")) * (F.col("mg") - F.col("grand"))).alias("ssb"),
    )
    ssb = F.col("ssb")
    f = F.try_divide(F.try_divide(ssb, (F.col("k") - 1).cast("double")), F.try_divide(F.col("ssw"), (F.col("n") - F.col("k")).cast("double")))
    out = tot.select(
        F.col("k").cast("bigint").alias("k"), F.col("n").cast("bigint").alias("n"), f.alias("f"),
        (F.col("k") - 1).cast("bigint").alias("df_between"), (F.col("n") - F.col("k")).cast("bigint").alias("df_within"),
    )
    return out.select("*", f_upper_p(F.col("f"), F.col("df_between").cast("double"), F.col("df_within").cast("double")).alias("p"))


def anova_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-way ANOVA of country-year CO2 per head across regions."""
    return anova(eda_panel_of(warehouse_for(spark, raw_dir)), "region", "co2_per_capita")


def kruskal(df: DataFrame, group: str, value: str, alpha: float = 0.05) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H test across groups.

    Ranks are shared over all rows; rank sums per group are one aggregate and
    the tie term sum(t^3 - t) comes from the per-value counts.
    """
    rows = df.select(group, value).where(F.col(group).isNotNull() & F.col(value).isNotNull())
    ranked = average_ranks(rows, value, "_rank")
    g = ranked.groupBy(group).agg(F.count(F.lit(1)).alias("ng"), F.sum("_rank").alias("rs"))
    stats = g.agg(F.count(F.lit(1)).alias("k"), F.sum("ng").alias("n"), F.sum(F.col("rs") * F.col("rs") / F.col("ng")).alias("_q"))
    ties = tie_term(value_positions(rows, value)).select("ties")
    one = one_row(stats, ties)
    n = F.col("n").cast("double")
    h_raw = F.try_divide(F.lit(12.0), n * (n + 1)) * F.col("_q") - F.lit(3.0) * (n + 1)
    corr = F.lit(1.0) - F.try_divide(F.col("ties"), n * n * n - n)
    h = F.when(corr > 0, F.try_divide(h_raw, corr))
    out = one.select(F.col("k").cast("bigint").alias("k"), F.col("n").cast("bigint").alias("n"), h.alias("h"), (F.col("k") - 1).cast("bigint").alias("df"))
    out = out.select("*", chi2_upper_p(F.col("h"), F.col("df").cast("double")).alias("p"))
    return out.select("*", (F.col("p") < alpha).alias("significant"))


def kruskal_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Kruskal-Wallis test of country-year CO2 per head across regions."""
    return kruskal(eda_panel_of(warehouse_for(spark, raw_dir)), "region", "co2_per_capita")


def kruskal_gdp_quartiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Does the animal share of CO2 differ across GDP-per-head quartiles?"""
    return kruskal(gdp_quartile_groups(warehouse_for(spark, raw_dir)), "quartile", "pct_animal")


def kruskal_urban_quartiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Does meat supply per head differ across urbanisation quartiles?"""
    return kruskal(urban_quartile_rows(warehouse_for(spark, raw_dir)), "quartile", "meat_kg_per_cap")


PCA_COLUMNS = ("co2_per_capita", "gdp_per_head", "urban_pct", "population", "farmland_pct")


def standardize(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """z-scores with mean and population deviation (a constant column gets scale 1)."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    params = {}
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        params[c] = (float(m) if m is not None else 0.0, float(s) if s else 1.0)
    z = df.select("*", *[((F.col(c) - F.lit(params[c][0])) / F.lit(params[c][1])).alias(f"z_{c}") for c in cols])
    return z, params


def pca_fit(df: DataFrame, cols: Sequence[str] = PCA_COLUMNS, k: int = 2):
    """Eigen decomposition of the z-score covariance (a bounded d x d summary).

    Returns (components d x k, explained ratios, z-scored frame, scaler params).
    Each component's sign makes its largest-magnitude loading positive.
    """
    cols = list(cols)
    z, params = standardize(df.dropna(subset=cols), cols)
    d = len(cols)
    aggs = [F.covar_pop(f"z_{cols[i]}", f"z_{cols[j]}").alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    row = z.agg(*aggs).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = vals.sum()
    ratios = vals / total if total > 0 else np.zeros_like(vals)
    for c in range(d):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] = -vecs[:, c]
    return vecs[:, :k], ratios[:k], z, params


def pca_scores(z: DataFrame, comps: np.ndarray, cols: Sequence[str] = PCA_COLUMNS) -> DataFrame:
    """Every z-scored row with its values on the components."""
    scores = []
    for c in range(comps.shape[1]):
        expr = None
        for i, name in enumerate(cols):
            term = F.col(f"z_{name}") * F.lit(float(comps[i, c]))
            expr = term if expr is None else expr + term
        scores.append(expr.alias(f"pc{c + 1}"))
    return z.select(*[c for c in z.columns if not c.startswith("z_")], *scores)


def pca_socio(spark: SparkSession, raw_dir: str, latest_year_only: bool = False) -> DataFrame:
    """Two principal components of five standardised country-year measures; every row's scores are written beside them."""
    p = eda_panel_of(warehouse_for(spark, raw_dir))
    if latest_year_only:
        last = p.agg(F.max("year")).first()[0]
        p = p.where(F.col("year") == last)
    comps, ratios, z, _ = pca_fit(p, PCA_COLUMNS, 2)
    written(pca_scores(z, comps), "component_scores")
    rows = [
        (c + 1, name, float(comps[i, c]), float(ratios[c]))
        for c in range(comps.shape[1])
        for i, name in enumerate(PCA_COLUMNS)
    ]
    schema = T.StructType(
        [
            T.StructField("component", T.IntegerType()),
            T.StructField("variable", T.StringType()),
            T.StructField("loading", T.DoubleType()),
            T.StructField("explained_ratio", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
