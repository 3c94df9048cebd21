"""Analytic queries over the star view: snapshots, trends, baselines, panels and rankings.

Every query is a grouped aggregate that Spark runs as partial plus final
aggregation. Socio values repeat once per product row after the star join, so
they are averaged, never summed. Top-k reports end in `orderBy().limit(k)`,
which Spark plans as a per-partition top-k merged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.functions.text import mass_label
from verdant.operators.ranks import exact_quantiles, quantile_columns
from verdant.plans.context import warehouse_for
from verdant.plans.warehouse import ANIMAL_CATEGORIES, Warehouse

EPS = 1e-10


def _is_animal() -> F.Column:
    return F.col("category").isin(list(ANIMAL_CATEGORIES))


def _animal_co2() -> F.Column:
    return F.sum(F.when(_is_animal(), F.col("co2_kg")).otherwise(F.lit(0.0)))


def _per_capita(total: str, population: str) -> F.Column:
    return F.when(F.col(population) != 0, F.col(total) / F.col(population))


def _rank_top(df: DataFrame, k: int, order: list[F.Column]) -> DataFrame:
    """The first k rows by `order`, numbered 1..k (the ranking is computed on k rows only)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def products_with_co2(wh: Warehouse) -> DataFrame:
    """Star rows with known CO2 and a positive quantity: the rows charts and models use."""
    return wh.star().where(F.col("co2_kg").isNotNull() & (F.col("quantity_kt") > 0))


# --- snapshots and trends ----------------------------------------------------------------


def snapshot(wh: Warehouse, year: int = 2020, region: str | None = None) -> DataFrame:
    s = wh.star().where(F.col("year") == year)
    if region is not None:
        s = s.where(F.col("region") == region)
    g = s.groupBy("name").agg(
        F.first("iso3").alias("iso3"),
        F.first("region").alias("region"),
        F.sum("co2_kg").alias("co2_total"),
        F.sum("quantity_kt").alias("quantity_kt"),
        _animal_co2().alias("co2_animal"),
        F.avg("population").alias("population"),
        F.avg("gdp_per_head").alias("gdp_per_head"),
        F.avg("urban_pct").alias("urban_pct"),
        F.avg("farmland_pct").alias("farmland_pct"),
    )
    return g.select(
        "name", "iso3", "region", "co2_total", "quantity_kt", "co2_animal", "population",
        "gdp_per_head", "urban_pct", "farmland_pct",
        _per_capita("co2_total", "population").alias("co2_per_capita"),
        (F.lit(100.0) * F.col("co2_animal") / (F.col("co2_total") + F.lit(EPS))).alias("pct_animal"),
    )


def country_snapshot(spark: SparkSession, raw_dir: str, year: int = 2020, region: str | None = None) -> DataFrame:
    """Per country for one year: CO2, animal CO2, quantity, mean socio values, per-head CO2 and animal share."""
    return snapshot(warehouse_for(spark, raw_dir), year, region)


def trend(wh: Warehouse, iso3: str | None = None) -> DataFrame:
    s = wh.star()
    if iso3 is not None:
        s = s.where(F.col("iso3") == iso3)
    g = s.groupBy("iso3", "year").agg(F.sum("co2_kg").alias("co2_total"), F.avg("population").alias("population"))
    return g.select("iso3", "year", "co2_total", "population", _per_capita("co2_total", "population").alias("co2_per_capita"))


def country_trend(spark: SparkSession, raw_dir: str, iso3: str | None = None) -> DataFrame:
    """Yearly total CO2 and CO2 per head for every ISO3 code in one pass."""
    return trend(warehouse_for(spark, raw_dir), iso3)


# --- baselines ----------------------------------------------------------------------------


def _daily(co2: str, pop: str) -> F.Column:
    return F.when(F.col(pop) != 0, F.col(co2) / F.col(pop) / F.lit(365.0))


def iso3_baseline(wh: Warehouse, iso3: str | None = None) -> DataFrame:
    c = wh.dim_country.select("country_id", "iso3")
    if iso3 is not None:
        c = c.where(F.col("iso3") == iso3)
    facts = wh.fact_footprint.select("country_id", "year", "co2_kg").join(c, "country_id")
    ref = facts.groupBy("iso3").agg(F.max("year").alias("ref_year"))
    co2 = (
        facts.withColumnRenamed("year", "ref_year")
        .join(ref, ["iso3", "ref_year"])
        .groupBy("iso3")
        .agg(F.sum("co2_kg").alias("co2_total"))
    )
    pop = (
        wh.dim_socio.select("country_id", F.col("year").alias("ref_year"), "population")
        .join(c, "country_id")
        .join(ref, ["iso3", "ref_year"])
        .groupBy("iso3")
        .agg(F.sum("population").alias("population"))
    )
    out = ref.join(co2, "iso3", "left").join(pop, "iso3", "left")
    return out.select(
        "iso3", F.col("ref_year").cast("int").alias("ref_year"), "co2_total",
        F.col("population").cast("bigint").alias("population"),
        _daily("co2_total", "population").alias("daily_co2_per_capita"),
    )


def country_baseline(spark: SparkSession, raw_dir: str, iso3: str | None = None) -> DataFrame:
    """Per ISO3: CO2, population and daily CO2 per head in its own latest year with facts."""
    return iso3_baseline(warehouse_for(spark, raw_dir), iso3)


def _group_baseline(wh: Warehouse, key: list[str], region: str | None = None) -> DataFrame:
    """Shared core of region and world baselines; `key` is ["region"] or [] for the world.

    The world's reference year is one number, read once; regions join theirs.
    """
    c = wh.dim_country.select("country_id", "region")
    if key:
        c = c.where(F.col("region").isNotNull())
        if region is not None:
            c = c.where(F.col("region") == region)
    facts = wh.fact_footprint.select("country_id", "year", "co2_kg").join(c, "country_id")
    if key:
        ref = facts.groupBy(*key).agg(F.max("year").alias("ref_year"))
        in_ref = facts.join(ref, key).where(F.col("year") == F.col("ref_year"))
    else:
        last = facts.agg(F.max("year").alias("y")).first()["y"]
        in_ref = facts.where(F.col("year") == F.lit(last)).withColumn("ref_year", F.lit(last).cast("int"))
    gk = [*key, "ref_year"]
    co2 = in_ref.groupBy(*gk).agg(F.sum("co2_kg").alias("co2_total"))
    active = in_ref.select(*gk, "country_id").distinct()
    socio = wh.dim_socio.select("country_id", F.col("year").alias("ref_year"), "population")
    act_pop = active.join(socio, ["country_id", "ref_year"], "left")
    pop = act_pop.groupBy(*gk).agg(
        F.sum("population").alias("population"),
        F.count_if(F.col("population").isNull()).alias("countries_without_population"),
    )
    out = co2.join(pop, gk)
    return out.select(
        *key, F.col("ref_year").cast("int").alias("ref_year"), "co2_total",
        F.col("population").cast("bigint").alias("population"),
        F.col("countries_without_population").cast("bigint").alias("countries_without_population"),
        _daily("co2_total", "population").alias("daily_co2_per_capita"),
    )


def region_baseline_of(wh: Warehouse, region: str | None = None) -> DataFrame:
    return _group_baseline(wh, ["region"], region)


def region_baseline(spark: SparkSession, raw_dir: str, region: str | None = None) -> DataFrame:
    """Per region: CO2, population of countries with facts, and daily CO2 per head in its latest year."""
    return region_baseline_of(warehouse_for(spark, raw_dir), region)


def world_baseline_of(wh: Warehouse) -> DataFrame:
    return _group_baseline(wh, [])


def world_baseline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """World CO2, population and daily CO2 per head in the latest year with facts."""
    return world_baseline_of(warehouse_for(spark, raw_dir))


# --- production breakdowns ------------------------------------------------------------------


def production_by_category(spark: SparkSession, raw_dir: str, iso3: str | None = None, year: int | None = None) -> DataFrame:
    """Food quantity per category for each ISO3 and year (zero and negative quantities included)."""
    s = warehouse_for(spark, raw_dir).star()
    if iso3 is not None:
        s = s.where(F.col("iso3") == iso3)
    if year is not None:
        s = s.where(F.col("year") == year)
    return s.groupBy("iso3", "year", "category").agg(F.sum("quantity_kt").alias("quantity_kt"))


def production_by_product(spark: SparkSession, raw_dir: str, iso3: str | None = None, year: int | None = None) -> DataFrame:
    """Products with positive quantity and known CO2 per ISO3 and year, with the product's CO2 factor."""
    wh = warehouse_for(spark, raw_dir)
    s = products_with_co2(wh)
    if iso3 is not None:
        s = s.where(F.col("iso3") == iso3)
    if year is not None:
        s = s.where(F.col("year") == year)
    g = s.groupBy("iso3", "year", "product_id").agg(
        F.first("item").alias("item"),
        F.first("category").alias("category"),
        F.sum("quantity_kt").alias("quantity_kt"),
        F.sum("co2_kg").alias("co2_kg"),
    )
    f = wh.fact_factor.select("product_id", F.col("co2_total_per_kg").alias("co2_per_kg"))
    out = g.join(f, "product_id", "left")
    return out.select("iso3", "year", "product_id", "item", "category", "quantity_kt", "co2_kg", "co2_per_kg").orderBy(
        F.desc("quantity_kt"), "product_id"
    )


def category_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Categories with CO2 ranked by total CO2; ties by category name."""
    wh = warehouse_for(spark, raw_dir)
    f = wh.fact_footprint.where(F.col("co2_kg").isNotNull()).select("product_id", "co2_kg")
    g = f.join(wh.dim_product.select("product_id", "category"), "product_id").groupBy("category").agg(
        F.sum("co2_kg").alias("co2_kg")
    )
    w = Window.orderBy(F.desc("co2_kg"), F.asc("category"))
    return g.select("category", "co2_kg", F.row_number().over(w).cast("int").alias("rank"))


def training_range_of(wh: Warehouse) -> DataFrame:
    f = wh.fact_footprint.where((F.col("quantity_kt") > 0) & F.col("co2_kg").isNotNull())
    return f.agg(
        F.coalesce(F.min("quantity_kt"), F.lit(0.0)).alias("min_kt"),
        F.coalesce(F.max("quantity_kt"), F.lit(float("inf"))).alias("max_kt"),
    )


def training_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Smallest and largest positive quantity among footprint rows with CO2."""
    return training_range_of(warehouse_for(spark, raw_dir))


# --- panels ------------------------------------------------------------------------------------


def country_year_panel_of(wh: Warehouse) -> DataFrame:
    s = wh.star().where(F.col("co2_kg").isNotNull())
    g = s.groupBy("name", "year").agg(
        F.first("iso3").alias("iso3"),
        F.first("region").alias("region"),
        F.sum("co2_kg").alias("co2_total"),
        _animal_co2().alias("co2_animal"),
        F.avg("gdp_per_head").alias("gdp_per_head"),
        F.avg("urban_pct").alias("urban_pct"),
        F.avg("population").alias("population"),
        F.avg("farmland_pct").alias("farmland_pct"),
    )
    g = g.where(F.col("population").isNotNull() & (F.col("population") > 0))
    return g.select(
        "name", "iso3", "region", "year", "co2_total", "co2_animal", "gdp_per_head", "urban_pct", "population",
        "farmland_pct", (F.col("co2_total") / F.col("population")).alias("co2_per_capita"),
        (F.lit(100.0) * F.col("co2_animal") / (F.col("co2_total") + F.lit(EPS))).alias("pct_animal"),
    )


def country_year_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Country-year panel of CO2, animal CO2, socio values, CO2 per head and animal share."""
    return country_year_panel_of(warehouse_for(spark, raw_dir))


def eda_panel_of(wh: Warehouse) -> DataFrame:
    s = products_with_co2(wh).where(
        F.col("region").isNotNull()
        & F.col("gdp_per_head").isNotNull()
        & F.col("urban_pct").isNotNull()
        & F.col("population").isNotNull()
        & F.col("farmland_pct").isNotNull()
    )
    g = s.groupBy("name", "iso3", "region", "year", "gdp_per_head", "urban_pct", "population", "farmland_pct").agg(
        F.sum("co2_kg").alias("co2_total"), F.sum("quantity_kt").alias("production_kt")
    )
    g = g.withColumn("co2_per_capita", _per_capita("co2_total", "population"))
    g = g.where(F.col("co2_per_capita").isNotNull() & (F.col("co2_per_capita") > 0))
    return g.select(
        "name", "iso3", "region", "year", "gdp_per_head", "urban_pct", "population", "farmland_pct",
        "co2_total", "production_kt", "co2_per_capita",
    )


def eda_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Country-years with complete socio values and positive CO2 per head: the base of the tests."""
    return eda_panel_of(warehouse_for(spark, raw_dir))


def category_co2_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median, total and count of product-row CO2 per category."""
    rows = products_with_co2(warehouse_for(spark, raw_dir))
    med = quantile_columns(rows, "co2_kg", {"co2_median": 0.5}, by=["category"])
    agg = rows.groupBy("category").agg(F.sum("co2_kg").alias("co2_total"), F.count(F.lit(1)).alias("n_obs"))
    return agg.join(med, "category", "left").select("category", "co2_median", "co2_total", "n_obs").orderBy(
        F.desc("co2_total"), "category"
    )


def region_per_capita_summary(spark: SparkSession, raw_dir: str, since: int = 2000) -> DataFrame:
    """Median, sum and count of country-year CO2 per head per region since a year."""
    p = eda_panel_of(warehouse_for(spark, raw_dir)).where(F.col("year") >= since)
    med = quantile_columns(p, "co2_per_capita", {"co2pc_median": 0.5}, by=["region"])
    agg = p.groupBy("region").agg(F.sum("co2_per_capita").alias("co2pc_sum"), F.count(F.lit(1)).alias("n_obs"))
    return agg.join(med, "region", "left").select("region", "co2pc_median", "co2pc_sum", "n_obs")


def world_annual_co2(spark: SparkSession, raw_dir: str) -> DataFrame:
    """World CO2 of product rows per year."""
    rows = products_with_co2(warehouse_for(spark, raw_dir))
    return rows.groupBy("year").agg(F.sum("co2_kg").alias("co2_total"))


MEAT_PATTERN = "meat|viand|animal"


def meat_rows(wh: Warehouse, pattern: str = MEAT_PATTERN) -> DataFrame:
    s = products_with_co2(wh).where(F.lower(F.col("category")).rlike(pattern))
    s = s.where(F.col("region").isNotNull() & F.col("urban_pct").isNotNull() & F.col("population").isNotNull())
    g = s.groupBy("name", "iso3", "region", "year", "urban_pct", "population").agg(
        F.sum("quantity_kt").alias("quantity_kt")
    )
    g = g.withColumn(
        "meat_kg_per_cap", F.when(F.col("population") != 0, F.col("quantity_kt") * F.lit(1e6) / F.col("population"))
    )
    g = g.where(F.col("meat_kg_per_cap").isNotNull() & (F.col("meat_kg_per_cap") > 0))
    return g.select("name", "iso3", "region", "year", "urban_pct", "population", "quantity_kt", "meat_kg_per_cap")


def meat_per_capita(spark: SparkSession, raw_dir: str, pattern: str = MEAT_PATTERN) -> DataFrame:
    """Kilograms of meat supply per head per country-year, from categories matching a pattern."""
    return meat_rows(warehouse_for(spark, raw_dir), pattern)


def period_mean_per_capita(spark: SparkSession, raw_dir: str, since: int = 2010) -> DataFrame:
    """Per country, the unweighted mean of yearly CO2 per head since a year."""
    p = eda_panel_of(warehouse_for(spark, raw_dir)).where(F.col("year") >= since)
    return p.groupBy("iso3", "name").agg(
        F.avg("co2_per_capita").alias("mean_co2_per_capita"), F.count(F.lit(1)).alias("n_years")
    )


def products_per_category(spark: SparkSession, raw_dir: str, null_label: str = "(none)") -> DataFrame:
    """Products per category of the product dimension, and how many have a matched factor."""
    p = warehouse_for(spark, raw_dir).dim_product
    return p.groupBy(F.coalesce(F.col("category"), F.lit(null_label)).alias("category")).agg(
        F.count(F.lit(1)).alias("n_products"), F.count("factor_name").alias("n_matched")
    )


def coverage_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Year span, distinct countries, products and categories of the footprint fact, and CO2 share."""
    wh = warehouse_for(spark, raw_dir)
    f = wh.fact_footprint.join(wh.dim_product.select("product_id", "category"), "product_id", "left")
    return f.agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("country_id").alias("n_countries"),
        F.countDistinct("product_id").alias("n_products"),
        F.try_divide(F.count("co2_kg").cast("double"), F.count(F.lit(1)).cast("double")).alias("co2_share"),
        F.countDistinct("category").alias("n_categories"),
    )


# --- top-k reports -----------------------------------------------------------------------


def top_countries_in_year(spark: SparkSession, raw_dir: str, year: int = 2020, k: int = 10) -> DataFrame:
    """The k country names with the largest food CO2 in a year, in megatonnes (3 decimals)."""
    wh = warehouse_for(spark, raw_dir)
    f = wh.fact_footprint.where((F.col("year") == year) & F.col("co2_kg").isNotNull())
    g = f.join(wh.dim_country.select("country_id", "name"), "country_id").groupBy("name").agg(
        F.round(F.sum("co2_kg") / F.lit(1e9), 3).alias("co2_mt")
    )
    return _rank_top(g, k, [F.desc("co2_mt"), F.asc("name")]).select("rank", "name", "co2_mt")


def top_countries_all_years(spark: SparkSession, raw_dir: str, k: int = 20) -> DataFrame:
    """The k countries with the largest food CO2 summed over all years."""
    rows = products_with_co2(warehouse_for(spark, raw_dir)).where(F.col("region").isNotNull())
    g = rows.groupBy("iso3", "name", "region").agg(F.sum("co2_kg").alias("co2_total"))
    return _rank_top(g, k, [F.desc("co2_total"), F.asc("name")]).select("rank", "iso3", "name", "region", "co2_total")


def mass_report(spark: SparkSession, raw_dir: str, year: int = 2020) -> DataFrame:
    """Every country snapshot row with CO2 in megatonnes and a readable t/kt/Mt/Gt label."""
    s = snapshot(warehouse_for(spark, raw_dir), year)
    return s.select("name", "co2_total", (F.col("co2_total") / F.lit(1e9)).alias("co2_mt"), mass_label(F.col("co2_total")).alias("label"))


def sample_rows(df: DataFrame, key: list[str], n: int, seed: int = 42) -> DataFrame:
    """A repeatable sample of min(n, rows) rows without replacement.

    Rows are ordered by a seeded hash of their key (ties by the key itself) and
    the first n kept: independent of partitioning, every row can be chosen, and
    Spark runs it as a per-partition top-n merged once.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    return df.withColumn("_h", h).orderBy("_h", *key).limit(n).drop("_h")


def sample_footprint_rows(spark: SparkSession, raw_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """A fixed-size, seed-repeatable sample of footprint rows."""
    f = warehouse_for(spark, raw_dir).fact_footprint
    columns = ["country_id", "year", "product_id", "quantity_kt", "quantity_kg", "co2_kg", "water_l", "land_m2"]
    return sample_rows(f, columns[:3], n, seed).select(*columns)


def star_rows(spark: SparkSession, raw_dir: str, positive_only: bool = False) -> DataFrame:
    """Footprint facts with their country, year, product and socio attributes."""
    return warehouse_for(spark, raw_dir).star(positive_only)


# --- distributions and quartile groups ---------------------------------------------------------

SNAPSHOT_METRICS = ("co2_per_capita", "gdp_per_head", "urban_pct", "pct_animal")


def distribution_position(spark: SparkSession, raw_dir: str, year: int = 2020) -> DataFrame:
    """Each country's value beside the world quartiles of four snapshot metrics."""
    s = snapshot(warehouse_for(spark, raw_dir), year)
    long = s.select("name", *[F.col(m).cast("double").alias(m) for m in SNAPSHOT_METRICS]).unpivot(
        ["name"], list(SNAPSHOT_METRICS), "metric", "value"
    ).where(F.col("value").isNotNull())
    q = quantile_columns(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["metric"])
    return long.join(q, "metric").select("name", "metric", "value", "q1", "median", "q3")


def quartile_edges(df: DataFrame, value: str) -> list[float]:
    """Exact 25th, 50th and 75th percentiles (three numbers, read once to bucket rows)."""
    rows = exact_quantiles(df, value, [0.25, 0.5, 0.75]).orderBy("p").collect()
    return [r["q"] for r in rows]


def quartile_of(value: str, edges: list[float]) -> F.Column:
    """1 plus the number of edges strictly below the value; equal edges leave a quartile empty."""
    out = F.lit(1)
    for e in edges:
        out = out + F.when(F.col(value) > F.lit(e), 1).otherwise(0)
    return out.cast("int")


def gdp_quartile_groups(wh: Warehouse) -> DataFrame:
    """(iso3, year, quartile) groups with their animal share, quartiles from product-row GDP edges."""
    rows = products_with_co2(wh).where(F.col("gdp_per_head").isNotNull())
    edges = quartile_edges(rows, "gdp_per_head")
    rows = rows.withColumn("quartile", quartile_of("gdp_per_head", edges))
    g = rows.groupBy("iso3", "year", "quartile").agg(F.sum("co2_kg").alias("co2_total"), _animal_co2().alias("co2_animal"))
    return g.withColumn("pct_animal", F.lit(100.0) * F.col("co2_animal") / (F.col("co2_total") + F.lit(EPS)))


def animal_share_by_gdp_quartile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median animal share of CO2 per GDP-per-head quartile (edges over product rows)."""
    g = gdp_quartile_groups(warehouse_for(spark, raw_dir))
    med = quantile_columns(g, "pct_animal", {"median_pct_animal": 0.5}, by=["quartile"])
    n = g.groupBy("quartile").agg(F.count(F.lit(1)).alias("n_groups"))
    return n.join(med, "quartile").select("quartile", "median_pct_animal", "n_groups")


def urban_quartile_rows(wh: Warehouse) -> DataFrame:
    rows = meat_rows(wh)
    edges = quartile_edges(rows, "urban_pct")
    return rows.withColumn("quartile", quartile_of("urban_pct", edges))


def meat_by_urban_quartile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median meat supply per head per urbanisation quartile (edges over country-years)."""
    rows = urban_quartile_rows(warehouse_for(spark, raw_dir))
    med = quantile_columns(rows, "meat_kg_per_cap", {"median_meat_kg_per_cap": 0.5}, by=["quartile"])
    n = rows.groupBy("quartile").agg(F.count(F.lit(1)).alias("n_rows"))
    return n.join(med, "quartile").select("quartile", "median_meat_kg_per_cap", "n_rows")


# --- approximate summaries ----------------------------------------------------------------------

# percentile_approx accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000


def approx_gdp_quartile_edges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate GDP quartile edges over product rows, within 0.01% of n in rank."""
    rows = products_with_co2(warehouse_for(spark, raw_dir)).where(F.col("gdp_per_head").isNotNull())
    probs = [0.25, 0.5, 0.75]
    a = rows.agg(F.percentile_approx("gdp_per_head", probs, ACCURACY).alias("v"))
    return a.select(
        F.posexplode("v").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("probability"), "value")


def approx_distinct_people(spark: SparkSession, raw_dir: str, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct people per country of the diet logs, exact for small groups.

    A HyperLogLog++ sketch per country (relative error `rsd`); groups whose
    estimate is below `exact_below` are recounted exactly from their distinct
    (country, person) pairs, which are few by construction.
    """
    from verdant.sources.raw import RawTables

    logs = RawTables(spark, raw_dir).diet_logs.select("country", "person_id")
    est = logs.groupBy("country").agg(
        F.approx_count_distinct("person_id", rsd).alias("approx"), F.count(F.lit(1)).alias("n_rows")
    )
    small = est.where(F.col("approx") < exact_below).select("country")
    exact = (
        logs.join(small, logs.country.eqNullSafe(small.country), "left_semi")
        .select("country", "person_id")
        .distinct()
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    out = est.join(exact, est.country.eqNullSafe(exact.country), "left").select(
        est.country, F.coalesce(exact.exact, est.approx).cast("bigint").alias("n_people_approx"), est.n_rows
    )
    return out


# --- distributions for charts -------------------------------------------------------------------


def histogram_of(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins between the smallest and largest value; the last bin holds the maximum.

    The range is a bounded summary read once; each value's bin is computed
    in place and corrected at the edges so that lower <= v < upper holds
    exactly for the printed bounds. Empty bins appear with 0 rows.
    """
    spark = values.sparkSession
    r = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = r["lo"], r["hi"]
    schema = "bin int, lower double, upper double, n_rows bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("lower"),
        F.when(F.col("id") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("id") * F.lit(width)).alias("upper"),
    )
    if width == 0:
        counts = values.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(1).alias("bin"), "n_rows")
    else:
        raw = F.least(F.greatest(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)), F.lit(bins))
        v = values.select(F.col(col).alias("v")).withColumn("b", raw)
        low_of = F.lit(lo) + (F.col("b") - 1) * F.lit(width)
        up_of = F.lit(lo) + F.col("b") * F.lit(width)
        b = (
            F.when((F.col("v") < low_of) & (F.col("b") > 1), F.col("b") - 1)
            .when((F.col("v") >= up_of) & (F.col("b") < bins), F.col("b") + 1)
            .otherwise(F.col("b"))
        )
        counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_rows"))
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def co2_histogram(spark: SparkSession, raw_dir: str, bins: int = 80, log: bool = True) -> DataFrame:
    """Equal-width histogram of product-row CO2, on a log1p scale by default."""
    rows = products_with_co2(warehouse_for(spark, raw_dir))
    v = rows.select((F.log1p("co2_kg") if log else F.col("co2_kg")).alias("v"))
    return histogram_of(v, "v", bins)


def box_stats(df: DataFrame, group: str, value: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (most extreme values inside k x IQR fences), min and max per group."""
    q = quantile_columns(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=[group])
    fences = q.select(
        group, "q1", "median", "q3",
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    rows = df.select(group, value).where(F.col(value).isNotNull()).join(fences, group)
    g = rows.groupBy(group, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.min(F.when(F.col(value) >= F.col("_lo"), F.col(value))).alias("whisker_low"),
        F.max(F.when(F.col(value) <= F.col("_hi"), F.col(value))).alias("whisker_high"),
    )
    return g.select(group, "n_rows", "min", "whisker_low", "q1", "median", "q3", "whisker_high", "max")


def box_stats_by_region(spark: SparkSession, raw_dir: str, since: int = 2000) -> DataFrame:
    """Quartiles and whiskers of country-year CO2 per head per region since a year."""
    p = eda_panel_of(warehouse_for(spark, raw_dir)).where(F.col("year") >= since)
    return box_stats(p, "region", "co2_per_capita")
