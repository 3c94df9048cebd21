"""Footprints looked at from other sides: life-cycle stages, water and land, trade, drivers of change,
coverage by factors, estimates for what has none, and the sources of every figure."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.reshape import first_per_key, unpivot_years
from verdant.plans.context import warehouse_for
from verdant.plans.warehouse import BALANCE_IDS

# Life-cycle stages and their per-kilogram factors.
STAGES = {
    "land_use": "co2_land_use_per_kg",
    "animal_feed": "co2_animal_feed_per_kg",
    "farm": "co2_farm_per_kg",
    "processing": "co2_processing_per_kg",
    "transport": "co2_transport_per_kg",
    "packaging": "co2_packaging_per_kg",
    "retail": "co2_retail_per_kg",
}
TRADE = {"Production": "production_co2_kg", "Import quantity": "import_co2_kg", "Export quantity": "export_co2_kg"}


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, 100.0 * part / whole)


def _or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0.0))


def footprint_by_stage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each country's yearly CO2 split into the seven life-cycle stages; products without factors are left out."""
    wh = warehouse_for(spark, raw_dir)
    rows = wh.fact_footprint.join(wh.fact_factor, "product_id").join(wh.dim_country.select("country_id", "iso3"), "country_id")
    sums = rows.groupBy("iso3", "year").agg(F.sum("co2_kg").alias("total"), *[F.sum(F.col("quantity_kg") * F.col(c)).alias(s) for s, c in STAGES.items()])
    long = sums.unpivot(["iso3", "year", "total"], list(STAGES), "stage", "co2_kg")
    return long.select("iso3", "year", "stage", "co2_kg", _share(F.col("co2_kg"), F.col("total")).alias("pct_of_total"))


def water_land_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CO2, water and land of each region's food per year, each summed over its own known values."""
    measures = [F.sum(c).alias(c) for c in ("co2_kg", "water_l", "land_m2")]
    return warehouse_for(spark, raw_dir).star().groupBy("region", "year").agg(*measures)


def factor_coverage_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How much of each category's food quantity has a factor line, and how much a CO2 figure."""
    wh = warehouse_for(spark, raw_dir)
    products = wh.dim_product.select("product_id", "category").join(wh.fact_factor.select("product_id", F.lit(True).alias("matched")), "product_id", "left")
    kt = F.col("quantity_kt")
    sums = wh.fact_footprint.join(products, "product_id").groupBy("category").agg(
        F.sum(kt).alias("quantity_kt"),
        _or_zero(F.sum(F.when(F.col("matched"), kt))).alias("matched_kt"),
        _or_zero(F.sum(F.when(F.col("co2_kg").isNotNull(), kt))).alias("co2_known_kt"),
    )
    shares = [F.when(kt != 0, F.col(f"{c}_kt") / kt).alias(f"{c}_share") for c in ("matched", "co2_known")]
    return sums.select("*", *shares)


def trade_footprint(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CO2 of each country's production, imports and exports per year, and of what stays in the country."""
    wh = warehouse_for(spark, raw_dir)
    rows = unpivot_years(wh.raw.balance_recent.where(F.col("element").isin(list(TRADE))), BALANCE_IDS).where("value is not null")
    rows = first_per_key(rows, ["area", "item", "element", "year"], ["item_code", "area_code", "value"], ["value"])
    countries = wh.dim_country.select(F.col("name").alias("area"), "iso3")
    factors = wh.dim_product.select("product_id", "item").join(wh.fact_factor.select("product_id", "co2_total_per_kg"), "product_id")
    priced = rows.join(countries, "area").join(factors.where("co2_total_per_kg is not null"), "item")
    co2 = F.col("value") * 1e6 * F.col("co2_total_per_kg")
    sums = priced.groupBy("iso3", "year").agg(*[F.sum(F.when(F.col("element") == e, co2)).alias(c) for e, c in TRADE.items()])
    made, bought, sold = (_or_zero(c) for c in TRADE.values())
    return sums.select(
        "*", (made + bought - sold).alias("adjusted_co2_kg"), F.when(made + bought > 0, 100.0 * bought / (made + bought)).alias("import_pct")
    )


def footprint_change_drivers(spark: SparkSession, raw_dir: str, years: Sequence[int] = (1990, 2000, 2010, 2020)) -> DataFrame:
    """Each country's change in food CO2 between neighbouring `years`, split into population, food per head and mix.

    The split weighs the logarithm of each factor's change by the logarithmic
    mean of both footprints, which leaves no rest.
    """
    wh = warehouse_for(spark, raw_dir)
    star = wh.star().where(F.col("year").isin(list(years)) & F.col("co2_kg").isNotNull())
    people = wh.dim_socio.join(wh.dim_country.select("country_id", "iso3"), "country_id").groupBy("iso3", "year").agg(F.max("population").alias("p"))
    state = star.groupBy("iso3", "year").agg(F.sum("co2_kg").alias("c"), F.sum("quantity_kt").alias("q")).join(people, ["iso3", "year"], "left")
    periods = F.create_map(*[F.lit(y) for pair in zip(years, years[1:]) for y in pair])
    first = state.select("iso3", F.col("year").alias("from_year"), periods[F.col("year")].alias("to_year"), *[F.col(x).alias(f"{x}0") for x in "cqp"])
    last = state.select("iso3", F.col("year").alias("to_year"), *[F.col(x).alias(f"{x}1") for x in "cqp"])
    c0, c1, q0, q1, p0, p1 = (F.col(f"{x}{i}") for x in "cqp" for i in (0, 1))
    known = reduce(lambda a, b: a & b, [x > 0 for x in (c0, c1, q0, q1, p0, p1)])
    weight = F.when(c1 == c0, c0).otherwise((c1 - c0) / F.log(c1 / c0))
    parts = {"population_kg": p1 / p0, "volume_kg": (q1 / p1) / (q0 / p0), "mix_kg": (c1 / q1) / (c0 / q0)}
    return first.join(last, ["iso3", "to_year"]).select(
        "iso3", "from_year", "to_year", (c1 - c0).alias("change_kg"), *[F.when(known, weight * F.log(ratio)).alias(n) for n, ratio in parts.items()]
    )


def complete_footprint(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each country's yearly CO2 with products that lack a factor estimated by their category's mean factor."""
    wh = warehouse_for(spark, raw_dir)
    means = wh.fact_factor.join(wh.dim_product.select("product_id", "category"), "product_id").groupBy("category").agg(F.avg("co2_total_per_kg").alias("mean"))
    kt, known = F.col("quantity_kt"), F.col("co2_kg")
    estimate = F.when(known.isNull(), kt * 1e6 * F.col("mean"))
    sums = wh.star().join(means, "category", "left").groupBy("iso3", "year").agg(
        _or_zero(F.sum(known)).alias("known_co2_kg"),
        _or_zero(F.sum(estimate)).alias("estimated_co2_kg"),
        _or_zero(F.sum(F.when(known.isNull() & estimate.isNull(), kt))).alias("unknown_kt"),
    )
    total = F.col("known_co2_kg") + F.col("estimated_co2_kg")
    pct = F.when(total > 0, 100.0 * F.col("estimated_co2_kg") / total)
    return sums.select("iso3", "year", "known_co2_kg", "estimated_co2_kg", total.alias("total_co2_kg"), "unknown_kt", pct.alias("estimated_pct"))


def trace_footprint(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every footprint row with its source row, the way its country was matched, and its factor line."""
    wh = warehouse_for(spark, raw_dir)
    source = wh.splice.where("element = 'Food'").select(F.col("area").alias("name"), "item", "year", "source", "area_code", "item_code")
    stages = wh.area_resolution.select(F.col("area").alias("name"), F.col("stage").alias("country_match"))
    countries = wh.dim_country.select("country_id", "name", "iso3").join(stages, "name")
    products = wh.dim_product.select("product_id", "item", "factor_name", "match_quality")
    products = products.join(wh.fact_factor.select("product_id", F.col("co2_total_per_kg").alias("co2_per_kg")), "product_id", "left")
    rows = wh.fact_footprint.join(countries, "country_id").join(products, "product_id").join(source, ["name", "item", "year"])
    return rows.select(
        "name", "item", "year", "iso3", "country_match", "source", "area_code", "item_code", "quantity_kt", "factor_name", "match_quality", "co2_per_kg", "co2_kg"
    )
