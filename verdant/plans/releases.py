"""The footprint fact as a table of yearly versions, brought up to date release by release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.plans.build import FOOTPRINT_COLUMNS
from verdant.plans.warehouse import Warehouse
from verdant.sources.versions import VersionedTable

# Names stay with the rows, as keys are numbered anew in every build.
STORED = (
    "country_id int, year int, product_id int, quantity_kt double, quantity_kg double, co2_kg double, water_l double, "
    "land_m2 double, name string, item string"
)
REPORT_SCHEMA = "year int, rows_added bigint, rows_removed bigint, rows_changed bigint, quantity_kt_before double, quantity_kt_after double"


def footprint_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, target, "year")


def read_footprint(spark: SparkSession, target: str) -> DataFrame:
    """The footprint fact as the last complete refresh left it."""
    return footprint_table(spark, target).read(STORED).select(*FOOTPRINT_COLUMNS)


def yearly_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per year: rows added, removed and changed in quantity, by country name and item, and the year's quantities."""
    key = ["year", "name", "item"]
    old = before.select(*key, F.col("quantity_kt").alias("old"), F.lit(1).alias("was"))
    new = after.select(*key, F.col("quantity_kt").alias("new"), F.lit(1).alias("is"))
    both = old.join(new, key, "full")
    found = both.groupBy("year").agg(
        F.count_if(F.col("was").isNull()).alias("rows_added"),
        F.count_if(F.col("is").isNull()).alias("rows_removed"),
        F.count_if(F.col("was").isNotNull() & F.col("is").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"),
        F.coalesce(F.sum("old"), F.lit(0.0)).alias("quantity_kt_before"),
        F.coalesce(F.sum("new"), F.lit(0.0)).alias("quantity_kt_after"),
    )
    return found.where("rows_added + rows_removed + rows_changed > 0")


def refresh_footprint(wh: Warehouse, target: str) -> DataFrame:
    """Bring the footprint table under `target` up to `wh` and report what changed in each year.

    A checksum per year tells which years differ; only their rows are written.
    A first run writes all years. A refresh that stops halfway leaves the table
    as it was, and running it again ends in the same table.
    """
    spark, table = wh.spark, footprint_table(wh.spark, target)
    names = wh.dim_country.select("country_id", "name")
    items = wh.dim_product.select("product_id", "item")
    fact = wh.fact_footprint.join(names, "country_id").join(items, "product_id").select(*FOOTPRINT_COLUMNS, "name", "item")
    content = F.sum(F.xxhash64(*fact.columns).cast("decimal(38,0)")).cast("string")
    now = {r["year"]: r["content"] for r in fact.groupBy("year").agg(content.alias("content")).collect()}
    held = table.parts()
    differ = [year for year in now if year not in held or held[year][1] != now[year]]
    gone = [year for year in held if year not in now]
    if not differ and not gone:
        return spark.createDataFrame([], REPORT_SCHEMA)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    changed = fact.where(F.col("year").isin(differ)).repartitionByRange(n, "year", "country_id").sortWithinPartitions("year", "country_id")
    table.replace(changed, differ, gone, now)
    return yearly_changes(table.read(STORED, [*differ, *gone], held), table.read(STORED, differ))
