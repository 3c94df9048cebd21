"""Landed JSON pages: `[meta, records]` bodies flattened into rows.

Pages are parsed with declared schemas (`from_json`), exploded and filtered
in the JVM; an error page (`[{"message": ...}, null]`) yields no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTRY_ENTRY = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("iso2Code", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField(
                "region",
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("iso2code", T.StringType()),
                        T.StructField("value", T.StringType()),
                    ]
                ),
            ),
        ]
    )
)

INDICATOR_RECORD = T.ArrayType(
    T.StructType(
        [
            T.StructField("indicator", T.StructType([T.StructField("id", T.StringType())])),
            T.StructField("countryiso3code", T.StringType()),
            T.StructField("date", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    )
)

# Indicator ids of the landed pages and the socio column each one fills.
INDICATOR_COLUMNS = {
    "gdp_per_head_usd": "gdp_per_head",
    "urban_pop_pct": "urban_pct",
    "pop_total": "population",
    "farm_land_pct": "farmland_pct",
}


def page_records(pages: DataFrame, schema: T.DataType, keep: list[str]) -> DataFrame:
    """Explode the second element of each page body into one row per record."""
    recs = F.from_json(F.get_json_object("body", "$[1]"), schema)
    return pages.select(*keep, F.explode(recs).alias("r"))


def flatten_country_list(country_pages: DataFrame) -> DataFrame:
    """Registry of countries: (iso3, iso2, name, region), aggregates left out.

    iso2 is trimmed and an empty region is null. An id listed on several pages
    with differing entries takes the entry of the largest page_id.
    """
    rows = page_records(country_pages, COUNTRY_ENTRY, ["page_id"]).select(
        "page_id",
        F.col("r.id").alias("iso3"),
        F.trim(F.col("r.iso2Code")).alias("iso2"),
        F.col("r.name").alias("name"),
        F.col("r.region.value").alias("_region"),
    )
    rows = rows.where(~F.col("_region").eqNullSafe(F.lit("Aggregates")) & F.col("iso3").isNotNull())
    best = rows.groupBy("iso3").agg(
        F.max(F.struct("page_id", "iso2", "name", F.nullif(F.col("_region"), F.lit("")).alias("region"))).alias("b")
    )
    return best.select("iso3", "b.iso2", "b.name", "b.region")


def flatten_indicator_pages(indicator_pages: DataFrame) -> DataFrame:
    """Every indicator record: (indicator, iso3, year, value, fetched_at, page_id).

    year is the integer of `date`; a value that is not a number becomes null.
    """
    rows = page_records(indicator_pages, INDICATOR_RECORD, ["indicator", "page_id", "fetched_at"])
    return rows.select(
        F.col("indicator"),
        F.col("r.countryiso3code").alias("iso3"),
        F.expr("try_cast(r.date as int)").alias("year"),
        F.expr("try_cast(r.value as double)").alias("value"),
        F.col("fetched_at"),
        F.col("page_id"),
    )


def latest_indicator_values(records: DataFrame) -> DataFrame:
    """One value per (iso3, indicator, year): latest fetch wins, then the largest page_id.

    A winning null replaces an older number. A max-of-struct aggregate, so
    revisions are combined map-side before the shuffle.
    """
    best = records.where(F.col("iso3").isNotNull() & F.col("year").isNotNull()).groupBy(
        "iso3", "indicator", "year"
    ).agg(F.max(F.struct("fetched_at", "page_id", "value")).alias("b"))
    return best.select("iso3", "indicator", "year", "b.value", "b.fetched_at", "b.page_id")
