"""Raw source tables of the footprint warehouse, read lazily from one folder."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw sources a warehouse build reads, with their stored column types.
RAW_SOURCES = (
    "balance_history",
    "balance_recent",
    "impact_factors",
    "indicator_pages",
    "country_pages",
    "name_overrides",
    "category_rules",
    "diet_foods",
    "scenario_requests",
    "diet_logs",
)

YEAR_COLUMN = re.compile(r"^y(\d{4})$")

_ID_COLUMNS = [
    T.StructField("area_code", T.IntegerType()),
    T.StructField("area", T.StringType()),
    T.StructField("item_code", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("element_code", T.IntegerType()),
    T.StructField("element", T.StringType()),
    T.StructField("unit", T.StringType()),
]


def balance_schema(first_year: int, last_year: int, flags: bool) -> T.StructType:
    """Declared schema of a wide balance sheet: identifiers, one double per year, optional flags."""
    fields = list(_ID_COLUMNS)
    fields += [T.StructField(f"y{y}", T.DoubleType()) for y in range(first_year, last_year + 1)]
    if flags:
        fields += [T.StructField(f"y{y}f", T.StringType()) for y in range(first_year, last_year + 1)]
    return T.StructType(fields)


_FACTOR_HEADERS = (
    "emissions_from_land_use_change_kg_kg animal_feed_stage farm_stage processing_stage "
    "transport_stage packging_stage retail_stage total_emissions_kg_co2e_per_kg "
    "eutrophying_emissions_per_1000_kcal eutrophying_emissions_per_kilogram_g_po4e "
    "eutrophying_emissions_per_100g_protein freshwater_withdrawals_per_1000_kcal_l "
    "freshwater_withdrawals_per_100g_protein_l freshwater_withdrawals_per_kilogram_l "
    "greenhouse_gas_emissions_per_1000_kcal greenhouse_gas_emissions_per_100g_protein "
    "land_use_per_1000_kcal_m2 land_use_per_kilogram_m2 land_use_per_100g_protein_m2 "
    "scarcity_weighted_water_use_per_kilogram_l scarcity_weighted_water_use_per_100g_protein_l "
    "scarcity_weighted_water_use_per_1000_kcal_l"
).split()

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "balance_history": balance_schema(1961, 2013, flags=False),
    "balance_recent": balance_schema(2013, 2023, flags=True),
    "impact_factors": T.StructType(
        [T.StructField("food_product", T.StringType())]
        + [T.StructField(h, T.DoubleType()) for h in _FACTOR_HEADERS]
    ),
    "indicator_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("indicator", T.StringType()),
            T.StructField("page", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "country_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("page", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "name_overrides": T.StructType(
        [T.StructField("name", T.StringType()), T.StructField("code", T.StringType())]
    ),
    "category_rules": T.StructType(
        [
            T.StructField("priority", T.IntegerType()),
            T.StructField("keywords", T.ArrayType(T.StringType())),
            T.StructField("category", T.StringType()),
            T.StructField("subcategory", T.StringType()),
        ]
    ),
    "diet_foods": T.StructType(
        [
            T.StructField("food", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("portion_g", T.IntegerType()),
            T.StructField("co2_per_kg", T.DoubleType()),
        ]
    ),
    "scenario_requests": T.StructType(
        [
            T.StructField("scenario_id", T.LongType()),
            T.StructField("country", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("category", T.StringType()),
            T.StructField("variation_pct", T.IntegerType()),
            T.StructField("requested_at", T.TimestampNTZType()),
        ]
    ),
    "diet_logs": T.StructType(
        [
            T.StructField("entry_id", T.LongType()),
            T.StructField("person_id", T.LongType()),
            T.StructField("country", T.StringType()),
            T.StructField("version", T.StringType()),
            T.StructField("food", T.StringType()),
            T.StructField("frequency", T.StringType()),
            T.StructField("size", T.StringType()),
            T.StructField("logged_at", T.TimestampNTZType()),
            T.StructField("comment", T.StringType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    """Path of a raw table stored as `<root>/<name>.parquet`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def year_columns(df: DataFrame) -> list[tuple[str, int]]:
    """(column, year) for every column named y plus four digits, in table order."""
    out = []
    for c in df.columns:
        m = YEAR_COLUMN.match(c)
        if m:
            out.append((c, int(m.group(1))))
    return out


class RawTables:
    """Lazy access to the raw tables stored under one folder.

    Tables are read with Parquet's own schema; projections and filters applied
    later are pushed into the scan by Catalyst. `replaced` gives tables that
    stand in for those of the folder, such as another release.
    """

    def __init__(self, spark: SparkSession, root: str, replaced: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.replaced = replaced or {}

    def table(self, name: str) -> DataFrame:
        if name in self.replaced:
            return self.replaced[name]
        return self.spark.read.parquet(table_path(self.root, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SOURCES or name in ("customer", "nation", "region", "lineitem", "orders", "part"):
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def key(self) -> str:
        return self.root
