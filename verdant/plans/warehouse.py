"""The star-schema footprint warehouse, defined as lazy DataFrames over raw sources.

Dependency chain (each arrow is a Spark plan, nothing is collected):

    balance_history + balance_recent --splice--> long balance rows
    country_pages --> registry;  names + overrides + registry --> dim_country
    items + category_rules + impact_factors --> dim_product, fact_factor
    indicator_pages --> socio indicators --> dim_socio
    long rows + dims --> fact_production --> fact_footprint --> star rows

Shuffles at scale: the splice de-duplication (a map-side-combined aggregate on
the balance key) and the write of the facts. The dimensions are small, derived
from distinct names, and are joined by Spark's size-based broadcast choice.
fact_footprint needs no aggregation: fact_production is unique on
(country, product, year, element) by construction (checked by the grain
validation), so the Food rows are already at the footprint grain.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.operators.reshape import (
    categorize,
    first_per_key,
    interpolate_inside,
    pivot_values,
    unpivot_years,
)
from verdant.operators.resolve import fuzzy_best_match, match_normalized, resolve_cascade
from verdant.session import path_exists
from verdant.sources.pages import (
    INDICATOR_COLUMNS,
    flatten_country_list,
    flatten_indicator_pages,
    latest_indicator_values,
)
from verdant.sources.raw import RawTables

BALANCE_IDS = ["area_code", "area", "item_code", "item", "element_code", "element", "unit"]
FIRST_YEAR, LAST_YEAR = 1961, 2023
RECENT_FROM = 2014

# Categories whose CO2 counts as animal-based.
ANIMAL_CATEGORIES = ("Meat", "Dairy", "Eggs", "Fish & Seafood")

SOCIO_COLUMNS = ["gdp_per_head", "urban_pct", "population", "farmland_pct"]

# Output factor column -> (substrings the normalised header must contain), in
# search order. Only per-kilogram variants count: headers mentioning a
# per-1000-kcal or per-100g-protein basis are never taken.
FACTOR_COLUMNS = {
    "co2_land_use_per_kg": [("land_use_change",)],
    "co2_animal_feed_per_kg": [("animal_feed",)],
    "co2_farm_per_kg": [("farm_stage",), ("farm",)],
    "co2_processing_per_kg": [("processing",)],
    "co2_transport_per_kg": [("transport",)],
    "co2_packaging_per_kg": [("packaging",), ("packging",)],
    "co2_retail_per_kg": [("retail",)],
    "co2_total_per_kg": [("total_emissions",)],
    "freshwater_per_kg": [("freshwater_withdrawals", "per_kilogram")],
    "scarcity_water_per_kg": [("scarcity_weighted_water", "per_kilogram")],
    "land_use_per_kg": [("land_use_per_kilogram",)],
    "eutrophying_per_kg": [("eutrophying", "per_kilogram")],
}
_OTHER_BASES = ("per_1000_kcal", "per_100g_protein", "1000kcal", "100g_protein")

WAREHOUSE_TABLES = (
    "dim_country",
    "dim_year",
    "dim_product",
    "dim_socio",
    "fact_factor",
    "fact_production",
    "fact_footprint",
)

# Key columns of each warehouse table (its grain).
TABLE_KEYS = {
    "dim_country": ["name"],
    "dim_year": ["year"],
    "dim_product": ["item"],
    "dim_socio": ["country_id", "year"],
    "fact_factor": ["product_id"],
    "fact_production": ["country_id", "product_id", "year", "element"],
    "fact_footprint": ["country_id", "year", "product_id"],
}


def find_factor_columns(columns: list[str]) -> dict[str, str]:
    """Map each factor output to the first matching per-kilogram source header.

    Candidates are tried in order; within one candidate, columns in table order.
    """
    chosen: dict[str, str] = {}
    for out, candidates in FACTOR_COLUMNS.items():
        for needles in candidates:
            hit = next(
                (
                    c
                    for c in columns
                    if all(n in c for n in needles) and not any(b in c for b in _OTHER_BASES)
                    and c not in chosen.values()
                ),
                None,
            )
            if hit:
                chosen[out] = hit
                break
        if out not in chosen:
            raise ValueError(f"no per-kilogram column found for {out}")
    return chosen


def splice_rows(history: DataFrame, recent: DataFrame, recent_from: int = RECENT_FROM) -> DataFrame:
    """Long (area, item, element, year, value) rows before de-duplication, with source.

    History years come from the history; the recent release adds years from
    `recent_from` on, for areas and element codes the history knows (names
    compared exactly). Null values are dropped.
    """
    h = unpivot_years(history, BALANCE_IDS).withColumn("source", F.lit("history"))
    known_areas = history.select("area").distinct()
    known_elements = history.select("element_code").distinct()
    r = recent.join(known_areas, "area", "left_semi").join(known_elements, "element_code", "left_semi")
    r = unpivot_years(r, BALANCE_IDS, min_year=recent_from).withColumn("source", F.lit("recent"))
    return h.unionByName(r).where(F.col("value").isNotNull())


def splice_balance_sheets(history: DataFrame, recent: DataFrame, recent_from: int = RECENT_FROM) -> DataFrame:
    """One long row per (area, item, element, year) across both releases.

    Repeated keys keep history before recent, then the smallest item_code,
    area_code and value.
    """
    rows = splice_rows(history, recent, recent_from)
    src_rank = F.when(F.col("source") == "history", 0).otherwise(1)
    best = first_per_key(
        rows.withColumn("_src", src_rank),
        ["area", "item", "element", "year"],
        ["_src", "item_code", "area_code", "value"],
        ["area_code", "item_code", "element_code", "unit", "value", "source"],
    )
    return best.select(
        "area_code", "area", "item_code", "item", "element_code", "element", "unit", "year", "value", "source"
    )


def dim_year(spark: SparkSession, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """One row per year with its decade and a label such as `1960s`. Keyed by the year itself."""
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return years.select("year", decade.alias("decade"), F.concat(decade.cast("string"), F.lit("s")).alias("period"))


def write_table(df: DataFrame, path: str, partition_by_year: bool = False) -> None:
    """Replace the table at `path`. Year-partitioned tables are range-partitioned by
    (year, country_id) first, so each task writes a few files sorted by country."""
    if partition_by_year:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = df.repartitionByRange(n, "year", "country_id").sortWithinPartitions("year", "country_id")
        out.write.mode("overwrite").partitionBy("year").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def number_rows(df: DataFrame, order: str, name: str) -> DataFrame:
    """Surrogate keys 1..n in `order` (code-point order for strings).

    Used for dimensions built from distinct names, which stay small next to
    the facts; the single ordered window is over those distinct names only.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(order)).cast("int"))


class Warehouse:
    """All warehouse tables of one raw folder, each a lazy DataFrame.

    `materialised(root)` returns a copy whose tables are written to and read
    back from Parquet under `root`, so many queries can reuse them.
    """

    def __init__(self, raw: RawTables, tables: dict[str, DataFrame] | None = None):
        self.raw = raw
        self.spark = raw.spark
        self._given = dict(tables or {})

    def _get(self, name: str, build):
        if name not in self._given:
            self._given[name] = build()
        return self._given[name]

    # --- sources and resolution -------------------------------------------------
    @property
    def splice(self) -> DataFrame:
        return self._get("splice", lambda: splice_balance_sheets(self.raw.balance_history, self.raw.balance_recent))

    @property
    def registry(self) -> DataFrame:
        return self._get("registry", lambda: flatten_country_list(self.raw.country_pages))

    @property
    def area_names(self) -> DataFrame:
        return self._get("area_names", lambda: self.splice.select("area").distinct())

    @property
    def area_codes(self) -> DataFrame:
        """Normalised-name matching of area names (used for indicators)."""
        return self._get(
            "area_codes", lambda: match_normalized(self.area_names, self.registry, self.raw.name_overrides)
        )

    @property
    def area_resolution(self) -> DataFrame:
        """Full cascade (override, exact, partial) used for the country dimension."""
        return self._get(
            "area_resolution", lambda: resolve_cascade(self.area_names, self.registry, self.raw.name_overrides)
        )

    # --- dimensions ---------------------------------------------------------------
    @property
    def dim_country(self) -> DataFrame:
        def build():
            resolved = self.area_resolution.where(F.col("iso3").isNotNull()).select(F.col("area").alias("name"), "iso3")
            reg = self.registry.select("iso3", "iso2", "region")
            out = number_rows(resolved.join(reg, "iso3", "left"), "name", "country_id")
            return out.select("country_id", "name", "iso2", "iso3", "region")

        return self._get("dim_country", build)

    @property
    def dim_year(self) -> DataFrame:
        return self._get("dim_year", lambda: dim_year(self.spark))

    @property
    def product_matches(self) -> DataFrame:
        def build():
            items = self.splice.select("item").distinct()
            return fuzzy_best_match(items, "item", self.raw.impact_factors, "food_product")

        return self._get("product_matches", build)

    @property
    def dim_product(self) -> DataFrame:
        def build():
            items = categorize(
                self.splice.select("item", F.lower("item").alias("lowered")).distinct(), "lowered", self.raw.category_rules
            )
            m = self.product_matches
            quality = F.when(F.col("score") >= 80, F.lit("high")).when(F.col("score") >= 55, F.lit("medium"))
            joined = items.join(m, "item", "left").select(
                "item",
                F.when(quality.isNotNull(), F.col("food_product")).alias("factor_name"),
                "category",
                "subcategory",
                quality.alias("match_quality"),
            )
            out = number_rows(joined, "item", "product_id")
            return out.select("product_id", "item", "factor_name", "category", "subcategory", "match_quality")

        return self._get("dim_product", build)

    # --- socio indicators ---------------------------------------------------------
    @property
    def indicator_values(self) -> DataFrame:
        """Latest value per (iso3, indicator, year) for every country of the pages."""
        return self._get(
            "indicator_values", lambda: latest_indicator_values(flatten_indicator_pages(self.raw.indicator_pages))
        )

    @property
    def socio_raw(self) -> DataFrame:
        """One row per (iso3, year) present in any indicator, before interpolation."""

        def build():
            mapped = self.area_codes.where(F.col("iso3").isNotNull()).select("iso3").distinct()
            vals = self.indicator_values.join(mapped, "iso3", "left_semi")
            vals = vals.where(F.col("indicator").isin(list(INDICATOR_COLUMNS)))
            return pivot_values(
                vals, ["iso3", "year"], "indicator", "value", list(INDICATOR_COLUMNS), list(INDICATOR_COLUMNS.values())
            )

        return self._get("socio_raw", build)

    @property
    def socio(self) -> DataFrame:
        """Interpolated indicators with the country's first area name and its region."""

        def build():
            filled = interpolate_inside(self.socio_raw, ["iso3"], "year", SOCIO_COLUMNS)
            names = self.area_codes.where(F.col("iso3").isNotNull()).groupBy("iso3").agg(F.min("area").alias("name"))
            reg = self.registry.select("iso3", "region")
            out = filled.join(names, "iso3", "left").join(reg, "iso3", "left")
            return out.select("iso3", "name", "region", "year", *SOCIO_COLUMNS)

        return self._get("socio", build)

    @property
    def dim_socio(self) -> DataFrame:
        def build():
            s = self.socio.where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
            c = self.dim_country.select("country_id", "iso3")
            j = s.join(c, "iso3")
            return j.select(
                "country_id",
                "year",
                "gdp_per_head",
                "urban_pct",
                F.round("population").cast("bigint").alias("population"),
                "farmland_pct",
            )

        return self._get("dim_socio", build)

    # --- facts ----------------------------------------------------------------------
    @property
    def fact_factor(self) -> DataFrame:
        def build():
            factors = self.raw.impact_factors
            cols = find_factor_columns(factors.columns)
            lines = factors.select(
                F.trim("food_product").alias("_fname"), *[F.col(src).alias(out) for out, src in cols.items()]
            )
            prods = self.dim_product.where(F.col("factor_name").isNotNull()).select(
                "product_id", F.trim("factor_name").alias("_fname")
            )
            j = prods.join(lines, "_fname")
            outs = list(cols)
            order = ["co2_total_per_kg"] + [c for c in outs if c != "co2_total_per_kg"]
            best = j.groupBy("product_id").agg(F.max(F.struct(*order)).alias("b"))
            return best.select("product_id", *[F.col(f"b.{c}").alias(c) for c in outs])

        return self._get("fact_factor", build)

    @property
    def fact_production(self) -> DataFrame:
        def build():
            rows = self.splice.where(F.col("element").isin("Food", "Feed") & F.col("value").isNotNull())
            c = self.dim_country.select("country_id", F.col("name").alias("area"))
            p = self.dim_product.select("product_id", "item")
            y = self.dim_year.select("year")
            j = rows.join(c, "area").join(p, "item").join(y, "year", "left_semi")
            return j.select(
                "country_id",
                "product_id",
                "year",
                F.substring("element", 1, 10).alias("element"),
                F.col("value").alias("quantity_kt"),
            )

        return self._get("fact_production", build)

    @property
    def fact_footprint(self) -> DataFrame:
        def build():
            food = self.fact_production.where(F.col("element") == "Food")
            f = self.fact_factor.select("product_id", "co2_total_per_kg", "freshwater_per_kg", "land_use_per_kg")
            j = food.join(f, "product_id", "left")
            kg = F.col("quantity_kt") * F.lit(1e6)
            return j.select(
                "country_id",
                "year",
                "product_id",
                "quantity_kt",
                kg.alias("quantity_kg"),
                (kg * F.col("co2_total_per_kg")).alias("co2_kg"),
                (kg * F.col("freshwater_per_kg")).alias("water_l"),
                (kg * F.col("land_use_per_kg")).alias("land_m2"),
            )

        return self._get("fact_footprint", build)

    def star(self, positive_only: bool = False) -> DataFrame:
        """Footprint facts with country, year and product attributes and socio values."""
        f = self.fact_footprint
        if positive_only:
            f = f.where((F.col("co2_kg") > 0) & (F.col("quantity_kt") > 0))
        c = self.dim_country.select("country_id", "name", "iso3", "region")
        p = self.dim_product.select("product_id", "item", "category")
        y = self.dim_year.select("year")
        s = self.dim_socio
        j = f.join(c, "country_id").join(y, "year").join(p, "product_id").join(s, ["country_id", "year"], "left")
        return j.select(
            "country_id",
            "name",
            "iso3",
            "region",
            "year",
            "product_id",
            "item",
            "category",
            "quantity_kt",
            "co2_kg",
            "water_l",
            "land_m2",
            "gdp_per_head",
            "urban_pct",
            "population",
            "farmland_pct",
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # --- materialisation ----------------------------------------------------------
    MATERIALISED = (
        "splice",
        "registry",
        "area_codes",
        "area_resolution",
        "dim_country",
        "dim_year",
        "dim_product",
        "indicator_values",
        "socio_raw",
        "socio",
        "dim_socio",
        "fact_factor",
        "fact_production",
        "fact_footprint",
    )

    # Tables written partitioned by year (and range-partitioned by country inside).
    YEAR_PARTITIONED = ("fact_production", "fact_footprint")

    def materialised(self, root: str, names: Sequence[str] = MATERIALISED) -> "Warehouse":
        """Write tables, by default all, as Parquet under `root` (dependency order) and read them back.

        The written tables cut the lineage (a lost executor re-reads files
        instead of recomputing from raw) and keep Parquet's column pruning,
        filter pushdown and, for the facts, year-partition pruning.
        """
        root = root.rstrip("/")
        wh = Warehouse(self.raw)
        wh.root = root
        for name in names:
            write_table(getattr(wh, name), f"{root}/{name}", name in self.YEAR_PARTITIONED)
            wh._given[name] = self.spark.read.parquet(f"{root}/{name}")
        return wh

    @classmethod
    def read(cls, raw: RawTables, root: str) -> "Warehouse":
        """A warehouse over tables written by `build_warehouse` under `root`."""
        tables = {n: raw.spark.read.parquet(f"{root.rstrip('/')}/{n}") for n in WAREHOUSE_TABLES}
        return cls(raw, tables)


def query_warehouse(spark: SparkSession, warehouse_dir: str, sql: str, params: dict | None = None) -> DataFrame:
    """Run SQL with named parameters (`where year = :year`) over the tables written under `warehouse_dir`.

    A value is only ever data, and a name without a value is an error. The
    tables carry their own names inside the question alone: it runs in a session
    of its own, with the settings of `spark`, so views of the caller stay as they are.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith("spark.sql.") and spark.conf.isModifiable(name):
            own.conf.set(name, value)
    for name in WAREHOUSE_TABLES:
        if path_exists(spark, f"{warehouse_dir.rstrip('/')}/{name}"):
            own.read.parquet(f"{warehouse_dir.rstrip('/')}/{name}").createOrReplaceTempView(name)
    return own.sql(sql, args=params or {})
