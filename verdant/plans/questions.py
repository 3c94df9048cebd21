"""Questions in SQL over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.plans.context import warehouse_for
from verdant.plans.warehouse import query_warehouse

# Animal feed against food per country and year, for one product category or all.
FEED_AGAINST_FOOD = """
select iso3, year, food_kt, feed_kt, 100 * feed_kt / nullif(food_kt + feed_kt, 0) as feed_pct
from (
    select c.iso3, f.year,
           coalesce(sum(case when f.element = 'Food' then f.quantity_kt end), 0) as food_kt,
           coalesce(sum(case when f.element = 'Feed' then f.quantity_kt end), 0) as feed_kt
    from fact_production f
    join dim_country c on c.country_id = f.country_id
    join dim_product p on p.product_id = f.product_id
    where f.year between :first_year and :last_year and (:category is null or p.category = :category)
    group by c.iso3, f.year
)
"""
ALL_YEARS = {"first_year": 1961, "last_year": 2023, "category": None}


def ask(spark: SparkSession, raw_dir: str, sql: str = FEED_AGAINST_FOOD, params: dict | None = None) -> DataFrame:
    """Answer a SQL question over the warehouse of `raw_dir`; by default, how much of each country's supply feeds animals."""
    values = ALL_YEARS if params is None and sql == FEED_AGAINST_FOOD else params
    return query_warehouse(spark, warehouse_for(spark, raw_dir).root, sql, values)
