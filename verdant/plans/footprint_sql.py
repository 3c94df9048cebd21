"""SQL (DuckDB dialect) that states what the footprint reports return, over the warehouse tables and the raw ones."""

FOOTPRINT_SQL = {
    "footprint_by_stage": """
        with s as (
            select iso3, year, sum(co2_kg) as total,
                   [sum(quantity_kg * co2_land_use_per_kg), sum(quantity_kg * co2_animal_feed_per_kg), sum(quantity_kg * co2_farm_per_kg),
                    sum(quantity_kg * co2_processing_per_kg), sum(quantity_kg * co2_transport_per_kg),
                    sum(quantity_kg * co2_packaging_per_kg), sum(quantity_kg * co2_retail_per_kg)] as parts
            from fact_footprint join fact_factor using (product_id) join dim_country using (country_id) group by iso3, year
        ), stages as (select unnest(range(1, 8)) as k, unnest(['land_use', 'animal_feed', 'farm', 'processing', 'transport', 'packaging', 'retail']) as stage)
        select iso3, year, stage, parts[k] as co2_kg, 100 * parts[k] / nullif(total, 0) as pct_of_total from s, stages""",
    "water_land_by_region": """
        select region, year, sum(co2_kg) as co2_kg, sum(water_l) as water_l, sum(land_m2) as land_m2
        from fact_footprint join dim_country using (country_id) group by region, year""",
    "factor_coverage_by_category": """
        select category, sum(quantity_kt) as quantity_kt,
               coalesce(sum(quantity_kt) filter (product_id in (select product_id from fact_factor)), 0) as matched_kt,
               coalesce(sum(quantity_kt) filter (co2_kg is not null), 0) as co2_known_kt,
               matched_kt / nullif(sum(quantity_kt), 0) as matched_share, co2_known_kt / nullif(sum(quantity_kt), 0) as co2_known_share
        from fact_footprint join dim_product using (product_id) group by category""",
    "trade_footprint": """
        with r as (
            select distinct on (area, item, element, year) area, item, element, year, value from (
                select area, area_code, item, item_code, element, cast(substr(c, 2) as int) as year, value
                from (unpivot (select area, area_code, item, item_code, element, columns('^y[0-9]{4}$') from balance_recent)
                      on columns('^y[0-9]{4}$') into name c value value))
            where value is not null and element in ('Production', 'Import quantity', 'Export quantity')
            order by area, item, element, year, item_code, area_code, value
        ), p as (
            select iso3, year, element, value * 1e6 * co2_total_per_kg as co2
            from r join dim_country c on c.name = r.area join dim_product using (item) join fact_factor using (product_id)
            where co2_total_per_kg is not null
        ), s as (
            select iso3, year, sum(co2) filter (element = 'Production') as made, sum(co2) filter (element = 'Import quantity') as bought,
                   sum(co2) filter (element = 'Export quantity') as sold from p group by iso3, year
        )
        select iso3, year, made as production_co2_kg, bought as import_co2_kg, sold as export_co2_kg,
               coalesce(made, 0) + coalesce(bought, 0) - coalesce(sold, 0) as adjusted_co2_kg,
               case when coalesce(made, 0) + coalesce(bought, 0) > 0 then 100 * coalesce(bought, 0) / (coalesce(made, 0) + coalesce(bought, 0)) end as import_pct
        from s""",
    "footprint_change_drivers": """
        with people as (select iso3, year, max(population) as p from dim_socio join dim_country using (country_id) group by iso3, year),
        s as (
            select iso3, year, sum(co2_kg) as c, sum(quantity_kt) as q, any_value(p) as p
            from fact_footprint join dim_country using (country_id) left join people using (iso3, year)
            where co2_kg is not null and year in (1990, 2000, 2010, 2020) group by iso3, year
        ), d as (
            select a.iso3, a.year as from_year, b.year as to_year, a.c as c0, b.c as c1, a.q as q0, b.q as q1, a.p as p0, b.p as p1,
                   case when a.c > 0 and b.c > 0 and a.q > 0 and b.q > 0 and a.p > 0 and b.p > 0
                        then case when a.c = b.c then a.c else (b.c - a.c) / ln(b.c / a.c) end end as w
            from s a join s b on a.iso3 = b.iso3 and b.year = a.year + 10
        )
        select iso3, from_year, to_year, c1 - c0 as change_kg, case when w is not null then w * ln(p1 / p0) end as population_kg,
               case when w is not null then w * ln((q1 / p1) / (q0 / p0)) end as volume_kg,
               case when w is not null then w * ln((c1 / q1) / (c0 / q0)) end as mix_kg from d""",
    "complete_footprint": """
        with m as (select category, avg(co2_total_per_kg) as mean from fact_factor join dim_product using (product_id) group by category),
        r as (
            select iso3, year, quantity_kt, co2_kg, case when co2_kg is null then quantity_kt * 1e6 * mean end as guess
            from fact_footprint join dim_country using (country_id) join dim_product using (product_id) left join m using (category)
        ), s as (
            select iso3, year, coalesce(sum(co2_kg), 0) as known, coalesce(sum(guess), 0) as guessed,
                   coalesce(sum(quantity_kt) filter (co2_kg is null and guess is null), 0) as unknown_kt from r group by iso3, year
        )
        select iso3, year, known as known_co2_kg, guessed as estimated_co2_kg, known + guessed as total_co2_kg, unknown_kt,
               case when known + guessed > 0 then 100 * guessed / (known + guessed) end as estimated_pct from s""",
    "trace_footprint": """
        select c.name, p.item, f.year, c.iso3, stage as country_match, source, area_code, item_code, value as quantity_kt,
               factor_name, match_quality, co2_total_per_kg as co2_per_kg, value * 1e6 * co2_total_per_kg as co2_kg
        from fact_footprint f join dim_country c using (country_id) join dim_product p using (product_id) left join fact_factor using (product_id)
        join area_resolution a on a.area = c.name
        join splice s on s.area = c.name and s.item = p.item and s.year = f.year and s.element = 'Food'""",
    "flag_balance_breaks": """
        with c as (
            select a.area, a.item, a.element, b.year, a.value as previous_value, b.value,
                   case when a.value = 0 and b.value = 0 then 0 else (b.value - a.value) / (abs(a.value) + abs(b.value)) end as change,
                   a.source <> b.source as source_changed
            from splice a join splice b on a.area = b.area and a.item = b.item and a.element = b.element and b.year = a.year + 1
        ), q as (
            select *, quantile_cont(change, 0.25) over series as q1, quantile_cont(change, 0.75) over series as q3
            from c window series as (partition by area, item, element)
        )
        select area, item, element, year, previous_value, value, change, source_changed from q
        where change < q1 - 1.5 * (q3 - q1) - 1e-9 or change > q3 + 1.5 * (q3 - q1) + 1e-9""",
}
