"""Reference SQL (DuckDB dialect) stating what some jobs return, over the raw tables
registered as views under their own names. Tests run the Spark job and the SQL
on the same small tables and compare the rows.
"""

from __future__ import annotations

from verdant.sources.raw import balance_schema

_IDS = "area_code, area, item_code, item, element_code, element, unit"
_HISTORY_YEARS = [f.name for f in balance_schema(1961, 2013, flags=False).fields[7:]]

# Long balance rows of both releases before de-duplication (shared by several queries).
_LONG_ROWS = f"""
h AS (
  SELECT {_IDS}, CAST(substr(yc, 2) AS INTEGER) AS year, value, 'history' AS source, 0 AS src
  FROM (UNPIVOT (SELECT {_IDS}, COLUMNS('^y[0-9]{{4}}$') FROM balance_history)
        ON COLUMNS('^y[0-9]{{4}}$') INTO NAME yc VALUE value)
),
r AS (
  SELECT {_IDS}, CAST(substr(yc, 2) AS INTEGER) AS year, value, 'recent' AS source, 1 AS src
  FROM (UNPIVOT (SELECT {_IDS}, COLUMNS('^y[0-9]{{4}}$') FROM balance_recent
                 WHERE area IN (SELECT area FROM balance_history)
                   AND element_code IN (SELECT element_code FROM balance_history))
        ON COLUMNS('^y[0-9]{{4}}$') INTO NAME yc VALUE value)
  WHERE CAST(substr(yc, 2) AS INTEGER) >= 2014
),
long_rows AS (SELECT * FROM h WHERE value IS NOT NULL UNION ALL SELECT * FROM r WHERE value IS NOT NULL)
"""

_SPLICED = f"""
spliced AS (
  SELECT {_IDS}, year, value, source FROM (
    SELECT *, row_number() OVER (PARTITION BY area, item, element, year
                                 ORDER BY src, item_code, area_code, value, element_code, unit) AS rn
    FROM long_rows) WHERE rn = 1
)
"""

SPLICED_BALANCE_SQL = f"WITH {_LONG_ROWS}, {_SPLICED} SELECT * FROM spliced"

RECONCILE_OVERLAP_SQL = """
WITH ht AS (SELECT sum(y2013) AS history_total FROM balance_history WHERE element_code = 7101),
rt AS (SELECT sum(y2013) AS recent_total FROM balance_recent
       WHERE element_code = 7101 AND area IN (SELECT area FROM balance_history)),
g AS (SELECT history_total, recent_total,
             CASE WHEN coalesce(history_total, 0) = 0 THEN 0.0
                  ELSE 100.0 * abs(recent_total - history_total) / history_total END AS gap_pct
      FROM ht, rt)
SELECT 2013 AS year, history_total, recent_total, gap_pct, gap_pct < 10 AS passed FROM g
"""

SEAM_CONTINUITY_SQL = f"""
WITH {_LONG_ROWS}, {_SPLICED},
c AS (SELECT year, count(*) AS n_rows FROM spliced WHERE year BETWEEN 2011 AND 2016 GROUP BY year),
p AS (SELECT year, n_rows, lag(year) OVER (ORDER BY year) AS py, lag(n_rows) OVER (ORDER BY year) AS pn FROM c)
SELECT year, n_rows,
       CASE WHEN py = year - 1 AND year > 2011 THEN 100.0 * abs(n_rows - pn) / pn END AS pct_change,
       CASE WHEN year = 2014 THEN coalesce((CASE WHEN py = year - 1 THEN 100.0 * abs(n_rows - pn) / pn END) < 20, false) END AS passed
FROM p
"""

DUPLICATE_PROFILE_SQL = f"""
WITH {_LONG_ROWS},
k AS (SELECT area, item, element, year, count(*) AS c FROM long_rows GROUP BY ALL),
d AS (SELECT l.* FROM long_rows l JOIN k USING (area, item, element, year) WHERE k.c > 1)
SELECT (SELECT count(*) FROM long_rows) AS n_rows,
       (SELECT count(*) FROM k) AS n_keys,
       (SELECT count(*) FROM long_rows) - (SELECT count(*) FROM k) AS surplus_rows,
       (SELECT coalesce(sum(c), 0) FROM k WHERE c > 1) AS rows_involved,
       (SELECT count(DISTINCT item_code) FROM d) AS item_codes_involved,
       (SELECT count(*) FROM long_rows) - (SELECT count(*) FROM (SELECT DISTINCT {_IDS}, year, value, source FROM long_rows)) AS exact_repeats
"""

COMPARE_AREA_SETS_SQL = """
WITH h AS (SELECT area, count(*) AS n_history FROM balance_history GROUP BY area),
r AS (SELECT area, count(*) AS n_recent FROM balance_recent GROUP BY area)
SELECT coalesce(h.area, r.area) AS area,
       CASE WHEN h.area IS NOT NULL AND r.area IS NOT NULL THEN 'both'
            WHEN h.area IS NOT NULL THEN 'history_only' ELSE 'recent_only' END AS status,
       coalesce(n_history, 0) AS n_history, coalesce(n_recent, 0) AS n_recent
FROM h FULL OUTER JOIN r ON h.area = r.area
"""

WHEAT_ANNUAL_TRACE_SQL = f"""
WITH {_LONG_ROWS}, {_SPLICED}
SELECT year, sum(value) AS value_total, count(*) AS n_rows FROM spliced
WHERE contains(lower(item), 'wheat') GROUP BY year
"""

TOP_AREAS_FOR_ITEM_SQL = f"""
WITH {_LONG_ROWS}, {_SPLICED},
g AS (SELECT area, sum(value) AS total_kt FROM spliced
      WHERE element = 'Food' AND year = 2020 AND item ILIKE '%Wheat%' GROUP BY area)
SELECT CAST(row_number() OVER (ORDER BY total_kt DESC, area) AS INTEGER) AS rank, area, total_kt
FROM g ORDER BY total_kt DESC, area LIMIT 5
"""

CATEGORICAL_PROFILE_SQL = """
WITH long AS (
  SELECT 'area' AS column_name, area AS value FROM balance_recent UNION ALL
  SELECT 'item', item FROM balance_recent UNION ALL
  SELECT 'element', element FROM balance_recent UNION ALL
  SELECT 'unit', unit FROM balance_recent),
c AS (SELECT column_name, value, count(*) AS n_rows FROM long WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) AS INTEGER) AS rank,
             count(*) OVER (PARTITION BY column_name) AS cardinality FROM c)
SELECT column_name, rank, value, n_rows, cardinality FROM r WHERE rank <= 5
"""

_POOLED = """
pooled AS (SELECT value FROM (UNPIVOT (SELECT COLUMNS('^y[0-9]{4}$') FROM balance_history)
           ON COLUMNS('^y[0-9]{4}$') INTO NAME yc VALUE value) WHERE value IS NOT NULL)
"""

DESCRIBE_POOLED_HISTORY_SQL = f"""
WITH {_POOLED}
SELECT count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM pooled
"""

IQR_OUTLIERS_SQL = f"""
WITH {_POOLED},
q AS (SELECT quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM pooled),
f AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT count(*) AS n_values, q1, q3, iqr, lower_fence, upper_fence,
       count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS n_outside,
       100.0 * count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) / count(*) AS pct_outside
FROM pooled, f GROUP BY q1, q3, iqr, lower_fence, upper_fence
"""

DATASET_SUMMARY_SQL = f"""
WITH {_POOLED},
q AS (SELECT quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM pooled),
o AS (SELECT 100.0 * count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) / count(*) AS outlier_pct
      FROM pooled, q)
SELECT count(*) AS n_rows, {7 + len(_HISTORY_YEARS)} AS n_columns,
       count(DISTINCT area) AS n_areas, count(DISTINCT item) AS n_items, count(DISTINCT element) AS n_elements,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT area, item, element FROM balance_history)) AS duplicate_keys,
       {len(_HISTORY_YEARS)} AS year_columns, (SELECT outlier_pct FROM o) AS outlier_pct
FROM balance_history
"""

PEAK_HISTORY_ROWS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM balance_history),
p AS (SELECT area, item, element, item_code, greatest({", ".join(_HISTORY_YEARS)}) AS peak_kt FROM d)
SELECT CAST(row_number() OVER (ORDER BY peak_kt DESC, area, item, element, item_code) AS INTEGER) AS rank,
       area, item, element, item_code, peak_kt
FROM p WHERE peak_kt IS NOT NULL ORDER BY peak_kt DESC, area, item, element, item_code LIMIT 10
"""

FACTOR_EXTREMES_SQL = """
WITH f AS (SELECT DISTINCT * FROM impact_factors WHERE total_emissions_kg_co2e_per_kg IS NOT NULL),
hi AS (SELECT 'highest' AS "end", CAST(row_number() OVER (ORDER BY total_emissions_kg_co2e_per_kg DESC, food_product) AS INTEGER) AS rank,
              food_product AS product, total_emissions_kg_co2e_per_kg AS co2_per_kg FROM f),
lo AS (SELECT 'lowest' AS "end", CAST(row_number() OVER (ORDER BY total_emissions_kg_co2e_per_kg, food_product) AS INTEGER) AS rank,
              food_product AS product, total_emissions_kg_co2e_per_kg AS co2_per_kg FROM f)
SELECT * FROM hi WHERE rank <= 5 UNION ALL SELECT * FROM lo WHERE rank <= 5
"""

NULL_PROFILE_SQL = (
    "WITH n AS (SELECT count(*) AS n FROM balance_history)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {i + 1} AS position, "
        f"(SELECT count(*) FROM balance_history WHERE {c} IS NULL) AS null_count, "
        f"100.0 * (SELECT count(*) FROM balance_history WHERE {c} IS NULL) / (SELECT n FROM n) AS null_pct, "
        f"(SELECT count(*) FROM balance_history WHERE {c} IS NULL) = (SELECT n FROM n) AS all_null"
        for i, c in enumerate(_IDS.split(", ") + _HISTORY_YEARS)
    )
)

# --- diets ---------------------------------------------------------------------------------------------

_CURRENT_ENTRIES = """
foods AS (SELECT lower(trim(food)) AS food_key, food AS spelling, category, portion_g, co2_per_kg FROM diet_foods),
rows AS (SELECT *, lower(trim(food)) AS food_key FROM diet_logs WHERE lower(trim(food)) IN (SELECT food_key FROM foods)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY person_id, version, food_key ORDER BY logged_at DESC, entry_id DESC,
                  frequency DESC NULLS LAST, size DESC NULLS LAST) AS rn,
                  count(DISTINCT entry_id) OVER (PARTITION BY person_id, version, food_key) AS n_entries
           FROM rows),
cur AS (SELECT person_id, version, food_key AS food, entry_id, frequency, size, logged_at, n_entries FROM ranked WHERE rn = 1)
"""

LATEST_DIET_ENTRIES_SQL = f"WITH {_CURRENT_ENTRIES} SELECT * FROM cur"

_DIET_FOOTPRINT = f"""
{_CURRENT_ENTRIES},
fp AS (
  SELECT c.person_id, c.version, f.spelling AS food, f.category, c.frequency, c.size,
         f.co2_per_kg * f.portion_g * (CASE WHEN c.size IS NULL THEN 1.0 WHEN c.size = 'small' THEN 0.7
                                            WHEN c.size = 'normal' THEN 1.0 WHEN c.size = 'large' THEN 1.4 END) / 1000.0
         * (CASE c.frequency WHEN 'never' THEN 0.0 WHEN '1/month' THEN 1.0 / 30 WHEN '1/week' THEN 1.0 / 7
                             WHEN '2-3/week' THEN 2.5 / 7 WHEN '1/day' THEN 1.0 WHEN '2/day' THEN 2.0 END) AS daily_co2_kg
  FROM cur c JOIN foods f ON c.food = f.food_key
  WHERE c.frequency IN ('never', '1/month', '1/week', '2-3/week', '1/day', '2/day')
    AND (c.size IS NULL OR c.size IN ('small', 'normal', 'large'))
)
"""

DIET_FOOTPRINT_SQL = f"WITH {_DIET_FOOTPRINT} SELECT *, 7 * daily_co2_kg AS weekly_co2_kg FROM fp"

DIET_DELTA_SQL = f"""
WITH {_DIET_FOOTPRINT},
w AS (SELECT person_id, food,
             coalesce(sum(CASE WHEN version = 'before' THEN 7 * daily_co2_kg END), 0) AS b,
             coalesce(sum(CASE WHEN version = 'after' THEN 7 * daily_co2_kg END), 0) AS a,
             max(CASE WHEN version = 'before' THEN 1 ELSE 0 END) AS hb,
             max(CASE WHEN version = 'after' THEN 1 ELSE 0 END) AS ha
      FROM fp GROUP BY person_id, food),
p AS (SELECT person_id, max(hb) AS hb, max(ha) AS ha,
             coalesce(sum(b) FILTER (WHERE b <> 0 OR a <> 0), 0) AS weekly_before,
             coalesce(sum(a) FILTER (WHERE b <> 0 OR a <> 0), 0) AS weekly_after,
             count(*) FILTER (WHERE b <> 0 OR a <> 0) AS n_foods,
             count(*) FILTER (WHERE (b <> 0 OR a <> 0) AND b <> a) AS n_changed
      FROM w GROUP BY person_id)
SELECT person_id, weekly_before, weekly_after, weekly_after - weekly_before AS delta_kg,
       CASE WHEN weekly_before = 0 THEN 0.0 ELSE 100.0 * (weekly_after - weekly_before) / weekly_before END AS delta_pct,
       n_foods, n_changed
FROM p WHERE hb = 1 AND ha = 1
"""

DIET_ACTIVITY_WINDOWS_SQL = """
WITH e AS (SELECT DISTINCT ON (entry_id) entry_id, person_id, country, logged_at FROM diet_logs),
f AS (SELECT person_id, min(logged_at) AS first_at FROM e GROUP BY person_id)
SELECT country, CAST(logged_at AS DATE) AS day, count(DISTINCT entry_id) AS n_entries, count(DISTINCT person_id) AS n_people,
       count(*) FILTER (WHERE logged_at > first_at + INTERVAL 30 DAY) AS n_late
FROM e JOIN f USING (person_id) GROUP BY country, CAST(logged_at AS DATE)
"""

SCENARIO_REQUEST_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT ON (scenario_id) * FROM scenario_requests),
names AS (SELECT lower(trim(category)) AS k, min(category) AS rule_name FROM category_rules GROUP BY 1)
SELECT date_trunc('hour', requested_at) AS hour_start, coalesce(n.rule_name, trim(r.category)) AS category,
       count(*) AS n_requests, avg(variation_pct) AS mean_variation_pct
FROM r LEFT JOIN names n ON lower(trim(r.category)) = n.k
GROUP BY 1, 2
"""

UPSERT_INDICATOR_REVISIONS_SQL = """
WITH recs AS (
  SELECT p.indicator, p.page_id, p.fetched_at, unnest(CAST(json_extract(p.body, '$[1]') AS JSON[])) AS r
  FROM indicator_pages p WHERE json_type(json_extract(p.body, '$[1]')) = 'ARRAY'),
flat AS (
  SELECT indicator, page_id, fetched_at, json_extract_string(r, '$.countryiso3code') AS iso3,
         TRY_CAST(json_extract_string(r, '$.date') AS INTEGER) AS year,
         TRY_CAST(json_extract_string(r, '$.value') AS DOUBLE) AS value
  FROM recs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY iso3, indicator, year ORDER BY fetched_at DESC, page_id DESC, value DESC NULLS LAST) AS rn
           FROM flat WHERE iso3 IS NOT NULL AND year IS NOT NULL)
SELECT iso3, indicator, year, value, fetched_at, page_id FROM ranked WHERE rn = 1
"""

COUNTRY_REGISTRY_SQL = """
WITH recs AS (
  SELECT page_id, unnest(CAST(json_extract(body, '$[1]') AS JSON[])) AS r
  FROM country_pages WHERE json_type(json_extract(body, '$[1]')) = 'ARRAY'),
flat AS (
  SELECT page_id, json_extract_string(r, '$.id') AS iso3, trim(json_extract_string(r, '$.iso2Code')) AS iso2,
         json_extract_string(r, '$.name') AS name, json_extract_string(r, '$.region.value') AS region_value
  FROM recs),
kept AS (SELECT * FROM flat WHERE region_value IS DISTINCT FROM 'Aggregates' AND iso3 IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY iso3 ORDER BY page_id DESC, iso2 DESC, name DESC, nullif(region_value, '') DESC) AS rn FROM kept)
SELECT iso3, iso2, name, nullif(region_value, '') AS region FROM ranked WHERE rn = 1
"""

# Queries with reference SQL, by name.
REFERENCE_SQL = {
    "splice_balance_sheets": SPLICED_BALANCE_SQL,
    "reconcile_overlap": RECONCILE_OVERLAP_SQL,
    "seam_continuity": SEAM_CONTINUITY_SQL,
    "duplicate_profile": DUPLICATE_PROFILE_SQL,
    "compare_area_sets": COMPARE_AREA_SETS_SQL,
    "wheat_annual_trace": WHEAT_ANNUAL_TRACE_SQL,
    "top_areas_for_item": TOP_AREAS_FOR_ITEM_SQL,
    "categorical_profile": CATEGORICAL_PROFILE_SQL,
    "describe_pooled_history": DESCRIBE_POOLED_HISTORY_SQL,
    "iqr_outliers": IQR_OUTLIERS_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "peak_history_rows": PEAK_HISTORY_ROWS_SQL,
    "factor_extremes": FACTOR_EXTREMES_SQL,
    "null_profile": NULL_PROFILE_SQL,
}
