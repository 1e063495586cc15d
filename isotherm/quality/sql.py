"""DuckDB reference queries that produce the expected results of the quality checks for the tests."""

from isotherm.operators.sql import (
    COORDINATES,
    VALID_READING_FILTER,
    SITE_COLUMNS,
    STATS_AGGREGATES,
    YEAR,
    annual_values_sql,
    months,
    site_join_condition,
    select_site_columns,
)
from isotherm.plans.sql import LATEST_MESSAGES

EXCLUDED_READINGS_REPORT = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, {entity} AS name, count(*) AS row_count,
        count(*) - count(avg_temp) AS null_temps, count(avg_temp) FILTER (dt IS NULL) AS undated_temps,
        count(avg_temp) FILTER (dt IS NOT NULL) AS dated_temps,
        (count(DISTINCT year(dt)) - count(DISTINCT year(dt)) FILTER (avg_temp IS NOT NULL))::INT AS lost_years,
        count(avg_temp) > 0 AS in_results
    FROM {entity}_temps GROUP BY {entity}""" for entity in ("city", "country")
)

SITE_CATALOG = f"""
SELECT {SITE_COLUMNS}, {COORDINATES}, count(*) AS row_count, count(DISTINCT covered)::INT AS months,
    min(covered) AS first_month, max(covered) AS last_month,
    months / (date_diff('month', first_month, last_month) + 1) AS completeness
FROM (SELECT *, CASE WHEN isfinite(avg_temp) THEN date_trunc('month', dt)::DATE END AS covered FROM city_temps)
GROUP BY {SITE_COLUMNS}
"""

SITE_GAPS = f"""
WITH gaps AS (
    SELECT {SITE_COLUMNS}, (lag(month_start) OVER series + INTERVAL 1 MONTH)::DATE AS first_month,
        (month_start - INTERVAL 1 MONTH)::DATE AS last_month, (month_no - lag(month_no) OVER series - 1)::INT AS months
    FROM {months()} WINDOW series AS (PARTITION BY {SITE_COLUMNS} ORDER BY month_no) QUALIFY months > 0)
SELECT g.*, count(DISTINCT date_trunc('month', r.dt))::INT AS months_with_rows
FROM gaps g LEFT JOIN city_temps r
    ON {site_join_condition("g", "r")} AND date_trunc('month', r.dt) BETWEEN first_month AND last_month
GROUP BY ALL
"""

SITE_GAP_FILL = f"""
WITH usual AS (SELECT {SITE_COLUMNS}, month, avg(value) AS usual FROM {months()} GROUP BY ALL),
departures AS (SELECT *, value - avg(value) OVER (PARTITION BY {SITE_COLUMNS}, month) AS departure FROM {months()}),
gaps AS (
    SELECT *, lead(departure) OVER series AS next_departure, lead(month_no) OVER series - month_no AS span
    FROM departures WINDOW series AS (PARTITION BY {SITE_COLUMNS} ORDER BY month_no) QUALIFY span BETWEEN 2 AND 4),
missing AS (
    SELECT *, (month_start + to_months(step::INT))::DATE AS missing_month
    FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps))
SELECT {select_site_columns("m")}, missing_month AS month_start, (span - 1)::INT AS gap_months,
    usual + departure + (next_departure - departure) * step / span AS filled_temp
FROM missing m JOIN usual u ON {site_join_condition("m", "u")} AND u.month = month(missing_month)
"""

INCOMPLETE_YEAR_BIAS = f"""
WITH month_values AS (SELECT *, avg(value) OVER (PARTITION BY {SITE_COLUMNS}, month) AS usual FROM {months()}),
usual_years AS (
    SELECT {SITE_COLUMNS}, if(count(*) = 12, avg(usual), NULL) AS usual_year
    FROM (SELECT {SITE_COLUMNS}, month, avg(value) AS usual FROM month_values GROUP BY ALL) GROUP BY {SITE_COLUMNS}),
departures AS (
    SELECT {SITE_COLUMNS}, year, count(*) AS present, avg(value - usual) AS departure FROM month_values GROUP BY ALL),
totals AS (
    SELECT {SITE_COLUMNS}, year(dt) AS year, count(*) AS readings, sum(avg_temp) AS total
    FROM city_temps WHERE dt IS NOT NULL AND isfinite(avg_temp) GROUP BY ALL),
cities AS (
    SELECT d.city, d.year, min(present)::INT AS months, sum(total) / sum(readings) AS avgtemp,
        if(bool_or(present < 12 AND usual_year IS NOT NULL), sum(coalesce(12 * (usual_year + departure), total))
            / sum(if(usual_year IS NULL, readings, 12)), NULL) AS full_year_avgtemp
    FROM departures d JOIN usual_years u ON {site_join_condition("d", "u")}
    JOIN totals t ON {site_join_condition("d", "t")} AND d.year = t.year GROUP BY d.city, d.year)
SELECT city, year, months, avgtemp, avgtemp - full_year_avgtemp AS bias, full_year_avgtemp FROM cities WHERE months < 12
"""

SHARED_CITY_NAMES = f"""
WITH finite AS (FROM city_temps WHERE isfinite(avg_temp)),
names AS (
    SELECT city, count(DISTINCT row({SITE_COLUMNS})) AS sites, count(*) AS readings, avg(avg_temp) AS merged_avgtemp
    FROM finite GROUP BY city)
SELECT {SITE_COLUMNS}, sites, avg(avg_temp) AS site_avgtemp, merged_avgtemp, avg(avg_temp) - merged_avgtemp AS difference,
    count(*) / readings AS share
FROM finite JOIN names USING (city) WHERE sites > 1 GROUP BY {SITE_COLUMNS}, sites, merged_avgtemp, readings
"""

COUNTRY_NAME_MATCH = """
SELECT nfc_normalize(lower(trim(country, ' '))) AS name_key, count(*) FILTER (of_city) AS city_rows,
    count(*) FILTER (NOT of_city) AS country_rows, count(DISTINCT country)::INT AS spellings,
    CASE WHEN country_rows = 0 THEN 'city_only' WHEN city_rows = 0 THEN 'country_only'
        WHEN bool_and(known) THEN 'exact' ELSE 'respelled' END AS status
FROM (
    SELECT country, true AS of_city, country IN (SELECT country FROM country_temps) AS known FROM city_temps
    UNION ALL SELECT country, false, true FROM country_temps)
GROUP BY name_key
"""

CITY_READINGS_DEDUP = f"""
SELECT *, count(*) OVER reading AS copies, count(DISTINCT avg_temp) OVER reading > 1 AS conflicting
FROM (
    SELECT {SITE_COLUMNS}, dt, if(isfinite(avg_temp), avg_temp, NULL) AS avg_temp,
        if(isfinite(avg_temp_uncertainty), avg_temp_uncertainty, NULL) AS avg_temp_uncertainty
    FROM city_temps WHERE dt IS NOT NULL)
WINDOW reading AS (PARTITION BY {SITE_COLUMNS}, dt)
QUALIFY row_number() OVER (reading ORDER BY avg_temp IS NULL, avg_temp_uncertainty NULLS LAST, avg_temp) = 1
"""


def _outliers_sql(table: str) -> str:
    return f"""
    WITH centred AS (
        SELECT *, median(avg_temp) OVER (PARTITION BY {SITE_COLUMNS}, month(dt)) AS median_temp
        FROM {table} WHERE {VALID_READING_FILTER})
    SELECT {SITE_COLUMNS}, dt, avg_temp, median_temp,
        (avg_temp - median_temp) / (1.4826 * nullif(median(abs(avg_temp - median_temp)) OVER calendar, 0)) AS score
    FROM centred WINDOW calendar AS (PARTITION BY {SITE_COLUMNS}, month(dt))
    QUALIFY count(*) OVER calendar >= 20 AND round(abs(score), 6) > 5"""


def _repairs_sql(table: str) -> str:
    return f"""
    SELECT {SITE_COLUMNS}, dt, avg_temp, median_temp,
        CASE WHEN least(if_fahrenheit, if_flipped) > 3 THEN 'unexplained'
            WHEN if_fahrenheit <= if_flipped THEN 'fahrenheit' ELSE 'flipped_sign' END AS cause,
        CASE cause WHEN 'fahrenheit' THEN celsius WHEN 'flipped_sign' THEN -avg_temp END AS repaired_temp
    FROM (
        SELECT *, (avg_temp - median_temp) / score AS sigma, (avg_temp - 32) * 5 / 9 AS celsius,
            round(abs(celsius - median_temp) / sigma, 6) AS if_fahrenheit,
            round(abs(avg_temp + median_temp) / sigma, 6) AS if_flipped
        FROM ({_outliers_sql(table)}))"""


def _stuck_runs_sql(table: str) -> str:
    return f"""
    SELECT {SITE_COLUMNS}, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS months,
        stuck_temp
    FROM (
        SELECT *, round(value, 6) AS stuck_temp,
            month_no - row_number() OVER (PARTITION BY {SITE_COLUMNS}, stuck_temp ORDER BY month_no) AS run
        FROM {months(table)})
    GROUP BY {SITE_COLUMNS}, stuck_temp, run HAVING count(*) >= 4"""


READING_OUTLIERS = _outliers_sql("city_temps")
OUTLIER_REPAIRS = _repairs_sql("city_temps")
STUCK_VALUE_RUNS = _stuck_runs_sql("city_temps")

SITE_ALIASES = f"""
WITH sites AS (
    SELECT {SITE_COLUMNS}, count(*) AS row_count, {COORDINATES},
        nfc_normalize(lower(trim(city, ' '))) AS city_key, nfc_normalize(lower(trim(country, ' '))) AS country_key
    FROM city_temps GROUP BY {SITE_COLUMNS}),
places AS (
    FROM sites WHERE city_key != '' AND country_key != '' AND lat + lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_key, country_key, lat, lon ORDER BY row_count DESC, {SITE_COLUMNS}) = 1)
SELECT {select_site_columns("s")}, {select_site_columns("p", "main_")},
    CASE WHEN '' IN (s.city_key, s.country_key) THEN 'name_missing'
        WHEN s.lat + s.lon IS NULL THEN 'coordinates_spoiled' ELSE 'respelled' END AS reason,
    s.row_count
FROM sites s JOIN places p
    ON s.city_key IN ('', p.city_key) AND s.country_key IN ('', p.country_key)
    AND coalesce(s.lat = p.lat, true) AND coalesce(s.lon = p.lon, true)
WHERE '' NOT IN (s.city_key, s.country_key) OR s.lat + s.lon IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY s.city, s.country, s.latitude, s.longitude) = 1
    AND NOT ({site_join_condition("s", "p")})
"""

CLEANED_CITY_READINGS = f"""
WITH merged AS (
    SELECT dt, avg_temp, avg_temp_uncertainty, coalesce(main_city, r.city) AS city,
        coalesce(main_country, r.country) AS country, coalesce(main_latitude, r.latitude) AS latitude,
        coalesce(main_longitude, r.longitude) AS longitude
    FROM city_temps r LEFT JOIN ({SITE_ALIASES}) a ON {site_join_condition("r", "a")}),
flagged AS (
    SELECT r.*, r.avg_temp AS raw_temp, if(stuck_temp IS NULL, repaired_temp, NULL) AS repaired,
        CASE WHEN r.avg_temp IS NULL THEN NULL WHEN repaired IS NOT NULL THEN cause
            WHEN r.avg_temp NOT BETWEEN -90 AND 60 THEN 'impossible' WHEN stuck_temp IS NOT NULL THEN 'stuck'
            ELSE cause END AS flag
    FROM merged r
    LEFT JOIN (SELECT DISTINCT * FROM ({_repairs_sql("merged")})) o
        ON {site_join_condition("r", "o")} AND r.dt = o.dt AND r.avg_temp = o.avg_temp
    LEFT JOIN ({_stuck_runs_sql("merged")}) s
        ON {site_join_condition("r", "s")} AND r.dt > last_day(first_month) AND r.dt <= last_day(last_month))
SELECT * EXCLUDE (repaired) REPLACE (if(flag IS NULL, raw_temp, repaired) AS avg_temp) FROM flagged
"""

CITY_CLEANING_EFFECT = f"""
SELECT city, count(*) AS readings, count(*) FILTER (flag IN ('fahrenheit', 'flipped_sign')) AS repaired,
    count(*) FILTER (flag IN ('impossible', 'stuck', 'unexplained')) AS removed,
    avg(reported) AS raw_avgtemp, max(reported) AS raw_maxtemp, min(reported) AS raw_mintemp, {STATS_AGGREGATES}
FROM (SELECT *, if(isfinite(raw_temp), raw_temp, NULL) AS reported FROM ({CLEANED_CITY_READINGS}))
WHERE raw_temp IS NOT NULL GROUP BY city
"""

SITE_BREAKPOINTS = f"""
WITH differences AS (
    SELECT {SITE_COLUMNS}, year, s.value - c.value AS difference
    FROM {annual_values_sql()} s JOIN {annual_values_sql("country_temps", "country")} c USING (country, year)),
splits AS (
    SELECT {select_site_columns("s")}, count(*)::INT AS years, s.year AS break_year, count(*) FILTER (d.year < s.year) AS earlier,
        avg(d.difference) FILTER (d.year >= s.year) - avg(d.difference) FILTER (d.year < s.year) AS shift
    FROM differences s JOIN differences d ON {site_join_condition("s", "d")} GROUP BY ALL)
SELECT * EXCLUDE (earlier), shift * shift * earlier * (years - earlier) / years AS score
FROM splits WHERE years >= 30 AND earlier BETWEEN 10 AND years - 10
QUALIFY row_number() OVER (PARTITION BY {SITE_COLUMNS} ORDER BY round(score, 6) DESC, break_year) = 1
"""

FEED_REVISION_SUMMARY = f"""
WITH first_reports AS (
    FROM city_feed WHERE kind = 'new'
    QUALIFY row_number() OVER (PARTITION BY {SITE_COLUMNS}, dt ORDER BY sent_at, msg_id) = 1),
outcomes AS (
    SELECT f.country, f.dt, (epoch_us(w.sent_at) - epoch_us(f.sent_at)) / 86400e6 AS days,
        CASE WHEN w.msg_id = f.msg_id THEN 'kept' WHEN w.kind = 'withdrawn' THEN w.kind ELSE 'replaced' END AS outcome,
        if(outcome = 'replaced' AND isfinite(w.avg_temp - f.avg_temp), w.avg_temp - f.avg_temp, NULL) AS change
    FROM first_reports f JOIN {LATEST_MESSAGES} w ON {site_join_condition("f", "w")} AND f.dt = w.dt)
SELECT country, {YEAR} AS year, count(*) AS readings, count(*) FILTER (outcome = 'replaced') AS replaced,
    count(*) FILTER (outcome = 'withdrawn') AS withdrawn, avg(change) AS mean_change,
    max(abs(change)) AS largest_change, avg(days) FILTER (outcome != 'kept') AS mean_days_to_final
FROM outcomes GROUP BY ALL
"""
