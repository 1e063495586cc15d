"""DuckDB reference queries that the tests use to verify the summaries."""

from isotherm.operators.sql import (
    CENTURY,
    VALID_READING_FILTER,
    STATS_AGGREGATES,
    YEAR,
    annual_values_sql,
    months,
)


def _all_grains_sql(key_col: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{grain}' AS grain, {key_col}, {century} AS century, {year} AS year, count(*) AS readings,
            sum(avg_temp) AS sumtemp, {STATS_AGGREGATES}
        FROM {key_col}_temps WHERE avg_temp IS NOT NULL AND {date_filter} GROUP BY ALL"""
        for grain, century, year, date_filter in (
            ("year", CENTURY, YEAR, "dt IS NOT NULL"),
            ("century", CENTURY, "NULL", "dt IS NOT NULL"),
            ("whole_period", "NULL", "NULL", "true"),
        )
    )


CITY_ALL_GRAINS = _all_grains_sql("city")
COUNTRY_ALL_GRAINS = _all_grains_sql("country")

CITY_SEASONS = f"""
SELECT city, {YEAR} + (month(dt) = 12)::INT AS season_year,
    ['DJF', 'MAM', 'JJA', 'SON'][month(dt) % 12 // 3 + 1] AS season,
    count(DISTINCT month(dt))::INT AS months, count(*) AS readings, {STATS_AGGREGATES}
FROM city_temps WHERE {VALID_READING_FILTER} GROUP BY ALL
"""

CITY_CENTURY_CHANGE = f"""
SELECT city, count(DISTINCT {CENTURY})::INT AS centuries,
    avg(avg_temp) FILTER ({CENTURY} = 18) AS avg_c18, avg(avg_temp) FILTER ({CENTURY} = 19) AS avg_c19,
    avg(avg_temp) FILTER ({CENTURY} = 20) AS avg_c20, avg(avg_temp) FILTER ({CENTURY} = 21) AS avg_c21,
    avg_c20 - avg_c19 AS change_19_20, avg_c21 - avg_c20 AS change_20_21
FROM city_temps WHERE {VALID_READING_FILTER} GROUP BY city
"""

COUNTRY_DECADE_CHANGE = f"""
WITH decades AS (
    SELECT country, (year(dt) // 10 * 10)::INT AS decade, count(*) AS readings, {STATS_AGGREGATES}
    FROM country_temps WHERE {VALID_READING_FILTER} GROUP BY ALL)
SELECT d.*, d.avgtemp - earlier.avgtemp AS avg_change
FROM decades d LEFT JOIN decades earlier ON earlier.country = d.country AND earlier.decade = d.decade - 10
"""

COUNTRY_WEIGHTED_YEARS = f"""
SELECT country, {YEAR} AS year, count(*) AS readings, avg(avg_temp) AS avgtemp, count(weight) AS weighted_readings,
    sum(weight * avg_temp) / sum(weight) AS weighted_avgtemp, 1 / sqrt(sum(weight)) AS uncertainty
FROM (
    SELECT *, avg_temp_uncertainty::DOUBLE AS stated, if(isfinite(stated) AND stated > 0, stated ** -2, NULL) AS weight
    FROM country_temps WHERE {VALID_READING_FILTER})
GROUP BY ALL
"""

COUNTRY_MOVING_AVERAGE = f"""
SELECT country, month_start, value AS avgtemp,
    CASE WHEN count(*) OVER one_year = 12 THEN avg(value) OVER one_year END AS avg_12,
    (count(*) OVER ten_years)::INT AS months_120,
    CASE WHEN count(*) OVER ten_years >= 108 THEN avg(value) OVER ten_years END AS avg_120
FROM {months("country_temps", "country")}
WINDOW one_year AS (PARTITION BY country ORDER BY month_no RANGE 11 PRECEDING),
    ten_years AS (PARTITION BY country ORDER BY month_no RANGE 119 PRECEDING)
"""

CITY_COUNTRY_COMPARISON = f"""
SELECT city, country, year, count(c.value)::INT AS shared_months,
    avg(s.value) FILTER (c.value IS NOT NULL) AS city_avgtemp, avg(c.value) AS country_avgtemp,
    city_avgtemp - country_avgtemp AS difference
FROM {months("city_temps", "city, country")} s
    LEFT JOIN {months("country_temps", "country")} c USING (country, year, month)
GROUP BY city, country, year
"""

CITY_EXTREME_DATES = f"""
SELECT city, max(avg_temp) AS maxtemp, first(dt ORDER BY avg_temp DESC, dt) AS max_date,
    first(country ORDER BY avg_temp DESC, dt, country) AS max_country,
    min(avg_temp) AS mintemp, first(dt ORDER BY avg_temp, dt) AS min_date,
    first(country ORDER BY avg_temp, dt, country) AS min_country, maxtemp - mintemp AS temp_range
FROM city_temps WHERE {VALID_READING_FILTER} GROUP BY city
"""

COUNTRY_WARMEST_YEARS = f"""
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY round(value, 6) DESC, year))::INT AS rank_no,
    year, value AS avgtemp, value - avg(value) OVER (PARTITION BY country) AS above_mean
FROM {annual_values_sql("country_temps", "country")} QUALIFY rank_no <= 10
"""

YEARLY_EXTREME_CITIES = " UNION ALL ".join(
    f"""SELECT year, '{side}' AS side,
        (row_number() OVER (PARTITION BY year ORDER BY round(value, 6) {direction}, city))::INT AS rank_no,
        city, value AS avgtemp, count(*) OVER (PARTITION BY year) AS cities
    FROM {annual_values_sql("city_temps", "city")} QUALIFY rank_no <= 10"""
    for side, direction in (("warmest", "DESC"), ("coldest", "ASC"))
)

CITY_CENTURY_PERCENTILES = f"""
SELECT city, {CENTURY} AS century, count(*) AS readings, quantile_cont(avg_temp, 0.05) AS p05,
    quantile_cont(avg_temp, 0.5) AS p50, quantile_cont(avg_temp, 0.95) AS p95, stddev_samp(avg_temp) AS stddev_temp
FROM city_temps WHERE {VALID_READING_FILTER} GROUP BY ALL
"""
