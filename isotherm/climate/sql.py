"""DuckDB reference queries that the tests use to verify the climate jobs."""

from isotherm.operators.sql import (
    ANOMALIES,
    MAPPED_ANOMALIES,
    SITE_COLUMNS,
    annual_values_sql,
    months,
    site_join_condition,
)

SITE_MONTHLY_NORMALS = f"""
SELECT {SITE_COLUMNS}, (1961 + 30 * floor((year - 1961) / 30))::INT AS period_start, month AS calendar_month,
    count(*)::INT AS years, avg(value) AS normal_temp, stddev_samp(value) AS stddev_temp,
    max(value) AS maxtemp, min(value) AS mintemp
FROM {months()} GROUP BY ALL HAVING count(*) >= 15
"""

SITE_MONTHLY_ANOMALIES = f"SELECT {SITE_COLUMNS}, month_start, value AS avgtemp, normal_temp, anomaly FROM {ANOMALIES}"

GRID_YEAR_ANOMALIES = f"""
SELECT cell_lat, cell_lon, year, count(DISTINCT row({SITE_COLUMNS})) AS sites, count(*) AS site_months,
    avg(anomaly) AS anomaly
FROM {MAPPED_ANOMALIES} GROUP BY ALL
"""

GLOBAL_ANOMALY_SERIES = f"""
WITH cells AS (
    SELECT cell_lat, cell_lon, month_start, count(*) AS sites, avg(anomaly) AS anomaly
    FROM {MAPPED_ANOMALIES} GROUP BY ALL)
SELECT zone, month_start, count(*)::INT AS cells, sum(sites)::BIGINT AS sites,
    sum(weight * anomaly) / sum(weight) AS anomaly
FROM (
    SELECT *, cos(radians(cell_lat + 2.5)) AS weight, unnest(['globe', if(cell_lat >= 0, 'north', 'south')]) AS zone
    FROM cells)
GROUP BY ALL
"""

YEARLY_GLOBAL_MEAN = f"""
SELECT year, count(*)::INT AS cells, sum(area) AS coverage, sum(area * anomaly) / sum(area) AS anomaly
FROM (SELECT *, (sin(radians(cell_lat + 5)) - sin(radians(cell_lat))) / 144 AS area FROM ({GRID_YEAR_ANOMALIES}))
GROUP BY year
"""

ANOMALY_DISTRIBUTION = f"""
SELECT *, site_months / sum(site_months) OVER (PARTITION BY decade) AS share FROM (
    SELECT (year // 10 * 10)::INT AS decade, greatest(-20, least(19, floor(2 * round(anomaly, 6))))::INT AS bin_no,
        count(*) AS site_months
    FROM {ANOMALIES} WHERE anomaly IS NOT NULL GROUP BY ALL)
"""

SITE_WARMING_TREND = f"""
WITH fitted AS (
    SELECT *, regr_slope(value, year) OVER site AS slope, regr_intercept(value, year) OVER site AS intercept
    FROM {annual_values_sql()} WINDOW site AS (PARTITION BY {SITE_COLUMNS}) QUALIFY count(*) OVER site >= 30)
SELECT {SITE_COLUMNS}, count(*)::INT AS years, min(year) AS first_year, max(year) AS last_year,
    100 * first(slope) AS trend_per_century,
    100 * sqrt(sum((value - intercept - slope * year) ** 2) / (years - 2) / (var_pop(year) * years)) AS trend_stderr
FROM fitted GROUP BY {SITE_COLUMNS}
"""

COUNTRY_ROBUST_TREND = f"""
WITH series AS (
    SELECT *, (count(*) OVER (PARTITION BY country))::INT AS years
    FROM {annual_values_sql("country_temps", "country")} QUALIFY years >= 30)
SELECT a.country, a.years, 100 * median((b.value - a.value) / (b.year - a.year)) AS trend_per_century,
    count(*) FILTER (round(b.value - a.value, 6) > 0) AS rising_pairs,
    count(*) FILTER (round(b.value - a.value, 6) < 0) AS falling_pairs,
    (rising_pairs - falling_pairs) / count(*) AS tau
FROM series a JOIN series b ON a.country = b.country AND a.year < b.year GROUP BY a.country, a.years
"""

RECORD_MONTHS = f"""
SELECT country, year, count(*) AS eligible_months, count(*) FILTER (high) AS record_highs,
    count(*) FILTER (low) AS record_lows
FROM (
    SELECT *, round(value, 6) > max(round(value, 6)) OVER earlier AS high,
        round(value, 6) < min(round(value, 6)) OVER earlier AS low
    FROM {months()}
    WINDOW earlier AS (PARTITION BY {SITE_COLUMNS}, month ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier >= 30)
GROUP BY ALL
"""

WARM_SPELLS = f"""
WITH thresholds AS (
    SELECT {SITE_COLUMNS}, month, list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS threshold
    FROM {months()} WHERE year BETWEEN 1961 AND 1990 GROUP BY {SITE_COLUMNS}, month HAVING count(*) >= 15),
warm AS (
    SELECT m.*, value - threshold AS excess
    FROM {months()} m JOIN thresholds t ON {site_join_condition("m", "t")} AND m.month = t.month WHERE round(excess, 6) > 0)
SELECT {SITE_COLUMNS}, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS months,
    max(excess) AS peak_excess
FROM (SELECT *, month_no - row_number() OVER (PARTITION BY {SITE_COLUMNS} ORDER BY month_no) AS run FROM warm)
GROUP BY {SITE_COLUMNS}, run HAVING count(*) >= 3
"""
