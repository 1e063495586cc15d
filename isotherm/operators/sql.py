"""Shared SQL fragments for the DuckDB reference queries in the ``sql`` modules.

The reference queries define each job's expected output, favouring simplicity over scalability. They are
used only by the tests, which compare each job against its query.
"""

SITE_COLUMNS = "city, country, latitude, longitude"
VALID_READING_FILTER = "dt IS NOT NULL AND isfinite(avg_temp)"
YEAR = "year(dt)::INT"
CENTURY = "(year(dt) // 100 + 1)::INT"
STATS_AGGREGATES = (
    "avg(avg_temp) AS avgtemp, max(avg_temp) AS maxtemp, min(avg_temp) AS mintemp"
)


def select_site_columns(table: str, prefix: str = "") -> str:
    return ", ".join(
        f"{table}.{column} AS {prefix}{column}" for column in SITE_COLUMNS.split(", ")
    )


def site_join_condition(left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{column} IS NOT DISTINCT FROM {right}.{column}"
        for column in SITE_COLUMNS.split(", ")
    )


def parse_coordinate_sql(
    column: str, max_degrees: int, positive_suffix: str, negative_suffix: str
) -> str:
    degrees = f"try_cast({column}[:-2] AS DOUBLE)"
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]+([.][0-9]+)?[{positive_suffix}{negative_suffix}]')
        AND {degrees} <= {max_degrees} THEN if({column}[-1] = '{negative_suffix}', -1, 1) * {degrees} END"""


COORDINATES = f"{parse_coordinate_sql('latitude', 90, 'N', 'S')} AS lat, {parse_coordinate_sql('longitude', 180, 'E', 'W')} AS lon"


def months(table: str = "city_temps", keys: str = SITE_COLUMNS) -> str:
    """Build a subquery of monthly mean temperatures."""
    return f"""(
        SELECT {keys}, {YEAR} AS year, month(dt)::INT AS month, year(dt) * 12 + month(dt) AS month_no,
            date_trunc('month', dt)::DATE AS month_start, avg(avg_temp) AS value
        FROM {table} WHERE {VALID_READING_FILTER} GROUP BY ALL)"""


def annual_values_sql(table: str = "city_temps", keys: str = SITE_COLUMNS) -> str:
    """Build a subquery of annual mean temperatures for years with all twelve months."""
    return f"(SELECT {keys}, year, avg(value) AS value FROM {months(table, keys)} GROUP BY ALL HAVING count(*) = 12)"


ANOMALIES = f"""(
    SELECT *, value - normal_temp AS anomaly FROM (
        SELECT *, CASE WHEN count(base) OVER calendar >= 15 THEN avg(base) OVER calendar END AS normal_temp
        FROM (SELECT *, CASE WHEN year BETWEEN 1961 AND 1990 THEN value END AS base FROM {months()})
        WINDOW calendar AS (PARTITION BY {SITE_COLUMNS}, month)))"""

MAPPED_ANOMALIES = f"""(
    SELECT *, least(floor(lat / 5) * 5, 85)::INT AS cell_lat, if(lon = 180, -180, floor(lon / 5) * 5)::INT AS cell_lon
    FROM (SELECT *, {COORDINATES} FROM {ANOMALIES})
    WHERE anomaly IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)"""
