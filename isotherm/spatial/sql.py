"""Brute-force DuckDB reference queries used to verify the spatial jobs in tests."""

from isotherm.climate.sql import GRID_YEAR_ANOMALIES
from isotherm.operators.sql import (
    COORDINATES,
    SITE_COLUMNS,
    months,
    site_join_condition,
    select_site_columns,
)

_SITES = f"""
    SELECT *, row_number() OVER (ORDER BY {SITE_COLUMNS}) AS id
    FROM (SELECT DISTINCT {SITE_COLUMNS}, {COORDINATES} FROM city_temps) WHERE lat IS NOT NULL AND lon IS NOT NULL"""

_HAVERSINE_KM = """2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))"""

NEAREST_SITES = f"""
WITH sites AS ({_SITES})
SELECT {select_site_columns("a")},
    (row_number() OVER (PARTITION BY a.id ORDER BY round(1000 * {_HAVERSINE_KM}), b.id))::INT AS rank_no,
    {select_site_columns("b", "near_")}, {_HAVERSINE_KM} AS distance_km
FROM sites a JOIN sites b ON a.id != b.id QUALIFY rank_no <= 5
"""

NEIGHBOUR_AGREEMENT = f"""
WITH located AS ({_SITES}),
series AS (
    SELECT id, month_no, value, value - avg(value) OVER (PARTITION BY id, month) AS departure
    FROM {months()} m JOIN located s ON {site_join_condition("m", "s")} QUALIFY count(*) OVER (PARTITION BY id) >= 120),
sites AS (FROM located SEMI JOIN series USING (id)),
links AS (
    SELECT a.id, b.id AS near_id, {select_site_columns("a")}, {select_site_columns("b", "near_")} FROM sites a JOIN sites b ON a.id != b.id
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY round(1000 * {_HAVERSINE_KM}), b.id) = 1)
SELECT links.* EXCLUDE (id, near_id), count(b.value)::INT AS shared_months, avg(a.value - b.value) AS mean_difference,
    CASE WHEN count(b.value) >= 24
        AND least(regr_sxx(a.departure, b.departure), regr_syy(a.departure, b.departure)) > 1e-18
        THEN corr(a.departure, b.departure) END AS correlation
FROM links JOIN series a ON a.id = links.id LEFT JOIN series b ON b.id = near_id AND b.month_no = a.month_no
GROUP BY ALL
"""

SITE_CLUSTERS = f"""
WITH RECURSIVE sites AS ({_SITES}),
links AS MATERIALIZED (SELECT a.id, b.id AS other FROM sites a JOIN sites b ON {_HAVERSINE_KM} <= 25),
reached(id, member) AS (
    SELECT id, id FROM sites UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.member)
SELECT {select_site_columns("s")}, min(m.lat) AS cluster_lat, first(m.lon ORDER BY m.lat, m.lon) AS cluster_lon,
    count(*) AS cluster_sites
FROM sites s JOIN reached r ON r.id = s.id JOIN sites m ON m.id = r.member GROUP BY ALL
"""

_RINGS = ", ".join(
    f"""map_{ring} AS (
        FROM map_{ring - 1} UNION ALL
        SELECT year, cell_lat, cell_lon, {ring}, avg(anomaly) FROM (
            SELECT year, anomaly, cell_lat + unnest([5, -5, 0, 0]) AS cell_lat,
                (cell_lon + unnest([0, 0, 5, -5]) + 540) % 360 - 180 AS cell_lon
            FROM map_{ring - 1}) ANTI JOIN map_{ring - 1} USING (year, cell_lat, cell_lon)
        WHERE cell_lat BETWEEN -90 AND 85 GROUP BY year, cell_lat, cell_lon)"""
    for ring in (1, 2, 3)
)

GRID_INFILL = f"""
WITH map_0 AS (SELECT year, cell_lat, cell_lon, 0 AS fill_round, anomaly FROM ({GRID_YEAR_ANOMALIES})), {_RINGS}
FROM map_3
"""
