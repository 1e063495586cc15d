"""DuckDB reference queries that define the expected output of the load and correction jobs in tests."""

from isotherm.operators.sql import (
    CENTURY,
    SITE_COLUMNS,
    STATS_AGGREGATES,
    YEAR,
    site_join_condition,
)

READING_COLUMNS = f"dt, avg_temp, avg_temp_uncertainty, {SITE_COLUMNS}"
NUMBER_PATTERN = (
    r"( *[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *)?"
)
PERIOD_EXPRESSIONS = {"year": YEAR, "century": CENTURY, "whole_period": "NULL::INT"}


def _grain_filter(grain: str) -> str:
    return "avg_temp IS NOT NULL" + (
        "" if grain == "whole_period" else " AND dt IS NOT NULL"
    )


def _result_table_sql(entity: str, grain: str) -> str:
    period = (
        "" if grain == "whole_period" else f"{PERIOD_EXPRESSIONS[grain]} AS {grain},"
    )
    return f"SELECT {entity}, {period} {STATS_AGGREGATES} FROM {entity}_temps WHERE {_grain_filter(grain)} GROUP BY ALL"


def union_result_tables_sql(
    city_source: str = "city_temps", country_source: str = "country_temps"
) -> str:
    """Build a query that unions the six result tables, given two tables or subqueries of typed readings."""
    return " UNION ALL ".join(
        f"""SELECT '{table_prefix}_{grain}' AS table_name, {key_col} AS name, {period} AS period, {STATS_AGGREGATES}
        FROM {source} WHERE {_grain_filter(grain)} GROUP BY ALL"""
        for table_prefix, key_col, source in (
            ("cities", "city", city_source),
            ("countries", "country", country_source),
        )
        for grain, period in PERIOD_EXPRESSIONS.items()
    )


def validated_lines_sql(entity: str) -> str:
    """Build a subquery of an entity's CSV lines with their parsed ``fields`` and validation flags."""
    return f"""(
        SELECT *, '{entity}' AS entity, len(fields) - {7 if entity == "city" else 4} AS surplus,
            trim(line, ' ') = '' AS blank, lower(line) = lower(header) AS like_header,
            CASE WHEN regexp_full_match(fields[1], '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND fields[1] >= '0001'
                THEN try_cast(fields[1] AS DATE) END AS dt,
            NOT regexp_full_match(coalesce(fields[2], ''), '{NUMBER_PATTERN}') AS bad_temperature,
            NOT regexp_full_match(coalesce(fields[3], ''), '{NUMBER_PATTERN}') AS bad_uncertainty
        FROM (
            SELECT *, arg_min(line, line_no) OVER file AS header, line_no > min(line_no) OVER file AS later,
                [regexp_replace(field, '(?s)^"(.*)"$', '\\1')
                    FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
            FROM {entity}_lines WINDOW file AS (PARTITION BY file_id)))"""


_ALL_LINES = f"(FROM {validated_lines_sql('city')} UNION ALL FROM {validated_lines_sql('country')})"

LATEST_MESSAGES = f"""(
    FROM city_feed WHERE dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {SITE_COLUMNS}, dt ORDER BY sent_at DESC, msg_id DESC) = 1)"""

CITIES_YEAR = _result_table_sql("city", "year")
CITIES_CENTURY = _result_table_sql("city", "century")
CITIES_WHOLE_PERIOD = _result_table_sql("city", "whole_period")
COUNTRIES_YEAR = _result_table_sql("country", "year")
COUNTRIES_CENTURY = _result_table_sql("country", "century")
COUNTRIES_WHOLE_PERIOD = _result_table_sql("country", "whole_period")
DATABASE_LOAD = union_result_tables_sql()

STATS_RERUN_MODES = f"""
SELECT 'append' AS mode, city, 2::BIGINT AS copies, * EXCLUDE (city) FROM ({CITIES_WHOLE_PERIOD})
UNION ALL SELECT 'replace', city, 1, * EXCLUDE (city) FROM ({CITIES_WHOLE_PERIOD})
"""

STATS_COLUMN_FILL = f"""
SELECT stage, country, year, avgtemp, if(stage >= 2, maxtemp, NULL) AS maxtemp, if(stage = 3, mintemp, NULL) AS mintemp
FROM (SELECT *, unnest([1, 2, 3]) AS stage FROM ({COUNTRIES_YEAR}))
"""

CSV_LINE_DEFECTS = f"""
SELECT entity, file_id, line_no, defect, line FROM (
    SELECT *, unnest(CASE WHEN blank THEN ['blank'] WHEN like_header THEN ['repeated_header'] ELSE [
        if(surplus < 0, 'too_few_fields', NULL), if(surplus > 0, 'extra_fields', NULL),
        if(dt IS NULL, 'bad_date', NULL), if(bad_temperature, 'bad_temperature', NULL),
        if(bad_uncertainty, 'bad_uncertainty', NULL), if(coalesce(fields[4], '') = '', 'empty_name', NULL)
    ] END) AS defect
    FROM {_ALL_LINES} WHERE later)
WHERE defect IS NOT NULL
"""

CSV_STRICT_LOAD = f"""
SELECT entity, file_id, count(*) FILTER (is_data) AS data_lines, count(*) FILTER (faulty) AS faulty_lines,
    min(line_no) FILTER (faulty) AS first_faulty_line, faulty_lines = 0 AS accepted,
    if(accepted, data_lines, 0) AS loaded_rows
FROM (
    SELECT *, NOT blank AND NOT like_header AS is_data,
        is_data AND (surplus < 0 OR bad_temperature OR bad_uncertainty) AS faulty
    FROM {_ALL_LINES})
GROUP BY entity, file_id
"""

CITY_STATS_INCREMENTAL = f"""
WITH all_readings AS (
    FROM city_temps UNION ALL SELECT {READING_COLUMNS} FROM (SELECT DISTINCT * FROM city_feed WHERE kind = 'new'))
""" + " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, city, {period} AS period, count(*) AS readings, {STATS_AGGREGATES}
    FROM all_readings WHERE {_grain_filter(grain)} GROUP BY ALL"""
    for grain, period in PERIOD_EXPRESSIONS.items()
)

COUNTRY_GRAINS_FROM_TOTALS = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, country, {PERIOD_EXPRESSIONS[grain]} AS century, count(DISTINCT year(dt))::INT AS years,
        count(*) AS readings, sum(avg_temp) AS sumtemp, {STATS_AGGREGATES}
    FROM country_temps WHERE {_grain_filter(grain)} GROUP BY ALL"""
    for grain in ("century", "whole_period")
)

CITY_READINGS_UPSERT = f"""
SELECT a.*, NULL::BIGINT AS msg_id
FROM city_temps a ANTI JOIN {LATEST_MESSAGES} w ON {site_join_condition("a", "w")} AND a.dt = w.dt
UNION ALL SELECT {READING_COLUMNS}, msg_id FROM {LATEST_MESSAGES} WHERE kind != 'withdrawn'
"""

CITIES_YEAR_RESTATEMENT = f"""
WITH named AS (SELECT DISTINCT city, {YEAR} AS year FROM city_feed WHERE dt IS NOT NULL),
restated AS (
    SELECT city, {YEAR} AS year, {STATS_AGGREGATES} FROM ({CITY_READINGS_UPSERT}) WHERE {_grain_filter("year")} GROUP BY ALL)
SELECT city, year,
    CASE WHEN s.avgtemp IS NULL THEN 'insert' WHEN r.avgtemp IS NULL THEN 'delete' ELSE 'update' END AS action,
    s.avgtemp AS old_avgtemp, r.avgtemp, r.maxtemp, r.mintemp
FROM named LEFT JOIN ({CITIES_YEAR}) s USING (city, year) LEFT JOIN restated r USING (city, year)
WHERE s.avgtemp IS NOT NULL OR r.avgtemp IS NOT NULL
"""

ETL_LOAD_REPORT = f"""
SELECT entity, file_id, count(*) AS total_lines, count(*) FILTER (fate = 'skipped') AS skipped_lines,
    count(*) FILTER (fate = 'rejected') AS rejected_lines, count(*) FILTER (fate = 'null') AS null_temps,
    count(*) FILTER (fate = 'undated') AS undated_readings, count(*) FILTER (fate = 'dated') AS dated_readings,
    count(*) FILTER (bad_date) AS bad_dates, min(line_no) FILTER (bad_date) AS first_bad_date_line
FROM (
    SELECT *, CASE WHEN blank OR like_header THEN 'skipped' WHEN bad_temperature OR bad_uncertainty THEN 'rejected'
            WHEN coalesce(fields[2], '') = '' THEN 'null' WHEN dt IS NULL THEN 'undated' ELSE 'dated' END AS fate,
        fate NOT IN ('skipped', 'rejected') AND dt IS NULL AS bad_date
    FROM {_ALL_LINES})
GROUP BY entity, file_id
"""

_AFFECTED_GROUPS = " UNION ".join(
    f"SELECT 'cities_{grain}', city, {period} FROM city_feed WHERE dt IS NOT NULL"
    for grain, period in PERIOD_EXPRESSIONS.items()
)
_GROUP_JOIN_CONDITION = "o.table_name = r.table_name AND o.name = r.name AND o.period IS NOT DISTINCT FROM r.period"

DATABASE_KEYED_UPDATE = f"""
WITH corrected AS ({CITY_READINGS_UPSERT}), named(table_name, name, period) AS ({_AFFECTED_GROUPS})
SELECT *, CASE WHEN NOT EXISTS (FROM ({union_result_tables_sql()}) o WHERE {_GROUP_JOIN_CONDITION}) THEN 'inserted'
    WHEN EXISTS (FROM named o WHERE {_GROUP_JOIN_CONDITION}) THEN 'updated' ELSE 'untouched' END AS action
FROM ({union_result_tables_sql("corrected")}) r
"""

SITE_WAREHOUSE_WITHOUT_IDS = f"""
SELECT {SITE_COLUMNS}, min(load_no) AS first_load, count(*) FILTER (load_no = 1) AS archive_rows,
    count(*) FILTER (load_no = 2) AS feed_rows, min(dt) AS first_date, max(dt) AS last_date
FROM (
    SELECT {SITE_COLUMNS}, dt, 1 AS load_no FROM city_temps
    UNION ALL SELECT {SITE_COLUMNS}, dt, 2 FROM (SELECT DISTINCT * FROM city_feed WHERE kind = 'new'))
GROUP BY ALL
"""
