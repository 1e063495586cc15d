"""Monthly time series for sites, cities or countries.

A *monthly mean* is the average of the finite temperatures in one month. Series are stored as *year rows*:
the key, ``year`` and ``temps``, an array of twelve monthly means with nulls for missing months. This layout
pre-aggregates duplicates before the shuffle and shuffles the long string key once per year instead of per month.

After aggregation, a series' size depends on its time span rather than its reading count: 240 years are 240 rows.
Per-series windows and collected lists, here and in downstream jobs, are therefore safe under data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    floor,
    lag,
    lit,
    pmod,
    posexplode,
    row_number,
    when,
    zip_with,
)

from isotherm.functions.numeric import finite_or_null, is_finite
from isotherm.functions.periods import month_bit, month_number, month_start
from isotherm.operators.month_totals import aggregate_month_totals

# Anomalies are relative to the mean over this baseline. Each calendar month needs at least 15 years of data in it.
BASE_PERIOD = (1961, 1990)
MIN_BASE_YEARS = 15
# Default outlier threshold, in degrees: a monthly mean further than this from its typical value is treated as an error.
MAX_PLAUSIBLE_DEPARTURE = 10


def build_month_array(template: str) -> Column:
    """Build a twelve-element array from a SQL template, replacing ``{i}`` with the zero-based month index."""
    return expr("array(" + ", ".join(template.format(i=i) for i in range(12)) + ")")


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null date and a finite temperature."""
    return readings.filter(col("dt").isNotNull() & is_finite("avg_temp"))


def build_year_rows(
    readings: DataFrame, keys: Sequence[str], ranges: int | None = None
) -> DataFrame:
    """Aggregate dated readings to one row per key and year. ``reported`` is a bitmask of months with any row.

    If ``ranges`` is set, the result is range-partitioned by key into that many partitions, so per-series windows
    and sorts by key need no further shuffle. This scans the input twice because Spark samples the range boundaries.
    """
    dated = readings.filter(col("dt").isNotNull()).select(
        *keys,
        F.year("dt").alias("year"),
        F.month("dt").alias("month"),
        month_bit("dt").alias("bit"),
        finite_or_null("avg_temp").alias("temp"),
    )
    temps = build_month_array("avg(temp) FILTER (WHERE month = {i} + 1)")
    if ranges:
        totals = aggregate_month_totals(
            dated.withColumn("month_no", month_number(col("year"), col("month"))),
            keys,
            ranges,
        )
        year = floor(col("month_no") / 12).cast("int")
        month = pmod("month_no", lit(12)) + 1
        dated = totals.withColumns({"year": year, "month": month}).withColumn(
            "bit", expr("shiftleft(1, month - 1)")
        )
        month_filter = "FILTER (WHERE month = {i} + 1)"
        temps = build_month_array(
            f"try_divide(sum(total) {month_filter}, sum(count) {month_filter})"
        )
    return dated.groupBy(*keys, "year").agg(
        temps.alias("temps"), bit_or("bit").alias("reported")
    )


def compute_annual_means(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average the monthly means into ``temp`` per key and ``year``, keeping only years with all twelve months."""
    mean = expr(" + ".join(f"temps[{i}]" for i in range(12))) / 12
    return (
        build_year_rows(readings, keys)
        .select(*keys, "year", mean.alias("temp"))
        .filter(col("temp").isNotNull())
    )


def calendar_month_statistic(
    keys: Sequence[str],
    agg_template: str = "avg({})",
    period: tuple[int, int] | None = None,
    min_years: int = 1,
) -> Column:
    """Build an array that applies the SQL ``agg_template`` to each calendar month across a series' year rows.

    Only years within ``period`` are included. Calendar months with fewer than ``min_years`` values are null.
    """
    value = (
        "temps[{i}]"
        if period is None
        else f"if(year BETWEEN {period[0]} AND {period[1]}, temps[{{i}}], NULL)"
    )
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    statistic = f"{agg_template.format(value)} {over_clause}"
    if min_years > 1:
        statistic = (
            f"if(count({value}) {over_clause} >= {min_years}, {statistic}, NULL)"
        )
    return build_month_array(statistic)


def plausible_departures(max_departure: float) -> Column:
    """Subtract the ``usual`` array from a year row's ``temps``, with null for departures beyond ``max_departure``."""
    return zip_with(
        "temps",
        "usual",
        lambda temp, usual: when(F.abs(temp - usual) <= max_departure, temp - usual),
    )


def explode_months(year_rows: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode year rows into one row per monthly mean, adding ``month`` (1 to 12), ``month_no`` and ``temp``."""
    month = col("pos") + 1
    month_rows = year_rows.select("*", posexplode("temps").alias("pos", "temp"))
    month_rows = month_rows.withColumns(
        {"month": month, "month_no": month_number(col("year"), month)}
    ).drop("pos")
    return month_rows if keep_empty else month_rows.filter(col("temp").isNotNull())


def element_at_month(array_col: str, offset: int = 0) -> Column:
    """Return the element of a twelve-month array at the row's ``month`` plus ``offset``, or null outside the year."""
    return expr(f"get({array_col}, month - 1 + {offset})")


def find_month_runs(
    month_rows: DataFrame,
    keys: Sequence[str],
    min_months: int,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Find maximal runs of at least ``min_months`` consecutive months per key.

    Returns one row per run with ``first_month``, ``last_month``, its length ``months`` and any ``aggregates``.
    """
    run_id = col("month_no") - row_number().over(
        Window.partitionBy(*keys).orderBy("month_no")
    )
    return (
        month_rows.withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(
            month_start(F.min("month_no")).alias("first_month"),
            month_start(F.max("month_no")).alias("last_month"),
            count("*").cast("int").alias("months"),
            *aggregates,
        )
        .filter(col("months") >= min_months)
        .drop("run")
    )


def find_month_gaps(
    month_rows: DataFrame, keys: Sequence[str], measure: Column
) -> DataFrame:
    """Return the first month row after each gap in a series.

    Adds the gap length ``gap_months`` and the value of ``measure`` in the months ``before`` and ``after`` the gap.
    A month with both neighbours present in the same year cannot border a gap, so it is filtered out before the sort.
    """
    series_window = Window.partitionBy(*keys).orderBy("month_no")
    return (
        month_rows.withColumns(
            {"after": measure, "opens": element_at_month("temps", -1).isNull()}
        )
        .filter(col("opens") | element_at_month("temps", 1).isNull())
        .withColumns(
            {
                "before": lag("after").over(series_window),
                "gap_months": col("month_no") - lag("month_no").over(series_window) - 1,
            }
        )
        .filter(col("opens") & (col("gap_months") > 0))
        .drop("opens")
    )
