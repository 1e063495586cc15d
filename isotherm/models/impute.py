"""Imputation of the missing temperatures that the statistics exclude.

A month's anomaly (its departure from the site's median for that calendar month) is predicted from the other sites
in the region that month and from the site's own adjacent months. One linear model per level of regional support is
fitted across all sites. Spark aggregates the normal equations, and only those are collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    first,
    lit,
    size,
    when,
    zip_with,
)

from isotherm.functions.geo import parse_coordinates, grid_cell
from isotherm.functions.numeric import array_sum
from isotherm.functions.periods import month_start
from isotherm.operators.lookup import lookup
from isotherm.operators.series import (
    MAX_PLAUSIBLE_DEPARTURE,
    calendar_month_statistic,
    explode_months,
    element_at_month,
    build_month_array,
    plausible_departures,
    build_year_rows,
)
from isotherm.schema import SITE_COLUMNS
from isotherm.scratch import checkpoint
from isotherm.sources.dataset import city_temps

MIN_BASELINE_YEARS = 10
REGION_DEGREES = 18
# Separate models are fitted for 0, 1, 2 and this many or more other sites reporting in the region.
FULL_SUPPORT = 3
FEATURES = (
    "regional",
    "previous",
    "next",
    "previous_regional",
    "next_regional",
    "year_offset",
)
# Hold out one month in ten, staggered across sites so that a whole region is not held out at once.
DEFAULT_HOLDOUT_CONDITION = "pmod(year + {month} + char_length(city), 10) = 0"


def impute_months(
    readings: DataFrame,
    held_out: str = "false",
    max_departure: float = MAX_PLAUSIBLE_DEPARTURE,
) -> DataFrame:
    """Return an ``estimated_temp`` for each site-month that has dated rows but no temperature.

    ``held_out`` is a SQL condition on the site columns, ``year`` and the placeholder ``{month}``. Matching values
    are excluded from training, imputed as well and returned in ``actual_temp`` for measuring accuracy.
    ``baseline_temp`` is the benchmark: the mean of the site's other values for the calendar month. Months with
    fewer than ten such values are omitted. Values more than ``max_departure`` degrees from the calendar-month
    median are treated as bad readings and excluded from training.
    """
    years = checkpoint(build_training_years(readings, held_out, max_departure))
    months = build_month_features(years)
    estimate = element_at_month("usual") + _fit_departure_model(
        months.filter(col("departure").isNotNull())
    )
    should_impute = (
        expr("temp IS NULL AND getbit(reported, month - 1) = 1")
        & element_at_month("baselines").isNotNull()
    )
    return months.filter(should_impute).select(
        *SITE_COLUMNS,
        month_start(col("month_no")).alias("month_start"),
        element_at_month("actual").alias("actual_temp"),
        element_at_month("baselines").alias("baseline_temp"),
        estimate.alias("estimated_temp"),
    )


def _pad_with_adjacent_months(array_col: str, keys: Sequence[str]) -> Column:
    """Pad a year row's twelve-month array with the previous December and the following January."""
    window = Window.partitionBy(*keys).orderBy("year")
    previous_december = first(col(array_col)[11]).over(window.rangeBetween(-1, -1))
    next_january = first(col(array_col)[0]).over(window.rangeBetween(1, 1))
    return concat(array(previous_december), array_col, array(next_january))


def build_training_years(
    readings: DataFrame, held_out: str, max_departure: float = MAX_PLAUSIBLE_DEPARTURE
) -> DataFrame:
    """Build year rows with ``region`` and ``departures``, setting the held-out values in ``temps`` to null.

    The departures span the previous December to the following January, so month ``m`` is at index ``m``.
    """
    cell_label = concat(lit("cell "), "cell_lat", lit(" "), "cell_lon")
    return (
        build_year_rows(readings, SITE_COLUMNS)
        .withColumnRenamed("temps", "actual")
        .withColumn(
            "temps",
            build_month_array(
                f"if({held_out.format(month='({i} + 1)')}, NULL, actual[{{i}}])"
            ),
        )
        .withColumns(
            {
                "baselines": calendar_month_statistic(
                    SITE_COLUMNS, min_years=MIN_BASELINE_YEARS
                ),
                "usual": calendar_month_statistic(
                    SITE_COLUMNS, "median({})", min_years=MIN_BASELINE_YEARS
                ),
            }
        )
        .withColumn("departures", plausible_departures(max_departure))
        .withColumn("departures", _pad_with_adjacent_months("departures", SITE_COLUMNS))
        .withColumns(parse_coordinates())
        .withColumns(grid_cell(REGION_DEGREES))
        .withColumn("region", coalesce(cell_label, concat(lit("country "), "country")))
        .drop("lat", "lon", "cell_lat", "cell_lon")
    )


def build_month_features(years: DataFrame) -> DataFrame:
    """Explode year rows into one row per month with the ``departure`` (if known), ``support`` and the features."""
    region_totals = years.groupBy("region", "year").agg(
        build_month_array("sum(departures[{i} + 1])").alias("sums"),
        build_month_array("count(departures[{i} + 1])").alias("counts"),
    )
    region_totals = region_totals.withColumns(
        {
            name: _pad_with_adjacent_months(name, ["region"])
            for name in ("sums", "counts")
        }
    )
    leave_one_out_mean = (
        "nvl(try_divide(sums[i] - nvl(own, 0), counts[i] - nvl2(own, 1, 0)), 0)"
    )
    offsets = zip_with(
        "departures",
        "others",
        lambda departure, regional_mean: departure - regional_mean,
    )
    years = (
        lookup(years, region_totals, ["region", "year"])
        .withColumn(
            "others", expr(f"transform(departures, (own, i) -> {leave_one_out_mean})")
        )
        .withColumn("offsets", array_compact(F.slice(offsets, 2, 12)))
        .withColumns(
            {"offset_sum": array_sum("offsets"), "offset_count": size("offsets")}
        )
    )
    # Avoid target leakage: no feature uses the month's own departure, so the fit also applies to missing months.
    return explode_months(years, keep_empty=True).selectExpr(
        "*",
        "departures[month] AS departure",
        f"CAST(least(counts[month] - nvl2(departures[month], 1, 0), {FULL_SUPPORT}) AS INT) AS support",
        "others[month] AS regional",
        "nvl(departures[month - 1] - others[month - 1], 0) AS previous",
        "nvl(departures[month + 1] - others[month + 1], 0) AS next",
        "others[month - 1] AS previous_regional",
        "others[month + 1] AS next_regional",
        "nvl(try_divide(offset_sum - nvl(departures[month] - others[month], 0),"
        " offset_count - nvl2(departures[month], 1, 0)), 0) AS year_offset",
    )


def _fit_departure_model(training_df: DataFrame) -> Column:
    """Fit a ridge regression of ``departure`` per support level and return a single prediction expression."""

    def cross_products_sql(column: str) -> str:
        return (
            "array("
            + ", ".join(f"sum({feature} * {column})" for feature in FEATURES)
            + ")"
        )

    normal_equations = training_df.groupBy("support").agg(
        expr("array(" + ", ".join(map(cross_products_sql, FEATURES)) + ")"),
        expr(cross_products_sql("departure")),
    )
    prediction = lit(0.0)
    for support, xtx, xty in normal_equations.collect():
        weights = np.linalg.solve(np.array(xtx) + np.eye(len(FEATURES)), xty)
        model_sql = " + ".join(
            f"{weight}D * {feature}" for weight, feature in zip(weights, FEATURES)
        )
        prediction = when(col("support") == support, expr(model_sql)).otherwise(
            prediction
        )
    return prediction


def impute_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing monthly temperatures for all sites, holding out every tenth known month to measure accuracy."""
    return impute_months(
        city_temps(spark, data_dir), held_out=DEFAULT_HOLDOUT_CONDITION
    )
