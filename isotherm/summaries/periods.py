"""Statistics by season, decade and century, plus moving and weighted averages."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_size,
    arrays_zip,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    element_at,
    first,
    isnotnull,
    lit,
    quarter,
    sqrt,
    try_divide,
    when,
    year,
)

from isotherm.functions.numeric import array_sum, is_finite
from isotherm.functions.periods import decade_of, month_bit, month_start
from isotherm.operators.lookup import lookup
from isotherm.operators.series import (
    filter_valid_readings,
    explode_months,
    build_year_rows,
)
from isotherm.operators.totals import (
    Grain,
    roll_up_all_grains,
    statistics_from_totals,
    total_aggregates,
    totals_by_grain,
    yearly_totals,
)
from isotherm.sources.dataset import city_temps, country_temps

# Meteorological seasons, labelled by month initials so the labels apply to both hemispheres.
SEASONS = ["DJF", "MAM", "JJA", "SON"]


def summarise_all_grains(readings: DataFrame, key_col: str) -> DataFrame:
    """Return one table of counts, sums and statistics at all three grains, computed in a single scan."""
    totals = roll_up_all_grains(yearly_totals(readings, key_col), key_col)
    return totals.select(
        "grain",
        key_col,
        "century",
        "year",
        "readings",
        "sumtemp",
        *statistics_from_totals(),
    )


def season_statistics(readings: DataFrame, key_col: str) -> DataFrame:
    """Compute statistics per key and season, including partial seasons. December belongs to the next year's DJF."""
    shifted_dt = add_months("dt", 1)
    return (
        filter_valid_readings(readings)
        .groupBy(
            key_col,
            year(shifted_dt).alias("season_year"),
            quarter(shifted_dt).alias("season_no"),
        )
        .agg(bit_count(bit_or(month_bit("dt"))).alias("months"), *total_aggregates())
        .withColumn("season", element_at(lit(SEASONS), col("season_no")))
        .select(
            key_col,
            "season_year",
            "season",
            "months",
            "readings",
            *statistics_from_totals(),
        )
    )


def century_changes(
    readings: DataFrame, key_col: str, centuries: Sequence[int] = (18, 19, 20, 21)
) -> DataFrame:
    """Pivot the means for ``centuries`` into one row per key, with the change between each consecutive pair."""
    means = totals_by_grain(
        filter_valid_readings(readings), key_col, Grain.CENTURY
    ).select(key_col, "century", *statistics_from_totals())
    pivot_aggs = [
        F.max(when(col("century") == c, col("avgtemp"))).alias(f"avg_c{c}")
        for c in centuries
    ]
    changes = {
        f"change_{a}_{b}": col(f"avg_c{b}") - col(f"avg_c{a}")
        for a, b in pairwise(centuries)
    }
    return (
        means.groupBy(key_col)
        .agg(count("*").cast("int").alias("centuries"), *pivot_aggs)
        .withColumns(changes)
    )


def decade_changes(readings: DataFrame, key_col: str) -> DataFrame:
    """Compute statistics per key and decade. ``avg_change`` is null if the previous decade has no readings."""
    prev_decade_window = (
        Window.partitionBy(key_col).orderBy("decade").rangeBetween(-10, -10)
    )
    return (
        filter_valid_readings(readings)
        .groupBy(key_col, decade_of(year("dt")).alias("decade"))
        .agg(*total_aggregates())
        .select(key_col, "decade", "readings", *statistics_from_totals())
        .withColumn(
            "avg_change", col("avgtemp") - first("avgtemp").over(prev_decade_window)
        )
    )


def weighted_year_means(readings: DataFrame, key_col: str) -> DataFrame:
    """Compute yearly inverse-variance weighted means and their uncertainty, alongside the unweighted means.

    Readings without a finite, positive uncertainty are excluded from the weighted statistics.
    """
    uncertainty = col("avg_temp_uncertainty").cast("double")
    weight = when(
        is_finite("avg_temp_uncertainty") & (uncertainty > 0),
        1 / (uncertainty * uncertainty),
    )
    return (
        filter_valid_readings(readings)
        .withColumn("weight", weight)
        .groupBy(key_col, year("dt").alias("year"))
        .agg(
            count("*").alias("readings"),
            avg("avg_temp").alias("avgtemp"),
            count("weight").alias("weighted_readings"),
            (F.sum(col("weight") * col("avg_temp")) / F.sum("weight")).alias(
                "weighted_avgtemp"
            ),
            (1 / sqrt(F.sum("weight"))).alias("uncertainty"),
        )
    )


def moving_averages(
    readings: DataFrame, key_col: str, min_decade_months: int = 108
) -> DataFrame:
    """Return monthly values with trailing 12-month (all months required) and 120-month moving averages.

    Windows use calendar ranges rather than row counts, so missing months do not extend them further back.
    """
    window = Window.partitionBy(key_col).orderBy("month_no")
    window_12 = window.rangeBetween(-11, 0)
    window_120 = window.rangeBetween(-119, 0)
    return explode_months(
        build_year_rows(readings, [key_col]).repartition(key_col)
    ).select(
        key_col,
        month_start(col("month_no")).alias("month_start"),
        col("temp").alias("avgtemp"),
        when(count("*").over(window_12) == 12, avg("temp").over(window_12)).alias(
            "avg_12"
        ),
        count("*").over(window_120).cast("int").alias("months_120"),
        when(
            count("*").over(window_120) >= min_decade_months,
            avg("temp").over(window_120),
        ).alias("avg_120"),
    )


def compare_with_country(
    city_readings: DataFrame, country_readings: DataFrame
) -> DataFrame:
    """Compare each city's yearly mean with its country's, using only the months present in both."""
    cities = build_year_rows(filter_valid_readings(city_readings), ["city", "country"])
    countries = build_year_rows(country_readings, ["country"]).select(
        "country", "year", col("temps").alias("theirs")
    )
    shared_months = F.filter(
        arrays_zip("temps", "theirs"), lambda pair: isnotnull(pair.temps + pair.theirs)
    )

    def shared_mean(field: str) -> Column:
        return try_divide(array_sum(f"shared.{field}"), array_size("shared"))

    return (
        lookup(cities, countries, ["country", "year"], "left")
        .withColumn("shared", shared_months)
        .select(
            "city",
            "country",
            "year",
            coalesce(array_size("shared"), lit(0)).alias("shared_months"),
            shared_mean("temps").alias("city_avgtemp"),
            shared_mean("theirs").alias("country_avgtemp"),
        )
        .withColumn("difference", col("city_avgtemp") - col("country_avgtemp"))
    )


def city_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city counts, sums and statistics at whole-period, century and year grain."""
    return summarise_all_grains(city_temps(spark, data_dir), "city")


def country_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country counts, sums and statistics at whole-period, century and year grain."""
    return summarise_all_grains(country_temps(spark, data_dir), "country")


def city_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, maximum and minimum temperature per city and three-month season."""
    return season_statistics(city_temps(spark, data_dir), "city")


def city_century_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's means pivoted by century. Omits ``change_18_19``, as century 18 has too little coverage."""
    return century_changes(city_temps(spark, data_dir), "city").drop("change_18_19")


def country_decade_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics per country and decade, with the change from the previous decade."""
    return decade_changes(country_temps(spark, data_dir), "country")


def country_weighted_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly country means with inverse-variance weights based on each reading's reported uncertainty."""
    return weighted_year_means(country_temps(spark, data_dir), "country")


def country_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's monthly series with trailing one-year and ten-year moving averages."""
    return moving_averages(country_temps(spark, data_dir), "country")


def city_country_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's yearly mean temperature with its country's over the same months."""
    return compare_with_country(
        city_temps(spark, data_dir), country_temps(spark, data_dir)
    )
