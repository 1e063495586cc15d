"""Dates, locations and rankings of temperature extremes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, struct

from isotherm.functions.numeric import round_for_comparison
from isotherm.operators.ranking import top_n_per_group
from isotherm.operators.series import compute_annual_means, filter_valid_readings
from isotherm.scratch import checkpoint
from isotherm.sources.dataset import city_temps, country_temps


def extreme_dates(readings: DataFrame) -> DataFrame:
    """Return each city's highest and lowest reading with its date and country.

    Ties are broken by earliest date, then by country.
    """
    highest = F.min(
        struct((-col("avg_temp")).alias("negated"), "dt", "country", "avg_temp")
    )
    lowest = F.min(struct("avg_temp", "dt", "country"))
    return (
        filter_valid_readings(readings)
        .groupBy("city")
        .agg(
            highest.avg_temp.alias("maxtemp"),
            highest.dt.alias("max_date"),
            highest.country.alias("max_country"),
            lowest.avg_temp.alias("mintemp"),
            lowest.dt.alias("min_date"),
            lowest.country.alias("min_country"),
        )
        .withColumn("temp_range", col("maxtemp") - col("mintemp"))
    )


def warmest_years(readings: DataFrame, key_col: str, count: int = 10) -> DataFrame:
    """Return each key's ``count`` warmest complete years and their deviation from its mean over all complete years."""
    overall_mean = avg("temp").over(Window.partitionBy(key_col))
    annual_means = compute_annual_means(readings, [key_col]).withColumn(
        "above_mean", col("temp") - overall_mean
    )
    warmest = top_n_per_group(
        annual_means,
        [key_col],
        [round_for_comparison(col("temp")).desc(), "year"],
        count,
    )
    return warmest.select(
        key_col, "rank_no", "year", col("temp").alias("avgtemp"), "above_mean"
    )


def extremes_per_year(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` warmest and coldest cities per year, among those with data for all 12 months."""
    annual_means = checkpoint(compute_annual_means(readings, ["city"]))
    stacked = annual_means.select(
        "*", expr("stack(2, 'warmest', -1, 'coldest', 1) AS (side, direction)")
    )
    ranked = top_n_per_group(
        stacked,
        ["year", "side"],
        [col("direction") * round_for_comparison(col("temp")), "city"],
        count,
    )
    city_counts = annual_means.groupBy("year").agg(F.count("*").alias("cities"))
    return ranked.join(city_counts, "year").select(
        "year", "side", "rank_no", "city", col("temp").alias("avgtemp"), "cities"
    )


def city_extreme_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and country of each city's highest and lowest temperatures."""
    return extreme_dates(city_temps(spark, data_dir))


def country_warmest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's ten warmest complete years."""
    return warmest_years(country_temps(spark, data_dir), "country")


def yearly_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warmest and ten coldest cities per year."""
    return extremes_per_year(city_temps(spark, data_dir))
