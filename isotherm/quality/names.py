"""Checks for name collisions and spelling variants, where keying by exact name merges different places or splits one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from isotherm.functions.names import name_key
from isotherm.functions.numeric import is_finite
from isotherm.operators.lookup import lookup
from isotherm.schema import SITE_COLUMNS
from isotherm.scratch import checkpoint
from isotherm.sources.dataset import city_temps, country_temps


def find_shared_names(readings: DataFrame) -> DataFrame:
    """Find sites with the same city name, with each site's share of the readings and difference from the merged mean."""
    site_totals = checkpoint(
        readings.filter(is_finite("avg_temp"))
        .groupBy(*SITE_COLUMNS)
        .agg(count("*").alias("readings"), F.sum("avg_temp").alias("sumtemp"))
    )
    city_stats = site_totals.groupBy("city").agg(
        count("*").alias("sites"),
        F.sum("readings").alias("merged_readings"),
        (F.sum("sumtemp") / F.sum("readings")).alias("merged_avgtemp"),
    )
    site_avgtemp = col("sumtemp") / col("readings")
    return lookup(site_totals, city_stats.filter(col("sites") > 1), ["city"]).select(
        *SITE_COLUMNS,
        "sites",
        site_avgtemp.alias("site_avgtemp"),
        "merged_avgtemp",
        (site_avgtemp - col("merged_avgtemp")).alias("difference"),
        (col("readings") / col("merged_readings")).alias("share"),
    )


def match_country_names(
    city_readings: DataFrame, country_readings: DataFrame
) -> DataFrame:
    """Compare spellings across the two tables, with one row per country regardless of padding, case or Unicode form.

    ``status`` is ``city_only``, ``country_only``, ``exact`` if every spelling in the city data also occurs in
    the country data, or ``respelled`` otherwise.
    """
    city_rows = city_readings.select("country", lit(True).alias("from_city"))
    country_rows = country_readings.select("country", lit(False).alias("from_city"))
    spelling_counts = (
        city_rows.unionByName(country_rows)
        .groupBy("country")
        .agg(
            count_if("from_city").alias("in_cities"),
            count_if(~col("from_city")).alias("in_countries"),
        )
    )
    status = (
        when(F.sum("in_countries") == 0, "city_only")
        .when(F.sum("in_cities") == 0, "country_only")
        .when(F.min("in_countries") > 0, "exact")
        .otherwise("respelled")
    )
    return (
        spelling_counts.withColumn("name_key", name_key("country"))
        .groupBy("name_key")
        .agg(
            F.sum("in_cities").alias("city_rows"),
            F.sum("in_countries").alias("country_rows"),
            count("*").cast("int").alias("spellings"),
            status.alias("status"),
        )
    )


def shared_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which city names merge several sites in the result tables."""
    return find_shared_names(city_temps(spark, data_dir))


def country_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile country names between city and country data."""
    return match_country_names(
        city_temps(spark, data_dir), country_temps(spark, data_dir)
    )
