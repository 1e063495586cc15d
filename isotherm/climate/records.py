"""Record-breaking months and warm spells relative to each site's history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from isotherm.functions.numeric import exceeds
from isotherm.operators.series import (
    BASE_PERIOD,
    MIN_BASE_YEARS,
    calendar_month_statistic,
    explode_months,
    find_month_runs,
    element_at_month,
    build_month_array,
    build_year_rows,
)
from isotherm.schema import SITE_COLUMNS
from isotherm.sources.dataset import city_temps


def count_record_months(readings: DataFrame, min_prior_years: int = 30) -> DataFrame:
    """Count the site-months that set a record high or low for their calendar month, per country and year.

    A site-month is eligible once its calendar month has values in at least ``min_prior_years`` prior years.
    """
    prior_years_window = f"PARTITION BY {', '.join(SITE_COLUMNS)} ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_stats = {
        f"{aggregate}_before": build_month_array(
            f"{aggregate}(temps[{{i}}]) OVER ({prior_years_window})"
        )
        for aggregate in ("count", "max", "min")
    }
    return (
        explode_months(build_year_rows(readings, SITE_COLUMNS).withColumns(prior_stats))
        .filter(element_at_month("count_before") >= min_prior_years)
        .groupBy("country", "year")
        .agg(
            count("*").alias("eligible_months"),
            count_if(exceeds(col("temp"), element_at_month("max_before"))).alias(
                "record_highs"
            ),
            count_if(exceeds(element_at_month("min_before"), col("temp"))).alias(
                "record_lows"
            ),
        )
    )


def find_warm_spells(
    readings: DataFrame, quantile: float = 0.9, min_months: int = 3
) -> DataFrame:
    """Find runs of consecutive months above the site's calendar-month threshold, with each run's peak excess.

    The threshold is the discrete ``quantile`` (``percentile_disc``) of the 1961-1990 values.
    """
    quantile_template = (
        f"percentile_disc({float(quantile)}) WITHIN GROUP (ORDER BY {{}})"
    )
    thresholds = calendar_month_statistic(
        SITE_COLUMNS, quantile_template, BASE_PERIOD, MIN_BASE_YEARS
    )
    warm_months = (
        explode_months(
            build_year_rows(readings, SITE_COLUMNS).withColumn("thresholds", thresholds)
        )
        .withColumn("excess", col("temp") - element_at_month("thresholds"))
        .filter(exceeds(col("excess"), lit(0.0)))
    )
    return find_month_runs(
        warm_months, SITE_COLUMNS, min_months, [F.max("excess").alias("peak_excess")]
    )


def record_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site-level monthly record highs and lows per country and year."""
    return count_record_months(city_temps(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spells of three or more consecutive unusually warm months at each site."""
    return find_warm_spells(city_temps(spark, data_dir))
