"""Warming trends fitted to the annual means of complete years."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    pandas_udf,
    regr_slope,
    regr_sxx,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from isotherm.operators.series import compute_annual_means
from isotherm.schema import SITE_COLUMNS
from isotherm.sources.dataset import city_temps, country_temps

MIN_TREND_YEARS = 30


def fit_least_squares_trend(
    readings: DataFrame, keys: Sequence[str], min_years: int = MIN_TREND_YEARS
) -> DataFrame:
    """Compute the least-squares slope of each series in degrees per century, with its standard error."""
    residual_sum_squares = expr(
        "greatest(regr_syy(temp, year) - regr_slope(temp, year) * regr_sxy(temp, year), 0)"
    )
    slope_variance = try_divide(
        residual_sum_squares, (count("*") - 2) * regr_sxx("temp", "year")
    )
    return (
        compute_annual_means(readings, keys)
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (100 * regr_slope("temp", "year")).alias("trend_per_century"),
            (100 * sqrt(slope_variance)).alias("trend_stderr"),
        )
        .where(col("years") >= min_years)
    )


def _median_slope(years: np.ndarray, temps: np.ndarray) -> tuple[float, int, int]:
    start_idx, end_idx = np.triu_indices(len(years), 1)
    temp_diffs = temps[end_idx] - temps[start_idx]
    signs = np.sign(temp_diffs.round(6))
    return (
        np.median(temp_diffs / (years[end_idx] - years[start_idx])),
        np.sum(signs > 0),
        np.sum(signs < 0),
    )


def fit_theil_sen_trend(
    readings: DataFrame, keys: Sequence[str], min_years: int = MIN_TREND_YEARS
) -> DataFrame:
    """Compute the Theil-Sen estimate (median pairwise slope) and Kendall's ``tau`` for each series.

    Each series is a small array with at most one element per year, so pairwise slopes are computed in memory
    instead of being materialised as rows.
    """

    @pandas_udf("slope double, rising bigint, falling bigint")
    def theil_sen_udf(years: pd.Series, temps: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_median_slope, years, temps), columns=["slope", "rising", "falling"]
        )

    pair_count = col("years").cast("long") * (col("years") - 1) / 2
    return (
        compute_annual_means(readings, keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("year", "temp"))).alias("series"))
        .withColumn("years", size("series"))
        .where(col("years") >= min_years)
        .withColumn("fit", theil_sen_udf("series.year", "series.temp"))
        .select(
            *keys,
            "years",
            (100 * col("fit.slope")).alias("trend_per_century"),
            col("fit.rising").alias("rising_pairs"),
            col("fit.falling").alias("falling_pairs"),
            ((col("fit.rising") - col("fit.falling")) / pair_count).alias("tau"),
        )
    )


def site_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the linear warming trend and its standard error for each site with at least thirty complete years."""
    return fit_least_squares_trend(city_temps(spark, data_dir), SITE_COLUMNS)


def country_robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an outlier-robust warming trend (Theil-Sen) and Kendall's tau per country."""
    return fit_theil_sen_trend(country_temps(spark, data_dir), ["country"])
