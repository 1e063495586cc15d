"""Monthly temperature forecasts based on each country's historical readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    median,
    row_number,
    sequence,
    size,
    struct,
    when,
    year,
)

from isotherm.functions.periods import month_number, month_start
from isotherm.operators.series import explode_months, build_year_rows
from isotherm.sources.dataset import country_temps

# Outlier threshold, as a multiple of the median absolute departure.
MAX_DEPARTURE = 6
# Half-life of a month's weight. Older months are downweighted to account for climate drift.
HALF_LIFE_YEARS = 10
# Approximate months per independent observation, since warm and cold spells cause autocorrelation.
SPELL_MONTHS = 4
# Prior standard deviation of the trend, in degrees per year.
PRIOR_TREND = 0.02


def forecast_months(
    readings: DataFrame,
    key_col: str,
    first_year: int,
    horizon_years: int = 5,
    min_months: int = 120,
) -> DataFrame:
    """Return monthly forecasts and actuals per ``key_col`` for ``horizon_years`` years starting at ``first_year``.

    The forecast is the calendar month's historical median plus a linear trend fitted to departures from the medians.
    ``naive_temp`` is a seasonal naive baseline: the calendar month's latest value. Only months before ``first_year``
    are used for training; each key needs at least ``min_months`` of them, covering all twelve calendar months.
    """
    last_year = first_year + horizon_years - 1
    history_df = _compute_departures(
        readings.filter(year("dt") < first_year), key_col, min_months
    )
    forecasts_df = (
        _fit_weighted_trends(history_df, key_col)
        .filter(size("calendar") == 12)
        .select("*", inline("calendar"))
        .withColumn("year", explode(sequence(lit(first_year), lit(last_year))))
        .withColumn("month_no", month_number(col("year"), col("month")))
    )
    # Cap the extrapolation, because a series that ended long ago says little about the trend since.
    trend = col("slope") * (
        least(_years_since_end(), lit(HALF_LIFE_YEARS)) - col("mean_time")
    )
    actuals_df = explode_months(
        build_year_rows(
            readings.filter(year("dt").between(first_year, last_year)), [key_col]
        )
    )
    return forecasts_df.join(
        actuals_df.select(key_col, "month_no", "temp"), [key_col, "month_no"], "left"
    ).select(
        key_col,
        month_start(col("month_no")).alias("month_start"),
        col("temp").alias("actual_temp"),
        "naive_temp",
        (col("usual") + col("level") + trend).alias("forecast_temp"),
    )


def _years_since_end() -> Column:
    return (col("month_no") - col("last_month")) / 12


def _compute_departures(
    readings: DataFrame, key_col: str, min_months: int
) -> DataFrame:
    """Return monthly rows with their ``departure`` from the calendar month's median (``usual``).

    Series shorter than ``min_months`` are dropped.
    """
    series_window = Window.partitionBy(key_col)
    month_window = Window.partitionBy(key_col, "month")
    return (
        explode_months(build_year_rows(readings, [key_col]).repartition(key_col))
        .withColumns(
            {
                "months": count("*").over(series_window),
                "last_month": F.max("month_no").over(series_window),
            }
        )
        .withColumn("recency", row_number().over(month_window.orderBy(desc("year"))))
        .filter(col("months") >= min_months)
        .withColumn("usual", median("temp").over(month_window))
        .withColumn("departure", col("temp") - col("usual"))
        .withColumn(
            "plausible",
            F.abs("departure")
            <= MAX_DEPARTURE * median(F.abs("departure")).over(series_window),
        )
    )


def _fit_weighted_trends(monthly_df: DataFrame, key_col: str) -> DataFrame:
    """Fit a weighted ridge regression per key, shrinking the slope more for shorter and noisier series."""
    time = _years_since_end()
    departure = col("departure")
    weight = when(col("plausible"), F.pow(2.0, time / HALF_LIFE_YEARS))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def weighted_covariance(a: Column, b: Column) -> Column:
        return weighted_mean(a * b) - weighted_mean(a) * weighted_mean(b)

    latest_per_month = when(
        col("recency") == 1, struct("month", "usual", col("temp").alias("naive_temp"))
    )
    moments_df = monthly_df.groupBy(key_col, "last_month").agg(
        collect_list(latest_per_month).alias("calendar"),
        weighted_mean(time).alias("mean_time"),
        weighted_mean(departure).alias("level"),
        weighted_covariance(time, time).alias("time_variance"),
        weighted_covariance(time, departure).alias("covariance"),
        weighted_covariance(departure, departure).alias("variance"),
        (F.sum(weight) / SPELL_MONTHS).alias("observations"),
    )
    residual_variance = expr(
        "greatest(variance - try_divide(covariance * covariance, time_variance), 1e-12)"
    )
    ridge_penalty = residual_variance / (col("observations") * PRIOR_TREND**2)
    return moments_df.withColumn(
        "slope", col("covariance") / (col("time_variance") + ridge_penalty)
    )


def country_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's monthly temperatures for 2016 to 2020 from earlier readings, alongside the actuals."""
    return forecast_months(country_temps(spark, data_dir), "country", first_year=2016)
