"""Thirty-year climate normals and temperature anomalies at site, grid and global level."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    explode,
    floor,
    lit,
    radians,
    stddev_samp,
    when,
)

from isotherm.functions.geo import grid_cell
from isotherm.functions.numeric import clamp, round_for_comparison
from isotherm.functions.periods import decade_of, month_start, period_start
from isotherm.operators.series import (
    BASE_PERIOD,
    MIN_BASE_YEARS,
    calendar_month_statistic,
    explode_months,
    element_at_month,
    build_year_rows,
)
from isotherm.operators.sites import filter_valid_coordinates
from isotherm.schema import SITE_COLUMNS
from isotherm.sources.dataset import city_temps

CELL_COLUMNS = ("cell_lat", "cell_lon")
GRID_DEGREES = 5


def compute_monthly_normals(readings: DataFrame) -> DataFrame:
    """Compute mean, stddev, min and max per site, calendar month and 30-year period aligned with 1961-1990."""
    return (
        explode_months(
            build_year_rows(readings, SITE_COLUMNS).repartition(*SITE_COLUMNS)
        )
        .groupBy(
            *SITE_COLUMNS,
            period_start(col("year"), 30, aligned_with=BASE_PERIOD[0]).alias(
                "period_start"
            ),
            col("month").alias("calendar_month"),
        )
        .agg(
            count("*").cast("int").alias("years"),
            avg("temp").alias("normal_temp"),
            stddev_samp("temp").alias("stddev_temp"),
            F.max("temp").alias("maxtemp"),
            F.min("temp").alias("mintemp"),
        )
        .filter(col("years") >= MIN_BASE_YEARS)
    )


def _explode_monthly_anomalies(yearly_df: DataFrame) -> DataFrame:
    """Explode site-years into monthly rows with ``normal_temp`` and ``anomaly``, both null if there is no normal."""
    normals = calendar_month_statistic(
        SITE_COLUMNS, period=BASE_PERIOD, min_years=MIN_BASE_YEARS
    )
    monthly_df = explode_months(yearly_df.withColumn("normals", normals))
    return monthly_df.withColumns(
        {
            "normal_temp": element_at_month("normals"),
            "anomaly": col("temp") - element_at_month("normals"),
        }
    )


def compute_monthly_anomalies(readings: DataFrame) -> DataFrame:
    """Return the temperature, 1961-1990 normal and anomaly for each site and month."""
    return _explode_monthly_anomalies(build_year_rows(readings, SITE_COLUMNS)).select(
        *SITE_COLUMNS,
        month_start(col("month_no")).alias("month_start"),
        col("temp").alias("avgtemp"),
        "normal_temp",
        "anomaly",
    )


def compute_anomalies_with_cells(
    readings: DataFrame, grid_degrees: int = GRID_DEGREES
) -> DataFrame:
    """Return monthly rows with a non-null anomaly and valid coordinates, adding each site's grid cell."""
    yearly_df = filter_valid_coordinates(
        build_year_rows(readings, SITE_COLUMNS)
    ).withColumns(grid_cell(grid_degrees))
    return _explode_monthly_anomalies(yearly_df).filter(col("anomaly").isNotNull())


def compute_yearly_grid(
    readings: DataFrame, grid_degrees: int = GRID_DEGREES
) -> DataFrame:
    """Compute the mean site-month anomaly per grid cell and year, with site and site-month counts."""
    return (
        compute_anomalies_with_cells(readings, grid_degrees)
        .groupBy(*SITE_COLUMNS, *CELL_COLUMNS, "year")
        .agg(count("*").alias("months"), F.sum("anomaly").alias("total"))
        .groupBy(*CELL_COLUMNS, "year")
        .agg(
            count("*").alias("sites"),
            F.sum("months").alias("site_months"),
            (F.sum("total") / F.sum("months")).alias("anomaly"),
        )
    )


def _cell_area_fraction(grid_degrees: int) -> Column:
    """Return the fraction of the Earth's surface covered by the row's grid cell."""
    return (
        cos(radians(col("cell_lat") + grid_degrees / 2))
        * math.sin(math.radians(grid_degrees / 2))
        * grid_degrees
        / 360
    )


def compute_zonal_series(
    readings: DataFrame, grid_degrees: int = GRID_DEGREES
) -> DataFrame:
    """Compute hemispheric and global monthly anomalies.

    Sites are averaged per grid cell and cells are weighted by area, so densely sampled regions do not dominate.
    """
    cell_means = (
        compute_anomalies_with_cells(readings, grid_degrees)
        .groupBy(*CELL_COLUMNS, "month_no")
        .agg(count("*").alias("sites"), avg("anomaly").alias("anomaly"))
    )
    hemisphere = when(col("cell_lat") >= 0, "north").otherwise("south")
    area_weight = _cell_area_fraction(grid_degrees)
    return (
        cell_means.withColumn("zone", explode(array(hemisphere, lit("globe"))))
        .groupBy("zone", month_start(col("month_no")).alias("month_start"))
        .agg(
            count("*").cast("int").alias("cells"),
            F.sum("sites").alias("sites"),
            (F.sum(area_weight * col("anomaly")) / F.sum(area_weight)).alias("anomaly"),
        )
    )


def compute_decade_histogram(
    readings: DataFrame, bins_per_degree: int = 2, max_abs_anomaly: int = 10
) -> DataFrame:
    """Compute the count and share of site-month anomalies in each histogram bin, per decade.

    Bin 0 starts at zero. Anomalies beyond ``max_abs_anomaly`` degrees are clamped to the outermost bins.
    """
    bins_per_side = bins_per_degree * max_abs_anomaly
    bin_index = clamp(
        floor(col("anomaly") * bins_per_degree), -bins_per_side, bins_per_side - 1
    ).cast("int")
    return (
        _explode_monthly_anomalies(build_year_rows(readings, SITE_COLUMNS))
        .filter(col("anomaly").isNotNull())
        .withColumn("anomaly", round_for_comparison(col("anomaly")))
        .groupBy(decade_of(col("year")).alias("decade"), bin_index.alias("bin_no"))
        .agg(count("*").alias("site_months"))
        .withColumn(
            "share",
            col("site_months")
            / F.sum("site_months").over(Window.partitionBy("decade")),
        )
    )


def site_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute thirty-year baseline normals per site and calendar month."""
    return compute_monthly_normals(city_temps(spark, data_dir))


def site_monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's monthly anomalies relative to its 1961-1990 normals."""
    return compute_monthly_anomalies(city_temps(spark, data_dir))


def grid_year_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly temperature anomalies on a five-degree grid."""
    return compute_yearly_grid(city_temps(spark, data_dir))


def global_anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute area-weighted global and hemispheric monthly anomalies."""
    return compute_zonal_series(city_temps(spark, data_dir))


def anomaly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a half-degree histogram of monthly anomalies per decade to show how the distribution shifts."""
    return compute_decade_histogram(city_temps(spark, data_dir))
