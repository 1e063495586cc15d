"""Detection of level shifts in a site's series, such as after a relocation, using its country as the reference."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from isotherm.functions.numeric import round_for_comparison
from isotherm.operators.lookup import lookup
from isotherm.operators.ranking import top_n_per_group
from isotherm.operators.series import compute_annual_means
from isotherm.schema import SITE_COLUMNS
from isotherm.sources.dataset import city_temps, country_temps


def find_breakpoints(
    city_readings: DataFrame,
    country_readings: DataFrame,
    min_years: int = 30,
    min_segment_years: int = 10,
) -> DataFrame:
    """For each site, find the split that explains the most variance in its annual differences from its country.

    ``break_year`` is the first year after the split, and ``shift`` is the mean after it minus the mean before it.
    Running sums score all candidate splits of a series in one pass.
    """
    country_means = compute_annual_means(
        country_readings, ["country"]
    ).withColumnRenamed("temp", "country_temp")
    joined_means = lookup(
        compute_annual_means(city_readings, SITE_COLUMNS),
        country_means,
        ["country", "year"],
    )

    difference = col("temp") - col("country_temp")
    site_window = Window.partitionBy(*SITE_COLUMNS).orderBy("year")
    full_window = site_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = site_window.rowsBetween(Window.unboundedPreceding, -1)
    running_sums = joined_means.select(
        *SITE_COLUMNS,
        col("year").alias("break_year"),
        count("*").over(full_window).cast("int").alias("years"),
        F.sum(difference).over(full_window).alias("total"),
        count("*").over(preceding_window).alias("years_before"),
        F.sum(difference).over(preceding_window).alias("total_before"),
    )

    years_before = col("years_before")
    years_after = col("years") - col("years_before")
    shift = (col("total") - col("total_before")) / years_after - col(
        "total_before"
    ) / years_before
    splits = (
        running_sums.filter(
            (col("years") >= min_years)
            & (least(years_before, years_after) >= min_segment_years)
        )
        .withColumn("shift", shift)
        .withColumn(
            "score", col("shift") ** 2 * years_before * years_after / col("years")
        )
    )
    best_splits = top_n_per_group(
        splits,
        SITE_COLUMNS,
        [round_for_comparison(col("score")).desc(), "break_year"],
        1,
    )
    return best_splits.select(*SITE_COLUMNS, "years", "break_year", "shift", "score")


def site_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely breakpoint of every site that shares at least 30 complete years with its country."""
    return find_breakpoints(city_temps(spark, data_dir), country_temps(spark, data_dir))
