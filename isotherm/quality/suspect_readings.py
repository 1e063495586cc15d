"""Deduplicate readings and detect outliers and stuck values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, median, month, try_divide

from isotherm.functions.numeric import (
    MAD_TO_SIGMA,
    round_for_comparison,
    exceeds,
    finite_or_null,
    is_finite,
)
from isotherm.operators.lookup import lookup
from isotherm.operators.percentiles import (
    apply_by_group_size,
    compute_sorted_percentiles,
)
from isotherm.operators.repeats import VALUES, most_certain
from isotherm.operators.series import (
    filter_valid_readings,
    explode_months,
    find_month_runs,
    element_at_month,
    build_year_rows,
)
from isotherm.schema import SITE_COLUMNS
from isotherm.scratch import checkpoint
from isotherm.sources.dataset import city_temps

SITE_MONTH_KEY = (*SITE_COLUMNS, "month")
OUTLIER_THRESHOLD = 5.0


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by site and date, adding a ``copies`` count and a ``conflicting`` flag.

    Prefer rows with a non-null temperature, then the lowest uncertainty, then the lowest temperature. NaN and
    infinite values are treated as null.
    """
    return most_certain(
        readings.withColumns({column: finite_or_null(column) for column in VALUES})
    )


def find_outliers(
    readings: DataFrame, threshold: float = OUTLIER_THRESHOLD, min_readings: int = 20
) -> DataFrame:
    """Return readings whose absolute robust z-score, per site and calendar month, exceeds ``threshold``.

    ``median_temp`` and ``sigma`` are derived from exact medians, so they are robust to erroneous values.
    """
    rows = filter_valid_readings(readings).select(
        *SITE_COLUMNS, month("dt").alias("month"), "dt", "avg_temp"
    )
    return (
        apply_by_group_size(
            rows, SITE_MONTH_KEY, _with_medians_in_task, _with_medians_for_skewed_groups
        )
        .withColumn("sigma", MAD_TO_SIGMA * col("spread"))
        .filter((col("readings") >= min_readings) & is_outlier(threshold))
        .select(
            *SITE_COLUMNS,
            "dt",
            "avg_temp",
            "median_temp",
            "sigma",
            _robust_z_score().alias("score")
        )
    )


def is_outlier(threshold: float = OUTLIER_THRESHOLD) -> Column:
    """Return a predicate that matches outliers. Requires the ``median_temp`` and ``sigma`` columns."""
    return is_finite("avg_temp") & exceeds(F.abs(_robust_z_score()), lit(threshold))


def _robust_z_score() -> Column:
    return try_divide(col("avg_temp") - col("median_temp"), "sigma")


def _absolute_deviation() -> Column:
    return F.abs(col("avg_temp") - col("median_temp"))


def _with_medians_in_task(rows: DataFrame) -> DataFrame:
    """Add each group's ``readings``, ``median_temp`` and ``spread`` (median absolute deviation) in one shuffle."""
    window = Window.partitionBy(*SITE_MONTH_KEY)
    group_stats = {
        "readings": count("*").over(window),
        "median_temp": median("avg_temp").over(window),
    }
    return rows.withColumns(group_stats).withColumn(
        "spread", median(_absolute_deviation()).over(window)
    )


def _with_medians_for_skewed_groups(rows: DataFrame) -> DataFrame:
    """Like :func:`_with_medians_in_task`, for groups too large for one task. Sorts only the value counts."""
    value_counts = checkpoint(rows.groupBy(*SITE_MONTH_KEY, "avg_temp").count())
    weight = col("count")
    medians = compute_sorted_percentiles(
        value_counts, SITE_MONTH_KEY, col("avg_temp"), {"median_temp": 0.5}, weight
    )
    with_medians = lookup(value_counts, medians.drop("readings"), SITE_MONTH_KEY)
    group_stats = compute_sorted_percentiles(
        with_medians,
        [*SITE_MONTH_KEY, "median_temp"],
        _absolute_deviation(),
        {"spread": 0.5},
        weight,
    )
    return lookup(rows, group_stats, SITE_MONTH_KEY)


def find_stuck_values(readings: DataFrame, min_months: int = 4) -> DataFrame:
    """Return runs of at least ``min_months`` (two or more) consecutive months with the same temperature."""

    def is_close_to_neighbour(offset: int) -> Column:
        return F.abs(col("temp") - element_at_month("temps", offset)) < 1e-5

    # Shuffle only candidate months. Always keep January and December, which have a neighbour in another year's row.
    candidates = explode_months(build_year_rows(readings, SITE_COLUMNS)).filter(
        col("month").isin(1, 12) | is_close_to_neighbour(-1) | is_close_to_neighbour(1)
    )
    runs = find_month_runs(
        candidates.withColumn("stuck_temp", round_for_comparison(col("temp"))),
        [*SITE_COLUMNS, "stuck_temp"],
        min_months,
    )
    return runs.select(
        *SITE_COLUMNS, "first_month", "last_month", "months", "stuck_temp"
    )


def city_readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the lowest-uncertainty reading per site and date, and flag conflicting duplicates."""
    return deduplicate_readings(city_temps(spark, data_dir))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that are outliers for their site, such as flipped signs or wrong units."""
    return find_outliers(city_temps(spark, data_dir)).drop("sigma")


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a site reports the same temperature for four or more consecutive months."""
    return find_stuck_values(city_temps(spark, data_dir))
