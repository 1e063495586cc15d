"""A quality-controlled copy of the city archive.

A single Fahrenheit reading or -99.9 sentinel can become a city's maximum or minimum temperature. The result
tables keep such values on purpose; build them from the cleaned archive to reflect the actual climate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    nvl2,
    sequence,
    struct,
    when,
)

from isotherm.functions.numeric import round_for_comparison, finite_or_null, is_finite
from isotherm.functions.periods import month_number_from_date
from isotherm.operators.lookup import lookup
from isotherm.quality.aliases import find_aliases, resolve_aliases
from isotherm.quality.suspect_readings import (
    find_outliers,
    find_stuck_values,
    is_outlier,
)
from isotherm.schema import CITY, SITE_COLUMNS
from isotherm.scratch import checkpoint_as_parquet
from isotherm.sinks.stored_table import StoredTable
from isotherm.sources.dataset import city_temps

# No air temperature outside this range of degrees Celsius has ever been measured on Earth.
VALID_TEMP_RANGE = (-90, 60)
# A repair is accepted if it brings a reading within this many robust standard deviations of the median.
MAX_REPAIRED_SCORE = 3


def explain_outliers(readings: DataFrame) -> DataFrame:
    """Return each outlier with its likely ``cause`` and, if a repair is accepted, its ``repaired_temp``.

    ``cause`` is ``fahrenheit`` or ``flipped_sign``, whichever fits better, or ``unexplained`` if neither fits.
    """
    return find_outliers(readings).select(
        *SITE_COLUMNS, "dt", "avg_temp", "median_temp", *_outlier_repair_columns()
    )


def _outlier_repair_columns() -> list[Column]:
    """Build ``cause`` and ``repaired_temp``, both null for non-outliers. Requires ``median_temp`` and ``sigma``."""
    temp = col("avg_temp")

    def score_repair(cause: str, repaired_temp: Column) -> Column:
        score = round_for_comparison(
            F.abs(repaired_temp - col("median_temp")) / col("sigma")
        )
        return when(
            score <= MAX_REPAIRED_SCORE, struct(score, lit(cause), repaired_temp)
        )

    best_repair = least(
        score_repair("fahrenheit", (temp - 32) / 1.8),
        score_repair("flipped_sign", -temp),
    )
    best_repair = best_repair.cast(
        "struct<misfit: double, cause: string, temp: double>"
    )
    cause = coalesce(best_repair.cause, lit("unexplained"))
    return [
        when(is_outlier(), cause).alias("cause"),
        when(is_outlier(), best_repair.temp).alias("repaired_temp"),
    ]


def clean_readings(readings: DataFrame) -> DataFrame:
    """Return all readings with site aliases resolved and invalid temperatures repaired or set to null.

    ``raw_temp`` keeps the reported value. ``flag`` says why it was changed: an outlier's cause, ``impossible``,
    or ``stuck`` for every month of a stuck run except the first. It is null for unchanged temperatures.
    """
    readings = checkpoint_as_parquet(
        resolve_aliases(readings, find_aliases(readings)), "respelled_readings"
    )
    join_keys = [*SITE_COLUMNS, "month_no"]
    month_no = month_number_from_date("dt").alias("month_no")
    outliers = find_outliers(readings).select(
        *SITE_COLUMNS, month_no, "median_temp", "sigma"
    )
    repeat_months = sequence(
        month_number_from_date("first_month") + 1, month_number_from_date("last_month")
    )
    stuck_months = find_stuck_values(readings).select(
        *SITE_COLUMNS, explode(repeat_months).alias("month_no"), "stuck_temp"
    )
    aggregates = [
        F.max(column).alias(column) for column in ("median_temp", "sigma", "stuck_temp")
    ]
    suspect_months = (
        outliers.unionByName(stuck_months, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(*aggregates)
    )

    flag = (
        when(isnotnull("repaired_temp"), col("cause"))
        .when(~col("avg_temp").between(*VALID_TEMP_RANGE), "impossible")
        .when(isnotnull("stuck_temp") & is_finite("avg_temp"), "stuck")
        .otherwise(col("cause"))
    )
    return (
        lookup(readings.select("*", month_no), suspect_months, join_keys, "left")
        .select("*", *_outlier_repair_columns())
        # Don't repair stuck values: one that is stuck for half a year can look like a flipped sign.
        .withColumn("repaired_temp", when(isnull("stuck_temp"), col("repaired_temp")))
        .withColumns({"raw_temp": col("avg_temp"), "flag": flag})
        .withColumn("avg_temp", nvl2("flag", "repaired_temp", "raw_temp"))
        .select(*CITY.columns, "raw_temp", "flag")
    )


def summarise_cleaning_effect(cleaned_readings: DataFrame) -> DataFrame:
    """Summarise :func:`clean_readings` output per city: repaired and removed counts, and statistics before and after."""
    raw_temp = finite_or_null("raw_temp")
    cleaned_temp = col("avg_temp")
    return (
        cleaned_readings.filter(isnotnull("raw_temp"))
        .groupBy("city")
        .agg(
            count("*").alias("readings"),
            count_if(isnotnull("flag") & cleaned_temp.isNotNull()).alias("repaired"),
            count_if(cleaned_temp.isNull()).alias("removed"),
            avg(raw_temp).alias("raw_avgtemp"),
            F.max(raw_temp).alias("raw_maxtemp"),
            F.min(raw_temp).alias("raw_mintemp"),
            avg(cleaned_temp).alias("avgtemp"),
            F.max(cleaned_temp).alias("maxtemp"),
            F.min(cleaned_temp).alias("mintemp"),
        )
    )


def outlier_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which outliers were reported in Fahrenheit or with a flipped sign, and compute their repaired values."""
    return explain_outliers(city_temps(spark, data_dir))


def cleaned_city_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the city archive with aliases merged and invalid temperatures repaired or set to null."""
    table = StoredTable.in_scratch(spark, "cleaned_city_readings")
    table.write(clean_readings(city_temps(spark, data_dir)))
    return table.read()


def city_cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much invalid readings distort each city's mean, maximum and minimum temperature."""
    return summarise_cleaning_effect(clean_readings(city_temps(spark, data_dir)))
