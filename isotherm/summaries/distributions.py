"""Temperature percentiles, which are less sensitive to outliers than the minimum and maximum."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    percentile,
    percentile_approx,
    stddev_samp,
    year,
)

from isotherm.functions.numeric import is_finite
from isotherm.functions.periods import century_of
from isotherm.operators.percentiles import (
    apply_by_group_size,
    compute_sorted_percentiles,
)
from isotherm.operators.series import filter_valid_readings
from isotherm.sources.dataset import city_temps

EXACT_FRACTIONS = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
ESTIMATED_FRACTIONS = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _expand_percentiles(df: DataFrame, fractions: Mapping[str, float]) -> DataFrame:
    """Expand the ``percentiles`` array into one column per fraction."""
    return df.withColumns(
        {name: col("percentiles")[i] for i, name in enumerate(fractions)}
    ).drop("percentiles")


def century_percentiles(
    readings: DataFrame, key_col: str, fractions: Mapping[str, float] = EXACT_FRACTIONS
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles and the sample standard deviation per key and century."""
    keys = [key_col, "century"]
    base_aggs = [
        count("*").alias("readings"),
        stddev_samp("avg_temp").alias("stddev_temp"),
    ]

    def agg_small(df: DataFrame) -> DataFrame:
        percentiles = percentile("avg_temp", list(fractions.values())).alias(
            "percentiles"
        )
        return _expand_percentiles(
            df.groupBy(*keys).agg(*base_aggs, percentiles), fractions
        )

    def agg_large(df: DataFrame) -> DataFrame:
        percentiles = compute_sorted_percentiles(
            df, keys, col("avg_temp"), fractions
        ).drop("readings")
        return df.groupBy(*keys).agg(*base_aggs).join(percentiles, keys)

    df = filter_valid_readings(readings).select(
        key_col, century_of(year("dt")).alias("century"), "avg_temp"
    )
    return apply_by_group_size(df, keys, agg_small, agg_large).select(
        *keys, "readings", *fractions, "stddev_temp"
    )


def estimate_quantiles(
    readings: DataFrame,
    key_col: str,
    fractions: Mapping[str, float] = ESTIMATED_FRACTIONS,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate quantiles per key. Each is an observed value with a rank error of at most ``readings / accuracy``.

    Tasks shuffle small sketches instead of raw values, so a skewed key costs little more than any other.
    """
    percentiles = percentile_approx(
        "avg_temp", list(fractions.values()), accuracy
    ).alias("percentiles")
    grouped = readings.filter(is_finite("avg_temp")).groupBy(key_col)
    return _expand_percentiles(
        grouped.agg(count("*").alias("readings"), percentiles), fractions
    )


def city_century_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 5th, 50th and 95th temperature percentiles and the standard deviation per city and century."""
    return century_percentiles(city_temps(spark, data_dir), "city")


def approx_city_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate temperature quartiles and tail quantiles per city over the whole period."""
    return estimate_quantiles(city_temps(spark, data_dir), "city")
