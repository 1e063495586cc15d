"""Reproducible stratified sampling of readings that keeps small countries and early centuries represented."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
    year,
)

from isotherm.functions.numeric import null_safe_hash
from isotherm.functions.periods import century_of
from isotherm.operators.lookup import lookup
from isotherm.operators.ranking import top_n_per_group
from isotherm.operators.series import filter_valid_readings
from isotherm.schema import SITE_COLUMNS
from isotherm.sources.dataset import city_temps

STRATUM_COLUMNS = ("country", "century")
READING_COLUMNS = ("city", "latitude", "longitude", "dt", "avg_temp")


def _exponential_draw(dup_index: Column) -> Column:
    """Return an exponential random variate determined only by the row's ``seed`` and its duplicate index."""
    return -log(
        (shiftrightunsigned(xxhash64("seed", dup_index.cast("long")), 12) + 0.5) / 2**52
    )


def sample_by_stratum(
    readings: DataFrame, size: int = 200, seed: int = 42
) -> DataFrame:
    """Sample ``size`` readings per country and century, uniformly and without replacement.

    ``weight`` is the number of readings each sampled row represents. Every reading is assigned an exponential
    arrival time and the earliest are selected. Times depend only on the row values and the seed, so the sample
    is independent of file layout, row order and retries. With ``n`` duplicates remaining, the next arrives at
    ``n`` times the rate of a single reading, which is equivalent to drawing their times independently.
    """
    seeded = (
        filter_valid_readings(readings)
        .withColumns({"year": year("dt"), "century": century_of(year("dt"))})
        .withColumn(
            "seed", xxhash64(lit(seed), null_safe_hash("country", *READING_COLUMNS))
        )
    )
    # Duplicates share a site and year, so site-year counts bound the duplicate count and combine well map-side.
    stratum_counts = (
        seeded.groupBy(*STRATUM_COLUMNS, null_safe_hash(*SITE_COLUMNS, "year"))
        .count()
        .groupBy(*STRATUM_COLUMNS)
        .agg(F.sum("count").alias("stratum_rows"), F.max("count").alias("max_copies"))
    )

    # Oversample so that the probability of fewer than ``size`` arrivals by the cutoff is below 1e-20.
    # Readings that cannot arrive by the cutoff are filtered out before the shuffle.
    oversample_fraction = (size + 10 * math.sqrt(size) + 100) / col("stratum_rows")
    cutoff = when(oversample_fraction < 1, -log1p(-oversample_fraction)).otherwise(
        math.inf
    )

    def first_arrives_by_cutoff(count_col: str) -> Column:
        return _exponential_draw(lit(0)) / col(count_col) <= cutoff

    arrival_time = aggregate(
        sequence(lit(0), "copy"),
        lit(0.0),
        lambda acc, dup_index: acc
        + _exponential_draw(dup_index) / (col("count") - dup_index),
    )
    candidates = (
        lookup(seeded, stratum_counts, STRATUM_COLUMNS)
        .filter(first_arrives_by_cutoff("max_copies"))
        .groupBy(*STRATUM_COLUMNS, *READING_COLUMNS, "stratum_rows", "seed")
        .count()
        .filter(first_arrives_by_cutoff("count"))
        .withColumn("copy", explode(sequence(lit(0), least("count", lit(size)) - 1)))
        .withColumn("arrival", arrival_time)
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    sampled = top_n_per_group(candidates, STRATUM_COLUMNS, ["arrival", "seed"], size)
    return sampled.select(
        *STRATUM_COLUMNS, *READING_COLUMNS, "stratum_rows", weight.alias("weight")
    )


def stratified_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of 200 city readings per country and century, with sampling weights."""
    return sample_by_stratum(city_temps(spark, data_dir))
