"""Approximate distinct counts of reporting sites, using mergeable yearly HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    year,
)

from isotherm.functions.numeric import null_safe_hash
from isotherm.functions.periods import century_of
from isotherm.operators.series import filter_valid_readings
from isotherm.operators.totals import grain_of_grouping_set
from isotherm.schema import SITE_COLUMNS
from isotherm.sinks.stored_table import StoredTable
from isotherm.sources.dataset import city_temps

# HyperLogLog with 2**14 registers: at most 16 KB per year, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def yearly_site_sketches(readings: DataFrame) -> DataFrame:
    """Compute the exact count of finite readings and a sketch of their sites for each year."""
    return (
        filter_valid_readings(readings)
        .select(year("dt").alias("year"), null_safe_hash(*SITE_COLUMNS).alias("site"))
        .groupBy("year")
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("site", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_reporting_sites(sketches: DataFrame) -> DataFrame:
    """Roll up yearly sketches into reading counts and estimated distinct sites per year, century and whole period.

    A year may have multiple sketches (e.g. from separate loads); each site is still counted once.
    """
    return (
        sketches.withColumn("century", century_of(col("year")))
        .rollup("century", "year")
        .agg(
            grain_of_grouping_set().alias("grain"),
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("sites"),
        )
        .select(
            "grain", coalesce("year", "century").alias("period"), "readings", "sites"
        )
    )


def approx_reporting_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly site sketches and use them to estimate the number of reporting sites at each grain."""
    sketch_table = StoredTable.in_scratch(spark, "yearly_site_sketches")
    sketch_table.write(yearly_site_sketches(city_temps(spark, data_dir)))
    return estimate_reporting_sites(sketch_table.read())
