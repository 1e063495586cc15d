"""Mean, maximum and minimum temperature per year, century and whole period.

*Totals* are the partial aggregates ``readings``, ``sumtemp``, ``maxtemp`` and ``mintemp``. They are mergeable,
so rollups to coarser grains and incremental updates do not need to rescan the readings. Every aggregation
combines rows map-side, so a hot key shuffles only one row per task and period.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from isotherm.functions.periods import century_of

TOTALS_COLUMNS = ("readings", "sumtemp", "maxtemp", "mintemp")
STATS_COLUMNS = ("avgtemp", "maxtemp", "mintemp")


class Grain(Enum):
    YEAR = "year"
    CENTURY = "century"
    WHOLE_PERIOD = "whole_period"

    @property
    def columns(self) -> list[str]:
        """The period column for this grain as a list; empty for the whole period."""
        return [] if self is Grain.WHOLE_PERIOD else [self.value]


def total_aggregates() -> list[Column]:
    """Return the aggregates that compute totals from readings. NaN sorts highest and propagates to the sum."""
    return [
        count("avg_temp").alias("readings"),
        F.sum("avg_temp").alias("sumtemp"),
        F.max("avg_temp").alias("maxtemp"),
        F.min("avg_temp").alias("mintemp"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregates that merge existing totals."""
    return [
        F.sum("readings").alias("readings"),
        F.sum("sumtemp").alias("sumtemp"),
        F.max("maxtemp").alias("maxtemp"),
        F.min("mintemp").alias("mintemp"),
    ]


def statistics_from_totals() -> list[Column]:
    """Derive ``avgtemp``, ``maxtemp`` and ``mintemp`` from totals. The mean is sum / count, never a mean of means."""
    return [
        (col("sumtemp") / col("readings")).alias("avgtemp"),
        col("maxtemp"),
        col("mintemp"),
    ]


def aggregate_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(*rollup_aggregates())


def yearly_totals(readings: DataFrame, key_col: str) -> DataFrame:
    """Compute totals per key and year. Undated readings are grouped under a null year."""
    non_null_readings = readings.filter(col("avg_temp").isNotNull())
    return non_null_readings.groupBy(key_col, F.year("dt").alias("year")).agg(
        *total_aggregates()
    )


def with_period(df: DataFrame, year: Column, grain: Grain) -> DataFrame:
    """Add the grain's period column. Undated rows are kept only for the whole-period grain."""
    if grain is Grain.WHOLE_PERIOD:
        return df
    period = year if grain is Grain.YEAR else century_of(year)
    return df.filter(year.isNotNull()).withColumn(grain.value, period)


def totals_by_grain(readings: DataFrame, key_col: str, grain: Grain) -> DataFrame:
    """Compute totals per key and period at ``grain``. Groups with only null temperatures are omitted."""
    non_null_readings = with_period(
        readings.filter(col("avg_temp").isNotNull()), F.year("dt"), grain
    )
    return non_null_readings.groupBy(key_col, *grain.columns).agg(*total_aggregates())


def roll_up_to_grain(yearly_df: DataFrame, key_col: str, grain: Grain) -> DataFrame:
    """Roll up the output of :func:`yearly_totals` to ``grain``. The result matches :func:`totals_by_grain`."""
    totals = with_period(yearly_df, col("year"), grain)
    return (
        totals
        if grain is Grain.YEAR
        else aggregate_totals(totals, [key_col, *grain.columns])
    )


def grain_of_grouping_set() -> Column:
    """Return each row's grain in an aggregation over grouping sets of ``century`` and ``year``."""
    return (
        when(grouping("century") == 1, Grain.WHOLE_PERIOD.value)
        .when(grouping("year") == 1, Grain.CENTURY.value)
        .otherwise(Grain.YEAR.value)
    )


def roll_up_all_grains(yearly_df: DataFrame, key_col: str) -> DataFrame:
    """Roll up yearly totals to all three grains, returning ``grain``, the key, ``century``, ``year`` and the totals.

    The grouping sets expand only the yearly totals, not the raw readings.
    """
    keys = [key_col, "century", "year"]
    return (
        yearly_df.withColumn("century", century_of(col("year")))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(grain_of_grouping_set().alias("grain"), *rollup_aggregates())
        .filter(col("century").isNotNull() | (col("grain") == Grain.WHOLE_PERIOD.value))
        .select("grain", *keys, *TOTALS_COLUMNS)
    )
