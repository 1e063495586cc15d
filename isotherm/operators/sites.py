"""Helpers for site keys, coordinates and seasonal temperature profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, forall, inline, isnotnull, month, struct

from isotherm.functions.geo import parse_coordinates
from isotherm.operators.series import filter_valid_readings, build_month_array
from isotherm.schema import SITE_COLUMNS


def site_struct() -> Column:
    """Pack the site columns into a ``site`` struct that sorts by city, country, latitude and longitude."""
    return struct(*SITE_COLUMNS).alias("site")


def unpack_site_struct(struct_col: str, prefix: str = "") -> list[Column]:
    """Flatten a :func:`site_struct` column into the site columns, with an optional name ``prefix``."""
    return [
        col(f"{struct_col}.{column}").alias(f"{prefix}{column}")
        for column in SITE_COLUMNS
    ]


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Parse the site coordinates into ``lat`` and ``lon``, keeping rows where both are valid."""
    # The generator blocks predicate pushdown. Without it, Catalyst would push this filter below upstream
    # aggregations and parse the coordinates of every reading.
    point = struct(
        *(degrees.alias(name) for name, degrees in parse_coordinates().items())
    )
    return df.select("*", inline(array(point))).filter(
        "lat IS NOT NULL AND lon IS NOT NULL"
    )


def compute_site_profiles(readings: DataFrame) -> DataFrame:
    """Compute each site's ``profile`` of twelve calendar-month means, dropping sites with a missing month."""
    means = build_month_array("avg(avg_temp) FILTER (WHERE month = {i} + 1)")
    profiles = (
        filter_valid_readings(readings)
        .withColumn("month", month("dt"))
        .groupBy(*SITE_COLUMNS)
        .agg(means.alias("profile"))
    )
    return profiles.filter(forall("profile", isnotnull))
