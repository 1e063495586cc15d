"""Worldwide similarity search over the annual temperature profiles of sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from isotherm.operators.neighbours import nearest_neighbours
from isotherm.operators.sites import (
    unpack_site_struct,
    compute_site_profiles,
    site_struct,
)
from isotherm.sources.dataset import city_temps


def find_similar_sites(
    readings: DataFrame, num_neighbours: int = 5, reach: float = 0.6
) -> DataFrame:
    """Return each site's approximate nearest neighbours by their twelve calendar-month means, with exact distances.

    In twelve dimensions the search radius intersects many bounding boxes that rarely contain a neighbour.
    ``reach`` is the fraction of the radius to search; 1 makes the result exact.
    """
    profiles = compute_site_profiles(readings).select(
        site_struct(), col("profile").alias("position")
    )
    return nearest_neighbours(profiles, num_neighbours, reach=reach).select(
        *unpack_site_struct("site"),
        "rank_no",
        *unpack_site_struct("near_site", "twin_"),
        "distance"
    )


def approx_climate_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's five approximate nearest neighbours by annual temperature profile."""
    return find_similar_sites(city_temps(spark, data_dir))
