"""Geographic nearest-neighbour search and agreement metrics between neighbouring sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    avg,
    col,
    collect_list,
    count,
    inline,
    least,
    map_from_entries,
    regr_sxx,
    regr_sxy,
    regr_syy,
    size,
    sqrt,
    struct,
    try_element_at,
    when,
)

from isotherm.functions.geo import km_to_chord, chord_to_km, unit_vector
from isotherm.operators.lookup import lookup
from isotherm.operators.neighbours import nearest_neighbours
from isotherm.operators.series import (
    explode_months,
    element_at_month,
    build_month_array,
    build_year_rows,
)
from isotherm.operators.sites import (
    filter_valid_coordinates,
    unpack_site_struct,
    site_struct,
)
from isotherm.schema import SITE_COLUMNS
from isotherm.scratch import checkpoint
from isotherm.sources.dataset import city_temps

# Departures of a constant series are floating-point noise, so variances below this are treated as zero.
MIN_VARIANCE = 1e-20
# Each group's unit sphere is offset by this much along a fourth axis, so one search covers all groups.
GLOBE_SPACING = 4.0


def nearest_on_globe(
    sites: DataFrame, num_neighbours: int, among: str | None = None
) -> DataFrame:
    """Find the nearest neighbours for each row of ``site``, ``lat`` and ``lon``.

    Returns ``site``, ``rank_no``, ``near_site`` and ``distance_km``. The search is exact and has no distance limit.
    Neighbours are ranked by distance rounded to the metre, with ties broken by site. If ``among`` names an integer
    column, only rows with the same value in that column can be neighbours.
    """
    distance_km = chord_to_km(col("distance"))
    position = unit_vector(col("lat"), col("lon"))
    if among:
        position = array_append(position, col(among) * GLOBE_SPACING)
    points = sites.withColumn("position", position)
    nearest = nearest_neighbours(
        points,
        num_neighbours,
        order=lambda chord: F.round(chord_to_km(chord) * 1000),
        tie_margin=km_to_chord(0.002),
    )
    same_group_pairs = nearest.filter(col("distance") < GLOBE_SPACING)
    return same_group_pairs.select(
        "site", "rank_no", "near_site", distance_km.alias("distance_km")
    )


def find_nearest_sites(readings: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Return the nearest neighbours of each site with valid coordinates, including sites without temperatures."""
    sites = filter_valid_coordinates(readings.select(*SITE_COLUMNS).distinct()).select(
        site_struct(), "lat", "lon"
    )
    return nearest_on_globe(sites, num_neighbours).select(
        *unpack_site_struct("site"),
        "rank_no",
        *unpack_site_struct("near_site", "near_"),
        "distance_km",
    )


def compare_with_nearest(
    readings: DataFrame, min_months: int = 120, min_shared_months: int = 24
) -> DataFrame:
    """Compare each site with its nearest neighbour over their overlapping months.

    Only sites with at least ``min_months`` months of data are considered. ``correlation`` is computed on departures
    from calendar-month means, since seasonality alone would make any two sites appear correlated.
    """
    records = checkpoint(
        filter_valid_coordinates(
            build_year_rows(readings, SITE_COLUMNS)
            .groupBy(*SITE_COLUMNS)
            .agg(
                collect_list(struct("year", "temps")).alias("series"),
                build_month_array("avg(temps[{i}])").alias("usual"),
                F.sum(size(array_compact("temps"))).alias("months"),
            )
            .filter(col("months") >= min_months)
        ).select(site_struct(), "lat", "lon", "series", "usual")
    )
    links = nearest_on_globe(records, 1).select("site", "near_site")
    neighbour_records = records.select(
        *(col(column).alias(f"near_{column}") for column in ("site", "series", "usual"))
    )
    paired_years = (
        lookup(
            lookup(records, links, ["site"]),
            neighbour_records,
            ["near_site"],
            stored=True,
        )
        .withColumn("near_series", map_from_entries("near_series"))
        .select("*", inline("series"))
        .withColumn("near_temps", try_element_at("near_series", "year"))
    )

    departures = col("temp") - element_at_month("usual"), element_at_month(
        "near_temps"
    ) - element_at_month("near_usual")
    shared_months = count(element_at_month("near_temps"))
    sums_of_squares = regr_sxx(*departures), regr_syy(*departures)
    can_correlate = (shared_months >= min_shared_months) & (
        least(*sums_of_squares) > shared_months * MIN_VARIANCE
    )
    return (
        explode_months(paired_years)
        .groupBy(*unpack_site_struct("site"), *unpack_site_struct("near_site", "near_"))
        .agg(
            shared_months.cast("int").alias("shared_months"),
            avg(col("temp") - element_at_month("near_temps")).alias("mean_difference"),
            when(
                can_correlate,
                regr_sxy(*departures) / sqrt(sums_of_squares[0] * sums_of_squares[1]),
            ).alias("correlation"),
        )
    )


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's five nearest neighbours, for use in validation and gap filling."""
    return find_nearest_sites(city_temps(spark, data_dir))


def neighbour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each long record agrees with its nearest neighbour, to detect mislocated or faulty sites."""
    return compare_with_nearest(city_temps(spark, data_dir))
