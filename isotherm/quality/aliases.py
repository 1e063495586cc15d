"""Entity resolution that maps malformed names and coordinates to their canonical site.

Sites have no ID, so a few months with an upper-case name or missing coordinates look like a separate site,
which splits the site's time series and statistics.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from isotherm.functions.geo import parse_coordinates
from isotherm.functions.names import name_key
from isotherm.operators.lookup import lookup
from isotherm.operators.sites import unpack_site_struct, site_struct
from isotherm.schema import SITE_COLUMNS
from isotherm.scratch import checkpoint
from isotherm.sources.dataset import city_temps

NAMES = ("city_key", "country_key")
SPOT = ("lat", "lon")
MATCH_COLUMNS = NAMES + SPOT
# Column subsets that are sufficient to match a site: those containing both names or both coordinates.
MATCH_KEYS = [
    columns
    for size in (2, 3, 4)
    for columns in combinations(MATCH_COLUMNS, size)
    if set(NAMES) <= set(columns) or set(SPOT) <= set(columns)
]


def find_aliases(readings: DataFrame) -> DataFrame:
    """Return each site alias with its canonical site (the ``main_`` columns) and the ``reason``.

    Sites with the same coordinates whose names differ only in padding, case or Unicode form are treated as one
    site, and the variant with the most rows is canonical. A site with an empty name or invalid coordinates maps to
    the canonical site that matches all its remaining columns. Ambiguous matches are left unresolved.
    """
    sites = checkpoint(
        readings.groupBy(*SITE_COLUMNS)
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                f"{name}_key": nullif(name_key(name), lit(""))
                for name in ("city", "country")
            }
        )
        .withColumns(parse_coordinates())
    )
    most_common_variant = F.min(struct(-col("row_count"), site_struct())).site
    canonical_sites = (
        sites.dropna(subset=MATCH_COLUMNS)
        .groupBy(*MATCH_COLUMNS)
        .agg(most_common_variant.alias("main"))
    )
    # Columns outside a grouping set are null, so the row matches sites that are missing those same columns.
    unique_matches = (
        canonical_sites.groupingSets(MATCH_KEYS, *MATCH_COLUMNS)
        .agg(count("*").alias("places"), F.min("main").alias("main"))
        .filter(col("places") == 1)
    )
    reason = (
        when(isnull("city_key") | isnull("country_key"), "name_missing")
        .when(isnull("lat") | isnull("lon"), "coordinates_spoiled")
        .otherwise("respelled")
    )
    return (
        lookup(sites, unique_matches, MATCH_COLUMNS)
        .filter(struct(*SITE_COLUMNS) != col("main"))
        .select(
            *SITE_COLUMNS,
            *unpack_site_struct("main", "main_"),
            reason.alias("reason"),
            "row_count",
        )
    )


def resolve_aliases(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return all readings, with each alias replaced by its canonical site."""
    canonical_columns = {
        column: coalesce(f"main_{column}", column) for column in SITE_COLUMNS
    }
    return (
        lookup(readings, aliases, SITE_COLUMNS, "left")
        .withColumns(canonical_columns)
        .select(*readings.columns)
    )


def site_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites that are aliases of another site because of a malformed name or invalid coordinates."""
    return find_aliases(city_temps(spark, data_dir))
