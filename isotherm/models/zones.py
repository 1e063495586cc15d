"""Climate zones: k-means clustering of the annual temperature profiles of sites.

Clusters are initialised from quantile bins of mean temperature, and every iteration lowers the squared error, so
the zones are reproducible and never worse than those bins. MLlib's k-means does not support this initialisation
and may leave clusters empty. Each iteration is one aggregation over the checkpointed profiles and collects only
one row per zone.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    sqrt,
    zip_with,
)

from isotherm.functions.numeric import array_sum
from isotherm.operators.series import build_month_array
from isotherm.operators.sites import compute_site_profiles
from isotherm.schema import SITE_COLUMNS
from isotherm.scratch import checkpoint
from isotherm.sources.dataset import city_temps

# Profiles closer than this many degrees differ only by floating-point noise.
PROFILE_TOLERANCE = 1e-9

# Maps each cluster label to its mean profile. Labels are stable across iterations.
Centroids = dict[int, list[float]]


def cluster_climate_zones(
    readings: DataFrame,
    num_zones: int = 8,
    tolerance: float = 0.01,
    max_iterations: int = 200,
) -> DataFrame:
    """Assign each site with a complete profile a ``zone`` (1 is coldest) and its ``distance`` to the centroid.

    Clustering converges when the fraction of sites that would be reassigned is at most ``tolerance``.
    """
    sites = checkpoint(
        compute_site_profiles(readings).withColumn(
            "profile_mean", array_sum("profile") / 12
        )
    )
    quantiles = sites.approxQuantile(
        "profile_mean", [i / num_zones for i in range(1, num_zones)], 1e-4
    )
    assignment = sum(
        ((col("profile_mean") > quantile).cast("int") for quantile in quantiles), lit(0)
    )

    centroids, _ = _centres(sites, assignment, assignment)
    for _ in range(max_iterations):
        candidate_centroids = _reseed_empty_clusters(sites, centroids, num_zones)
        next_assignment = _nearest_centroid(candidate_centroids)
        next_centroids, reassigned_fraction = _centres(
            sites, next_assignment, assignment
        )
        if reassigned_fraction <= tolerance and len(candidate_centroids) == len(
            centroids
        ):
            break
        assignment, centroids = next_assignment, next_centroids
    else:
        raise RuntimeError(f"the zones did not settle in {max_iterations} steps")

    labels_by_temp = lit(sorted(centroids, key=lambda label: np.mean(centroids[label])))
    return _with_centroid_distance(sites, assignment, centroids).select(
        *SITE_COLUMNS,
        "profile_mean",
        array_position(labels_by_temp, col("label")).cast("int").alias("zone"),
        "distance",
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the label of the centroid closest to the row's profile."""

    def distance_struct_sql(label: int) -> str:
        diffs = (
            f"(profile[{month}] - double('{temp!r}'))"
            for month, temp in enumerate(centroids[label])
        )
        return f"named_struct('squares', {' + '.join(f'{diff} * {diff}' for diff in diffs)}, 'label', {label})"

    return (
        expr(
            f"array_min(array({', '.join(map(distance_struct_sql, centroids))})).label"
        )
        if centroids
        else lit(0)
    )


def _with_centroid_distance(
    sites: DataFrame, assignment: Column, centroids: Centroids
) -> DataFrame:
    """Add each row's cluster ``label`` and its ``distance`` to that cluster's centroid."""
    centroid_array = lit(
        [centroids.get(label) for label in range(max(centroids, default=0) + 1)]
    ).cast("array<array<double>>")
    squared_diffs = zip_with(
        "profile", centroid_array[col("label")], lambda x, y: (x - y) * (x - y)
    )
    return sites.withColumn("label", assignment).withColumn(
        "distance", sqrt(array_sum(squared_diffs))
    )


def _centres(
    sites: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centroids, float]:
    """Return the centroids of the non-empty clusters and the fraction of sites that were reassigned."""
    zones = (
        sites.select(
            "profile", assignment.alias("label"), previous_assignment.alias("before")
        )
        .groupBy("label")
        .agg(
            build_month_array("avg(profile[{i}])").alias("centre"),
            count("*").alias("sites"),
            count_if(col("label") != col("before")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(zone.moved for zone in zones) / max(
        sum(zone.sites for zone in zones), 1
    )
    return {zone.label: zone.centre for zone in sorted(zones)}, reassigned_fraction


def _reseed_empty_clusters(
    sites: DataFrame, centroids: Centroids, num_zones: int
) -> Centroids:
    """Return the centroids, reseeding empty clusters with the distinct profiles farthest from any centroid."""
    empty_labels = [label for label in range(num_zones) if label not in centroids]
    if not empty_labels:
        return centroids
    profiles = _with_centroid_distance(
        sites.select("profile").distinct(), _nearest_centroid(centroids), centroids
    )
    farthest = (
        profiles.filter(col("distance") > PROFILE_TOLERANCE)
        .orderBy(desc("distance"), "profile")
        .take(len(empty_labels))
    )
    return centroids | {
        label: row.profile for label, row in zip(empty_labels, farthest)
    }


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into eight climate zones by their annual temperature profiles."""
    return cluster_climate_zones(city_temps(spark, data_dir))
