"""Yearly country temperature series, adjusted for discontinuities caused by sites opening and closing.

Each annual value is modelled as a site offset plus a yearly level (two-way fixed effects). Given the levels, the
optimal offset is the site's mean residual. Substituting it eliminates the site terms and leaves one small linear
system per country, with one equation per year, which is solved exactly.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    avg,
    col,
    count,
    inline,
    size,
    sqrt,
)

from isotherm.operators.year_matrix import annual_series, sum_outer_products
from isotherm.scratch import checkpoint
from isotherm.sources.dataset import city_temps

SERIES_SCHEMA = "country string, year int, sites bigint, plain_avgtemp double, adjusted_avgtemp double"


def combine_sites(readings: DataFrame) -> DataFrame:
    """Return the unweighted mean of the sites' annual values and the least-squares level per country and year.

    Sites linked directly or transitively by shared years form a connected component whose offsets sum to zero.
    """
    sites_df = checkpoint(annual_series(readings))
    n_years = size("years")
    overlaps_df = sum_outer_products(
        sites_df.withColumns(
            {
                "group": col("country"),
                "values": array_repeat(1 / sqrt(n_years), n_years),
            }
        )
    )
    yearly_df = (
        sites_df.select(
            "country",
            "site_mean",
            n_years.alias("length"),
            inline(arrays_zip("years", "temps")),
        )
        .groupBy("country", col("years").alias("year"))
        .agg(
            count("*").alias("sites"),
            avg("temps").alias("plain_avgtemp"),
            F.sum(col("temps") - col("site_mean")).alias("departures"),
            F.sum(col("temps") / col("length")).alias("share_of_site_means"),
        )
    )
    return (
        yearly_df.groupBy("country")
        .cogroup(overlaps_df.groupBy("group"))
        .applyInPandas(_solve_yearly_levels, SERIES_SCHEMA)
    )


def _solve_yearly_levels(years: pd.DataFrame, overlaps: pd.DataFrame) -> pd.DataFrame:
    """Solve for one country's yearly levels. ``overlap[y, z]`` sums 1 / series length over sites with both years."""
    years = years.sort_values("year")
    overlap = overlaps["matrix"].iloc[0].reshape(len(years), len(years))
    same_component = _transitive_closure(overlap > 0)
    # The normal equations determine the levels only up to a constant per connected component. Adding each component's
    # zero-sum offset constraint to its years' equations makes the system nonsingular without changing the solution.
    system_matrix = (
        np.diag(years["sites"]) - overlap + same_component * np.diag(overlap)
    )
    rhs = (
        years["departures"].to_numpy()
        + same_component @ years["share_of_site_means"].to_numpy()
    )
    levels = np.linalg.solve(system_matrix, rhs)
    return years[["country", "year", "sites", "plain_avgtemp"]].assign(
        adjusted_avgtemp=levels
    )


def _transitive_closure(adjacency: np.ndarray) -> np.ndarray:
    """Return the reachability matrix between years. Assumes every year is adjacent to itself."""
    while ((reachable := adjacency.astype(float) @ adjacency > 0) != adjacency).any():
        adjacency = reachable
    return adjacency


def country_series_from_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each country's yearly temperature series from the annual values of its sites."""
    return combine_sites(city_temps(spark, data_dir))
