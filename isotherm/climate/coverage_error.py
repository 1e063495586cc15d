"""Yearly global mean anomaly and its uncertainty due to incomplete spatial coverage.

The coverage error is a weighted sum of the anomalies of all cells, observed or not. Each cell's weight is its weight
in the observed mean minus its fraction of the global area. The error variance is derived from a variogram fitted to
all years pooled together. With full coverage all weights are zero, and so is the error.

Grid distances depend only on two latitudes and a longitude offset, so sums over all cell pairs are circular
cross-correlations. Each task holds one year's grid, so its memory use is bounded by the grid resolution.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from isotherm.climate.anomalies import CELL_COLUMNS, GRID_DEGREES, compute_yearly_grid
from isotherm.functions.geo import EARTH_RADIUS_KM
from isotherm.scratch import checkpoint
from isotherm.sources.dataset import city_temps

DISTANCE_BIN_KM = 500
# The variogram is a sum of exponential components with these ranges, plus one component for a global-scale gradient.
VARIOGRAM_RANGES_KM = (1, 500, 1_500, 4_000)
FIT_ITERATIONS = 2_000


def compute_yearly_global_mean(
    grid: DataFrame, grid_degrees: int = GRID_DEGREES
) -> DataFrame:
    """Compute yearly ``cells``, ``coverage``, mean ``anomaly`` and ``stderr`` from :func:`compute_yearly_grid` output.

    Cells are assumed to be uncorrelated at distances for which no pair was ever observed.
    """
    grouped_by_year = checkpoint(grid.select("year", *CELL_COLUMNS, "anomaly")).groupBy(
        "year"
    )

    def compute_pair_sums(cells: pa.Table) -> pa.Table:
        mask, anomalies = _to_grid_arrays(cells, grid_degrees)
        bin_indices = (
            (_cell_distances_km(grid_degrees) // DISTANCE_BIN_KM).astype(int).ravel()
        )
        operands = {
            "pairs": (mask, mask),
            "squares": (anomalies**2, mask),
            "products": (anomalies, anomalies),
        }
        sums = {
            name: np.bincount(bin_indices, _cross_correlate(*arrays).ravel())
            for name, arrays in operands.items()
        }
        return pa.table({"band": np.arange(len(sums["pairs"])), **sums})

    pair_sums = grouped_by_year.applyInArrow(
        compute_pair_sums, "band long, pairs double, squares double, products double"
    )
    bin_totals = sorted(
        pair_sums.groupBy("band").sum("pairs", "squares", "products").collect()
    )
    sills = _fit_variogram(*np.array(bin_totals).T) if bin_totals else None

    def estimate_global_mean(cells: pa.Table) -> pa.Table:
        mask, anomalies = _to_grid_arrays(cells, grid_degrees)
        area_weights = np.cos(_cell_latitudes(grid_degrees))[:, None] * np.ones_like(
            mask
        )
        area_weights /= area_weights.sum()
        coverage = (area_weights * mask).sum()
        error_weights = area_weights * mask / coverage - area_weights
        variance = -(
            _cross_correlate(error_weights, error_weights)
            * (_parts(_cell_distances_km(grid_degrees)) @ sills)
        ).sum()
        metrics = {
            "coverage": coverage,
            "anomaly": (area_weights * anomalies).sum() / coverage,
            "stderr": max(variance, 0) ** 0.5,
        }
        base_columns = {
            "year": cells["year"][:1],
            "cells": pa.array([len(cells)], pa.int32()),
        }
        return pa.table(
            base_columns | {name: [float(value)] for name, value in metrics.items()}
        )

    return grouped_by_year.applyInArrow(
        estimate_global_mean,
        "year int, cells int, coverage double, anomaly double, stderr double",
    )


def _cell_latitudes(grid_degrees: int) -> np.ndarray:
    return np.radians(np.arange(-90, 90, grid_degrees) + grid_degrees / 2)


def _to_grid_arrays(
    cells: pa.Table, grid_degrees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observation mask and anomalies as dense grids, with zeros for unobserved cells."""
    mask, anomalies = np.zeros((2, 180 // grid_degrees, 360 // grid_degrees))
    indices = (cells["cell_lat"].to_numpy() + 90) // grid_degrees, (
        cells["cell_lon"].to_numpy() + 180
    ) // grid_degrees
    mask[indices], anomalies[indices] = 1, cells["anomaly"].to_numpy()
    return mask, anomalies


def _cell_distances_km(grid_degrees: int) -> np.ndarray:
    """Return great-circle distances in kilometres, indexed by the two cell latitudes and their longitude offset."""
    lat1, lat2, delta_lon = np.ix_(
        _cell_latitudes(grid_degrees),
        _cell_latitudes(grid_degrees),
        np.radians(np.arange(0, 360, grid_degrees)),
    )
    haversine = (
        np.sin((lat1 - lat2) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin(delta_lon / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def _cross_correlate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the circular cross-correlation of two grids along longitude, indexed like :func:`_cell_distances_km`."""
    return np.fft.irfft(
        np.fft.rfft(left)[:, None] * np.fft.rfft(right).conj(), left.shape[1]
    )


def _parts(distance_km: np.ndarray) -> np.ndarray:
    exponential_components = [
        1 - np.exp(-distance_km / range_km) for range_km in VARIOGRAM_RANGES_KM
    ]
    return np.stack(
        [*exponential_components, 1 - np.cos(distance_km / EARTH_RADIUS_KM)], axis=-1
    )


def _fit_variogram(
    bin_indices: np.ndarray,
    pair_counts: np.ndarray,
    sum_squares: np.ndarray,
    sum_products: np.ndarray,
) -> np.ndarray:
    """Fit each component's sill by least squares, using multiplicative updates to keep the sills non-negative."""
    uncorrelated_semivariance = sum_squares[0] / pair_counts[0]
    semivariances = np.where(
        pair_counts > 0.5,
        (sum_squares - sum_products).clip(0) / pair_counts.clip(1),
        uncorrelated_semivariance,
    )
    components = _parts((bin_indices + 0.5) * DISTANCE_BIN_KM)
    sills = np.ones(components.shape[1])
    for _ in range(FIT_ITERATIONS):
        sills *= (semivariances @ components) / (components @ sills @ components).clip(
            1e-300
        )
    return sills


def global_anomaly_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly global anomaly and its standard error due to incomplete spatial coverage."""
    return compute_yearly_global_mean(compute_yearly_grid(city_temps(spark, data_dir)))
