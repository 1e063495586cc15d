"""Interpolate a complete monthly anomaly grid with per-cell uncertainty using simple kriging.

Sites are first aggregated into cell means. The remaining work is bounded by the grid size regardless of the
number of sites, and each year is processed as an independent group.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, radians, regr_intercept, regr_slope, sin

from isotherm.climate.anomalies import CELL_COLUMNS, compute_anomalies_with_cells
from isotherm.functions.geo import EARTH_RADIUS_KM
from isotherm.functions.periods import month_start
from isotherm.scratch import checkpoint
from isotherm.sources.dataset import city_temps

# Default outlier threshold in degrees. Larger monthly anomalies are treated as bad readings, e.g. in Fahrenheit.
PLAUSIBLE_ANOMALY = 12.0
BAND_KM = 500
# Grid search parameters for the covariance model: ranges, and shapes from exponential to Gaussian.
RANGES_KM = np.geomspace(200, 12_000, 60)
SHAPES = (1.0, 1.25, 1.5, 1.75, 2.0)
# Minimum fraction of the variance assigned to noise (the nugget). Keeps the kriging system well conditioned.
MIN_NOISE_SHARE = 0.02
# Variance floor, so unobserved latitudes are not modelled as far less variable than observed ones.
MIN_RELATIVE_VARIANCE = 0.2


@dataclass(frozen=True)
class LatitudeVariance:
    """Variance at the equator and poles relative to the mean variance. Weather varies more towards the poles."""

    equator: float = 1.0
    poles: float = 1.0

    def at(self, latitude: np.ndarray) -> np.ndarray:
        """Return the ratio of the standard deviation at ``latitude`` to the overall standard deviation."""
        variance = (
            self.equator
            + (self.poles - self.equator) * np.sin(np.radians(latitude)) ** 2
        )
        return np.sqrt(np.maximum(variance, MIN_RELATIVE_VARIANCE))


@dataclass(frozen=True)
class CovarianceModel:
    """Anomaly covariance with a constant ``worldwide`` term, a decaying ``regional`` term and local ``noise``.

    All three are variances of anomalies normalised by ``spread``. The model uses chordal distances, so every
    shape gives a valid covariance on the sphere.
    """

    worldwide: float
    regional: float
    noise: float
    range_km: float
    shape: float
    spread: LatitudeVariance = LatitudeVariance()

    def at(self, distance_km: np.ndarray | float) -> np.ndarray:
        """Return the covariance between two points ``distance_km`` apart, excluding noise."""
        return self.worldwide + self.regional * np.exp(
            -((distance_km / self.range_km) ** self.shape)
        )


class _Grid:
    """Global latitude-longitude grid with chordal distances between cell centres."""

    def __init__(self, degrees: int):
        self._degrees = degrees
        self.lat, self.lon = (
            corners.ravel() for corners in np.mgrid[-90:90:degrees, -180:180:degrees]
        )
        lat_rad = np.radians(self.lat + degrees / 2)
        lon_rad = np.radians(self.lon + degrees / 2)
        self._centres = np.column_stack(
            [
                np.cos(lat_rad) * np.cos(lon_rad),
                np.cos(lat_rad) * np.sin(lon_rad),
                np.sin(lat_rad),
            ]
        )

    def observations(self, cells: pd.DataFrame) -> pd.DataFrame:
        """Pivot a year of cell means to one row per month and one column per observed cell index."""
        row = (cells["cell_lat"] + 90) // self._degrees
        column = (cells["cell_lon"] + 180) // self._degrees
        indexed = cells.assign(cell=row * (360 // self._degrees) + column)
        return indexed.pivot(index="month_no", columns="cell", values="anomaly")

    def distances_km(self, cells: pd.Index) -> np.ndarray:
        """Return the chordal distance matrix from ``cells`` to all grid cells."""
        return EARTH_RADIUS_KM * np.sqrt(
            np.maximum(2 - 2 * self._centres[cells] @ self._centres.T, 0)
        )


def monthly_cell_means(
    readings: DataFrame, degrees: int, max_anomaly: float = PLAUSIBLE_ANOMALY
) -> DataFrame:
    """Return the mean ``anomaly`` per ``year``, ``month_no`` and cell, excluding implausible site values."""
    plausible = compute_anomalies_with_cells(readings, degrees).where(
        F.abs("anomaly") <= max_anomaly
    )
    return plausible.groupBy("year", "month_no", *CELL_COLUMNS).agg(
        avg("anomaly").alias("anomaly")
    )


def _group_by_year(cells: DataFrame) -> GroupedData:
    """Group by year with a fixed partition count, so AQE does not coalesce the small but CPU-heavy partitions."""
    return cells.repartition(
        cells.sparkSession.sparkContext.defaultParallelism, "year"
    ).groupBy("year")


def fit_covariance(cells: DataFrame, degrees: int) -> CovarianceModel:
    """Fit a covariance model to the mean products of same-month anomalies in each distance band."""
    latitude_variance = _fit_latitude_variance(cells, degrees)

    def compute_band_sums(year_cells: pd.DataFrame) -> pd.DataFrame:
        grid = _Grid(degrees)
        observed = grid.observations(year_cells)
        values = observed.fillna(0).to_numpy() / latitude_variance.at(
            grid.lat[observed.columns] + degrees / 2
        )
        is_observed = observed.notna().to_numpy(float)
        pair_counts = is_observed.T @ is_observed
        distance = grid.distances_km(observed.columns)[:, observed.columns]
        band = (1 + distance // BAND_KM).astype(int) * ~np.eye(
            len(distance), dtype=bool
        )
        sums = {
            "pairs": pair_counts,
            "distance": pair_counts * distance,
            "product": values.T @ values,
        }
        band_sums = {
            name: np.bincount(band.ravel(), matrix.ravel())
            for name, matrix in sums.items()
        }
        return pd.DataFrame(band_sums).reset_index(names="band")

    # Band 0 holds self-pairs. The Earth's diameter limits the result to 26 more bands.
    bands = (
        _group_by_year(cells)
        .applyInPandas(
            compute_band_sums, "band int, pairs double, distance double, product double"
        )
        .where(col("pairs") > 0)
        .groupBy("band")
        .agg(
            F.sum("pairs"),
            F.sum("distance") / F.sum("pairs"),
            F.sum("product") / F.sum("pairs"),
        )
        .collect()
    )
    _, pair_counts, distance, covariance = np.array(sorted(bands)).reshape(-1, 4).T
    model = _select_best_model(
        max(covariance[:1].sum(), 1e-12), distance[1:], covariance[1:], pair_counts[1:]
    )
    return replace(model, spread=latitude_variance)


def _fit_latitude_variance(cells: DataFrame, degrees: int) -> LatitudeVariance:
    anomaly_sq = col("anomaly") ** 2
    sin_lat_sq = sin(radians(col("cell_lat") + degrees / 2)) ** 2
    regression = cells.agg(
        avg(anomaly_sq),
        regr_intercept(anomaly_sq, sin_lat_sq),
        regr_slope(anomaly_sq, sin_lat_sq),
    )
    mean, intercept, slope = regression.first()
    return (
        LatitudeVariance(intercept / mean, (intercept + slope) / mean)
        if mean and slope
        else LatitudeVariance()
    )


def _select_best_model(
    variance: float,
    distance: np.ndarray,
    covariance: np.ndarray,
    pair_counts: np.ndarray,
) -> CovarianceModel:
    """Grid-search range and shape by weighted least squares. Short distances get the most weight, as in kriging."""
    weight = np.sqrt(pair_counts / np.maximum(distance, BAND_KM))

    def fit_candidate(range_km: float, shape: float) -> CovarianceModel:
        basis = np.column_stack(
            [np.ones_like(distance), np.exp(-((distance / range_km) ** shape))]
        )
        coefficients = np.maximum(
            np.linalg.lstsq(basis * weight[:, None], covariance * weight, rcond=None)[
                0
            ],
            0,
        )
        coefficients /= max(1, coefficients.sum() / (variance * (1 - MIN_NOISE_SHARE)))
        return CovarianceModel(
            *coefficients, variance - coefficients.sum(), range_km, shape
        )

    candidates = (
        fit_candidate(range_km, shape) for range_km, shape in product(RANGES_KM, SHAPES)
    )
    return min(
        candidates,
        key=lambda model: np.linalg.norm((model.at(distance) - covariance) * weight),
    )


def krige(cells: DataFrame, model: CovarianceModel, degrees: int) -> DataFrame:
    """Estimate every cell's ``anomaly`` and standard ``uncertainty`` for each month that has observations.

    ``observed_anomaly`` is the cell's observed mean, if any. Far from all observations, the estimate reverts
    to the ``worldwide`` component and the uncertainty approaches the natural variability of the anomalies.
    """

    def krige_year(year_cells: pd.DataFrame) -> pd.DataFrame:
        grid = _Grid(degrees)
        observed = grid.observations(year_cells)
        covariance = model.at(grid.distances_km(observed.columns))
        scale = model.spread.at(grid.lat + degrees / 2)
        anomalies, variances = [], []
        for values in observed.to_numpy() / scale[observed.columns]:
            is_observed = ~np.isnan(values)
            observed_covariance = covariance[
                np.ix_(is_observed, observed.columns[is_observed])
            ] + model.noise * np.eye(is_observed.sum())
            weights = np.linalg.inv(observed_covariance) @ covariance[is_observed]
            anomalies.append(scale * (values[is_observed] @ weights))
            variances.append(
                scale**2
                * (
                    model.at(0.0)
                    - np.einsum("ij,ij->j", weights, covariance[is_observed])
                )
            )
        return pd.DataFrame(
            {
                "month_no": np.repeat(observed.index, len(grid.lat)),
                "cell_lat": np.tile(grid.lat, len(observed)),
                "cell_lon": np.tile(grid.lon, len(observed)),
                "observed_anomaly": observed.reindex(columns=range(len(grid.lat)))
                .to_numpy()
                .ravel(),
                "anomaly": np.concatenate(anomalies),
                "uncertainty": np.sqrt(np.maximum(np.concatenate(variances), 0)),
            }
        )

    schema = "month_no int, cell_lat int, cell_lon int, observed_anomaly double, anomaly double, uncertainty double"
    estimates = _group_by_year(cells).applyInPandas(krige_year, schema)
    return estimates.select(
        month_start(col("month_no")).alias("month_start"), *estimates.columns[1:]
    )


def anomaly_field(
    readings: DataFrame, degrees: int = 10, max_anomaly: float = PLAUSIBLE_ANOMALY
) -> DataFrame:
    """Fit a covariance model to the readings' anomalies and interpolate them with :func:`krige`."""
    cells = checkpoint(monthly_cell_means(readings, degrees, max_anomaly))
    return krige(cells, fit_covariance(cells, degrees), degrees)


def kriged_anomaly_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a complete ten-degree anomaly grid for each month, with per-cell uncertainty."""
    return anomaly_field(city_temps(spark, data_dir))
