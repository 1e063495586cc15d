"""Tests for the coverage error of the global mean, using synthetic fields with a known true mean."""

import numpy as np
import pandas as pd
import pytest

from isotherm.climate.coverage_error import (
    global_anomaly_uncertainty,
    compute_yearly_global_mean,
)
from isotherm.climate.sql import YEARLY_GLOBAL_MEAN
from tests.comparison import assert_matches_sql

DEGREES = 10
LAT, LON = (
    axis.ravel() for axis in np.mgrid[-90:90:DEGREES, -180:180:DEGREES].astype(np.int32)
)
PHI = np.radians(LAT + DEGREES / 2)
LAMBDA = np.radians(LON + DEGREES / 2)
POINTS = np.stack(
    [np.cos(PHI) * np.cos(LAMBDA), np.cos(PHI) * np.sin(LAMBDA), np.sin(PHI)], axis=1
)


def compute_estimates(
    spark, fields: list[np.ndarray], masks: list[np.ndarray]
) -> pd.DataFrame:
    """Return one global mean estimate per field, with the actual ``error`` caused by its coverage mask."""
    yearly_grids = [
        pd.DataFrame(
            {"year": np.int32(year), "cell_lat": LAT, "cell_lon": LON, "anomaly": field}
        )[mask]
        for year, (field, mask) in enumerate(zip(fields, masks))
    ]
    grid_df = spark.createDataFrame(
        pd.concat(yearly_grids), "year int, cell_lat int, cell_lon int, anomaly double"
    )
    estimates = (
        compute_yearly_global_mean(grid_df, DEGREES).toPandas().sort_values("year")
    )
    return estimates.assign(
        error=estimates["anomaly"] - np.average(fields, axis=1, weights=np.cos(PHI))
    )


def test_standard_error_matches_actual_error_for_each_mask(spark):
    rng = np.random.default_rng(11)

    def generate_random_field() -> np.ndarray:
        wave_vectors = rng.normal(size=(3, 60)) * rng.choice([1, 3, 8], 60)
        return rng.normal() + 0.2 * np.cos(
            POINTS @ wave_vectors + rng.uniform(0, 2 * np.pi, 60)
        ).sum(axis=1)

    masks = [
        LAT < 90,
        LAT == 70,
        LAT >= 0,
        (LAT > 20) & (abs(LON) < 40),
        rng.random(len(LAT)) < 0.1,
    ]
    estimates = compute_estimates(
        spark, [generate_random_field() for _ in range(200)], masks * 40
    )
    full_coverage, *partial_coverage = (
        estimates.iloc[start :: len(masks)] for start in range(len(masks))
    )
    assert full_coverage[["stderr", "error"]].abs().max().max() < 1e-9
    for mask_estimates in partial_coverage:
        assert np.sqrt(
            ((mask_estimates["error"] / mask_estimates["stderr"]) ** 2).mean()
        ) == pytest.approx(1, abs=0.35)


def test_standard_error_is_large_when_only_uniform_arctic_band_is_covered(spark):
    [estimate] = compute_estimates(spark, [3 * np.sin(PHI)], [LAT == 70]).itertuples()
    assert estimate.error / 2 < estimate.stderr < 2 * estimate.error


def test_mean_and_coverage_match_reference_sql(spark, data_dir):
    yearly_df = global_anomaly_uncertainty(spark, data_dir)
    assert_matches_sql(
        yearly_df.where("stderr BETWEEN 0 AND 1e300").drop("stderr"),
        data_dir,
        YEARLY_GLOBAL_MEAN,
    )
