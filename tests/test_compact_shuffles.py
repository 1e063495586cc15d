"""Tests that the compact shuffle encodings for series and records are lossless."""

from datetime import date

import numpy as np
import pytest

from isotherm.functions.decimals import (
    compress_rows,
    decompress_rows,
    quantise_with_residuals,
)
from isotherm.operators import month_totals
from isotherm.operators.series import calendar_month_statistic, build_year_rows
from isotherm.schema import SITE_COLUMNS
from tests.builders import frame
from tests.comparison import physical_plan
from tests.conftest import configured


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_quantisation_and_compression_round_trip_is_lossless(precision):
    rng = np.random.default_rng(1)
    edge_cases = [
        0,
        0.0005,
        32.767,
        32.768,
        -32.769,
        6.068000000000001,
        1e30,
        1e-30,
        np.inf,
        -np.inf,
        np.nan,
    ]
    values = np.concatenate(
        [edge_cases, rng.normal(0, 20, 5_000), rng.normal(0, 20, 5_000).round(3)]
    ).astype(precision)
    rows = np.zeros(len(values), [("ticks", "<i2"), ("rest", precision)])
    rows["ticks"], rows["rest"] = quantise_with_residuals(values, 1_000)
    restored = decompress_rows(compress_rows(rows), rows.dtype)
    np.testing.assert_array_equal(
        (restored["ticks"] / 1_000).astype(precision) + restored["rest"], values
    )


def test_range_partitioned_year_rows_match_default_for_unordered_input(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    # These sites and invalid temperatures are synthetic.
    sites = [
        ("a", "x", "1.00N", "2.00E"),
        ("a", "x", None, "2.00E"),
        ("a", "x", "", "2.00E"),
        ("é ", "", None, None),
    ]
    temps = [
        None,
        float("nan"),
        float("inf"),
        -99.9,
        1e300,
        1e-300,
        0.0,
        12.345,
        -3.2,
        1 / 3,
    ]
    dates = [
        date(year, month, 15)
        for year in (1, 1780, 1781, 2020, 9999)
        for month in range(1, 13)
    ]
    reading_keys = [
        (dt, site)
        for dt in [*dates, None]
        for site in sites
        for _ in range(rng.integers(3))
    ]
    rows = [
        (dt, temps[rng.integers(len(temps))], None, *site) for dt, site in reading_keys
    ]
    rows += [(date(1900, 5, 1 + i % 28), i / 4, None, *sites[0]) for i in range(500)]
    readings_df = frame(
        spark, "city_temps", [rows[i] for i in rng.permutation(len(rows))]
    )

    monkeypatch.setattr(month_totals, "ROWS_AT_ONCE", 40)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "15"}):
        partitioned_df = build_year_rows(readings_df, SITE_COLUMNS, ranges=3)
        assert (
            partitioned_df.dtypes == build_year_rows(readings_df, SITE_COLUMNS).dtypes
        )
        assert (
            partitioned_df.sort(*SITE_COLUMNS, "year").collect()
            == build_year_rows(readings_df, SITE_COLUMNS)
            .sort(*SITE_COLUMNS, "year")
            .collect()
        )

    month_stats_df = partitioned_df.withColumn(
        "usual", calendar_month_statistic(SITE_COLUMNS)
    ).sort(*SITE_COLUMNS)
    assert (
        physical_plan(month_stats_df).count("Exchange")
        == physical_plan(readings_df).count("Exchange") + 1
    )
