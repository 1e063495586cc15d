"""Tests for clustering, kriging and homogenisation on synthetic site networks with known ground truth."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    every,
    expr,
    spark_partition_id,
    when,
    xxhash64,
)

from isotherm.functions.geo import EARTH_RADIUS_KM
from isotherm.operators import components
from isotherm.operators.components import connected_components
from isotherm.operators.lookup import lookup
from isotherm.schema import CITY
from isotherm.sources.dataset import city_temps
from isotherm.spatial import sql
from isotherm.spatial.clusters import cluster_sites, site_clusters
from isotherm.spatial.homogenise import (
    adjust_readings,
    find_steps,
    homogenised_series,
    site_steps,
)
from isotherm.spatial.kriging import (
    krige,
    kriged_anomaly_field,
    fit_covariance,
    monthly_cell_means,
)
from isotherm.spatial.nearest import nearest_sites
from tests.builders import frame, make_monthly_readings, seasonal_cycle, make_site
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_dataset import write_dataset

DEGREES_PER_KM = 180 / math.pi / EARTH_RADIUS_KM


def make_site_rows_without_measurements(points) -> list[tuple]:
    return [
        (None, None, None, *make_site(f"s{n}", lat, (lon + 180) % 360 - 180))
        for n, (lat, lon) in enumerate(points)
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write dense site groups about one linkage distance apart across the antimeridian.

    The dataset also includes scattered sites near the North Pole and around the globe.
    """
    rng = np.random.default_rng(6)
    centres = [
        (row * 33 * DEGREES_PER_KM, 180 + column * 33 * DEGREES_PER_KM)
        for row in range(-2, 3)
        for column in range(-3, 3)
    ]
    points = [
        (
            lat + rng.normal(0, 1.8 * DEGREES_PER_KM),
            lon + rng.normal(0, 1.8 * DEGREES_PER_KM),
        )
        for lat, lon in centres
        for _ in range(30)
    ]
    points += zip(rng.uniform(88.5, 90, 120), rng.uniform(-180, 180, 120))
    points += zip(rng.uniform(-90, 90, 200), rng.uniform(-180, 180, 200))
    return write_dataset(
        tmp_path_factory.mktemp("crowded"),
        {"city_temps": make_site_rows_without_measurements(points)},
    )


def test_nearest_sites_match_brute_force_across_blocks(spark, crowded_dir):
    assert_matches_sql(
        nearest_sites(spark, crowded_dir), crowded_dir, sql.NEAREST_SITES
    )


def test_clusters_match_brute_force_in_dense_cells(spark, crowded_dir):
    assert_matches_sql(
        site_clusters(spark, crowded_dir), crowded_dir, sql.SITE_CLUSTERS
    )


@pytest.mark.parametrize(("gap_km", "clusters"), [(24.99, 1), (25.01, 2)])
def test_closest_interior_pair_determines_whether_clusters_merge(
    spark, gap_km, clusters
):
    def make_point(along: float, across: float) -> tuple[float, float]:
        return (5 + (across + along) / math.sqrt(2)) * DEGREES_PER_KM, (
            5 + (across - along) / math.sqrt(2)
        ) * DEGREES_PER_KM

    offsets_km = np.linspace(-2, 2, 41)
    points = [
        make_point(along, across) for along in offsets_km for across in (0, 25.05)
    ] + [make_point(0.3, gap_km)]
    clustered_df = cluster_sites(
        frame(spark, "city_temps", make_site_rows_without_measurements(points))
    )
    assert (
        clustered_df.select("cluster_lat", "cluster_lon").distinct().count() == clusters
    )


def test_connected_components_resolves_long_chains(spark):
    chains = np.split(np.random.default_rng(7).permutation(700) - 350, [600, 698])
    edges = [
        (int(src), int(dst)) for chain in chains for src, dst in zip(chain, chain[1:])
    ]
    expected = [
        (int(node), int(chain.min()))
        for chain in chains
        for node in chain
        if node != chain.min()
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "node long, other long")),
        expected,
    )


def test_giant_component_does_not_cause_partition_skew(spark, scaled_out, monkeypatch):
    max_partition_fractions = []

    def lookup_spy(*args, **kwargs):
        joined_df = lookup(*args, **kwargs)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        max_partition_fractions.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    monkeypatch.setattr(components, "lookup", lookup_spy)
    edges_df = spark.range(1, 4_000, numPartitions=8).selectExpr(
        "id AS node", "explode(array(id div 2000, 3999)) AS other"
    )
    assert_same_rows(
        connected_components(edges_df), [(node, 0) for node in range(1, 4_000)]
    )
    assert max(max_partition_fractions) < 0.5


def test_detects_step_that_predates_nearest_neighbour_series(spark, tmp_path):
    rng = np.random.default_rng(10)
    shared_signal = rng.normal(size=(2000, 13))

    def make_series(
        name: str, lat: float, first_year: int, step: float = 0.0
    ) -> list[tuple]:
        def simulate_temp(year: int, month: int) -> float:
            return (
                seasonal_cycle(month)
                + shared_signal[year, month]
                + rng.normal(0, 0.3)
                + step * (year >= 1915)
            )

        return make_monthly_readings(
            make_site(name, lat, 10 + rng.random()),
            range(first_year, 1960),
            simulate_temp,
        )

    rows = make_series("long", 50, 1880, step=3.0) + make_monthly_readings(
        make_site("short", 50, 10), [1950], max
    )
    rows += [row for i in range(12) for row in make_series(f"near {i}", 50, 1916)]
    rows += [row for i in range(4) for row in make_series(f"far {i}", 55, 1900)]
    frame(spark, "city_temps", rows).write.parquet(str(tmp_path / "city_temps.parquet"))
    [step] = site_steps(spark, str(tmp_path)).collect()
    assert (step.city, step.first_month, step.shift) == (
        "long",
        date(1915, 1, 1),
        pytest.approx(3, abs=0.2),
    )
    tested = {
        (row.city, row.dt.year): row.tested
        for row in homogenised_series(spark, str(tmp_path)).collect()
    }
    assert [
        tested[key] for key in (("long", 1890), ("long", 1910), ("short", 1950))
    ] == [False, True, False]


def test_homogenisation_removes_injected_steps_and_preserves_shared_climate_signal(
    spark,
):
    rng = np.random.default_rng(8)
    years = range(1940, 2000)
    shared_signal = {
        (year, month): seasonal_cycle(month)
        + rng.normal()
        + 0.02 * (year - 1940)
        + 1.5 * (year >= 1980)
        for year in years
        for month in range(1, 13)
    }
    injected_steps = {
        "s0": [((1970, 7), 2.0)],
        "s1": [((1955, 1), -1.5), ((1985, 3), 2.5)],
        "s2": [((1970, 7), -1.2)],
    }

    def make_series(name: str) -> list[tuple]:
        def simulate_temp(year: int, month: int) -> float | None:
            bias = -sum(
                shift
                for start, shift in injected_steps.get(name, [])
                if (year, month) < start
            )
            return rng.choice(
                [shared_signal[year, month] + bias + rng.normal(0, 0.3), None, -99.9],
                p=[0.96, 0.03, 0.01],
            )

        site_years = years if name in injected_steps else years[rng.integers(0, 12) :]
        return make_monthly_readings(
            make_site(name, 50 + rng.random(), 10 + rng.random()),
            site_years,
            simulate_temp,
        )

    rows = [row for i in range(14) for row in make_series(f"s{i}")]
    readings_df = frame(spark, "city_temps", [*rows, (None, 5.0, None, *rows[0][3:])])
    steps_df = find_steps(readings_df)
    detected = {row.site.city: row.steps for row in steps_df.collect() if row.steps}
    assert detected.keys() == injected_steps.keys()
    for name, expected in injected_steps.items():
        assert [step.month_no for step in detected[name]] == pytest.approx(
            [y * 12 + m - 1 for (y, m), _ in expected], abs=2
        )
        assert [step.shift for step in detected[name]] == pytest.approx(
            [shift for _, shift in expected], abs=0.15
        )

    adjusted_df = adjust_readings(readings_df, steps_df)
    adjustments = {(row.city, row.dt): row.adjustment for row in adjusted_df.collect()}
    assert [
        adjustments["s1", date(year, 1, 1)] for year in (1950, 1970, 1990)
    ] == pytest.approx([1, 2.5, 0], abs=0.2)
    assert adjustments["s0", None] == adjustments["s5", date(1960, 1, 1)] == 0


def test_detects_many_closely_spaced_steps(spark):
    rng = np.random.default_rng(9)
    years = range(1920, 2000)

    def make_series(name: str, shift: float) -> list[tuple]:
        site = make_site(name, 50 + rng.random(), 10 + rng.random())
        return make_monthly_readings(
            site,
            years,
            lambda year, month: seasonal_cycle(month)
            + shift * (year // 5 % 2)
            + rng.normal(0, 0.3),
        )

    rows = make_series("restless", 2.0) + [
        row for i in range(6) for row in make_series(f"s{i}", 0.0)
    ]
    (detected,) = (
        find_steps(frame(spark, "city_temps", rows)).where("size(steps) > 0").collect()
    )
    assert [step.month_no for step in detected.steps] == pytest.approx(
        [year * 12 for year in years[5::5]], abs=2
    )
    assert [step.shift for step in detected.steps] == pytest.approx(
        [2, -2] * 7 + [2], abs=0.25
    )


def test_homogenisation_preserves_all_readings(spark, data_dir):
    adjusted_df = homogenised_series(spark, data_dir)
    assert_same_rows(adjusted_df.select(*CITY.columns), city_temps(spark, data_dir))
    assert adjusted_df.where(
        "NOT adjusted_temp <=> avg_temp + adjustment OR NOT abs(adjustment) < 30"
    ).isEmpty()


def test_kriging_predicts_held_out_cells_within_reported_uncertainty(spark, sample_dir):
    cells_df = monthly_cell_means(city_temps(spark, sample_dir), 10).where(
        "year >= 1950"
    )
    is_held_out = xxhash64("cell_lat", "cell_lon") > 2**62
    model = fit_covariance(cells_df.where(~is_held_out), 10)
    month_no = expr("year(month_start) * 12 + month(month_start) - 1")
    predictions_df = krige(cells_df.where(~is_held_out), model, 10).withColumn(
        "month_no", month_no
    )
    held_out_df = cells_df.where(is_held_out).withColumnRenamed("anomaly", "truth")
    eval_pdf = held_out_df.join(
        predictions_df, ["month_no", "cell_lat", "cell_lon"]
    ).toPandas()
    error = eval_pdf["anomaly"] - eval_pdf["truth"]
    assert (
        len(eval_pdf) == held_out_df.count() > 1000
        and eval_pdf["observed_anomaly"].isna().all()
    )
    assert error.abs().mean() < 0.75 * eval_pdf["truth"].abs().mean()
    assert (
        0.9
        < np.mean(error.abs() < 2 * np.sqrt(eval_pdf["uncertainty"] ** 2 + model.noise))
        < 0.995
    )


def test_fit_covariance_recovers_known_parameters(spark):
    rng = np.random.default_rng(9)
    lat, lon = (axis.ravel() for axis in np.mgrid[-60:60:10, -180:180:20])
    phi = np.radians(lat + 5)
    lam = np.radians(lon + 5)
    centres = EARTH_RADIUS_KM * np.column_stack(
        [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)]
    )
    distances = np.linalg.norm(centres[:, None] - centres, axis=2)
    covariance = 0.2 + np.exp(-((distances / 3000) ** 1.5)) + 0.3 * np.eye(len(lat))
    monthly_anomalies = rng.multivariate_normal(np.zeros(len(lat)), covariance, 480)
    rows = [
        (month_no // 12, month_no, *cell)
        for month_no, anomalies in enumerate(monthly_anomalies)
        for cell in zip(lat.tolist(), lon.tolist(), anomalies.tolist())
    ]
    cells_df = spark.createDataFrame(
        rows, "year int, month_no int, cell_lat int, cell_lon int, anomaly double"
    )
    model = fit_covariance(cells_df, 10)
    assert model.range_km == pytest.approx(3000, rel=0.15)
    assert (model.worldwide, model.regional, model.noise) == pytest.approx(
        (0.2, 1.0, 0.3), abs=0.1
    )


def test_kriging_covers_full_grid_each_month_with_lower_uncertainty_where_observed(
    spark, odd_dir, empty_dir
):
    is_observed = col("observed_anomaly").isNotNull()
    monthly_checks_df = (
        kriged_anomaly_field(spark, odd_dir)
        .groupBy("month_start")
        .agg(
            count_distinct("cell_lat", "cell_lon") == 648,
            every((F.abs("anomaly") < 50) & col("uncertainty").between(0, 50)),
            F.min(when(is_observed, col("uncertainty"))) <= avg("uncertainty") + 1e-12,
        )
    )
    assert {tuple(row[1:]) for row in monthly_checks_df.collect()} == {
        (True, True, True)
    }
    assert kriged_anomaly_field(spark, empty_dir).isEmpty()
