"""Tests for step change detection partitioned by region."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, rand

from isotherm.operators import neighbours
from isotherm.spatial import homogenise
from tests.comparison import assert_same_rows
from tests.shuffles import READING_COUNT, SITES, measure_shuffle_bytes, create_archive


def test_site_steps_stays_within_shuffle_budget(spark, tmp_path, scaled_out):
    create_archive(spark, tmp_path)

    def run_query() -> None:
        (step,) = (
            homogenise.site_steps(spark, str(tmp_path))
            .filter("abs(shift) > 1")
            .collect()
        )
        assert (step.city, step.first_month.year, step.shift) == (
            SITES[0][0],
            1970,
            pytest.approx(3, abs=0.15),
        )

    assert measure_shuffle_bytes(spark, run_query) < 65 * READING_COUNT


def test_region_boundaries_do_not_affect_detected_steps(spark, tmp_path, monkeypatch):
    create_archive(spark, tmp_path)
    expected = homogenise.site_steps(spark, str(tmp_path)).collect()
    monkeypatch.setattr(
        homogenise,
        "regions",
        lambda sites, _: sites.select("site", col("site").alias("region")),
    )
    assert_same_rows(homogenise.site_steps(spark, str(tmp_path)), expected, tolerance=0)


def test_colocated_sites_do_not_skew_region_sizes(spark):
    sites_df = spark.range(20_000).select(
        col("id").alias("site"), lit([0.6, 0.8, 0.0]).alias("position")
    )
    region_sizes = [
        row["count"]
        for row in neighbours.regions(sites_df, 200).groupBy("region").count().collect()
    ]
    assert sum(region_sizes) == 20_000 and max(region_sizes) < 400


def test_find_steps_stays_within_shuffle_budget_across_all_passes(spark, tmp_path):
    rounded_df = create_archive(spark, tmp_path).withColumn(
        "avg_temp", F.round("avg_temp", 3)
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: homogenise.find_steps(rounded_df).collect()
        )
        < 15 * READING_COUNT
    )


def test_neighbours_within_a_block_are_not_shuffled(spark):
    position = array(rand(1), rand(1_000)).cast("array<double>").alias("position")
    sites_df = spark.range(10_000).select(col("id").alias("site"), position)
    pair_count = 10_000 * 20

    def run_query() -> None:
        assert neighbours.nearest_neighbours(sites_df, 20).count() == pair_count

    assert measure_shuffle_bytes(spark, run_query) < 15 * pair_count
