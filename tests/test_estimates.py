"""Tests comparing sketch estimates and stratified samples with exact results."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, least, length, lit

from isotherm.operators.sql import CENTURY, VALID_READING_FILTER, SITE_COLUMNS, YEAR
from isotherm.sources.dataset import city_temps
from isotherm.summaries.distributions import ESTIMATED_FRACTIONS, approx_city_quantiles
from isotherm.summaries.network_size import (
    approx_reporting_sites,
    estimate_reporting_sites,
    yearly_site_sketches,
)
from isotherm.summaries.sampling import sample_by_stratum, stratified_reading_sample
from tests.builders import frame
from tests.comparison import assert_same_rows, fetch_rows


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = "SELECT city, list(avg_temp ORDER BY avg_temp) FROM city_temps WHERE isfinite(avg_temp) GROUP BY city"
    temps_by_city = dict(fetch_rows(data_dir, query))
    estimates = approx_city_quantiles(spark, data_dir).collect()
    assert {row.city: row.readings for row in estimates} == {
        city: len(temps) for city, temps in temps_by_city.items()
    }
    for row in estimates:
        assert list(row[2:]) == sorted(row[2:])
        for column, fraction in ESTIMATED_FRACTIONS.items():
            ranks = 1 + np.flatnonzero(np.array(temps_by_city[row.city]) == row[column])
            assert (
                np.abs(ranks - fraction * row.readings).min()
                <= 0.002 * row.readings + 1
            )


def test_approx_site_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    query = " UNION ALL ".join(
        f"""SELECT '{grain}', {period}, count(*), count(DISTINCT row({SITE_COLUMNS}))
        FROM city_temps WHERE {VALID_READING_FILTER} GROUP BY ALL HAVING count(*) > 0"""
        for grain, period in {
            "year": YEAR,
            "century": CENTURY,
            "whole_period": "NULL",
        }.items()
    )
    exact_counts = {row[:3]: row[3] for row in fetch_rows(data_dir, query)}
    estimates = {
        row[:3]: row.sites for row in approx_reporting_sites(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.02)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    readings_df = spark.range(300_000).selectExpr(
        "explode(array(DATE'1999-01-01', if(id < 100000, DATE'2000-01-01', NULL))) AS dt",
        "1D AS avg_temp",
        "string(id) AS city",
        "'X' AS country",
        "'1N' AS latitude",
        "'1E' AS longitude",
    )
    sketches_df = yearly_site_sketches(readings_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000
    estimates = {
        row.period: row.sites for row in estimate_reporting_sites(sketches_df).collect()
    }
    assert estimates == pytest.approx(
        {1999: 3e5, 2000: 1e5, 20: 3e5, 21: 1e5, None: 3e5}, rel=0.03
    )


def test_sample_is_representative_subset_of_each_stratum(spark, data_dir):
    population = defaultdict(list)
    samples = defaultdict(list)
    columns = f"country, {CENTURY}, city, latitude, longitude, dt, avg_temp"
    for row in fetch_rows(
        data_dir, f"SELECT {columns} FROM city_temps WHERE {VALID_READING_FILTER}"
    ):
        population[row[:2]].append(row)
    for row in stratified_reading_sample(spark, data_dir).collect():
        samples[row[:2]].append(row)
    assert samples.keys() == population.keys()

    out_of_tolerance_count = 0
    for stratum, rows in population.items():
        sample_size = min(len(rows), 200)
        temps = [row[-1] for row in rows]
        assert [row[7:] for row in samples[stratum]] == [
            (len(rows), len(rows) / sample_size)
        ] * sample_size
        assert Counter(row[:7] for row in samples[stratum]) <= Counter(rows)
        error = abs(
            np.mean([row.avg_temp for row in samples[stratum]]) - np.mean(temps)
        )
        out_of_tolerance_count += (
            error > 3 * np.std(temps) / np.sqrt(sample_size) + 1e-9
        )
    assert out_of_tolerance_count <= max(1, 0.02 * len(population))


def test_sample_depends_on_seed_but_not_on_partitioning_or_row_order(spark, odd_dir):
    readings_df = city_temps(spark, odd_dir)
    sample_df = sample_by_stratum(readings_df)
    assert_same_rows(
        sample_df,
        sample_by_stratum(
            readings_df.repartition(5).sortWithinPartitions(desc("avg_temp"))
        ),
    )
    assert (
        sample_df.exceptAll(sample_by_stratum(readings_df, seed=43)).count()
        > sample_df.count() / 3
    )


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    temps = [1.0] * 300 + [2.0] * 100 + [100.0 + i for i in range(600)]
    rows = [
        (date(2000, 1, 1), temp, None, "A", str(country), None, None)
        for country in range(60)
        for temp in temps
    ]
    sample_df = sample_by_stratum(frame(spark, "city_temps", rows), size=50)
    proportions = {
        row[0]: row[1] / 3000
        for row in sample_df.groupBy(least("avg_temp", lit(3.0))).count().collect()
    }
    assert proportions == pytest.approx({1.0: 0.3, 2.0: 0.1, 3.0: 0.6}, abs=0.03)
