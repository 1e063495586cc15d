"""Tests for alias resolution, data repair and seasonal bias. All injected errors are synthetic."""

import math
import random
from datetime import date

import pytest

from isotherm.quality.aliases import find_aliases
from isotherm.quality.cleaning import clean_readings, summarise_cleaning_effect
from isotherm.quality.coverage import estimate_season_bias
from isotherm.quality.revisions import summarise_revisions
from tests.builders import (
    ALDER,
    frame,
    make_message,
    make_monthly_readings,
    seasonal_cycle,
)
from tests.comparison import assert_same_rows


def test_malformed_site_is_aliased_only_when_match_is_unambiguous(spark):
    same_name_site = ("Alder", "Norland", "50.00N", "9.00E")
    aliases = {
        ("ALDER ", "norland", "48.0N", "11.00E"): (ALDER, "respelled"),
        ("", "Norland", "50.00N", "9.00E"): (same_name_site, "name_missing"),
        ("Alder", "Norland", "50.00N", None): (same_name_site, "coordinates_spoiled"),
    }
    colocated_site = ("Elm", *ALDER[1:])
    incomplete_site = ("", "Norland", "50.00N", "")
    ambiguous_sites = [("Alder", "Norland", None, ""), ("", *ALDER[1:])]
    sites = [
        ALDER,
        ALDER,
        same_name_site,
        *aliases,
        colocated_site,
        incomplete_site,
        *ambiguous_sites,
    ]
    readings_df = frame(
        spark, "city_temps", [(None, None, None, *site) for site in sites]
    )
    assert_same_rows(
        find_aliases(readings_df),
        [
            (*site, *canonical, reason, 1)
            for site, (canonical, reason) in aliases.items()
        ],
    )


def test_cleaning_repairs_or_removes_only_injected_errors(spark):
    rng = random.Random(3)
    true_temps = {
        row[0]: row[1]
        for row in make_monthly_readings(
            ALDER, range(1950, 1990), lambda _, m: 15 + seasonal_cycle(m) + rng.random()
        )
    }
    fahrenheit_date = date(1960, 7, 1)
    sign_flip_date = date(1961, 7, 1)
    stuck_start = date(1970, 11, 1)
    injected_errors = {
        fahrenheit_date: (
            true_temps[fahrenheit_date] * 1.8 + 32,
            true_temps[fahrenheit_date],
            "fahrenheit",
        ),
        sign_flip_date: (
            -true_temps[sign_flip_date],
            true_temps[sign_flip_date],
            "flipped_sign",
        ),
        date(1962, 7, 1): (-99.9, None, "impossible"),
        date(1963, 7, 1): (math.nan, None, "impossible"),
        date(1964, 7, 1): (3.0, None, "unexplained"),
        **{
            dt: (true_temps[stuck_start], None, "stuck")
            for dt in true_temps
            if stuck_start < dt <= date(1971, 3, 1)
        },
    }
    cases = {
        dt: (temp, temp, None) for dt, temp in true_temps.items()
    } | injected_errors
    # The city is also misspelled in the year of the Fahrenheit reading; that series alone is too short to detect outliers.
    rows = [
        (dt, raw, 0.5, "ALDER" if dt.year == 1960 else "Alder", *ALDER[1:])
        for dt, (raw, _, _) in cases.items()
    ]

    cleaned_df = clean_readings(frame(spark, "city_temps", rows))
    assert_same_rows(
        cleaned_df,
        [(dt, temp, 0.5, *ALDER, raw, flag) for dt, (raw, temp, flag) in cases.items()],
    )
    (summary,) = summarise_cleaning_effect(cleaned_df).collect()
    assert (
        summary.readings,
        summary.repaired,
        summary.removed,
        summary.raw_mintemp,
    ) == (480, 2, 7, -99.9)
    assert 5 < summary.mintemp < summary.maxtemp < 26


def test_season_bias_corrects_summer_only_year_to_annual_mean(spark):
    full_year_rows = make_monthly_readings(
        ALDER, range(1950, 1960), lambda _, month: 8 + seasonal_cycle(month)
    )
    summer_rows = make_monthly_readings(
        ALDER,
        [1960],
        lambda _, month: 8 + seasonal_cycle(month) if month == 7 else None,
    )
    (bias_row,) = estimate_season_bias(
        frame(spark, "city_temps", full_year_rows + summer_rows), "city"
    ).collect()
    assert tuple(bias_row) == pytest.approx(("Alder", 1960, 1, 18, 10, 8))


def test_same_name_sites_in_opposite_hemispheres_use_separate_seasonal_cycles(spark):
    southern_site = ("Alder", "Sudland", "48.00S", "11.00E")
    northern_rows = make_monthly_readings(
        ALDER,
        range(1950, 1962),
        lambda y, m: 10 + seasonal_cycle(m) if y < 1960 or m in (6, 7, 8) else None,
    )
    southern_rows = make_monthly_readings(
        southern_site,
        [*range(1950, 1960), 1961],
        lambda _, month: 10 - seasonal_cycle(month),
    )
    bias_df = estimate_season_bias(
        frame(spark, "city_temps", northern_rows + southern_rows), "city"
    )
    assert_same_rows(
        bias_df,
        [("Alder", 1960, 3, 19.11, 9.11, 10), ("Alder", 1961, 3, 11.82, 1.82, 10)],
        0.005,
    )


@pytest.mark.parametrize(("plan", "scans"), [("spark", 2), ("scaled_out", 3)])
def test_cleaning_scans_archive_at_most_three_times(spark, request, plan, scans):
    request.getfixturevalue(plan)
    rows = make_monthly_readings(ALDER, range(1950, 1980), max)
    rows_read = spark.sparkContext.accumulator(0)
    rows += make_monthly_readings(("ALDER", *ALDER[1:]), [1980], max)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    archive_df = frame(spark, "city_temps", rows)
    summarise_cleaning_effect(
        clean_readings(archive_df.mapInArrow(count_rows, archive_df.schema))
    ).collect()
    assert rows_read.value == scans * len(rows)


def test_revision_summary_compares_initial_and_latest_versions(spark):
    january, february, march, april = (date(2020, month, 1) for month in range(1, 5))
    messages = [
        make_message(3, 10, "revised", january, 4.5),
        *[make_message(1, 0, "new", january, 5.0)] * 2,
        make_message(2, 4, "revised", january, 9.0),
        make_message(4, 1, "new", february, 6.0),
        make_message(5, 21, "withdrawn", february, None),
        make_message(6, 2, "new", march, 7.0),
        make_message(7, 3, "revised", april, 8.0),
    ]
    summary_df = summarise_revisions(frame(spark, "city_feed", messages))
    assert_same_rows(summary_df, [("Norland", 2020, 3, 1, 1, -0.5, 0.5, 15.0)])
