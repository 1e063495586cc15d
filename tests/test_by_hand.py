"""Edge case tests for each job against hand-calculated results: thresholds, ties and year boundaries."""

import math
from datetime import date

import pytest

from isotherm.climate import anomalies, records, trends
from isotherm.quality import coverage
from isotherm.schema import CITY, SITE_COLUMNS
from isotherm.summaries import extremes, periods
from tests.builders import ALDER, BIRCH, frame, make_monthly_readings, make_site
from tests.comparison import assert_same_rows


@pytest.fixture
def readings(spark):
    return lambda *groups: frame(
        spark, "city_temps", [row for group in groups for row in group]
    )


def make_january_readings(site: tuple, temps_by_year: dict[int, float]) -> list[tuple]:
    return [
        (date(year, 1, 1), temp, None, *site) for year, temp in temps_by_year.items()
    ]


def make_consecutive_readings(
    year: int, month: int, temps: list, site: tuple = ALDER
) -> list[tuple]:
    month_indices = range(year * 12 + month - 1, year * 12 + month - 1 + len(temps))
    return [
        (date(index // 12, index % 12 + 1, 1), temp, None, *site)
        for index, temp in zip(month_indices, temps)
    ]


def make_anomaly_readings(site: tuple, anomaly: float) -> list[tuple]:
    """Build January readings with a normal of zero and the given anomaly in 2000."""
    return make_january_readings(
        site, dict.fromkeys(range(1961, 1976), 0.0) | {2000: anomaly}
    )


def test_normal_requires_fifteen_years_in_baseline_period(readings):
    alder_rows = make_january_readings(
        ALDER, {year: year - 1976.0 for year in range(1976, 1992)}
    )
    df = readings(
        alder_rows, make_january_readings(BIRCH, dict.fromkeys(range(1960, 1975), 1.0))
    )
    assert_same_rows(
        anomalies.compute_monthly_normals(df),
        [(*ALDER, 1961, 1, 15, 7.0, math.sqrt(20), 14.0, 0.0)],
    )
    outside_baseline_df = anomalies.compute_monthly_anomalies(df).filter(
        "year(month_start) IN (1960, 1991)"
    )
    assert_same_rows(
        outside_baseline_df.select("city", "normal_temp", "anomaly"),
        [("Alder", 7.0, 8.0), ("Birch", None, None)],
    )


def test_grid_cells_are_weighted_by_area_not_site_count(readings):
    anomaly_by_site = {
        make_site("a", 0, 180): 1.0,
        make_site("b", 4.9, -176): 3.0,
        make_site("c", -60, 0): 10.0,
    }
    df = readings(
        *(
            make_anomaly_readings(site, anomaly)
            for site, anomaly in anomaly_by_site.items()
        )
    )
    expected_cells = [(0, -180, 2000, 2, 2, 2.0), (-60, 0, 2000, 1, 1, 10.0)]
    assert_same_rows(
        anomalies.compute_yearly_grid(df).filter("year = 2000"), expected_cells
    )
    north_weight = math.cos(math.radians(2.5))
    south_weight = math.cos(math.radians(57.5))
    zones_df = (
        anomalies.compute_zonal_series(df)
        .filter("year(month_start) = 2000")
        .select("zone", "anomaly")
    )
    assert_same_rows(
        zones_df,
        [
            ("north", 2.0),
            ("south", 10.0),
            (
                "globe",
                (2 * north_weight + 10 * south_weight) / (north_weight + south_weight),
            ),
        ],
    )


def test_histogram_bins_include_lower_edge_and_clamp_out_of_range_values(readings):
    df = readings(
        *(
            make_anomaly_readings(make_site(str(value), 0, 0), value)
            for value in (-50, -0.1, 0.5, 0.9, 10)
        )
    )
    bins_df = (
        anomalies.compute_decade_histogram(df)
        .filter("decade = 2000")
        .select("bin_no", "share")
    )
    assert_same_rows(bins_df, [(-20, 0.2), (-1, 0.2), (1, 0.4), (19, 0.2)])


def test_record_months_require_thirty_prior_years_and_exclude_ties(readings):
    temps = dict.fromkeys(range(1900, 1929), 0.0) | {
        1929: 5.0,
        1930: 5.0,
        1931: 6.0,
        1932: -1.0,
    }
    expected = [
        ("Norland", 1930, 1, 0, 0),
        ("Norland", 1931, 1, 1, 0),
        ("Norland", 1932, 1, 0, 1),
    ]
    assert_same_rows(
        records.count_record_months(readings(make_january_readings(ALDER, temps))),
        expected,
    )


def test_warm_spell_spans_year_boundary_but_ends_at_gap_or_normal_month(readings):
    baseline_rows = make_monthly_readings(ALDER, range(1961, 1976), lambda *_: 0.0)
    df = readings(
        baseline_rows, make_consecutive_readings(1999, 11, [1, 3, 2, 0, 1, 1, None, 1])
    )
    assert_same_rows(
        records.find_warm_spells(df),
        [(*ALDER, date(1999, 11, 1), date(2000, 1, 1), 3, 3.0)],
    )


def test_trends_use_complete_years_and_theil_sen_is_robust_to_outliers(readings):
    temps = {2000: 0.0, 2001: 1.0, 2002: 2.0, 2003: 3.0, 2004: -6.0}
    df = readings(
        make_monthly_readings(ALDER, temps, lambda year, _: temps[year]),
        make_consecutive_readings(2005, 1, [50] * 11),
    )
    assert_same_rows(
        trends.fit_least_squares_trend(df, ["city"], 5),
        [("Alder", 5, 2000, 2004, -100, 200 / 3**0.5)],
    )
    assert_same_rows(
        trends.fit_theil_sen_trend(df, ["city"], 5), [("Alder", 5, 100.0, 6, 4, 0.2)]
    )
    assert trends.fit_least_squares_trend(df, ["city"], 6).isEmpty()


def test_year_2000_starts_new_century_and_decade_but_not_new_season(readings):
    df = readings(
        make_consecutive_readings(1999, 11, [1, 3, 8]),
        make_january_readings(ALDER, {2020: 4}),
        [(None, 9.0, None, *ALDER)],
    )
    seasons_df = periods.season_statistics(df, "city").select(
        "season_year", "months", "avgtemp"
    )
    assert_same_rows(seasons_df, [(1999, 1, 1.0), (2000, 2, 5.5), (2020, 1, 4.0)])
    assert_same_rows(
        periods.century_changes(df, "city"),
        [("Alder", 2, None, None, 2.0, 6.0, None, None, 4.0)],
    )
    decades_df = periods.decade_changes(df, "city").select("decade", "avg_change")
    assert_same_rows(decades_df, [(1990, None), (2000, 6.0), (2020, None)])
    rollup_df = (
        periods.summarise_all_grains(df, "city")
        .filter("year IS NULL")
        .select("century", "readings", "avgtemp")
    )
    assert_same_rows(rollup_df, [(20, 2, 2.0), (21, 2, 6.0), (None, 5, 5.0)])


def test_weighted_mean_uses_only_positive_uncertainties(readings):
    measurements = [(0.0, 0.5), (10.0, 1.0), (20.0, 0.0), (30.0, None)]
    df = readings(
        [
            (date(2000, 1, 1), temp, uncertainty, *ALDER)
            for temp, uncertainty in measurements
        ]
    )
    assert_same_rows(
        periods.weighted_year_means(df, "city"),
        [("Alder", 2000, 4, 15.0, 2, 2.0, 1 / math.sqrt(5))],
    )


def test_moving_average_window_is_not_extended_by_missing_months(readings):
    df = readings(make_consecutive_readings(2000, 1, [*range(1, 14), None, 15]))
    means_df = (
        periods.moving_averages(df, "city", 13)
        .filter("avgtemp >= 11")
        .select("avg_12", "months_120", "avg_120")
    )
    assert_same_rows(
        means_df,
        [(None, 11, None), (6.5, 12, None), (7.5, 13, 7.0), (None, 14, 106 / 14)],
    )


def test_city_country_comparison_uses_only_overlapping_months(spark, readings):
    country_df = frame(
        spark,
        "country_temps",
        make_consecutive_readings(2000, 10, [50, 1, None], ("Norland",)),
    )
    comparison_df = periods.compare_with_country(
        readings(make_consecutive_readings(2000, 11, [4, 30, 7])), country_df
    )
    assert_same_rows(
        comparison_df.drop("city", "country"),
        [(2000, 1, 4.0, 1.0, 3.0), (2001, 0, None, None, None)],
    )


def test_ties_are_broken_by_earliest_date_and_alphabetical_name(readings):
    df = readings(
        make_monthly_readings(
            ALDER, [2000, 2001, 2002], lambda year, _: 1.0 if year == 2000 else 4.0
        ),
        make_monthly_readings(BIRCH, [2001], lambda *_: 4.0),
        make_consecutive_readings(2002, 1, [9] * 11, BIRCH),
    )
    dates_df = (
        extremes.extreme_dates(df)
        .filter("city = 'Alder'")
        .select("max_date", "min_date", "temp_range")
    )
    assert_same_rows(dates_df, [(date(2001, 1, 1), date(2000, 1, 1), 3.0)])
    expected_warmest = [("Alder", 1, 2001, 4.0, 1.0), ("Birch", 1, 2001, 4.0, 0.0)]
    assert_same_rows(extremes.warmest_years(df, "city", count=1), expected_warmest)
    extremes_df = (
        extremes.extremes_per_year(df, count=1)
        .filter("year > 2000")
        .select("year", "city", "cities")
    )
    assert_same_rows(extremes_df, [(2001, "Alder", 2), (2002, "Alder", 1)] * 2)


def test_coverage_distinguishes_null_readings_from_missing_rows(readings):
    df = readings(
        make_consecutive_readings(1999, 10, [None, 1, None]),
        make_consecutive_readings(2000, 2, [2]),
        make_january_readings(ALDER, {2001: None}),
    )
    df = df.unionByName(
        readings(
            [(None, 5.0, None, *ALDER)], make_january_readings(BIRCH, {2000: None})
        )
    )
    expected_exclusions = [
        ("city", "Alder", 6, 3, 1, 2, 1, True),
        ("city", "Birch", 1, 1, 0, 0, 1, False),
    ]
    assert_same_rows(coverage.summarise_exclusions(df, CITY), expected_exclusions)
    expected_sites = [
        (48.0, 11.0, 6, 2, date(1999, 11, 1), date(2000, 2, 1), 0.5),
        (None, None, 1, 0, None, None, None),
    ]
    assert_same_rows(coverage.describe_sites(df).drop(*SITE_COLUMNS), expected_sites)
    assert_same_rows(
        coverage.find_gaps(df), [(*ALDER, date(1999, 12, 1), date(2000, 1, 1), 2, 1)]
    )


def test_seasonal_interpolation_fills_gaps_of_at_most_three_months(readings):
    baseline_rows = make_monthly_readings(
        ALDER, [2000], lambda _, month: float(month**2)
    )
    rows_with_gaps = make_consecutive_readings(
        2001, 1, [1, None, None, None, 33, None, None, None, None, 100]
    )
    filled_df = coverage.fill_short_gaps(
        readings(baseline_rows, rows_with_gaps)
    ).select("month_start", "filled_temp")
    assert_same_rows(
        filled_df,
        [(date(2001, 2, 1), 5.0), (date(2001, 3, 1), 11.0), (date(2001, 4, 1), 19.0)],
    )
