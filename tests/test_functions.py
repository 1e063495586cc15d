"""Edge-case tests for column functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month

from isotherm.functions.csv_fields import count_fields, is_malformed_number, parse_date
from isotherm.functions.geo import (
    km_to_chord,
    parse_coordinates,
    chord_to_km,
    grid_cell,
    unit_vector,
)
from isotherm.functions.names import name_key
from isotherm.functions.numeric import null_safe_hash, is_finite
from isotherm.functions.periods import (
    century_of,
    month_number,
    month_start,
    period_start,
    utc_day,
)


def assert_maps(spark, function, data_type, cases):
    rows = (
        spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
        .select(function(col("x")))
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in rows))) == cases


def test_century_starts_at_year_divisible_by_100(spark):
    assert_maps(
        spark,
        century_of,
        "int",
        {99: 1, 1899: 19, 1900: 20, 1999: 20, 2000: 21, None: None},
    )


def test_period_start_aligns_years_before_and_after_anchor_year(spark):
    cases = {1930: 1901, 1960: 1931, 1961: 1961, 1991: 1991}
    assert_maps(spark, lambda year: period_start(year, 30, 1961), "int", cases)


def test_month_number_round_trips_to_month_start(spark):
    cases = {date(1999, 12, 31): date(1999, 12, 1), date(2000, 1, 1): date(2000, 1, 1)}
    assert_maps(
        spark,
        lambda day: month_start(month_number(F.year(day), month(day))),
        "date",
        cases,
    )


def test_utc_day_ignores_session_time_zone(spark):
    cases = {
        datetime(2021, 12, 31, 23, 59, 59, 999999, UTC): date(2021, 12, 31),
        datetime(2022, 1, 1, tzinfo=UTC): date(2022, 1, 1),
        datetime(1969, 12, 31, 12, tzinfo=UTC): date(1969, 12, 31),
    }
    assert_maps(spark, utc_day, "timestamp", cases)


def test_parse_date_accepts_only_complete_valid_dates(spark):
    valid = {
        "1743-11-1": date(1743, 11, 1),
        "2000-02-29": date(2000, 2, 29),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "1900-02-29",
        "2013-13-45",
        "2000-01",
        "2000",
        " 2000-01-01",
        "2000-01-01 ",
        "2000-01-01\n",
    ]
    invalid += [
        "2000-01-01T00",
        "01/06/1802",
        "+2000-01-01",
        "20000-01-01",
        "0000-01-01",
        "2000-001-01",
        "",
        None,
    ]
    assert_maps(spark, parse_date, "string", valid | dict.fromkeys(invalid))


def test_detects_malformed_numbers(spark):
    valid = ["1", "-1.5", "+.5", "5.", " 2.5e-3 ", "1E5", "NaN", "-Infinity", "", None]
    invalid = [
        " ",
        "n/a",
        "7,5",
        "1.2.3",
        "--",
        "1d",
        "1f",
        "0x10",
        "inf",
        "nan",
        "1e",
        ".",
        "1 2",
        "\t1",
        "１",
    ]
    assert_maps(
        spark,
        is_malformed_number,
        "string",
        dict.fromkeys(valid, False) | dict.fromkeys(invalid, True),
    )


def test_count_fields_includes_empty_fields_and_ignores_quoted_commas(spark):
    cases = {
        "": 1,
        "a,,": 3,
        '"a,b",c': 2,
        '"a,b","c,d"': 2,
        '"say ""a,b""",c': 2,
        '5" gauge,b': 2,
        "é,ü": 2,
    }
    assert_maps(spark, count_fields, "string", cases)


def test_is_finite_rejects_infinity_and_nan(spark):
    cases = {
        0.0: True,
        -1e308: True,
        float("inf"): False,
        float("-inf"): False,
        float("nan"): False,
    }
    assert_maps(spark, lambda _: is_finite("x"), "double", cases)


def test_name_key_normalises_padding_case_and_unicode_but_preserves_accents(spark):
    cases = {
        " SÜD ": "süd",
        "Süd": "süd",
        "Sud": "sud",
        "a  b": "a  b",
        "\tA": "\ta",
        "ЁЛКА": "ёлка",
        "": "",
    }
    assert_maps(spark, name_key, "string", cases)


def test_null_safe_hash_distinguishes_null_positions(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", ""), ("", "a")], "p string, q string"
    )
    assert df.select(null_safe_hash("p", "q")).distinct().count() == 4


def test_parses_coordinates_and_assigns_grid_cells(spark):
    cases = {
        ("48.76N", "179.92W"): (48.76, -179.92, 45, -180),
        ("90N", "180.0E"): (90.0, 180.0, 85, -180),
        ("0.01S", "0.00W"): (-0.01, 0.0, -5, 0),
        ("90.01N", "5E"): (None, 5.0, None, 5),
        ("5.0E", "-5.0E"): (None, None, None, None),
        (None, ""): (None, None, None, None),
    }
    df = spark.createDataFrame(list(cases), "latitude string, longitude string")
    assert {
        row[:2]: row[2:]
        for row in df.withColumns(parse_coordinates())
        .withColumns(grid_cell(5))
        .collect()
    } == cases


def test_grid_cell_size_must_divide_90():
    with pytest.raises(ValueError, match="divide 90"):
        grid_cell(7)


def test_equivalent_coordinates_have_same_unit_vector(spark):
    df = spark.createDataFrame(
        [(90.0, 10.0), (90.0, -77.0), (3.0, 180.0), (3.0, -180.0)],
        "lat double, lon double",
    )
    assert df.select(unit_vector(col("lat"), col("lon"))).distinct().count() == 2


def test_km_to_chord_round_trips(spark):
    assert spark.range(1).select(chord_to_km(lit(km_to_chord(1234.5)))).first()[
        0
    ] == pytest.approx(1234.5)
