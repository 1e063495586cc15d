"""Tests for ingesting CSV files from disk. The malformed lines are synthetic."""

import gzip
import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from isotherm.functions.csv_fields import is_plainly_sound
from isotherm.operators.totals import yearly_totals
from isotherm.plans.etl import ingest_csv
from isotherm.plans.validation import find_line_defects, load_valid_files
from isotherm.schema import CITY, COUNTRY
from isotherm.sinks.targets import ParquetTarget
from isotherm.sources.csv_records import (
    MalformedNumberError,
    load_records,
    load_yearly_totals,
)
from isotherm.sources.dataset import read_line_table, read_readings
from isotherm.sources.lines import read_lines, read_numbered_lines
from tests.builders import CITY_HEADER, COUNTRY_HEADER, frame, write_file
from tests.comparison import assert_same_rows
from tests.conftest import configured

JANUARY = date(2000, 1, 1)
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture
def quarantine(spark, tmp_path):
    return ParquetTarget(spark, str(tmp_path / "quarantine"))


def test_parses_valid_lines_and_quarantines_malformed_lines(
    spark, tmp_path, quarantine
):
    expected_by_line = {
        "1743-11-1,1.5,0.25,A,X,1N,2E": (
            date(1743, 11, 1),
            1.5,
            0.25,
            "A",
            "X",
            "1N",
            "2E",
        ),
        "2000-01-01,,,A,X,,": (JANUARY, None, None, "A", "X", None, None),
        '2000-01-01,"2","","Bon, Saint","","",2E': (
            JANUARY,
            2.0,
            None,
            "Bon, Saint",
            "",
            None,
            "2E",
        ),
        '2000-01-01,3,1,"The ""Cape""",X,1N,2E': (
            JANUARY,
            3.0,
            1.0,
            'The "Cape"',
            "X",
            "1N",
            "2E",
        ),
        "2000-13-45, +1e1 ,1, A ,X\\,1N,2E": (
            None,
            10.0,
            1.0,
            " A ",
            "X\\",
            "1N",
            "2E",
        ),
        "2000-01-01,NaN,-Infinity,,X,1N,2E": (
            JANUARY,
            math.nan,
            -math.inf,
            "",
            "X",
            "1N",
            "2E",
        ),
        "2000-01-01,4,,A": (JANUARY, 4.0, None, "A", "", None, None),
        "2000-01-01,5,,A,X,1N,2E,more,"
        + "x" * 100_000: (JANUARY, 5.0, None, "A", "X", "1N", "2E"),
        "2000-01-01,6,,A,X,1N,2E"
        + "," * 30_000: (JANUARY, 6.0, None, "A", "X", "1N", "2E"),
        '2000-01-01,7,,"A",X,1N,2E'
        + ",z" * 30_000: (JANUARY, 7.0, None, "A", "X", "1N", "2E"),
    }
    malformed_lines = ["2000-01-01,abc,,A,X,1N,2E", "2000-01-01,1, ,A,X,1N,2E"]
    path = write_file(
        tmp_path / "a.csv",
        CITY_HEADER,
        *expected_by_line,
        "",
        "  ",
        CITY_HEADER.upper(),
        *malformed_lines,
        malformed_lines[0],
    )

    assert_same_rows(
        ingest_csv(spark, path, CITY, quarantine), expected_by_line.values()
    )
    assert_same_rows(
        quarantine.read("cities_rejected").select("line", "copies"),
        zip(malformed_lines, [2, 1]),
    )


def test_headers_are_filtered_per_file(spark, tmp_path, quarantine):
    write_file(tmp_path / "in/a.csv", "dt,temp", "2000-01-01,1,,X", "Monat,Wärme")
    write_file(tmp_path / "in/b.csv", "Monat,Wärme", "MONAT,WÄRME", "2000-01-01,2,,X")
    assert ingest_csv(spark, str(tmp_path / "in"), COUNTRY, quarantine).count() == 2
    [row] = quarantine.read("countries_rejected").collect()
    assert row.file_id.endswith("a.csv") and row.line == "Monat,Wärme"


def test_first_line_is_treated_as_header_even_if_it_parses_as_record(spark, tmp_path):
    write_file(
        tmp_path / "a.csv", "2000-01-01,1,,X", "2000-01-01,2,,X", "2000-01-01,1,,x"
    )
    write_file(tmp_path / "b.csv", COUNTRY_HEADER, "2000-01-01,1,,X")
    lines_df = read_lines(spark, str(tmp_path))
    assert_same_rows(
        load_records(lines_df, COUNTRY).rows,
        [(JANUARY, 2.0, None, "X"), (JANUARY, 1.0, None, "X")],
    )
    assert_same_rows(
        load_yearly_totals(lines_df, COUNTRY).rows, [("X", 2000, 2, 3.0, 2.0, 1.0)]
    )


def test_strict_mode_fails_on_malformed_number_but_not_on_headers(
    spark, tmp_path, quarantine
):
    valid_path = write_file(
        tmp_path / "a.csv", COUNTRY_HEADER, "bad date,1,,X", COUNTRY_HEADER.upper()
    )
    assert ingest_csv(spark, valid_path, COUNTRY, quarantine, strict=True).count() == 1
    malformed_path = write_file(
        tmp_path / "b.csv", COUNTRY_HEADER, "2000-01-01,1,high,X"
    )
    with pytest.raises(MalformedNumberError, match="b.csv.*high"):
        ingest_csv(
            spark, [valid_path, malformed_path], COUNTRY, quarantine, strict=True
        )


@pytest.mark.parametrize("lines", [[], [COUNTRY_HEADER], [""]])
def test_file_without_data_returns_no_rows(spark, tmp_path, quarantine, lines):
    assert (
        ingest_csv(
            spark,
            write_file(tmp_path / "a.csv", *lines),
            COUNTRY,
            quarantine,
            strict=True,
        ).count()
        == 0
    )
    assert quarantine.read("countries_rejected").count() == 0


def test_reads_gzip_file_with_bom_and_crlf_line_endings(spark, tmp_path, quarantine):
    path = tmp_path / "a.csv.gz"
    path.write_bytes(
        gzip.compress(
            f"﻿{COUNTRY_HEADER}\r\n2000-01-01,1,,X\r\n{COUNTRY_HEADER}".encode()
        )
    )
    assert_same_rows(
        ingest_csv(spark, str(path), COUNTRY, quarantine, strict=True),
        [(JANUARY, 1.0, None, "X")],
    )


def test_explicit_line_separator_preserves_embedded_newlines(
    spark, tmp_path, quarantine
):
    write_file(
        tmp_path / "in" / "2000" / "a.csv",
        f"{COUNTRY_HEADER}\r",
        '2000-01-01,1,,"Upper\nNorland"\r',
    )
    records_df = ingest_csv(
        spark, str(tmp_path / "in"), COUNTRY, quarantine, line_end="\r\n"
    )
    assert_same_rows(records_df, [(JANUARY, 1.0, None, "Upper\nNorland")])


def test_headers_and_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    lines_by_file = {
        name: [
            f"{name},temp" if i % 7 == 0 else f"2000-01-01,{i},,X"
            for i in range(line_count)
        ]
        for name, line_count in {"a": 300, "b": 3, "c": 100, "d": 2}.items()
    }
    for name, lines in lines_by_file.items():
        write_file(tmp_path / name, *lines)
    with configured(spark, SMALL_PARTITION_SETTINGS):
        assert read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 8
        record_count = load_records(
            read_lines(spark, str(tmp_path)), COUNTRY, strict=True
        ).rows.count()
        numbered_lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert record_count == sum(
        line.startswith("2000") for lines in lines_by_file.values() for line in lines
    )
    assert sorted(
        (row.file_id[-1], row.line_no, row.line) for row in numbered_lines
    ) == [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


@pytest.mark.parametrize("entity", [CITY, COUNTRY], ids=["city", "country"])
def test_csv_round_trip_preserves_readings(
    spark, sample_dir, tmp_path, quarantine, entity
):
    readings_df = read_readings(spark, sample_dir, entity)
    csv_dir = str(tmp_path / "csv")
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    readings_df.repartition(3).write.csv(
        csv_dir, header=True, escape='"', **no_trim_options
    )
    expected_df = (
        readings_df.replace("", None, ["latitude", "longitude"])
        if entity is CITY
        else readings_df
    )
    assert_same_rows(
        ingest_csv(spark, csv_dir, entity, quarantine, strict=True),
        expected_df,
        tolerance=0,
    )


@pytest.mark.parametrize("entity", [CITY, COUNTRY], ids=["city", "country"])
def test_single_scan_totals_match_aggregated_records(spark, odd_dir, entity):
    lines_df = read_line_table(spark, odd_dir, entity)
    records = load_records(lines_df, entity)
    totals = load_yearly_totals(lines_df, entity)
    assert_same_rows(totals.rows, yearly_totals(records.rows, entity.name))
    assert_same_rows(totals.rejected, records.rejected)


def test_reports_all_defects_for_each_line(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv",
        "a,b",
        "A,B",
        " ",
        "2000-01-01,1,1,X",
        "x,y",
        "2000-01-01,1,z,,",
    )
    defects_df = find_line_defects(read_numbered_lines(spark, path), COUNTRY).select(
        "line_no", "defect"
    )
    expected = {
        2: ["repeated_header"],
        3: ["blank"],
        5: ["too_few_fields", "bad_date", "bad_temperature", "empty_name"],
        6: ["extra_fields", "bad_uncertainty", "empty_name"],
    }
    assert_same_rows(
        defects_df,
        [
            (line_no, defect)
            for line_no, defects in expected.items()
            for defect in defects
        ],
    )


@pytest.mark.parametrize("entity", [CITY, COUNTRY])
def test_validation_fast_path_does_not_miss_defects(spark, entity, monkeypatch):
    valid_line = ",".join(
        ["1900-02-28", "-1.5", "0.3", '"A,B"', "X", "1N", "2E"][: len(entity.columns)]
    )
    replacements = ["", *'0139,"-.e \t']
    positions = range(len(valid_line) + 1)
    mutated_lines = [
        valid_line[:pos] + char + valid_line[pos + length :]
        for pos in positions
        for length in range(6)
        for char in replacements
    ]
    lines_df = frame(
        spark,
        "city_lines",
        [(1, line_no, line) for line_no, line in enumerate(["header", *mutated_lines])],
    )
    fast_path_df = find_line_defects(lines_df, entity)
    monkeypatch.setattr(
        "isotherm.plans.validation.is_plainly_sound", lambda *_: lit(False)
    )
    assert_same_rows(fast_path_df, find_line_defects(lines_df, entity))
    assert (
        lines_df.filter(is_plainly_sound(col("line"), len(entity.columns))).count()
        > 100
    )


def test_rejected_file_loads_no_records_and_does_not_block_other_files(spark, tmp_path):
    write_file(
        tmp_path / "in/a.csv",
        COUNTRY_HEADER,
        "2000-01-01,1,,X",
        "no date,2,,Y,extra",
        "",
    )
    write_file(tmp_path / "in/b.csv", COUNTRY_HEADER, "2000-01-01,3,,X", "2000-01-01,4")
    write_file(tmp_path / "in/c.csv", COUNTRY_HEADER)
    target = ParquetTarget(spark, str(tmp_path / "out"))
    report_df = load_valid_files(
        read_numbered_lines(spark, str(tmp_path / "in")), COUNTRY, target
    )
    file_results = [row[2:] for row in sorted(report_df.collect())]
    assert file_results == [
        (2, 0, None, True, 2),
        (2, 1, 3, False, 0),
        (0, 0, None, True, 0),
    ]
    loaded_df = target.read("country_records").drop("file_id")
    assert_same_rows(loaded_df, [(JANUARY, 1.0, None, "X"), (None, 2.0, None, "Y")])
