"""End-to-end tests for the CSV-to-table ETL job, including reruns and restarts. The malformed lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from isotherm.plans.archive import CenturyArchive
from isotherm.plans.etl import ingest_csv, run_etl
from isotherm.schema import CITY
from isotherm.sinks.targets import ParquetTarget
from isotherm.sources.csv_records import MalformedNumberError
from tests.builders import CITY_HEADER, COUNTRY_HEADER, list_file_mtimes, write_file
from tests.comparison import assert_same_rows
from tests.conftest import configured

CITY_LINES = [
    "1999-01-01,1,0.1,A,X,1N,2E",
    "1999-02-01,2,0.1,A,Y,1N,2E",
    "1900-01-01,9,0.1,A,X,1N,2E",
    "2000-01-01,-4,,A,X,1N,2E",
    "2000-13-45,12,,A,X,1N,2E",
    "2001-01-01,,,A,X,1N,2E",
    "2001-01-01,,,Only nulls,X,1N,2E",
]
COUNTRY_LINES = ['2000-01-01,5,,"O\'Hara, Upper"', "2000-02-01,n/a,,X"]


@pytest.fixture
def inputs(tmp_path):
    cities_path = write_file(tmp_path / "cities.csv", CITY_HEADER, *CITY_LINES)
    return cities_path, write_file(
        tmp_path / "countries.csv", COUNTRY_HEADER, *COUNTRY_LINES
    )


@pytest.fixture
def folder(spark, tmp_path):
    return ParquetTarget(spark, str(tmp_path / "tables"))


def test_etl_reconciles_line_counts_and_warns_on_invalid_dates(
    spark, inputs, folder, tmp_path, caplog
):
    lines = [
        *CITY_LINES[:4] * 50,
        "",
        CITY_HEADER.upper(),
        "01.02.2000,,,A",
        "01.03.2000,5,,A",
        "x,n/a,,A",
    ]
    cities_path = write_file(tmp_path / "long.csv", CITY_HEADER, *lines)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        report_df = run_etl(spark, cities_path, inputs[1], folder)
    expected = [
        ("city", 206, 3, 1, 1, 1, 200, 2, 204),
        ("country", 3, 1, 1, 0, 0, 1, 0, None),
    ]
    assert_same_rows(report_df.drop("file_id"), expected)
    assert caplog.messages == [
        "city lines with a bad date: 2; readings that the year and century tables lack: 1"
    ]


def test_strict_etl_fails_before_writing_any_table(spark, inputs, folder):
    with pytest.raises(MalformedNumberError):
        run_etl(spark, *inputs, folder, strict=True)
    assert list_file_mtimes(folder.root) == {}


def test_archive_reload_overwrites_only_target_century_partition(
    spark, inputs, folder, tmp_path
):
    records_df = ingest_csv(spark, inputs[0], CITY, folder)
    archive = CenturyArchive(spark, str(tmp_path / "archive"))
    archive.load(records_df)
    assert_same_rows(archive.table.read().drop("century"), records_df)
    assert archive.latest_century() == 21

    mtimes_before = [
        list_file_mtimes(tmp_path / f"archive/century={century}") for century in (0, 20)
    ]
    archive.reload(
        records_df.filter("avg_temp IS NOT NULL").withColumn("avg_temp", lit(7.0)), 21
    )
    assert all(mtimes_before) and mtimes_before == [
        list_file_mtimes(tmp_path / f"archive/century={century}") for century in (0, 20)
    ]
    assert spark.read.parquet(str(tmp_path / "archive/century=21")).count() == 1
    expected = [
        (0, 1, 1, 1, None, None, 12.0),
        (20, 3, 3, 1, date(1900, 1, 1), date(1999, 2, 1), 4.0),
        (21, 1, 1, 1, date(2000, 1, 1), date(2000, 1, 1), 7.0),
    ]
    assert_same_rows(archive.describe(), expected)
