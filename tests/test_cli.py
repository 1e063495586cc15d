"""End-to-end CLI tests. The malformed line and the credentials are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from isotherm.cli import main
from isotherm.sinks.stored_table import StoredTable
from tests.builders import (
    ALDER,
    CITY_HEADER,
    COUNTRY_HEADER,
    frame,
    make_message,
    make_monthly_readings,
    write_file,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    write_file(
        tmp_path / "cities.csv",
        CITY_HEADER,
        "2000-01-01,1,, A,X,1N,1E",
        "2000-02-01,warm,, A,X,1N,1E",
    )
    write_file(tmp_path / "countries.csv", COUNTRY_HEADER, "2000-01-01,2,,X")
    return lambda command: main(command.replace("~", str(tmp_path)).split(), spark)


def test_etl_then_export(run, tmp_path, capsys):
    run(
        "etl --cities ~/cities.csv --countries ~/countries.csv --output ~/tables --journal ~/journal"
    )
    assert (
        capsys.readouterr().out
        == "lines with a malformed number in cities_rejected: 1\n"
    )
    run("export ~/tables/cities_year --output ~/plain --format csv")
    [exported_file] = tmp_path.glob("plain/*.csv")
    assert exported_file.read_text().splitlines() == [
        "city,year,avgtemp,maxtemp,mintemp",
        " A,2000,1.0,1.0,1.0",
    ]


def test_rerun_supersedes_tables_unless_journal_marks_them_finished(
    run, tmp_path, capsys
):
    etl_command = (
        "etl --cities ~/cities.csv --countries ~/countries.csv --output ~/tables"
    )
    run(f"{etl_command} --journal ~/journal")
    run(f"{etl_command} --journal ~/journal")
    assert "as finished: cities_century" in capsys.readouterr().out
    original_file = next(tmp_path.glob("tables/cities_year/*.parquet"))

    run(etl_command)
    capsys.readouterr()
    run("superseded ~/tables/cities_year")
    [superseded_uri] = capsys.readouterr().out.splitlines()
    assert (
        Path(superseded_uri.removeprefix("file:"), original_file.name).exists()
        and not original_file.exists()
    )


def test_strict_etl_exits_and_reports_malformed_line(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(
            "etl --cities ~/cities.csv --countries ~/countries.csv --output ~/tables --strict"
        )
    assert exc_info.value.code == 1 and "warm" in capsys.readouterr().err


def test_validate_reports_defect_with_line_number(spark, run, tmp_path):
    run("validate --cities ~/cities.csv --quarantine ~/quarantine")
    defects_df = StoredTable(spark, str(tmp_path / "quarantine/line_defects")).read()
    assert_same_rows(defects_df.select("line_no", "defect"), [(3, "bad_temperature")])


def test_deliver_is_idempotent(spark, run, tmp_path):
    write_file(tmp_path / "later.csv", COUNTRY_HEADER, "2000-02-01,4,,X")
    for delivery_id, file_stem in ((1, "countries"), (2, "later"), (2, "later")):
        run(
            f"deliver {delivery_id} --countries ~/{file_stem}.csv --home ~/deliveries --output ~/tables"
        )
    assert_same_rows(
        StoredTable(spark, str(tmp_path / "tables/countries_year")).read(),
        [("X", 2000, 3.0, 4.0, 2.0)],
    )


def test_reports_run_on_ingested_files(run, capsys):
    run(
        "ingest --cities ~/cities.csv --countries ~/countries.csv --data ~/dataset --quarantine ~/quarantine"
    )
    run("report city_country_comparison --data ~/dataset")
    assert "|A|X|2000|1|1.0|2.0|-1.0|" in capsys.readouterr().out.replace(" ", "")


def test_load_rejects_only_invalid_file(spark, run, tmp_path):
    run("load --cities ~/cities.csv --countries ~/countries.csv --output ~/tables")
    file_status_df = StoredTable(spark, str(tmp_path / "tables/file_verdicts")).read()
    assert_same_rows(
        file_status_df.select("entity", "accepted", "loaded_rows"),
        [("city", False, 0), ("country", True, 1)],
    )


def test_corrections_apply_incrementally_to_stored_readings(spark, run, tmp_path):
    frame(
        spark, "city_temps", make_monthly_readings(ALDER, [2020], lambda *_: 1.0)
    ).write.parquet(str(tmp_path / "archive"))
    for month in (1, 2):
        withdrawal = make_message(month, 0, "withdrawn", date(2020, month, 1), None)
        frame(spark, "city_feed", [withdrawal]).write.parquet(
            str(tmp_path / f"feed{month}")
        )
        run(
            f"correct ~/store --archive ~/archive --messages ~/feed{month} --output ~/after{month}"
        )
        assert spark.read.parquet(str(tmp_path / f"after{month}")).count() == 12 - month


def test_restate_history_and_warehouse_with_single_revision(spark, run, tmp_path):
    def read_table(name: str):
        return spark.read.parquet(str(tmp_path / name))

    january = date(2000, 1, 1)
    site = (" A", "X", "1N", "1E")
    frame(spark, "city_temps", [(january, 1.0, None, *site)]).write.parquet(
        str(tmp_path / "archive")
    )
    frame(
        spark, "city_feed", [make_message(1, 5, "revised", january, 4.0, site)]
    ).write.parquet(str(tmp_path / "feed"))
    run("etl --cities ~/cities.csv --countries ~/countries.csv --output ~/tables")
    run("restate --archive ~/archive --messages ~/feed --output ~/tables")
    assert_same_rows(read_table("tables/cities_century"), [(" A", 21, 4.0, 4.0, 4.0)])
    run(
        "history ~/history --archive ~/archive --messages ~/feed --as-of 2021-01-03T00:00Z --output ~/then"
    )
    assert_same_rows(read_table("then").select("version", "avg_temp"), [(1, 1.0)])
    run("warehouse ~/warehouse 1 --readings ~/archive")
    assert_same_rows(
        read_table("warehouse/readings")
        .join(read_table("warehouse/sites"), "site_id")
        .select("city"),
        [(" A",)],
    )


@pytest.mark.parametrize(
    "command",
    [
        "validate --quarantine ~/quarantine",
        "stream record-alerts --inbox ~/inbox --home ~/home",
        "etl --cities ~/cities.csv --countries ~/countries.csv --output ~/tables --journal ~/journal --mode append",
        "etl --cities ~/no_file.csv --countries ~/countries.csv --output ~/tables",
        "export ~/no_table",
    ],
)
def test_invalid_command_exits_with_error_message(run, capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code != 0 and "isotherm: " in capsys.readouterr().err


def test_archive_and_reload(spark, run, tmp_path):
    for century_option in ("", "--century 21"):
        run(
            f"archive --cities ~/cities.csv --output ~/archive --quarantine ~/quarantine {century_option}"
        )
    assert StoredTable(spark, str(tmp_path / "archive")).read().count() == 1


def test_report_does_not_overwrite_existing_output(spark, run, odd_dir, tmp_path):
    run(f"report site_catalog --data {odd_dir} --output ~/catalog")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(f"report site_gaps --data {odd_dir} --output ~/catalog")
    assert "completeness" in spark.read.parquet(str(tmp_path / "catalog")).columns


def test_stream_processes_backlog_and_prints_table(spark, run, tmp_path, capsys):
    frame(
        spark, "city_feed", [make_message(1, 0, "new", date(2020, 1, 1), 1.5)]
    ).write.parquet(str(tmp_path / "inbox"))
    run("stream feed-years --inbox ~/inbox --home ~/home")
    assert "|Alder|2020|" in capsys.readouterr().out
