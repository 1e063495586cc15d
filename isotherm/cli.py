"""Command-line interface: ``python -m isotherm <command>``."""

import argparse
import tomllib
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from isotherm.plans.archive import CenturyArchive
from isotherm.plans.corrections import ReadingStore
from isotherm.plans.deliveries import DeliveryStore
from isotherm.plans.etl import ingest_csv, quarantine_table, run_etl
from isotherm.plans.history import ReadingHistory
from isotherm.plans.restatement import restate_cities
from isotherm.plans.validation import load_valid_files, quarantine_defects
from isotherm.plans.warehouse import SiteWarehouse
from isotherm.reports import REPORTS
from isotherm.schema import CITY, COUNTRY, ENTITIES, FEED_SCHEMA, Entity
from isotherm.session import build_session
from isotherm.sinks.database import Database
from isotherm.sinks.journal import Journal
from isotherm.sinks.modes import Mode
from isotherm.sinks.stored_table import StoredTable
from isotherm.sinks.targets import ParquetTarget, Target
from isotherm.sources.csv_records import MalformedNumberError
from isotherm.sources.dataset import readings_path
from isotherm.sources.lines import read_numbered_lines
from isotherm.streaming.alerts import RecordAlerts
from isotherm.streaming.current_readings import CurrentReadings
from isotherm.streaming.monitoring import DailyFeedCounts, SilentSites
from isotherm.streaming.statistics import CsvCenturyStatistics, FeedYearStatistics

STREAMING_JOBS = {
    "csv-centuries": CsvCenturyStatistics,
    "feed-years": FeedYearStatistics,
    "current-readings": CurrentReadings,
    "daily-counts": DailyFeedCounts,
    "silent-sites": SilentSites,
    "record-alerts": RecordAlerts,
}
LINE_SEPARATORS = {"any": None, "lf": "\n", "crlf": "\r\n"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.run is _run_stream and (
        STREAMING_JOBS[options.job] is RecordAlerts
    ) != bool(options.archive):
        parser.error("record-alerts, and only that job, needs --archive")
    if "countries" in options and not _get_csv_paths(options):
        parser.error("name --cities, --countries or both")
    if options.run is _run_etl and options.journal and options.mode == Mode.APPEND:
        parser.error(
            "a job with a --journal must replace its tables: appending could double rows"
        )
    try:
        options.run(spark or build_session(), options)
    except (MalformedNumberError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"isotherm: {error}\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(1, f"isotherm: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="isotherm", description="Surface-temperature statistics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    etl = add_command("etl", _run_etl)
    _add_csv_input_options(etl, "--cities", "--countries", required=True)
    _add_target_options(etl)
    etl.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.REPLACE.value
    )
    etl.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed number before writing anything",
    )
    etl.add_argument(
        "--quarantine",
        help="folder for rejected lines; by default they go with the tables",
    )
    etl.add_argument(
        "--journal", help="folder that records finished tables, so that a rerun resumes"
    )

    deliver = add_command("deliver", _run_deliver)
    deliver.add_argument(
        "number",
        type=int,
        help="a delivery replaces an earlier one with the same number",
    )
    _add_csv_input_options(deliver, "--cities", "--countries", required=False)
    _add_target_options(deliver)
    deliver.add_argument(
        "--home",
        required=True,
        help="folder for the totals and rejected lines of all deliveries",
    )
    deliver.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed number before writing anything",
    )

    ingest = add_command("ingest", _run_ingest)
    _add_csv_input_options(ingest, "--cities", "--countries", required=False)
    ingest.add_argument(
        "--data",
        required=True,
        help="folder of the dataset, which must not hold these tables yet",
    )
    ingest.add_argument("--quarantine", required=True, help="folder for rejected lines")
    ingest.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed number before writing readings",
    )

    load = add_command("load", _run_load)
    _add_csv_input_options(load, "--cities", "--countries", required=False)
    load.add_argument(
        "--output", required=True, help="folder for the tables of records and verdicts"
    )

    validate = add_command("validate", _run_validate)
    _add_csv_input_options(validate, "--cities", "--countries", required=False)
    validate.add_argument(
        "--quarantine", required=True, help="folder for the table of defects"
    )

    archive = add_command("archive", _archive)
    _add_csv_input_options(archive, "--cities", required=True)
    archive.add_argument("--output", required=True, help="folder of the archive")
    archive.add_argument(
        "--quarantine", required=True, help="folder for rejected lines"
    )
    archive.add_argument("--century", type=int, help="reload only this century")

    correct = add_command("correct", _run_correct)
    correct.add_argument("store", help="folder of the stored city readings")
    correct.add_argument(
        "--messages",
        nargs="+",
        required=True,
        metavar="PATH",
        help="Parquet files of the feed",
    )
    correct.add_argument(
        "--archive", help="Parquet table of city readings that a new store starts from"
    )
    _add_result_options(correct)

    restate = add_command("restate", _run_restate)
    restate.add_argument(
        "--archive",
        required=True,
        help="Parquet table of the city readings behind the tables",
    )
    restate.add_argument(
        "--messages",
        nargs="+",
        required=True,
        metavar="PATH",
        help="the whole feed since then",
    )
    _add_target_options(restate)

    history = add_command("history", _history)
    history.add_argument("store", help="folder of the history")
    history.add_argument(
        "--archive",
        help="Parquet table of city readings that a new history starts from",
    )
    history.add_argument(
        "--messages", nargs="+", metavar="PATH", help="Parquet files of the feed"
    )
    history.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="an instant such as 2022-03-01T00:00Z",
    )
    _add_result_options(history)

    warehouse = add_command("warehouse", _run_warehouse)
    warehouse.add_argument("store", help="folder of the site and reading tables")
    warehouse.add_argument(
        "number", type=int, help="a load whose number is stored already changes nothing"
    )
    warehouse.add_argument(
        "--readings",
        nargs="+",
        required=True,
        metavar="PATH",
        help="Parquet city readings",
    )

    listing = "\n".join(
        f"  {name:28} {report.__doc__.splitlines()[0]}"
        for name, report in REPORTS.items()
    )
    report = add_command(
        "report",
        _run_report,
        epilog=f"reports:\n{listing}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    report.add_argument("name", choices=REPORTS, metavar="NAME")
    report.add_argument(
        "--data",
        required=True,
        help="folder with city_temps.parquet and the other tables",
    )
    _add_result_options(report)

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("--inbox", required=True, help="folder in which files arrive")
    stream.add_argument(
        "--home", required=True, help="folder for the job's progress and table"
    )
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes'; else stop when caught up",
    )
    stream.add_argument(
        "--archive",
        help="Parquet table of city readings that holds the records to beat",
    )
    _add_result_options(stream)

    export = add_command("export", _run_export)
    export.add_argument(
        "table", help="folder of a stored table, such as OUTPUT/cities_year"
    )
    _add_result_options(export)

    superseded = add_command("superseded", _run_superseded)
    superseded.add_argument("table", help="folder of a stored table")
    return parser


def _add_csv_input_options(
    parser: argparse.ArgumentParser, *flags: str, required: bool
) -> None:
    for flag in flags:
        parser.add_argument(
            flag,
            nargs="+",
            required=required,
            metavar="PATH",
            help="CSV files, folders or patterns",
        )
    parser.add_argument(
        "--line-end",
        choices=LINE_SEPARATORS,
        default="any",
        help="other line breaks count as text",
    )


def _add_target_options(parser: argparse.ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--output", help="folder for the tables")
    target_group.add_argument("--jdbc-url", help="database for the tables")
    parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="TOML file with user, password and other JDBC options",
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are printed",
    )
    parser.add_argument(
        "--format", choices=["parquet", "orc", "csv", "json"], default="parquet"
    )


def _show_or_save(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output is None:
        result.show()
    elif options.format == "csv":
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        result.write.csv(options.output, header=True, escape='"', **whitespace_options)
    else:
        result.write.save(options.output, options.format)


def _create_target(spark: SparkSession, options: argparse.Namespace) -> Target:
    if options.output:
        return ParquetTarget(spark, options.output)
    properties = (
        tomllib.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return Database(
        spark, options.jdbc_url, {key: str(value) for key, value in properties.items()}
    )


def _get_csv_paths(options: argparse.Namespace) -> dict[Entity, list[str]]:
    return {
        entity: paths
        for entity, paths in ((CITY, options.cities), (COUNTRY, options.countries))
        if paths
    }


def _read_csv_lines(
    spark: SparkSession, options: argparse.Namespace
) -> dict[Entity, DataFrame]:
    line_sep = LINE_SEPARATORS[options.line_end]
    return {
        entity: read_numbered_lines(spark, paths, line_sep)
        for entity, paths in _get_csv_paths(options).items()
    }


def _run_etl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the six result tables from city and country CSV files."""
    target = _create_target(spark, options)
    quarantine = (
        ParquetTarget(spark, options.quarantine) if options.quarantine else target
    )
    journal = Journal(spark, options.journal) if options.journal else None
    if journal and (completed_tables := journal.finished()):
        print(
            f"left as they are, since the journal has them as finished: {', '.join(completed_tables)}"
        )
    run_etl(
        spark,
        options.cities,
        options.countries,
        target,
        mode=options.mode,
        strict=options.strict,
        quarantine=quarantine,
        journal=journal,
        line_end=LINE_SEPARATORS[options.line_end],
    )
    for table in map(quarantine_table, ENTITIES):
        if malformed_count := quarantine.read(table).groupBy().sum("copies").first()[0]:
            print(f"lines with a malformed number in {table}: {malformed_count}")


def _run_deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update the result tables from one new or corrected delivery of CSV files."""
    store = DeliveryStore(spark, options.home)
    store.load(
        options.number,
        _get_csv_paths(options),
        strict=options.strict,
        line_end=LINE_SEPARATORS[options.line_end],
    )
    store.publish(_create_target(spark, options))


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest CSV files into the typed dataset tables used by the reports."""
    quarantine = ParquetTarget(spark, options.quarantine)
    line_sep = LINE_SEPARATORS[options.line_end]
    records_by_entity = {
        entity: ingest_csv(
            spark, paths, entity, quarantine, strict=options.strict, line_end=line_sep
        )
        for entity, paths in _get_csv_paths(options).items()
    }
    for entity, records in records_by_entity.items():
        records.write.parquet(readings_path(options.data, entity))


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load or reject each CSV file as a whole, and print the accepted and rejected file counts."""
    target = ParquetTarget(spark, options.output)
    validation_results = [
        load_valid_files(lines, entity, target)
        for entity, lines in _read_csv_lines(spark, options).items()
    ]
    target.write("file_verdicts", reduce(DataFrame.unionByName, validation_results))
    target.read("file_verdicts").groupBy("entity", "accepted").count().orderBy(
        "entity", "accepted"
    ).show()


def _run_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate CSV files, quarantine each defect with its file and line number, and print defect counts."""
    defects = quarantine_defects(
        spark, _read_csv_lines(spark, options), ParquetTarget(spark, options.quarantine)
    )
    defects.groupBy("entity", "defect").count().orderBy("entity", "defect").show()


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert city CSV files into a typed archive partitioned by century."""
    quarantine = ParquetTarget(spark, options.quarantine)
    records = ingest_csv(
        spark,
        options.cities,
        CITY,
        quarantine,
        line_end=LINE_SEPARATORS[options.line_end],
    )
    archive = CenturyArchive(spark, options.output)
    if options.century is None:
        archive.load(records)
    else:
        archive.reload(records, options.century)
    archive.describe().orderBy("century").show()


def _run_correct(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge inserts, updates and deletes into the stored city readings."""
    store = ReadingStore(spark, options.store)
    if options.archive and store.base.version == 0:
        store.start_from(spark.read.parquet(options.archive))
    store.merge(spark.read.schema(FEED_SCHEMA).parquet(*options.messages))
    _show_or_save(store.read(), options)


def _run_restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restate the rows affected by feed messages in the three city result tables, and print their counts."""
    messages = spark.read.schema(FEED_SCHEMA).parquet(*options.messages)
    changes = restate_cities(
        _create_target(spark, options), spark.read.parquet(options.archive), messages
    )
    for table, rows in changes.items():
        print(f"rows restated in {table.name}: {rows.count()}")


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the history of city readings, and show all versions or a point-in-time snapshot."""
    history = ReadingHistory(spark, options.store)
    if options.archive:
        history.start_from(spark.read.parquet(options.archive))
    if options.messages:
        history.extend(spark.read.schema(FEED_SCHEMA).parquet(*options.messages))
    _show_or_save(
        history.as_of(options.as_of.astimezone()) if options.as_of else history.read(),
        options,
    )


def _run_warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load city readings into a fact table and a site dimension with stable surrogate keys."""
    SiteWarehouse(spark, options.store).load(
        options.number, spark.read.schema(CITY.schema).parquet(*options.readings)
    )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one analysis on a dataset."""
    _show_or_save(REPORTS[options.name](spark, options.data), options)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive."""
    job_kwargs = (
        {"archive": spark.read.parquet(options.archive)} if options.archive else {}
    )
    job = STREAMING_JOBS[options.job](spark, options.inbox, options.home, **job_kwargs)
    job.start(options.every).awaitTermination()
    _show_or_save(job.read(), options)


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the first rows of a stored table, or export it as ORC, CSV, JSON or Parquet."""
    _show_or_save(StoredTable(spark, options.table).read(), options)


def _run_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the directories referenced only by earlier versions of a stored table, for a retention job to remove."""
    for directory in StoredTable(spark, options.table).superseded_folders():
        print(directory)
