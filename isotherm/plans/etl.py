"""Main ETL job that builds the six result tables from city and country CSV files."""

import logging
import operator
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.plans.result_tables import Publication
from isotherm.schema import CITY, COUNTRY, ENTITIES, Entity
from isotherm.scratch import checkpoint
from isotherm.session import run_concurrently
from isotherm.sinks.journal import Journal
from isotherm.sinks.modes import Mode
from isotherm.sinks.targets import ParquetTarget, Target, write_each
from isotherm.sources.csv_records import TotalsLoad, load_records, load_yearly_totals
from isotherm.sources.dataset import read_line_table
from isotherm.sources.lines import Paths, read_lines

logger = logging.getLogger(__name__)


def quarantine_table(entity: Entity) -> str:
    """Return the table name for an entity's rejected lines."""
    return f"{entity.plural}_rejected"


def report_table_name(entity: Entity) -> str:
    """Return the table name for an entity's load report."""
    return f"{entity.plural}_load_report"


def run_etl(
    spark: SparkSession,
    city_paths: Paths,
    country_paths: Paths,
    target: Target,
    *,
    mode: Mode | str = Mode.REPLACE,
    strict: bool = False,
    quarantine: Target | None = None,
    journal: Journal | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read the CSV files once, write the six result tables to ``target``, and return the load report.

    Lines with a malformed number go to ``cities_rejected`` and ``countries_rejected`` in ``quarantine``, which
    defaults to ``target``. If ``strict``, such a line fails the job before any table is written. A rerun
    overwrites the tables, or appends to them with ``mode="append"``. With a ``journal``, a rerun resumes an
    interrupted run and skips completed work. If ``line_end`` is unset, LF, CR and CRLF are all line separators.

    The report reconciles line counts for every file (see :class:`TotalsLoad`) and is stored with the rejected
    lines. Invalid dates never fail the job, but the affected readings are excluded from the year and century
    tables, so their count is logged as a warning.
    """
    paths = {CITY: city_paths, COUNTRY: country_paths}
    options = {
        "mode": mode,
        "strict": strict,
        "quarantine": quarantine,
        "journal": journal,
    }
    return run_etl_on_lines(
        spark,
        lambda entity: read_lines(spark, paths[entity], line_end),
        target,
        **options,
    )


def run_etl_on_lines(
    spark: SparkSession,
    get_lines: Callable[[Entity], DataFrame],
    target: Target,
    *,
    mode: Mode | str = Mode.REPLACE,
    strict: bool = False,
    quarantine: Target | None = None,
    journal: Journal | None = None,
) -> DataFrame:
    """Run the same job as :func:`run_etl` on DataFrames with ``file_id``, ``line_no`` and ``line`` columns."""
    publication, quarantine = (
        Publication(spark, target, mode, journal),
        quarantine or target,
    )

    def load_entity(entity: Entity) -> TotalsLoad:
        return load_yearly_totals(get_lines(entity), entity, strict)

    load_results = dict(
        zip(
            publication.entities,
            run_concurrently(spark, load_entity, publication.entities),
        )
    )
    audit_writes = []
    for entity, result in load_results.items():
        audit_writes.append(
            partial(quarantine.write, quarantine_table(entity), result.rejected, mode)
        )
        audit_writes.append(
            partial(_write_load_report, quarantine, entity, result.report, mode)
        )
    output_writes = [
        partial(
            publication.write,
            {entity: result.rows for entity, result in load_results.items()},
        )
    ]
    # A resumed job skips entities whose result tables are complete, so write rejected lines and reports first.
    for writes in (
        (audit_writes, output_writes)
        if journal or not target.takes_parallel_writes
        else (audit_writes + output_writes,)
    ):
        write_each(spark, quarantine, operator.call, writes)
    return reduce(
        DataFrame.unionByName,
        (quarantine.read(report_table_name(entity)) for entity in ENTITIES),
    )


def _write_load_report(
    quarantine: Target, entity: Entity, report: DataFrame, mode: Mode | str
) -> None:
    report = checkpoint(report)
    bad_date_count, undated_count = report.agg(
        F.sum("bad_dates"), F.sum("undated_readings")
    ).first()
    if bad_date_count:
        warning = "%s lines with a bad date: %d; readings that the year and century tables lack: %d"
        logger.warning(warning, entity.name, bad_date_count, undated_count)
    quarantine.write(report_table_name(entity), report, mode)


def ingest_csv(
    spark: SparkSession,
    paths: Paths,
    entity: Entity,
    quarantine: Target,
    *,
    mode: Mode | str = Mode.REPLACE,
    strict: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Parse city or country CSV files into typed records.

    Lines with a malformed number are written to ``quarantine`` using ``mode``. If ``strict``, they fail the job.
    """
    result = load_records(read_lines(spark, paths, line_end), entity, strict)
    quarantine.write(quarantine_table(entity), result.rejected, mode)
    return result.rows


def etl_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ETL job on the dataset's CSV lines and return the per-file load report."""
    return run_etl_on_lines(
        spark,
        partial(read_line_table, spark, data_dir),
        ParquetTarget.in_scratch(spark),
    )
