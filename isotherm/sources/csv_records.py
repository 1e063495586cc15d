"""Parse the lines of temperature CSV files into typed records.

Fields are mapped by position. A file's first line is its header; the header, its case-insensitive duplicates and
blank lines are dropped. Invalid dates and empty numeric fields become null. A line with any other non-numeric
temperature or uncertainty is *rejected*. Text is never trimmed; empty names stay empty and empty coordinates are null.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    min_by,
    nvl2,
    when,
    year,
)
from pyspark.sql.types import DateType, NumericType, StructField

from isotherm.functions.csv_fields import (
    equals_ignore_case,
    is_blank,
    is_malformed_number,
    is_plainly_sound,
    parse_date,
    split_fields,
)
from isotherm.operators.lookup import lookup
from isotherm.operators.totals import TOTALS_COLUMNS, total_aggregates
from isotherm.schema import CITY, COUNTRY, Entity
from isotherm.scratch import checkpoint
from isotherm.sources.lines import blank_headers, data_lines

TEXT_KEY = ("file_id", "line")


class MalformedNumberError(ValueError):
    """Raised when a strict load encounters a non-numeric temperature or uncertainty."""


@dataclass(frozen=True)
class CsvLoad:
    """The loaded ``rows`` and the ``rejected`` lines (columns ``file_id``, ``line`` and ``copies``)."""

    rows: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class TotalsLoad(CsvLoad):
    """Yearly totals, with a reconciliation ``report`` that accounts for every line of every file.

    Each of a file's ``total_lines`` is counted in the first matching category: ``skipped_lines`` (blank or header),
    ``rejected_lines``, ``null_temps``, ``undated_readings`` or ``dated_readings``. ``bad_dates`` counts records with
    an invalid date, with or without a temperature, and ``first_bad_date_line`` is the line number of the first one.
    """

    report: DataFrame


def nullify_valid_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Set ``line`` to null where it passes a fast validity check, so that validation skips nearly all parsing."""
    line = col("line")
    return lines.withColumn(
        "line", when(~is_plainly_sound(line, len(entity.columns)), line)
    )


def with_fields(lines: DataFrame, entity: Entity) -> DataFrame:
    """Split each line and add the entity's columns as raw strings."""
    # Catalyst does not push filters through a generator, so predicate pushdown cannot duplicate the split.
    return lines.select("*", inline(array(split_fields(col("line"), entity.columns))))


def _parse_field(field: StructField) -> Column:
    raw_value = col(field.name)
    if isinstance(field.dataType, DateType):
        return parse_date(raw_value)
    if isinstance(field.dataType, NumericType):
        return raw_value.try_cast(field.dataType)
    if field.name in (CITY.name, COUNTRY.name):
        return coalesce(raw_value, lit(""))
    return when(raw_value != "", raw_value)


def parse_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Add the entity's typed columns and a ``rejected`` flag to every line."""
    is_rejected = is_malformed_number(col("avg_temp")) | is_malformed_number(
        col("avg_temp_uncertainty")
    )
    typed_columns = [_parse_field(field).alias(field.name) for field in entity.schema]
    return with_fields(lines, entity).select(
        *lines.columns, is_rejected.alias("rejected"), *typed_columns
    )


def load_records(lines: DataFrame, entity: Entity, strict: bool = False) -> CsvLoad:
    """Load typed records. Lines are validated eagerly; records are parsed lazily."""
    parsed = _nullify_record_text(
        parse_lines(nullify_valid_lines(lines, entity), entity)
    )
    classifier = _LineClassifier(
        parsed.groupBy(*TEXT_KEY).agg(*_occurrence_aggregates())
    )
    return CsvLoad(classifier.records(lines, entity), classifier.rejected(strict))


def load_yearly_totals(
    lines: DataFrame, entity: Entity, strict: bool = False
) -> TotalsLoad:
    """Compute the yearly totals to store. The same scan and shuffle yield the headers, rejected lines and report."""
    if "row_id" not in lines.columns:
        lines = lines.withColumns(
            {"block_start": lit(None).cast("long"), "row_id": col("line_no")}
        )
    is_file_group = col("file_id").isNotNull()
    groups = _aggregate_lines(lines, entity)
    classifier = _LineClassifier(groups.filter(is_file_group))
    if classifier.a_header_parses:
        groups = _aggregate_lines(blank_headers(lines), entity)
        classifier = _LineClassifier(groups.filter(is_file_group))
    totals = groups.filter(~is_file_group & (col("readings") > 0)).select(
        entity.name, "year", *TOTALS_COLUMNS
    )
    report = classifier.report().select(lit(entity.name).alias("entity"), "*")
    return TotalsLoad(totals, classifier.rejected(strict), report)


def _aggregate_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Compute totals per name and year, and counts per file block of records and of each distinct non-record line."""
    line_keys = [*TEXT_KEY, "block_start"]
    year_keys = [entity.name, "year"]
    is_undated = col("dt").isNull()
    return checkpoint(
        _nullify_record_text(parse_lines(lines, entity))
        .withColumns(
            {"year": year("dt"), "avg_temp": when(~col("rejected"), col("avg_temp"))}
        )
        .groupingSets([line_keys, year_keys], *line_keys, *year_keys)
        .agg(
            *_occurrence_aggregates(),
            *total_aggregates(),
            count_if(is_undated).alias("undated"),
            count_if(is_undated & col("avg_temp").isNotNull()).alias(
                "undated_readings"
            ),
            F.min("row_id").alias("first_row"),
            F.min(when(is_undated, col("row_id"))).alias("first_undated_row"),
        )
    )


def _nullify_record_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null for accepted records, so that they form a single group per file."""
    line = col("line")
    return parsed.withColumn("line", when(col("rejected") | is_blank(line), line))


def _occurrence_aggregates() -> list[Column]:
    return [F.min("line_no").alias("first_line_no"), F.count("*").alias("copies")]


class _LineClassifier:
    """Separates headers from rejected lines, given the first position and count of each non-record line per file.

    Header fields are non-numeric, so headers and their duplicates normally fail parsing like rejected lines do.
    Records only need to be compared with the header when a header itself parses as a record.
    """

    def __init__(self, line_counts: DataFrame):
        line_counts = checkpoint(line_counts)
        headers = checkpoint(
            line_counts.groupBy("file_id").agg(
                min_by("line", "first_line_no").alias("header")
            )
        )
        self._texts = lookup(line_counts, headers, ["file_id"], stored=True)
        self.a_header_parses = not headers.filter(col("header").isNull()).isEmpty()

    def records(self, lines: DataFrame, entity: Entity) -> DataFrame:
        lines = (
            data_lines(lines)
            if self.a_header_parses
            else lines.filter(~is_blank(col("line")))
        )
        return (
            parse_lines(lines, entity).filter(~col("rejected")).select(*entity.columns)
        )

    def rejected(self, strict: bool) -> DataFrame:
        rejected_df = (
            self._texts.filter(_is_rejected())
            .groupBy(*TEXT_KEY)
            .agg(F.sum("copies").alias("copies"))
        )
        if strict and (example := rejected_df.first()):
            raise MalformedNumberError(
                f"not a number in file {example.file_id}: {example.line!r}"
            )
        return rejected_df

    def report(self) -> DataFrame:
        """Return the per-file metrics of :class:`TotalsLoad`. Requires line counts from :func:`_aggregate_lines`."""
        is_record = col("line").isNull()
        copies = col("copies")
        readings = col("readings")
        metrics = {
            "total_lines": (lit(True), copies),
            "skipped_lines": (~is_record & ~_is_rejected(), copies),
            "rejected_lines": (_is_rejected(), copies),
            "null_temps": (is_record, copies - readings),
            "undated_readings": (is_record, col("undated_readings")),
            "dated_readings": (is_record, readings - col("undated_readings")),
            "bad_dates": (is_record, col("undated")),
        }
        block_metrics = self._texts.groupBy("file_id", "block_start").agg(
            *(
                F.sum(when(condition, count).otherwise(0)).alias(name)
                for name, (condition, count) in metrics.items()
            ),
            F.min("first_row").alias("first_row"),
            F.min(when(is_record, col("first_undated_row"))).alias("bad_row"),
        )
        cumulative_lines = F.sum("total_lines").over(
            Window.partitionBy("file_id").orderBy("block_start")
        )
        bad_line_no = (
            cumulative_lines
            - col("total_lines")
            + col("bad_row")
            - col("first_row")
            + 1
        )
        return (
            block_metrics.withColumn(
                "bad_line", nvl2("block_start", bad_line_no, "bad_row")
            )
            .groupBy("file_id")
            .agg(
                *(F.sum(name).alias(name) for name in metrics),
                F.min("bad_line").alias("first_bad_date_line"),
            )
        )


def _is_rejected() -> Column:
    """Match non-record lines that are neither blank nor headers. Null for records, whose ``line`` is null."""
    return ~is_blank(col("line")) & ~equals_ignore_case(col("line"), col("header"))
