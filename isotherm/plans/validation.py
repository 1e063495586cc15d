"""Validation of incoming CSV files that reports defects by file and line number.

Both jobs take numbered lines per entity, either from a line table or from ``read_numbered_lines`` on the raw files.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from isotherm.functions.csv_fields import (
    count_fields,
    equals_ignore_case,
    is_blank,
    is_malformed_number,
    is_plainly_sound,
    parse_date,
)
from isotherm.operators.lookup import lookup
from isotherm.schema import ENTITIES, Entity
from isotherm.scratch import checkpoint
from isotherm.session import run_concurrently
from isotherm.sinks.targets import ParquetTarget, Target
from isotherm.sources.csv_records import nullify_valid_lines, parse_lines, with_fields
from isotherm.sources.dataset import read_line_table
from isotherm.sources.lines import with_header

DEFECTS_TABLE = "line_defects"
# Defects that cause a strict load to reject the whole file.
FATAL_DEFECTS = ("too_few_fields", "bad_temperature", "bad_uncertainty")


def _field_checks(entity: Entity) -> dict[str, Column]:
    """Map each data line defect to the condition that detects it in the raw string fields."""
    field_count = count_fields(col("line"))
    return {
        "too_few_fields": field_count < len(entity.columns),
        "extra_fields": field_count > len(entity.columns),
        "bad_date": parse_date(col("dt")).isNull(),
        "bad_temperature": is_malformed_number(col("avg_temp")),
        "bad_uncertainty": is_malformed_number(col("avg_temp_uncertainty")),
        "empty_name": coalesce(entity.name, lit("")) == "",
    }


def find_line_defects(lines: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per defect for each line after the header.

    Blank lines and repeated headers are not reported with any other defect.
    """
    line = col("line")
    is_header = equals_ignore_case(line, col("header"))
    is_suspect = is_header | ~is_plainly_sound(line, len(entity.columns))
    suspect_lines = with_header(lines).filter(
        (col("line_no") > col("header_no")) & is_suspect
    )

    field_defects = [
        when(condition, defect) for defect, condition in _field_checks(entity).items()
    ]
    defects = (
        when(is_blank(line), array(lit("blank")))
        .when(is_header, array(lit("repeated_header")))
        .otherwise(array(*field_defects))
    )
    return (
        with_fields(suspect_lines, entity)
        .select(
            lit(entity.name).alias("entity"),
            "file_id",
            "line_no",
            explode(defects).alias("defect"),
            line,
        )
        .filter(col("defect").isNotNull())
    )


def quarantine_defects(
    spark: SparkSession, lines: Mapping[Entity, DataFrame], quarantine: Target
) -> DataFrame:
    """Write the defects of all lines to the table ``line_defects`` and return that table."""
    defects = run_concurrently(
        spark, lambda entity: find_line_defects(lines[entity], entity), list(lines)
    )
    quarantine.write(DEFECTS_TABLE, reduce(DataFrame.unionByName, defects))
    return quarantine.read(DEFECTS_TABLE)


def load_valid_files(lines: DataFrame, entity: Entity, target: Target) -> DataFrame:
    """Load valid files into ``city_records`` or ``country_records`` and return a load report for every file.

    A single line with too few fields or a malformed number rejects the whole file. A rejected file
    contributes no records and does not block other files.
    """
    line = col("line")
    checks = _field_checks(entity)
    is_data = ~is_blank(line) & ~equals_ignore_case(line, col("header"))
    has_fatal_defect = col("is_data") & reduce(
        operator.or_, (checks[defect] for defect in FATAL_DEFECTS)
    )
    classified_lines = with_header(lines).withColumn("is_data", is_data)
    file_results = checkpoint(
        with_fields(nullify_valid_lines(classified_lines, entity), entity)
        .withColumn("fault", when(has_fatal_defect, col("line_no")))
        .groupBy("file_id", "header")
        .agg(
            count_if("is_data").alias("data_lines"),
            count("fault").alias("faulty_lines"),
            F.min("fault").alias("first_faulty_line"),
            (count("fault") == 0).alias("accepted"),
        )
    )

    table = f"{entity.name}_records"
    accepted_files = file_results.filter("accepted").select("file_id", "header")
    accepted_lines = lookup(lines, accepted_files, ["file_id"], stored=True).filter(
        is_data
    )
    target.write(
        table, parse_lines(accepted_lines, entity).select("file_id", *entity.columns)
    )

    return file_results.join(
        target.read(table).groupBy("file_id").count(), "file_id", "left"
    ).select(
        lit(entity.name).alias("entity"),
        *file_results.drop("header").columns,
        coalesce("count", lit(0)).alias("loaded_rows"),
    )


def csv_line_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each defect in the raw lines with its file and line number, so that providers can fix their files."""
    lines = {entity: read_line_table(spark, data_dir, entity) for entity in ENTITIES}
    return quarantine_defects(spark, lines, ParquetTarget.in_scratch(spark))


def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load of each input file and report the outcome per file."""
    target = ParquetTarget.in_scratch(spark)

    def load_entity(entity: Entity) -> DataFrame:
        return load_valid_files(
            read_line_table(spark, data_dir, entity), entity, target
        )

    return reduce(DataFrame.unionByName, run_concurrently(spark, load_entity, ENTITIES))
