"""Read CSV files as DataFrames of raw lines with columns ``file_id``, ``line_no`` and ``line``.

Lines are read as text and split afterwards. This preserves each file's header and the exact text of malformed
lines, both of which ``spark.read.csv`` discards. Large files are still read in parallel blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, monotonically_increasing_id, when

from isotherm.functions.csv_fields import equals_ignore_case, is_blank
from isotherm.operators.lookup import lookup
from isotherm.scratch import checkpoint_as_parquet

Paths = str | Sequence[str]


def text_options(line_sep: str | None) -> dict[str, str]:
    """Return text reader options with recursive file lookup enabled.

    LF, CR and CRLF are all line separators unless ``line_sep`` specifies one. For example, spreadsheets end
    lines with CRLF and leave a bare LF inside a cell.
    """
    return {"recursiveFileLookup": "true"} | ({"lineSep": line_sep} if line_sep else {})


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and block offset to each line of a batch or streaming text scan."""
    return text_df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line"),
    )


def with_first_block_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to :func:`with_file_metadata` rows: increasing in a file's first block, null in later blocks.

    This avoids a shuffle and is enough to find each file's first line. A later aggregation can derive any exact
    line number from ``block_start`` and ``row_id``, which is consecutive within a block.
    """
    numbered = lines.withColumn("row_id", monotonically_increasing_id())
    line_no = when(col("block_start") == 0, col("row_id"))
    return numbered.select(
        "file_id", line_no.alias("line_no"), "line", "block_start", "row_id"
    )


def _read_blocks(spark: SparkSession, paths: Paths, line_sep: str | None) -> DataFrame:
    return with_file_metadata(spark.read.options(**text_options(line_sep)).text(paths))


def read_lines(
    spark: SparkSession, paths: Paths, line_sep: str | None = None
) -> DataFrame:
    """Read lines from files, directories or glob patterns, numbered by :func:`with_first_block_line_numbers`."""
    return with_first_block_line_numbers(_read_blocks(spark, paths, line_sep))


def read_numbered_lines(
    spark: SparkSession, paths: Paths, line_sep: str | None = None
) -> DataFrame:
    """Read lines with exact 1-based line numbers, for reports that reference specific lines."""
    # File splits can differ between scans, so checkpoint the lines to keep their row IDs stable.
    scanned = _read_blocks(spark, paths, line_sep).withColumn(
        "row_id", monotonically_increasing_id()
    )
    lines = checkpoint_as_parquet(scanned, "lines")
    block_keys = ["file_id", "block_start"]
    block_sizes = lines.groupBy(*block_keys).agg(
        count("*").alias("lines"), F.max("row_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    offsets = block_sizes.select(
        *block_keys, (last_line_no - col("last_id")).alias("offset")
    )
    line_no = col("row_id") + col("offset")
    return lookup(lines, offsets, block_keys).select(
        "file_id", line_no.alias("line_no"), "line"
    )


def with_header(lines: DataFrame) -> DataFrame:
    """Add ``header`` and ``header_no``: the text and number of each file's lowest-numbered line."""
    headers = (
        lines.filter(col("line_no").isNotNull())
        .groupBy("file_id")
        .agg(
            min_by("line", "line_no").alias("header"),
            F.min("line_no").alias("header_no"),
        )
    )
    return lookup(lines, headers, ["file_id"])


def blank_headers(lines: DataFrame) -> DataFrame:
    """Replace lines that match their file's header, ignoring case, with empty strings."""
    line = when(equals_ignore_case(col("line"), col("header")), "").otherwise(
        col("line")
    )
    return with_header(lines).withColumn("line", line).select(*lines.columns)


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out blank lines and lines that match their file's header, ignoring case."""
    line = col("line")
    is_data = ~is_blank(line) & ~equals_ignore_case(line, col("header"))
    return with_header(lines).filter(is_data).select(*lines.columns)
