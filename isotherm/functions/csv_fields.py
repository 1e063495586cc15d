"""Column expressions for parsing and validating the lines and fields of temperature CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_csv,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

# The whole field must match yyyy-M-d. Year 0000 is rejected because the calendar has no year zero.
DATE_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
# A decimal with optional sign and exponent, NaN or Infinity. Leading and trailing spaces are allowed.
NUMBER_PATTERN = (
    r"\A *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity) *+\z"
)
# A double-quoted field, with embedded quotes escaped by doubling.
QUOTED_FIELD_PATTERN = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])'
# Spark's CSV parser fails the whole job on a line with more fields than this.
MAX_PARSED_FIELDS = 20_480


def split_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Parse the leading fields of a line into a struct of strings. Empty and missing fields are null."""
    schema = ", ".join(f"{name} string" for name in field_names)
    leading_fields_pattern = (
        rf"\A(?:(?:{QUOTED_FIELD_PATTERN}|[^,]*+),?){{{len(field_names)}}}"
    )
    safe_line = when(octet_length(line) < MAX_PARSED_FIELDS, line).otherwise(
        regexp_extract(line, leading_fields_pattern, 0)
    )
    return from_csv(safe_line, lit(schema), {"escape": '"', "mode": "PERMISSIVE"})


def count_fields(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, QUOTED_FIELD_PATTERN, "")
    ).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1


def is_plainly_sound(line: Column, num_fields: int) -> Column:
    """Run a fast-path check that accepts nearly all valid lines with ``num_fields`` fields and no invalid ones."""
    date_pattern = r"[1-9]\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    number_pattern = r"(?:-?\d++(?:\.\d++)?)"
    text_pattern = r'(?:[^,"]++|"[^"]++")'
    return line.rlike(
        rf"\A{date_pattern},{number_pattern}?,{number_pattern}?,{text_pattern}"
        + f",{text_pattern}?" * (num_fields - 4)
        + r"\z"
    )


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def equals_ignore_case(line: Column, other: Column) -> Column:
    return lower(line).eqNullSafe(lower(other))


def parse_date(field: Column) -> Column:
    """Parse the whole field as a date, returning null if it is invalid."""
    return when(field.rlike(DATE_PATTERN), field.try_cast("date"))


def is_malformed_number(field: Column) -> Column:
    """Return true if the field is non-null, non-empty and not a valid number."""
    return field.isNotNull() & (field != "") & ~field.rlike(NUMBER_PATTERN)
