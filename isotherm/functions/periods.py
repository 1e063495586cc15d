"""Calendar key expressions, all independent of the session time zone."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    make_timestamp,
    pmod,
    unix_micros,
)

MICROS_PER_DAY = 86_400_000_000


def century_of(year: Column) -> Column:
    """Return ``year div 100 + 1``: 1900 to 1999 are century 20, and 2000 starts century 21."""
    return (year / 100).cast("int") + 1


def period_start(year: Column, length: int, aligned_with: int = 0) -> Column:
    """Return the first year of the ``length``-year period containing ``year``, with ``aligned_with`` as the origin."""
    return year - pmod(year - aligned_with, lit(length))


def decade_of(year: Column) -> Column:
    return period_start(year, 10)


def month_number(year: Column, month: Column) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return year * 12 + month - 1


def month_number_from_date(date_col: str) -> Column:
    return month_number(F.year(date_col), F.month(date_col))


def month_start(month_index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return make_date(
        floor(month_index / 12).cast("int"), pmod(month_index, lit(12)) + 1, lit(1)
    )


def month_bit(date_col: str) -> Column:
    """Encode the calendar month as a bit flag, so ``bit_or`` can collect distinct months without a second shuffle."""
    return expr(f"shiftleft(1, month({date_col}) - 1)")


def is_in_years(years: set[int]) -> Column:
    """Check whether ``dt`` is in ``years``, using one range per run of consecutive years for predicate pushdown."""
    starts, ends = (
        sorted(year for year in years if year + step not in years) for step in (-1, 1)
    )
    predicates = (
        f"dt >= make_date({a}, 1, 1) AND dt <= make_date({b}, 12, 31)"
        for a, b in zip(starts, ends)
    )
    return reduce(operator.or_, map(expr, predicates), lit(False))


def utc_year_start(year: int) -> Column:
    """Return the start of a UTC year as a constant timestamp, so comparisons push down to the Parquet scan."""
    return make_timestamp(*map(lit, (year, 1, 1, 0, 0, 0, "UTC")))


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )
