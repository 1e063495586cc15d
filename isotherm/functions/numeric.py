"""Helpers for floating-point temperatures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, isnull, lit, when, xxhash64

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826


def is_finite(column: str) -> Column:
    """Exclude infinities and NaN, which Spark ranks above infinity. Plain comparisons allow predicate pushdown."""
    return (col(column) > float("-inf")) & (col(column) < float("inf"))


def finite_or_null(column: str) -> Column:
    return when(is_finite(column), col(column))


def round_for_comparison(value: Column) -> Column:
    """Round to six decimals so that floating-point summation order does not affect comparisons."""
    return F.round(value, 6)


def exceeds(value: Column, other: Column) -> Column:
    """Check ``value > other`` at six decimals. The unrounded comparison runs first to short-circuit most rounding."""
    return (value > other) & (round_for_comparison(value) > round_for_comparison(other))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def array_sum(values: Column | str) -> Column:
    """Sum a numeric array. Return 0 if it is empty, and null if the array or any element is null."""
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def null_safe_hash(*columns: str) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain ``xxhash64``, is sensitive to which ones are null."""
    return xxhash64(*columns, *(isnull(column) for column in columns))
