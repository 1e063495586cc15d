"""Skew-resistant prefix sums per group, in a deterministic pseudo-random order.

Input rows need the columns ``group``, ``draw`` (a 64-bit hash used as the sort key) and ``amount``. The leading
bits of the hash split each group into buckets. Only the bucket totals are accumulated per group, so even a heavily
skewed group is distributed across all tasks. The number of buckets does not affect the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct

BUCKETS_PER_TASK = 2


def compute_bucket_totals(df: DataFrame) -> DataFrame:
    """Return each bucket's key (``stretch``), ``group``, total (``stretch_amount``) and offset (``stretch_start``)."""
    totals = df.groupBy("group", _leading_bits(df)).agg(
        F.sum("amount").alias("stretch_amount")
    )
    return totals.select(
        struct("group", "bits").alias("stretch"),
        "group",
        "stretch_amount",
        _exclusive_prefix_sum(
            "stretch_amount", Window.partitionBy("group").orderBy("bits")
        ).alias("stretch_start"),
    )


def with_offsets(df: DataFrame, bucket_totals: DataFrame) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within the group, and the columns of the row's bucket."""
    offset_in_bucket = _exclusive_prefix_sum(
        "amount", Window.partitionBy("stretch").orderBy("draw", "amount")
    )
    return (
        df.withColumn("stretch", struct("group", _leading_bits(df)))
        .withColumn("before", offset_in_bucket)
        .join(bucket_totals.drop("group"), "stretch")
        .withColumn("before", col("stretch_start") + col("before"))
    )


def _leading_bits(df: DataFrame) -> Column:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shiftright(
        "draw", 64 - (num_partitions * BUCKETS_PER_TASK - 1).bit_length()
    ).alias("bits")


def _exclusive_prefix_sum(column: str, window) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(column)
