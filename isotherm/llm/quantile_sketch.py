"""A mergeable quantile sketch for non-negative numbers, in built-in functions.

This is the sketch of Masson et al., "DDSketch" (2019): counts in buckets whose bounds grow geometrically. Sketches
merge by adding their counts bucket by bucket. So merging is a plain sum that spreads over all tasks, and unlike
Spark's own percentile sketch it gives the same result in any order.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    greatest,
    lit,
    log,
    struct,
    when,
)

from isotherm.llm.expressions import evaluate_once

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Below the bucket of any positive double, and low enough that its representative value underflows to exactly zero.
ZERO_BUCKET = -(2**20)


def bucket_index(value: Column) -> Column:
    return coalesce(ceil(log(value) / math.log(BUCKET_GROWTH_FACTOR)), lit(ZERO_BUCKET))


def quantile(sketch: Column, probability: float) -> Column:
    """Estimate the smallest value whose cumulative frequency reaches ``probability``, within the relative error.

    ``sketch`` is a sorted array of (``bucket``, ``count``) structs. Returns null if it is empty.
    """

    def sum_counts(entries: Column) -> Column:
        return aggregate(
            entries, lit(0).cast("long"), lambda acc, entry: acc + entry["count"]
        )

    def find_bucket(rank: Column) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            next_acc = entry.withField("count", acc["count"] + entry["count"])
            return when(acc["count"] < rank, next_acc).otherwise(acc)

        initial = struct(
            lit(None).cast("long").alias("bucket"), lit(0).cast("long").alias("count")
        )
        return aggregate(sketch, initial, accumulate)["bucket"]

    return (
        2
        * F.pow(
            BUCKET_GROWTH_FACTOR,
            evaluate_once(
                greatest(probability * sum_counts(sketch), lit(1)), find_bucket
            ),
        )
        / (BUCKET_GROWTH_FACTOR + 1)
    )
