"""Exact percentiles for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in one task, which is the cheapest option for
typical groups. Oversized groups use a distributed sort instead, and only the required ranks are selected.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exists,
    first,
    floor,
    lit,
    spark_partition_id,
    when,
)

from isotherm import settings
from isotherm.operators.lookup import lookup
from isotherm.scratch import checkpoint

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame, keys: Sequence[str], small_fn: Transform, large_fn: Transform
) -> DataFrame:
    """Apply ``small_fn`` to groups that fit in one task and ``large_fn`` to any oversized groups."""
    exceeds_limit = col("count") > settings.rows_per_task(df.sparkSession)
    hot_keys = checkpoint(df.groupBy(*keys).count().filter(exceeds_limit).select(*keys))
    if hot_keys.isEmpty():
        return small_fn(df)
    small_groups, large_groups = (
        lookup(df, hot_keys, keys, how, stored=True)
        for how in ("left_anti", "left_semi")
    )
    return small_fn(small_groups).unionByName(large_fn(large_groups))


def compute_sorted_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    fractions: Mapping[str, float],
    frequency: Column | int = 1,
) -> DataFrame:
    """Compute exact percentiles per key without collecting a whole group in one task.

    Returns the keys, a ``readings`` count and one column per entry in ``fractions``. For ``n`` sorted values,
    fraction ``p`` is at zero-based position ``p * (n - 1)``, linearly interpolated between adjacent values.
    Each input row is counted ``frequency`` times.
    """
    counts = df.groupBy(*keys, value.alias("value")).agg(
        F.sum(lit(frequency)).alias("count")
    )
    # Range boundaries are sampled, so checkpoint to give both downstream plans the same partitions.
    partitioned = checkpoint(
        counts.repartitionByRange(*keys, "value").withColumn(
            "slice", spark_partition_id()
        )
    )

    key_window = Window.partitionBy(*keys)
    slice_offsets = (
        partitioned.groupBy(*keys, "slice")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "n": F.sum("size").over(key_window),
                "end": F.sum("size").over(key_window.orderBy("slice")),
            }
        )
        .withColumn("start", col("end") - col("size"))
    )
    positions = {
        name: (col("n") - 1) * fraction for name, fraction in fractions.items()
    }
    ranks = array(
        *(
            round_fn(position)
            for position in positions.values()
            for round_fn in (floor, ceil)
        )
    )
    target_slices = slice_offsets.filter(
        exists(ranks, lambda rank: (col("start") <= rank) & (rank < col("end")))
    )

    cumulative_count = col("start") + F.sum("count").over(
        Window.partitionBy(*keys, "slice").orderBy("value")
    )
    ranked = lookup(partitioned, target_slices, [*keys, "slice"]).withColumn(
        "values_up_to", cumulative_count
    )

    def interpolate_at(position: Column) -> Column:
        low, high = (
            F.min(when(col("values_up_to") > round_fn(position), col("value")))
            for round_fn in (floor, ceil)
        )
        return low + (high - low) * first(position - floor(position))

    percentiles = [
        interpolate_at(position).alias(name) for name, position in positions.items()
    ]
    return ranked.groupBy(*keys).agg(first("n").alias("readings"), *percentiles)
