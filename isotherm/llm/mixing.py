"""Source mixing with target weights that vary over the course of training.

Training progress is a position from 0 to 1. A source's schedule defines its weight at evenly spaced positions,
with linear interpolation between them. The integral of the schedule determines the source's share of the word
budget, and its cumulative integral is the source's cumulative demand. Each source's documents are arranged in a
deterministic pseudo-random order, repeated every epoch, and each document is scheduled at the position where the
cumulative demand reaches its midpoint.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    raise_error,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from isotherm.llm.expressions import (
    evaluate_once,
    alias_passthrough_columns,
    split_words,
)
from isotherm.llm.offsets import compute_bucket_totals, with_offsets
from isotherm.scratch import checkpoint

OUTPUT_COLUMNS = ("size", "source_size", "target", "taken", "positions")


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0
) -> DataFrame:
    """Compute how many times each document is sampled and at which training positions.

    ``schedules`` has one row per ``source``, with two or more non-negative ``weights``. The word budget is
    ``volume`` times the corpus word count, allocated to sources in proportion to their mean weights. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed among the other sources.

    Adds the columns ``size`` (word count), ``source_size``, ``target`` (the source's word budget), ``taken`` (words
    sampled from this document, including repeats) and ``positions`` (one per occurrence). Documents are never split,
    so a source misses its target by at most half a document. The result depends only on the rows and the ``seed``.

    A null text has zero words. A null source is treated as a regular source, and a source with no schedule or
    all-zero weights gets no budget. Rows with a null or duplicate id each count as a document. Other columns are
    passed through unless their names collide with an output column.
    """
    aliased_cols, restored_cols = alias_passthrough_columns(docs, *OUTPUT_COLUMNS)
    keyed_docs = docs.select(
        *aliased_cols,
        col("source").alias("group"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        size(split_words(col("text"))).cast("long").alias("amount"),
    )
    bucket_totals = checkpoint(compute_bucket_totals(keyed_docs))
    source_sizes = bucket_totals.groupBy(col("group").alias("source")).agg(
        F.sum("stretch_amount").alias("source_size")
    )
    targets = compute_source_targets(source_sizes, schedules, volume, max_epochs)
    docs_with_offsets = with_offsets(
        keyed_docs, bucket_totals.join(targets, col("group").eqNullSafe(col("source")))
    )

    epochs = sequence(lit(0), lit(max(math.ceil(max_epochs), 1) - 1))
    midpoints = transform(
        epochs,
        lambda epoch: epoch * col("source_size") + col("before") + col("amount") / 2,
    )
    sampled_midpoints = F.filter(midpoints, lambda midpoint: midpoint < col("target"))
    positions = transform(
        sampled_midpoints, lambda midpoint: _position_at_share(midpoint / col("target"))
    )
    return docs_with_offsets.withColumn("positions", positions).select(
        *restored_cols,
        col("amount").alias("size"),
        "source_size",
        "target",
        (col("amount") * size("positions")).alias("taken"),
        "positions",
    )


def explode_in_training_order(plan: DataFrame) -> DataFrame:
    """Return one row per document occurrence, with its ``epoch`` and ``position``, range-sorted by position."""
    occurrences = plan.drop("epoch", "position").select(
        "*", posexplode("positions").alias("epoch", "position")
    )
    return occurrences.drop("positions").orderBy("position", "doc_id")


def sort_by_first_position(plan: DataFrame) -> DataFrame:
    """Range-sort planned documents by their first position, with unsampled documents last."""
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    choices = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return (
        docs.select("source")
        .distinct()
        .select("source", choices[source_index % len(schedules)].alias("weights"))
    )


def compute_source_targets(
    source_sizes: DataFrame, schedules: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Return ``source_size``, ``target``, ``weights`` and their cumulative integral ``demand`` for each ``source``.

    Sources reach their caps in ascending order of size per unit of weight. For each source, assuming that exactly
    the preceding sources are capped gives a candidate rate in words per unit of weight, and the highest candidate is
    the true rate. Window functions over one row per source therefore replace iterative redistribution of the excess.
    """
    source_schedules = schedules.select(
        col("source").alias("scheduled"),
        col("weights").cast("array<double>").alias("weights"),
    ).withColumn("demand", _cumulative_integral(col("weights")))
    sources = source_sizes.join(
        source_schedules, col("source").eqNullSafe(col("scheduled")), "left"
    ).withColumns(
        {
            "weight": coalesce(element_at("demand", -1), lit(0.0)),
            "cap": col("source_size") * float(max_epochs),
        }
    )
    cap_order = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "source")
    preceding_rows = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = volume * F.sum("source_size").over(all_rows) - coalesce(
        F.sum("cap").over(preceding_rows), lit(0.0)
    )
    remaining_weight = F.sum("weight").over(all_rows) - coalesce(
        F.sum("weight").over(preceding_rows), lit(0.0)
    )
    rates = sources.withColumn(
        "rate",
        when(
            col("weight") > 0, try_divide(remaining_words, remaining_weight)
        ).otherwise(0),
    )
    target = least("cap", col("weight") * F.max("rate").over(all_rows))
    return rates.select(
        "source", "source_size", target.alias("target"), "weights", "demand"
    )


def _cumulative_integral(weights: Column) -> Column:
    """Compute the cumulative integral of a schedule at each of its points, using the trapezoidal rule."""
    num_segments = size(weights) - 1

    def append_area(acc: Column, i: Column) -> Column:
        return array_append(
            acc,
            element_at(acc, -1) + (weights[i - 1] + weights[i]) / (2 * num_segments),
        )

    is_valid = (num_segments >= 1) & forall(weights, lambda weight: weight >= 0)
    areas = aggregate(sequence(lit(1), num_segments), array(lit(0.0)), append_area)
    return when(is_valid, areas).otherwise(
        raise_error("a schedule needs two or more non-negative weights")
    )


def _position_at_share(share: Column) -> Column:
    """Return the position where a source reaches ``share`` of its demand, by inverting a piecewise quadratic."""
    weights = col("weights")
    demand = col("demand")
    num_segments = size(weights) - 1
    target_area = share * element_at(demand, -1)

    def solve_in_segment(i: Column) -> Column:
        weight = weights[i]
        slope = weights[i + 1] - weights[i]
        residual = (target_area - demand[i]) * num_segments
        # Solve weight * x + slope * x^2 / 2 = residual in a form that is also valid when the slope is zero.
        root = try_divide(
            2 * residual,
            weight + sqrt(greatest(weight * weight + 2 * slope * residual, lit(0.0))),
        )
        return (i + coalesce(root, lit(0.0))) / num_segments

    return evaluate_once(
        least(size(F.filter(demand, lambda area: area <= target_area)), num_segments)
        - 1,
        solve_in_segment,
    )
