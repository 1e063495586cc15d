"""Connect all 64-bit fingerprints within a Hamming radius using covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each bit position gets a
non-zero vector of radius + 1 bits, and for each non-zero vector v one mask keeps the positions whose vector has an
odd inner product with v. Some v is orthogonal to the vectors of any ``radius`` positions, so two fingerprints that
differ in at most that many positions are equal under its mask and hash to the same bucket.

The members of a bucket differ only in the bits that its mask drops. An oversized bucket can therefore be split
without false negatives by covering those bits in the same way. At radius 2, one split leaves 12 free bits, which
caps every bucket at 4,096 fingerprints regardless of the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_from_arrays,
    size,
    when,
)

from isotherm.operators.lookup import lookup
from isotherm.scratch import checkpoint

FINGERPRINT_BITS = 64
BUCKET_COLUMNS = ["mask", "key"]


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build signed masks that keep ``fixed_bits``, such that any ``radius`` other bits are dropped by some mask."""
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed_bits >> bit & 1]
    vectors = range(1, 2 ** (radius + 1))
    masks = [
        fixed_bits
        | sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    ]
    return [
        (mask + 2 ** (FINGERPRINT_BITS - 1)) % 2**FINGERPRINT_BITS
        - 2 ** (FINGERPRINT_BITS - 1)
        for mask in masks
    ]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = 4_096
) -> DataFrame:
    """Return edges (``node``, ``other``) that transitively connect distinct ``fingerprint`` values within ``radius``.

    Each bucket emits a spanning forest instead of all matching pairs, which gives the same connected components
    with at most one edge per bucket member.
    """
    if max_bucket_size < 2**radius:
        raise ValueError("max_bucket must be at least 2 ** radius")
    masks = set(build_covering_masks(radius))
    entries = _assign_buckets(fingerprints, _mask_array(masks))
    while refined_masks := _refine_masks(masks, radius, max_bucket_size):
        oversized = checkpoint(
            entries.groupBy(*BUCKET_COLUMNS)
            .count()
            .filter(col("count") > max_bucket_size)
        )
        if not oversized.count():
            break
        mask_map = map_from_arrays(
            _mask_array(refined_masks), array(*map(_mask_array, refined_masks.values()))
        )
        split_masks = when(col("count").isNotNull(), mask_map[col("mask")])
        entries = _assign_buckets(
            lookup(entries, oversized, BUCKET_COLUMNS, "left", stored=True),
            coalesce(split_masks, array("mask")),
        )
        masks = set().union(*refined_masks.values())

    buckets = (
        entries.repartition(*BUCKET_COLUMNS)
        .groupBy(*BUCKET_COLUMNS)
        .agg(collect_set("fingerprint").alias("members"))
    )
    candidate_buckets = buckets.filter(size("members") > 1).select("members")
    return candidate_buckets.mapInArrow(
        partial(_build_spanning_forests, radius=radius), "node bigint, other bigint"
    )


def _refine_masks(
    masks: set[int], radius: int, max_bucket_size: int
) -> dict[int, set[int]]:
    """Map each mask whose buckets could exceed ``max_bucket_size`` to the masks that split them."""
    coarse_masks = [
        mask
        for mask in masks
        if 2 ** (~mask % 2**FINGERPRINT_BITS).bit_count() > max_bucket_size
    ]
    refined_masks = {
        mask: set(build_covering_masks(radius, mask)) for mask in coarse_masks
    }
    return {
        mask: split_masks
        for mask, split_masks in refined_masks.items()
        if mask not in split_masks
    }


def _mask_array(masks) -> Column:
    return lit(np.array(list(masks), dtype=np.int64))


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    exploded = df.select("fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within buckets, vectorized per batch, and link each to the minimum of its component."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_indices = np.unique(members, return_inverse=True)
        root = np.arange(len(nodes))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            matches = left[
                np.bitwise_count(
                    (members[left] ^ members[left + offset]).view(np.uint64)
                )
                <= radius
            ]
            root = _merge_components(
                root, node_indices[matches], node_indices[matches + offset]
            )
        is_non_root = nodes != nodes[root]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[root][is_non_root]}
        )


def _merge_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each ``(src, dst)`` pair and return the smallest node index in every node's component."""
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root
