"""Null-safe semi and anti joins against a key set: a checkpointed DataFrame of distinct keys with no other columns.

A small key set is broadcast. For a large one, a Bloom filter is broadcast instead and only the rows that pass it are
shuffled for the exact join, so the cost scales with the number of keys rather than the size of the table.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType

from isotherm import settings
from isotherm.operators.lookup import key_hash, lookup, size_in_bytes
from isotherm.scratch import checkpoint, checkpoint_as_parquet

# A key sets one bit in each 64-bit word of its Bloom filter block. The blocks total at most 32 MB as Spark rows;
# exceeding their capacity only sends more false positives to the exact join.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 400_000


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``."""
    df = _filter_by_key_range(df, keys)
    size = size_in_bytes(keys)
    if size <= settings.broadcast_bytes(df.sparkSession):
        return lookup(df, keys, keys.columns, "left_semi", stored=True, size=size)
    keys = _filter_by_key_range(keys, df.select(*keys.columns))
    candidates_df, _ = _split_by_bloom_filter(df, keys)
    return lookup(candidates_df, keys, keys.columns, "left_semi", stored=True)


def anti_join_keys(
    df: DataFrame, keys: DataFrame, checkpoint_input: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``keys``.

    With a large key set ``df`` is scanned repeatedly, so set ``checkpoint_input`` if it is expensive to recompute.
    """
    size = size_in_bytes(keys)
    if size <= settings.broadcast_bytes(df.sparkSession):
        return lookup(df, keys, keys.columns, "left_anti", stored=True, size=size)
    df = checkpoint_as_parquet(df, "lookup") if checkpoint_input else df
    keys = _filter_by_key_range(keys, df.select(*keys.columns))
    candidates_df, unmatched_df = _split_by_bloom_filter(df, keys)
    return unmatched_df.unionByName(
        lookup(candidates_df, keys, keys.columns, "left_anti", stored=True)
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows whose key is in ``keys``, possibly with false positives, without shuffling ``df``."""
    size = size_in_bytes(keys)
    if size <= settings.broadcast_bytes(df.sparkSession):
        return lookup(df, keys, keys.columns, "left_semi", stored=True, size=size)
    candidates_df, _ = _split_by_bloom_filter(df, keys)
    return candidates_df


def deduplicate_messages(messages: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Drop duplicate messages and those whose ``msg_id`` is in ``seen_ids``, and checkpoint the result."""
    distinct_df = checkpoint(messages.distinct())
    return checkpoint(
        distinct_df.join(
            _filter_by_key_range(seen_ids, distinct_df.select("msg_id")),
            "msg_id",
            "left_anti",
        )
    )


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys`` and rows whose key definitely is not."""
    hash_col = key_hash(df, keys, keys.columns).alias("_hash")
    block_id = pmod(
        xxhash64("_hash"), lit(min(keys.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS))
    )
    masks = {
        f"_word{i}": expr(f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))")
        for i in range(WORDS_PER_BLOCK)
    }
    by_block = (
        keys.select(hash_col)
        .withColumn("_block", block_id)
        .repartition("_block")
        .groupBy("_block")
    )
    blocks = checkpoint(
        by_block.agg(*(bit_or(mask).alias(word) for word, mask in masks.items()))
    )

    all_bits_set = reduce(
        operator.and_, (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    might_match = coalesce(all_bits_set, lit(False))
    probed_df = df.select("*", hash_col).join(
        broadcast(blocks), block_id == col("_block"), "left"
    )
    return probed_df.filter(might_match).drop(
        "_hash", *blocks.columns
    ), probed_df.filter(~might_match).drop("_hash", *blocks.columns)


def _filter_by_key_range(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter date and integer key columns by literal min/max bounds, so Parquet scans prune partitions and row groups."""
    range_columns = [
        field.name
        for field in keys.schema
        if isinstance(field.dataType, (DateType, IntegralType))
    ]
    if not range_columns:
        return df
    ranges = keys.agg(
        *(
            array(F.min(name), F.max(name)).cast("array<string>")
            for name in range_columns
        )
    ).first()
    for name, bounds in zip(range_columns, ranges):
        low, high = (lit(bound).cast(keys.schema[name].dataType) for bound in bounds)
        df = df.filter(col(name).between(low, high) | col(name).isNull())
    return df
