"""Co-locate all months of each series in one partition with a single small shuffle.

Each task pre-aggregates a bounded number of rows at a time by series and month, so a skewed series is reduced to few
values. Each series is then shuffled as one row of arrays that mostly hold runs of equal values and compress well.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode
from pyspark.sql.types import StructType

from isotherm.functions.decimals import quantise_with_residuals

ROWS_AT_ONCE = 2_000_000
TICKS_PER_DEGREE = 1_000
# ``leads`` stores each month number minus its array index, so that consecutive months have equal entries.
PACKED_SCHEMA = (
    "leads array<int>, ticks array<smallint>, rests array<double>, counts array<int>"
)


def aggregate_month_totals(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return the ``total`` and ``count`` of non-null ``temp`` per key and ``month_no``, range-partitioned by key.

    A month whose rows span several input partitions or buffers has several partial totals, which the caller must sum.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(
                pa.table(batch)
                .group_by(list(keys), use_threads=False)
                .aggregate(list_aggregations)
            )
            buffered_rows += len(batch)
            if buffered_rows >= flush_threshold:
                yield from _pack_month_totals(
                    pa.concat_tables(buffer), keys
                ).to_batches()
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from _pack_month_totals(pa.concat_tables(buffer), keys).to_batches()

    list_aggregations = [("month_no", "list"), ("temp", "list")]
    flush_threshold = ROWS_AT_ONCE
    array_schema = StructType.fromDDL(PACKED_SCHEMA)
    packed_df = df.select(*keys, "month_no", "temp").mapInArrow(
        pack_batches, StructType([*df.select(*keys).schema, *array_schema])
    )
    return (
        packed_df.repartitionByRange(num_partitions, *keys)
        .select(*keys, posexplode(arrays_zip(*array_schema.names)))
        .select(
            *keys,
            (col("col.leads") + col("pos")).alias("month_no"),
            (
                col("col.ticks").cast("double") / TICKS_PER_DEGREE + col("col.rests")
            ).alias("total"),
            col("col.counts").alias("count"),
        )
    )


def _pack_month_totals(chunks: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Aggregate ``chunks``, whose rows each list some of a key's readings, into one row of monthly arrays per key."""
    indexed_chunks = chunks.select(keys).append_column(
        "part", pa.array(np.arange(len(chunks)))
    )
    series = indexed_chunks.group_by(list(keys), use_threads=False).aggregate(
        [("part", "list")]
    )
    chunk_indices = series["part_list"].combine_chunks()
    series_ids = np.empty(len(chunks), np.int64)
    series_ids[chunk_indices.flatten().to_numpy()] = (
        chunk_indices.value_parent_indices().to_numpy()
    )

    months = chunks["month_no_list"].combine_chunks()
    temps = chunks["temp_list"].combine_chunks().flatten()
    group_keys = (
        (series_ids[months.value_parent_indices().to_numpy()] << 32)
        + 2**31
        + months.flatten().to_numpy()
    )
    group_keys, group_ids = np.unique(group_keys, return_inverse=True)
    totals = np.bincount(group_ids, temps.fill_null(0).to_numpy())
    counts = np.bincount(group_ids, temps.is_valid().to_numpy(zero_copy_only=False))

    offsets = np.searchsorted(group_keys >> 32, np.arange(len(series) + 1)).astype(
        np.int32
    )
    encoded_months = (
        group_keys % 2**32
        - 2**31
        - (np.arange(len(group_keys)) - offsets[group_keys >> 32])
    )
    ticks, residuals = quantise_with_residuals(totals, TICKS_PER_DEGREE)
    arrays = {
        "leads": encoded_months.astype(np.int32),
        "ticks": ticks,
        "rests": residuals,
        "counts": counts.astype(np.int32),
    }
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in arrays.items()
    }
    return pa.table({key: series[key] for key in keys} | list_columns)
