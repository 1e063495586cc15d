"""Reduce any number of annual series to a year-by-year Gram matrix for least squares and PCA.

The matrix size depends on the number of years, not the number of sites: 240 years take under half a megabyte.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from isotherm.operators.lookup import lookup
from isotherm.operators.series import compute_annual_means
from isotherm.schema import SITE_COLUMNS

SITES_PER_SHARD = 500
MAX_SHARDS = 2048
MATRIX_SCHEMA = "group string, years array<int>, matrix array<double>"


def annual_series(readings: DataFrame) -> DataFrame:
    """Return one row per site with its complete ``years``, annual mean ``temps`` and their average ``site_mean``."""
    series = sort_array(collect_list(struct("year", "temp")))
    return (
        compute_annual_means(readings, SITE_COLUMNS)
        .groupBy(*SITE_COLUMNS)
        .agg(
            series.year.alias("years"),
            series.temp.alias("temps"),
            avg("temp").alias("site_mean"),
        )
    )


def sum_outer_products(vectors: DataFrame) -> DataFrame:
    """Sum the outer product of each site's ``values`` vector with itself, per ``group``.

    ``vectors`` must have the site columns, a string ``group``, and ``values`` aligned with ``years``; it is scanned
    twice. The result has each group's sorted ``years`` and its ``matrix`` in row-major order. Large groups are
    split into shards that are processed batch by batch, and only one matrix per shard is shuffled to the final sum.
    """
    num_shards = least(ceil(count("*") / SITES_PER_SHARD), lit(MAX_SHARDS)).alias(
        "shards"
    )
    return (
        lookup(vectors, vectors.groupBy("group").agg(num_shards), ["group"])
        .select(
            "group",
            pmod(xxhash64(*SITE_COLUMNS), col("shards")).alias("shard"),
            "years",
            "values",
        )
        .groupBy("group", "shard")
        .applyInArrow(_sum_site_products, MATRIX_SCHEMA)
        .groupBy("group")
        .applyInArrow(_sum_shard_matrices, MATRIX_SCHEMA)
    )


def _sum_site_products(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compute_gram_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        years, col_idx = np.unique(
            batch["years"].flatten().to_numpy(), return_inverse=True
        )
        row_idx = np.repeat(np.arange(len(batch)), batch["years"].value_lengths())
        dense = np.zeros((len(batch), len(years)))
        dense[row_idx, col_idx] = batch["values"].flatten().to_numpy()
        return years, dense.T @ dense

    yield _sum_matrices(key[0], map(compute_gram_matrix, batches))


def _sum_shard_matrices(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shards = (
        shard for batch in batches for shard in zip(batch["years"], batch["matrix"])
    )
    yield _sum_matrices(
        key[0],
        (
            (years.values.to_numpy(), matrix.values.to_numpy())
            for years, matrix in shards
        ),
    )


def _sum_matrices(
    group: pa.Scalar, partial_sums: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Sum matrices after aligning them on the union of their years."""
    years = np.empty(0, np.int32)
    total = np.empty((0, 0))
    for partial_sum in partial_sums:
        addends = [(years, total), partial_sum]
        years = np.union1d(years, partial_sum[0])
        total = np.zeros((len(years), len(years)))
        for matrix_years, matrix in addends:
            year_idx = np.searchsorted(years, matrix_years)
            total[np.ix_(year_idx, year_idx)] += matrix.reshape(
                len(year_idx), len(year_idx)
            )
    return pa.record_batch(
        {"group": [group], "years": [years], "matrix": [total.ravel()]}
    )
