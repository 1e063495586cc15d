"""Exact top-k inner-product search using Fagin's threshold algorithm.

Candidates are hash-partitioned into shards and queries into blocks, and each task searches one shard for one block.
The task sorts the shard along every dimension and scans each sorted list from its highest-scoring end. The inner
product of a query with the last values read is an upper bound on the score of any unseen vector, so a query stops as
soon as its k-th best score exceeds that threshold. The top k results from each shard are then merged per query.

Early termination depends on the data: queries stop early when a few dimensions dominate and late when all dimensions
contribute equally.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from isotherm.scratch import checkpoint_as_parquet

INT64 = np.iinfo(np.int64)
# Maximum number of scores a task holds in memory at once.
SCORE_BATCH_SIZE = 2**20


def quantise(vector: Column, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``. Return null for a null vector or any null or non-finite component."""
    components = vector.cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(components, lambda x: floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both inputs need a ``vec_id`` and an integer ``vector``. Candidates with the query's own id are excluded, and
    ties go to the smaller id. ``shard_rows`` and ``block_rows`` limit the rows per task without affecting results.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries, "queries")
    candidates = _prepare_vectors(candidates, "candidates")
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(max(candidates.count() / shard_rows, parallelism / n_blocks))

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed_df = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated_df.groupBy("shard", "block")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    query_groups = bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    candidate_groups = bucket_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    )
    matches_df = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def threshold_search(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` row indices, their scores, and the scan depth reached in the sorted lists.

    Ties go to the lower row index. All queries share each pass over the lists, and the depth doubles on every pass.
    """
    k = min(k, len(vectors))
    sorted_rows = np.argsort(vectors, axis=0, kind="stable")
    sorted_values = np.take_along_axis(vectors, sorted_rows, axis=0)
    # Scan a list in descending order where the query component is positive, and ascending where it is negative.
    weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])

    top_rows = np.tile(np.arange(k), (len(queries), 1))
    top_scores = _inner_products(queries, vectors[:k])
    seen = np.arange(len(vectors)) < k
    # Skip all-zero queries: every vector ties, so the first k rows are already the result.
    active = np.flatnonzero(weights.any(axis=1))
    depths = np.zeros(len(queries), int)
    prev_depth = 0
    while len(active) and not seen.all():
        depth = min(2 * prev_depth + 1, len(vectors))
        scanned_rows = np.hstack(
            [sorted_rows[::-1][prev_depth:depth], sorted_rows[prev_depth:depth]]
        )[:, weights[active].any(axis=0)]
        new_rows = np.unique(scanned_rows[~seen[scanned_rows]])
        seen[new_rows] = True
        for batch in np.array_split(
            new_rows, 1 + len(new_rows) * len(active) // SCORE_BATCH_SIZE
        ):
            new_scores = _inner_products(queries[active], vectors[batch])
            top_rows[active], top_scores[active] = _merge_top_k(
                top_rows[active], top_scores[active], batch, new_scores
            )
        frontier = np.hstack([sorted_values[-depth], sorted_values[depth - 1]])
        threshold = _inner_products(weights[active], frontier[None])[:, 0]
        depths[active], prev_depth = depth, depth
        # Continue on equality: an unseen vector that matches the k-th score could still win the tie-break.
        active = active[threshold >= top_scores[active].min(axis=1)]
    return top_rows, top_scores, depths


def _prepare_vectors(df: DataFrame, checkpoint_name: str) -> DataFrame:
    is_complete = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    valid_df = df.filter(is_complete).select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    return checkpoint_as_parquet(
        valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")), checkpoint_name
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    queries, vectors = _to_padded_matrices(
        block["vector"].combine_chunks(), shard["vector"].combine_chunks()
    )
    # Fetch k + 1 results because one of them may be the query itself.
    top_rows, scores, _ = threshold_search(queries, vectors, k + 1)
    query_ids = np.repeat(block["vec_id"].to_numpy(), top_rows.shape[1])
    vec_ids = shard["vec_id"].to_numpy()[top_rows.ravel()]
    return pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores.ravel()}
    ).filter(query_ids != vec_ids)


def _to_padded_matrices(*columns: pa.ListArray) -> list[np.ndarray]:
    """Convert each column to a matrix with one vector per row, zero-padded to a common width."""
    column_lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(lengths.max(initial=0) for lengths in column_lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, lengths in zip(matrices, columns, column_lengths):
        matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrices


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, clamped to the int64 range.

    Uses fast floating-point arithmetic when no rounding can occur, and Python integers otherwise.
    """
    a, b = left.astype(float), right.astype(float)
    if np.abs(a).sum(axis=1).max(initial=0) * np.abs(b).max(initial=0) < 2**52:
        return (a @ b.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, INT64.min, INT64.max
    ).astype(np.int64)


def _merge_top_k(
    top_rows: np.ndarray,
    top_scores: np.ndarray,
    new_rows: np.ndarray,
    new_scores: np.ndarray,
):
    """Merge newly scored candidates into each query's current top k."""
    n_queries, k = top_rows.shape
    query_idx, candidate_idx = np.nonzero(
        new_scores >= top_scores.min(axis=1, keepdims=True)
    )
    all_query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
    all_rows = np.concatenate([top_rows.ravel(), new_rows[candidate_idx]])
    all_scores = np.concatenate(
        [top_scores.ravel(), new_scores[query_idx, candidate_idx]]
    )
    order = np.lexsort((all_rows, ~all_scores, all_query_idx))
    top_idx = order[
        np.searchsorted(all_query_idx[order], np.arange(n_queries))[:, None]
        + np.arange(k)
    ]
    return all_rows[top_idx], all_scores[top_idx]
