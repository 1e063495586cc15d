"""Tests for the top-k threshold algorithm against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col
from isotherm.llm.sql import NEAREST_EMBEDDINGS
from isotherm.llm.top_k import quantise, threshold_search, top_k_inner_products
from tests.comparison import assert_same_rows
from tests.llm.corpora import table, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    result = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in candidates.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        result += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return result


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 3), (2, 2), (3, 100), (16, 1), (64, 100)]
)
def test_threshold_search_matches_brute_force_including_ties(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    queries, vectors = (
        rng.integers(-spread, spread + 1, (count, dimensions)) for count in (60, 3_000)
    )
    indices, _, _ = threshold_search(queries, vectors, 5)
    assert (
        indices == np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :5]
    ).all()


def test_threshold_search_terminates_early():
    rng = np.random.default_rng(0)
    queries, vectors = (
        rng.normal(0, 1_000, (count, 3)).astype(int) for count in (50, 50_000)
    )
    assert threshold_search(queries, vectors, 5)[2].max() < 0.05 * len(vectors)


def test_matches_brute_force_across_shards_and_blocks_with_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(rng.integers(-3, 4, (200, 4)).tolist() + [[1, 2, 3, 3]] * 100, -20)
    )
    vectors |= {
        1_000: [0, 0, 0, 0],
        1_010: [],
        1_020: [5],
        1_021: [0, 0, 0, 2**55 + 1],
        1_030: [1, 1, 1, 1, 1, 1],
    }
    invalid_rows = [(None, [9, 9, 9, 9]), (2_000, None), (2_010, [9, None, 9, 9])]
    df = with_clashing_columns(
        table(
            spark,
            VECTORS_SCHEMA,
            [*vectors.items(), (1_020, [5]), (1_020, [4]), *invalid_rows],
        )
    )
    top_k_df = top_k_inner_products(
        df.filter("vec_id % 10 = 0"), df, 5, shard_rows=70, block_rows=15
    )
    assert_same_rows(
        top_k_df,
        brute_force_top_k(
            {key: vectors[key] for key in vectors if key % 10 == 0}, vectors, 5
        ),
    )


@pytest.mark.parametrize("vectors", [{}, {1: [1]}, {1: [1, 2], 2: [-3, 1], 3: [0, 0]}])
def test_returns_all_candidates_when_fewer_than_k(spark, vectors):
    df = table(spark, VECTORS_SCHEMA, vectors.items())
    assert_same_rows(
        top_k_inner_products(df, df, 5, shard_rows=1, block_rows=1),
        brute_force_top_k(vectors, vectors, 5),
    )


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 0.0039], [1.0, math.nan], [-math.inf], [None, 1.0], None]
    df = table(spark, "vec_id long, embedding array<float>", enumerate(vectors))
    quantised = df.orderBy("vec_id").select(quantise(col("embedding"), 256)).collect()
    assert [row[0] for row in quantised] == [[128, -1, 0], None, None, None, None]
