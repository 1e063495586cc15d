"""Tests that curriculum order is preserved through writing, reading and packing."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from isotherm.llm.corpus import with_stored_position
from isotherm.llm.packing import pack_pieces_in_order, pack_pieces
from isotherm.scratch import checkpoint_as_parquet
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    make_prose,
    table,
    with_clashing_columns,
)
from tests.llm.test_packing import assert_gapless

PIECES_SCHEMA = "doc_id long, piece int, length long, position double"


@pytest.mark.parametrize("files", [1, 12])
def test_recovers_stored_order_regardless_of_file_count(spark, files):
    docs_df = with_clashing_columns(
        make_documents(spark, [(i, make_prose(i, i)) for i in range(100)])
    )
    ordered_df = (
        docs_df.withColumn("_metadata", lit(1))
        .repartitionByRange(files, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    rows = sorted(
        with_stored_position(checkpoint_as_parquet(ordered_df, "ordered")).collect()
    )
    assert [row.position for row in rows] == pytest.approx(
        [(i + 0.5) / 100 for i in range(100)]
    )
    assert_extra_columns_preserved(rows, "position")


def test_assigns_positions_to_in_memory_rows(spark):
    positions = [
        row.position
        for row in with_stored_position(
            make_documents(spark, make_edge_case_rows())
        ).collect()
    ]
    assert len(positions) == len(make_edge_case_rows()) and all(
        0 <= position <= 1 for position in positions
    )


def test_ordered_packing_uses_no_extra_sequences(spark):
    rng = random.Random(1)
    rows = [(i, 0, rng.randint(1, 16), i / 8_000) for i in range(8_000)]
    edge_case_rows = [
        (None, 0, 5, None),
        (None, 0, 5, None),
        (-1, 0, 16, -3.0),
        (-2, 0, 1, 1.0),
        (-3, 0, 2, 7.0),
    ]
    pieces_df = table(spark, PIECES_SCHEMA, rows + edge_case_rows)
    packed = pack_pieces_in_order(pieces_df, 16).collect()
    assert sorted((row[:4] for row in packed), key=str) == sorted(
        rows + edge_case_rows, key=str
    )
    assert_gapless(packed, 16)
    assert (
        len({row.sequence_id for row in packed})
        == pack_pieces(pieces_df, 16).select("sequence_id").distinct().count()
    )
    position_errors = [
        abs(row.sequence_position - row.position)
        for row in packed
        if (row.doc_id or 0) > 0
    ]
    assert np.mean(position_errors) < 0.03 and max(position_errors) < 0.15


def test_packing_stage_follows_stored_order(spark, tmp_path):
    docs_df = make_documents(
        spark, [(i, "word " * (100 + i % 3 * 150)) for i in range(900)]
    )
    stored_df = checkpoint_as_parquet(
        docs_df.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id"), "mix"
    )
    assert (
        corpus_pipeline.pack_sequences(spark, stored_df, str(tmp_path)).corr(
            "doc_id", "sequence_position"
        )
        > 0.97
    )
