"""Tests for sequence packing using the reference tokenizer, round trips and known optimal packings."""

import json
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from isotherm.llm import tokenizer_files
from isotherm.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    sequences_used,
)
from isotherm.llm.packing_plan import build_linear_groups, plan_packing
from isotherm.llm.recipe import TOKENIZER_FILE
from isotherm.llm.tokenizer_files import make_encoder, tokenizer_path
from tests.conftest import configured
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    make_prose,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def true_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return make_encoder(
        Path(tokenizer_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    )


def assert_gapless(pieces: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*" \n\t\r\x1c\x85\xa0a1.", "'s", "\n\n", "<|endoftext|>"])
        | st.text(max_size=3)
    )
)
def test_encoder_matches_reference_tokenizer(encode, true_ids, parts):
    assert encode("".join(parts)).tolist() == true_ids("".join(parts))


def test_production_tokenizer_uses_fast_path(monkeypatch, true_ids):
    monkeypatch.delattr(tokenizer_files, "Tokenizer")
    encode = make_encoder(
        Path(tokenizer_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    text = " " * 200_000 + "x" * 50_000
    assert encode(text).tolist() == true_ids(text)


def test_encoder_applies_tokenizer_normalizer():
    definition = json.loads(
        Path(tokenizer_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    encode_lowercase = make_encoder(
        json.dumps(definition | {"normalizer": {"type": "Lowercase"}})
    )
    assert (
        encode_lowercase("HELLO World").tolist()
        == encode_lowercase("hello world").tolist()
    )


def test_groups_have_equal_cardinality_and_round_up():
    groups = build_linear_groups({9: 1, 8: 4, 7: 2, 5: 1, 4: 1}, groups=3)
    assert groups == {9: {9: 1, 8: 2}, 8: {8: 2, 7: 1}, 7: {7: 1, 5: 1, 4: 1}}


def test_configuration_packing_finds_optimum_missed_by_best_fit():
    histogram = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert (
        sequences_used(plan_packing(histogram, 100, groups=5, small_share=1))
        == 11 * 10**9
    )
    plan = plan_packing(histogram, 100, groups=5, small_share=0.2)
    assert sequences_used(plan) == 9 * 10**9 and len(plan) < 20


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 60)), st.integers(1, 12))
def test_plan_places_every_item_once_without_gaps(histogram, groups):
    ranks = defaultdict(list)
    spans = defaultdict(list)
    for entry in plan_packing(histogram, 40, groups, small_share=0.2):
        for i, rank in enumerate(range(entry.first_rank, entry.end_rank)):
            ranks[entry.length].append(rank)
            start = entry.first_offset + i % entry.per_sequence * entry.length
            spans[entry.first_sequence + i // entry.per_sequence] += range(
                start, start + entry.length
            )
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert all(
        sorted(offsets) == list(range(len(offsets))) and len(offsets) <= 40
        for offsets in spans.values()
    )


def test_documents_round_trip_through_packed_sequences(spark, true_ids):
    boundary_rows = [
        (100 + n_tokens, " a" * n_tokens) for n_tokens in (62, 63, 64, 127)
    ]
    rows = (
        [(i, make_prose(i, 3 * i)) for i in range(60)]
        + boundary_rows
        + make_edge_case_rows()
    )
    pieces_df = tokenize_and_split(
        with_clashing_columns(make_documents(spark, rows)),
        tokenizer_path(TOKENIZER_FILE),
        64,
        end_id=2,
    )
    packed_df = pack_pieces(pieces_df, 64)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert assert_gapless(packed_rows, 64) == len(sequences)
    assert all(piece.length == 64 or piece.piece == 0 for piece in packed_rows)

    unpacked = Counter(
        (piece.doc_id, piece.start + i, token)
        for piece in packed_rows
        for i, token in enumerate(
            sequences[piece.sequence_id][piece.offset :][: piece.length].tolist()
        )
    )
    assert unpacked == Counter(
        (doc_id, *pair)
        for doc_id, text in rows
        for pair in enumerate([*true_ids(text), 2])
    )
    assert [
        sum(piece.doc_id == doc_id for piece in packed_rows)
        for doc_id, _ in boundary_rows
    ] == [1, 1, 2, 2]


def test_skewed_lengths_pack_identically_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(i, 0, rng.choice([7, rng.randint(1, 50)])) for i in range(3_000)]
    pieces_df = table(spark, "doc_id long, piece int, n long", rows)
    pieces_df = (
        with_clashing_columns(pieces_df).drop("length").withColumnRenamed("n", "length")
    )
    packed_rows = pack_pieces(pieces_df, 50).collect()
    assert_gapless(packed_rows, 50)
    assert_extra_columns_preserved(packed_rows[:5], "length", "offset")
    with configured(spark, {"spark.sql.shuffle.partitions": "23"}):
        assert sorted(pack_pieces(pieces_df.repartition(5), 50).collect()) == sorted(
            packed_rows
        )


@pytest.mark.parametrize("length", [None, 51])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 50"):
        pack_pieces(
            table(spark, "doc_id long, piece int, length long", [(1, 0, length)]), 50
        )
