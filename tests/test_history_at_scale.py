"""Tests for history key sets that are too large to broadcast."""

import math
from datetime import date

import pytest

from isotherm.operators import keyed
from isotherm.scratch import checkpoint
from tests.builders import frame
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("blocks", [1, 1_000], ids=["overfull", "roomy"])
def test_semi_and_anti_joins_are_exact_regardless_of_filter_saturation(
    spark, scaled_out, monkeypatch, blocks
):
    monkeypatch.setattr(keyed, "MAX_BLOCKS", blocks)
    rows = [
        (name, number) for name in ("a", "", None) for number in (None, *range(300))
    ] * 2
    join_keys = {*rows[:903:7], ("b", 5), ("a", 999)}
    df = spark.createDataFrame(rows, "name string, number int")
    keys_df = checkpoint(
        spark.createDataFrame(list(join_keys), "name string, number long")
    )
    assert_same_rows(
        keyed.semi_join_keys(df, keys_df), [row for row in rows if row in join_keys]
    )
    assert_same_rows(
        keyed.anti_join_keys(df, keys_df), [row for row in rows if row not in join_keys]
    )
