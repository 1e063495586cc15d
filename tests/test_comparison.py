"""Tests that the table comparison helper, which most other tests rely on, detects differences."""

import math

import pyarrow as pa
import pytest

from tests.comparison import assert_same_table

TABLE = {"name": ["a", "b", None], "value": [1.0, math.nan, None]}


def test_ignores_row_order_and_floating_point_error():
    assert_same_table(
        pa.table(TABLE),
        pa.table({"name": [None, "b", "a"], "value": [None, math.nan, 1 + 1e-12]}),
    )


@pytest.mark.parametrize(
    "other",
    [
        {"name": ["a", "b ", None], "value": [1.0, math.nan, None]},
        {"name": ["a", "b", ""], "value": [1.0, math.nan, None]},
        {"name": ["a", "b", None], "value": [1.000001, math.nan, None]},
        {"name": ["a", "b", None], "value": [1.0, None, None]},
        {
            "name": ["a", "b", None],
            "value": pa.array([1.0, math.nan, None], pa.float32()),
        },
        {"name": ["a", "b", None, "a"], "value": [1.0, math.nan, None, 1.0]},
        {"value": [1.0, math.nan, None], "name": ["a", "b", None]},
    ],
)
def test_fails_on_value_schema_or_row_count_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table(TABLE), pa.table(other))
