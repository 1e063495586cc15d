"""Helpers for applying a Python function to a text column in Arrow batches."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type


def map_texts(
    text: Column,
    func_factory: Callable[[], Callable[[str], Any]],
    result_type: pa.DataType,
) -> Column:
    """Call ``func_factory`` once per task and apply the function it returns to every text.

    Only the text column is sent to the Python worker, and values are converted to Python strings one at a time.
    Nulls become empty strings, and invalid UTF-8 bytes become replacement characters.
    """

    @arrow_udf(from_arrow_type(result_type))
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array(
                (func(value.as_py()) for value in texts), result_type, size=len(texts)
            )

    return map_batches(to_valid_utf8(text))


def to_valid_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 and convert nulls to empty strings, so Python can always decode ``text``."""
    return make_valid_utf8(coalesce(text, lit("")))
