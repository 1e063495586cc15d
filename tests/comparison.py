"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import io
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("city_lines", "country_lines", "city_temps", "country_temps", "city_feed")


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the dataset tables registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(query).to_arrow_table()


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def _normalise_table(table: pa.Table) -> pa.Table:
    """Strip time zones from timestamps and sort the rows, ordering by non-float columns first."""
    table = pa.table(
        {
            name: (
                column.cast(pa.timestamp("us"))
                if pa.types.is_timestamp(column.type)
                else column
            )
            for name, column in zip(table.column_names, table.columns)
        }
    )
    sort_cols = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_cols])


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats may differ by ``tolerance``. NaN and null are treated as distinct.
    """
    actual, expected = _normalise_table(actual), _normalise_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            matches = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                equal_nan=True,
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        diff_idx = np.flatnonzero(~matches)[:3]
        assert (
            not diff_idx.size
        ), f"{name}: {actual.take(diff_idx).to_pylist()} != {expected.take(diff_idx).to_pylist()}"


def assert_matches_sql(
    result: DataFrame, data_dir: str, query: str, tolerance: float = 1e-9
) -> None:
    assert_same_table(result.toArrow(), run_sql(data_dir, query), tolerance)


def assert_same_rows(
    result: DataFrame, expected: DataFrame | Iterable[tuple], tolerance: float = 1e-9
) -> None:
    actual = result.toArrow()
    if isinstance(expected, DataFrame):
        expected_table = expected.toArrow()
    else:
        rows = [dict(zip(result.columns, row, strict=True)) for row in expected]
        expected_table = pa.Table.from_pylist(
            rows, pa.schema([field.with_nullable(True) for field in actual.schema])
        )
    assert_same_table(actual, expected_table, tolerance)


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
