"""Merge changes into a stored table by upserting rows or appending partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from isotherm.operators.totals import TOTALS_COLUMNS, aggregate_totals
from isotherm.scratch import checkpoint
from isotherm.sinks.modes import Mode
from isotherm.sinks.stored_table import Batch, StoredTable


def upsert(table: StoredTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``df`` into ``table``, matching on ``keys``. The operation is idempotent."""
    df = checkpoint(df)
    table.create_if_absent(df.schema)
    table.replace_keys(df.select(*keys), df)


def append_totals(
    table: StoredTable, totals: DataFrame, batch: Batch | None = None
) -> None:
    """Append ``totals`` as partial aggregates, exactly once per ``batch``.

    Writes are append-only, so their cost is proportional to the batch size and readers aggregate by key. The table
    is compacted once appends make up half of it.
    """
    table.write(totals, Mode.APPEND, batch)
    if table.fragmented:
        table.rewrite(read_totals(table))


def read_totals(table: StoredTable) -> DataFrame:
    """Read the table and merge its partial totals, grouping by all other columns."""
    df = table.read()
    return aggregate_totals(
        df, [column for column in df.columns if column not in TOTALS_COLUMNS]
    )
