"""The interface for output targets that store named tables, and its Parquet implementation."""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, nvl2, struct

from isotherm.operators.lookup import lookup
from isotherm.scratch import scratch_path
from isotherm.session import Item, run_concurrently
from isotherm.sinks.modes import Mode
from isotherm.sinks.stored_table import StoredTable

# A correction rewrites every file that contains one of its keys, so this bounds the write amplification.
ROWS_PER_FILE = 1_000_000


class Target(Protocol):
    """A store of named tables. A write creates the table if it does not exist, and every change is atomic."""

    takes_parallel_writes: bool

    def write(
        self, name: str, df: DataFrame, mode: Mode | str = Mode.REPLACE
    ) -> None: ...

    def read(self, name: str) -> DataFrame: ...

    def update(self, name: str, updates: DataFrame, keys: Sequence[str]) -> None:
        """Set the non-key columns of ``updates`` on the matching rows. ``updates`` must have one row per key."""

    def replace_keys(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        """Upsert each key's row from ``df``, or delete the key if it has none. ``keys`` must be checkpointed."""


def write_each(
    spark: SparkSession,
    target: Target,
    write: Callable[[Item], None],
    items: Sequence[Item],
) -> None:
    """Call ``write`` for each item, concurrently if the target supports it and sequentially otherwise."""
    if target.takes_parallel_writes:
        run_concurrently(spark, write, items)
    else:
        for item in items:
            write(item)


class ParquetTarget:
    """A target that keeps each table as a :class:`StoredTable` under the ``root`` directory."""

    takes_parallel_writes = True

    def __init__(
        self, spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.root = root
        self._rows_per_file = rows_per_file

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "ParquetTarget":
        return cls(spark, scratch_path(spark, "tables"))

    def table(self, name: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.root}/{name}", rows_per_file=self._rows_per_file
        )

    def write(self, name: str, df: DataFrame, mode: Mode | str = Mode.REPLACE) -> None:
        self.table(name).write(df, mode)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def update(self, name: str, updates: DataFrame, keys: Sequence[str]) -> None:
        """Apply ``updates`` with a full rewrite. Suits column backfills; use :meth:`replace_keys` for a few rows."""
        table = self.table(name)
        value_columns = [column for column in updates.columns if column not in keys]
        table.recover()
        joined_df = lookup(
            table.read(),
            updates.select(*keys, struct(*value_columns).alias("_new")),
            keys,
            "left",
        )
        updated_df = joined_df.withColumns(
            {
                column: nvl2("_new", col("_new")[column], column)
                for column in value_columns
            }
        )
        table.rewrite(updated_df.drop("_new"))

    def replace_keys(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        self.table(name).replace_keys(keys, df)
