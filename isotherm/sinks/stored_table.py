"""A plain Parquet table with crash-safe writes.

Spark's overwrite mode deletes a table before it writes the new one, so a failed job loses the table, and a job
cannot overwrite the table it reads. Here Spark stages its output in the sibling directory ``_<name>.history``. Only
complete files are renamed into the table, and the files they supersede are renamed out of it. The table directory
therefore contains exactly the current rows and works with any Parquet reader.

Renames are recorded in a write-ahead log, so the next write completes an interrupted commit. Nothing is ever
deleted; :meth:`StoredTable.superseded_folders` lists what a retention job can remove. A table supports one writer
at a time, and a query that reads files while they are being superseded must be retried.
"""

import time
import uuid
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    raise_error,
)
from pyspark.sql.types import StructType

from isotherm.operators.keyed import semi_join_keys, anti_join_keys
from isotherm.scratch import scratch_path
from isotherm.sinks.folder import Folder
from isotherm.sinks.modes import Mode

WHOLE_TABLE = "."
# Minimum bytes counted per append, to account for the read overhead of small files.
APPEND_COST = 4 * 1024**2
TOLERATED_APPENDS = 16
RENAME_TIMEOUT_SECONDS = 10


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a batch of changes. ``number`` must be strictly increasing per ``source``."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _TableState:
    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    batches: dict[str, int] = field(default_factory=dict)
    appended_bytes: int = 0
    renames: list[tuple[str, str]] = field(default_factory=list)


class StoredTable:
    """A Parquet table at ``path``. A new table is partitioned by the integer column ``partition_by``, if given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        rows_per_file: int = 0,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._rows_per_file = rows_per_file
        self._parent, self._name = Folder(spark, path).split()
        self._history = f"_{self._name}.history"
        self._current, self._pending = (
            f"{self._history}/current.json",
            f"{self._history}/pending.json",
        )

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, name: str, partition_by: str | None = None
    ) -> "StoredTable":
        return cls(spark, scratch_path(spark, name), partition_by)

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table does not exist yet."""
        return self._state().version

    @property
    def size(self) -> int:
        return self._parent.size(self._name)

    @property
    def fragmented(self) -> bool:
        """Whether appends make up enough of the table to justify compaction with :meth:`rewrite`."""
        appended_bytes = self._state().appended_bytes
        return (
            appended_bytes > TOLERATED_APPENDS * APPEND_COST
            and 2 * appended_bytes > self.size
        )

    def read(self) -> DataFrame:
        deadline = time.monotonic() + RENAME_TIMEOUT_SECONDS
        while self._parent.exists(self._pending):
            if time.monotonic() > deadline:
                raise RuntimeError(
                    f"a write to {self.path} is unfinished; if its job stopped, call recover()"
                )
            time.sleep(0.05)
        state = self._state()
        if state.version == 0:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._scan(state, [WHOLE_TABLE])

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that it can be read before the first write."""
        if (state := self._recovered()).version == 0:
            self._commit(replace(state, schema=schema.jsonValue()))

    def write(
        self, df: DataFrame, mode: Mode | str = Mode.REPLACE, batch: Batch | None = None
    ) -> None:
        """Create, overwrite or append to the table. ``batch`` is committed with the data, so replays are skipped."""
        state, superseded = self._recovered(), []
        if batch and state.batches.get(batch.source, -1) >= batch.number:
            return
        if Mode(mode) is Mode.REPLACE:
            state = _TableState(state.version, partition_by=state.partition_by)
            superseded = [WHOLE_TABLE]
        batches = state.batches | ({batch.source: batch.number} if batch else {})
        self._add(df, replace(state, batches=batches), superseded)

    def rewrite(self, df: DataFrame) -> None:
        """Replace the table with its compacted form ``df``, preserving the record of committed batches."""
        self._add(df, replace(self._recovered(), appended_bytes=0), [WHOLE_TABLE])

    def replace_partitions(self, df: DataFrame, partitions: Collection[int]) -> None:
        """Overwrite the given partitions with the matching rows of ``df``, leaving all others untouched."""
        state = self._recovered()
        partition_dirs = [
            f"{state.partition_by}={partition}" for partition in partitions
        ]
        self._add(
            df.filter(col(state.partition_by).isin(*partitions)), state, partition_dirs
        )

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete the stored rows that match ``keys``, which must be checkpointed, and insert ``df``.

        Only files containing a matching key are rewritten, so ``rows_per_file`` bounds the write amplification.
        """
        state = self._recovered()
        partition_dir = (
            concat(lit(f"{state.partition_by}="), state.partition_by)
            if state.partition_by
            else lit(".")
        )
        existing_df = self._scan(state, [WHOLE_TABLE]).withColumn(
            "_file", concat_ws("/", partition_dir, "_metadata.file_name")
        )
        matched_files = (
            semi_join_keys(existing_df, keys).agg(collect_set("_file")).first()[0]
        )
        self._add(
            (
                anti_join_keys(self._scan(state, matched_files), keys).unionByName(df)
                if matched_files
                else df
            ),
            state,
            matched_files,
        )

    def recover(self) -> None:
        """Complete the pending renames of an interrupted commit. Called at the start of every write."""
        if self._parent.exists(self._pending):
            for source, destination in self._state().renames:
                if self._parent.exists(source) and not self._parent.exists(destination):
                    self._parent.rename(source, destination)
            self._parent.make(self._name)
            self._parent.rename(self._pending, self._current)

    def superseded_folders(self) -> list[str]:
        """Return one archive directory per earlier version, containing the files that the next version replaced."""
        versions = sorted(self._parent.names(f"{self._history}/superseded"), key=int)
        return [
            self._parent.url(f"{self._history}/superseded/{version}")
            for version in versions
        ]

    def _state(self) -> _TableState:
        for state_file in (self._pending, self._current):
            if self._parent.exists(state_file):
                return _TableState(**self._parent.read(state_file))
        return _TableState(partition_by=self._partition_by)

    def _recovered(self) -> _TableState:
        self.recover()
        state = self._state()
        if state.version == 0 and self._parent.names(self._name):
            raise FileExistsError(
                f"{self.path} holds files that are not a stored table"
            )
        return replace(state, renames=[])

    def _scan(self, state: _TableState, entries: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        paths = [self._parent.url(f"{self._name}/{entry}") for entry in sorted(entries)]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.fieldNames())

    def _add(
        self, df: DataFrame, state: _TableState, superseded: Collection[str]
    ) -> None:
        """Write ``df`` to a staging directory, then commit it in place of the ``superseded`` files and directories."""
        schema = StructType.fromJson(state.schema) if state.schema else df.schema
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        staging_dir = f"{self._history}/unfinished/{uuid.uuid4().hex}"
        archive_dir = f"{self._history}/superseded/{state.version}"
        self._write_files(
            df.select(*schema.fieldNames()),
            self._parent.url(staging_dir),
            state.partition_by,
        )

        def iter_staged_entries(entry: str) -> Iterator[str]:
            """Yield the paths to move into the table. Move new or superseded directories whole; recurse into others."""
            if entry in superseded or not self._parent.exists(f"{self._name}/{entry}"):
                yield entry
            else:
                for name in self._parent.names(f"{staging_dir}/{entry}"):
                    yield from (
                        iter_staged_entries(f"{entry}/{name}".removeprefix("./"))
                        if not name.startswith("_")
                        else ()
                    )

        entries_to_archive = [
            entry
            for entry in superseded
            if self._parent.exists(f"{self._name}/{entry}")
        ]
        renames = [
            *(
                (f"{self._name}/{entry}", f"{archive_dir}/{entry}")
                for entry in entries_to_archive
            ),
            *(
                (f"{staging_dir}/{entry}", f"{self._name}/{entry}")
                for entry in iter_staged_entries(WHOLE_TABLE)
            ),
            (staging_dir, f"{archive_dir}/_load"),
        ]
        appended_bytes = state.appended_bytes + (
            0 if superseded else max(self._parent.size(staging_dir), APPEND_COST)
        )
        self._commit(
            replace(
                state,
                schema=schema.jsonValue(),
                appended_bytes=appended_bytes,
                renames=renames,
            )
        )

    def _write_files(
        self, df: DataFrame, output_dir: str, partition_by: str | None
    ) -> None:
        if partition_by:
            null_partition_error = raise_error(lit(f"{partition_by} must not be null"))
            df = df.withColumn(
                partition_by, coalesce(partition_by, null_partition_error)
            )
        df.write.option("maxRecordsPerFile", self._rows_per_file).parquet(
            output_dir, partitionBy=partition_by
        )

    def _commit(self, state: _TableState) -> None:
        state_file_rename = (
            self._current,
            f"{self._history}/superseded/{state.version}/_state.json",
        )
        next_state = replace(
            state,
            version=state.version + 1,
            renames=[*state.renames, state_file_rename],
        )
        if self.version != state.version:
            raise FileExistsError(f"another writer changed {self.path} first")
        self._parent.create(self._pending, asdict(next_state))
        self.recover()
