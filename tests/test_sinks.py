"""Tests for stored tables and the database sink, focusing on failure recovery and idempotent writes."""

import itertools
import math

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, when
from isotherm.sinks.folder import Folder
from isotherm.sinks.merges import upsert
from isotherm.sinks.stored_table import Batch, StoredTable
from tests.builders import list_file_mtimes
from tests.comparison import assert_same_rows

INITIAL_ROWS = [("a", 19, 1.0), ("b", 20, 2.0), ("c", -1, 3.0)]


@pytest.fixture
def rows(spark):
    return lambda values: spark.createDataFrame(
        values, "city string, century int, avgtemp double"
    )


@pytest.fixture(params=[None, "century"])
def table(request, spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), request.param)


def with_permanent_failure(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "avgtemp", when(col("city") == "c", raise_error(lit("made up"))).otherwise(0.0)
    )


def with_transient_failure(df: DataFrame) -> DataFrame:
    """Make each task fail after emitting all its rows on the first attempt, then succeed on retry."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_retried_write_tasks_do_not_duplicate_rows(table, rows):
    input_rows = INITIAL_ROWS * 10_000
    table.write(with_transient_failure(rows(input_rows).coalesce(2)))
    assert_same_rows(table.read(), input_rows)


def assert_table_rows(table: StoredTable, expected: list[tuple]) -> None:
    """Assert that StoredTable, Spark's Parquet reader and a DuckDB glob all return exactly the expected rows."""
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        table.spark.read.parquet(table.path).select("city", "century", "avgtemp"),
        expected,
    )
    duckdb_relation = duckdb.read_parquet(f"{table.path}/**/*.parquet").select(
        "city", "avgtemp"
    )
    assert sorted(duckdb_relation.fetchall()) == sorted(
        (city, avgtemp) for city, _, avgtemp in expected
    )


def test_all_readers_see_current_rows_and_superseded_rows_are_retained(
    spark, table, rows
):
    table.write(rows(INITIAL_ROWS))
    table.write(rows(INITIAL_ROWS[:1]).select("avgtemp", "century", "city"), "append")
    assert_table_rows(table, INITIAL_ROWS + INITIAL_ROWS[:1])
    table.write(rows(INITIAL_ROWS[1:]))
    assert_table_rows(table, INITIAL_ROWS[1:])
    superseded_df = spark.read.parquet(table.superseded_folders()[-1])
    assert_same_rows(
        superseded_df.select("city", "century", "avgtemp"),
        INITIAL_ROWS + INITIAL_ROWS[:1],
    )
    table.write(rows([]))
    assert_same_rows(table.read(), rows([]))


@pytest.mark.parametrize("renames_done", [1, 2, 3, 4])
def test_next_write_completes_commit_interrupted_between_renames(
    table, rows, monkeypatch, renames_done
):
    table.write(rows(INITIAL_ROWS[:1]))
    original_rename = Folder.rename
    call_counter = itertools.count()

    def rename_with_interruption(folder, source, destination):
        if next(call_counter) == renames_done:
            raise InterruptedError
        original_rename(folder, source, destination)

    monkeypatch.setattr(Folder, "rename", rename_with_interruption)
    with pytest.raises(InterruptedError):
        table.write(rows(INITIAL_ROWS[1:2]))
    table.write(rows(INITIAL_ROWS[2:]), "append")
    assert_table_rows(table, INITIAL_ROWS[1:])


def test_write_rejects_folder_with_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(FileExistsError, match="not a stored table"):
        StoredTable(spark, str(tmp_path)).write(rows(INITIAL_ROWS))


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(table, rows, mode):
    table.write(rows(INITIAL_ROWS))
    with pytest.raises(Exception, match="made up"):
        table.write(with_permanent_failure(rows(INITIAL_ROWS)), mode)
    assert_table_rows(table, INITIAL_ROWS)
    table.write(rows([("d", 20, 4.0)]), "append")
    assert_same_rows(table.read(), [*INITIAL_ROWS, ("d", 20, 4.0)])


def test_batch_append_is_idempotent(table, rows):
    for batch in [
        Batch("feed", 0),
        Batch("feed", 0),
        Batch("feed", 1),
        Batch("feed", 0),
        Batch("other"),
    ]:
        table.write(rows(INITIAL_ROWS[:1]), "append", batch)
    assert table.read().count() == 3


def test_write_rejects_append_schema_mismatch_and_unknown_mode(table, rows):
    table.write(rows(INITIAL_ROWS))
    with pytest.raises(ValueError, match="holds"):
        table.write(rows(INITIAL_ROWS).withColumn("avgtemp", lit("warm")), "append")
    with pytest.raises(ValueError, match="overwrite"):
        table.write(rows(INITIAL_ROWS), "overwrite")


def test_upsert_is_idempotent(table, rows):
    upsert(table, rows(INITIAL_ROWS), ["city"])
    for _ in range(2):
        upsert(table, rows([("b", 20, 9.0), ("d", 21, 4.0)]), ["city"])
        assert_table_rows(
            table, [INITIAL_ROWS[0], ("b", 20, 9.0), INITIAL_ROWS[2], ("d", 21, 4.0)]
        )


def test_partition_overwrite_and_key_deletion_do_not_rewrite_other_partitions(
    spark, tmp_path, rows
):
    StoredTable(spark, str(tmp_path), "century").write(rows(INITIAL_ROWS))
    table = StoredTable(spark, str(tmp_path))
    original_mtimes = list_file_mtimes(tmp_path / "century=19")
    table.replace_partitions(rows([("a", 19, 9.0), ("e", 20, 5.0)]), [20])
    assert_table_rows(table, [INITIAL_ROWS[0], ("e", 20, 5.0), INITIAL_ROWS[2]])
    table.replace_keys(rows([("e", 20, 5.0)]).select("city"), rows([]))
    assert_table_rows(table, [INITIAL_ROWS[0], INITIAL_ROWS[2]])
    assert list_file_mtimes(tmp_path / "century=19") == original_mtimes


def test_folder_create_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create("versions/1.json", {"name": "Süd"})
    with pytest.raises(FileExistsError):
        folder.create("versions/1.json", {})
    assert folder.read("versions/1.json") == {"name": "Süd"} and folder.names(
        "versions"
    ) == ["1.json"]
