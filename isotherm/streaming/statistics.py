"""City statistics updated incrementally from incoming CSV files or the message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from isotherm.operators.totals import (
    Grain,
    roll_up_to_grain,
    statistics_from_totals,
    totals_by_grain,
)
from isotherm.schema import CITY
from isotherm.scratch import checkpoint
from isotherm.sinks.merges import append_totals, read_totals
from isotherm.sinks.modes import Mode
from isotherm.sinks.stored_table import Batch, StoredTable
from isotherm.sources.csv_records import load_yearly_totals
from isotherm.sources.lines import with_first_block_line_numbers
from isotherm.sources.streams import stream_feed, stream_lines, without_copies
from isotherm.streaming.job import StreamingJob


def _totals_schema(grain: Grain) -> StructType:
    totals_ddl = "readings bigint, sumtemp double, maxtemp double, mintemp double"
    return StructType.fromDDL(f"city string, {grain.value} int, {totals_ddl}")


class CsvCenturyStatistics(StreamingJob):
    """Updates statistics per city and century as CSV files arrive, and quarantines rejected lines."""

    def __init__(
        self, spark: SparkSession, inbox: str, home: str, line_end: str | None = None
    ):
        super().__init__(spark, inbox, home)
        self._line_end = line_end

    @property
    def quarantine(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.home}/rejected")

    def writer(self) -> DataStreamWriter:
        self._table().create_if_absent(_totals_schema(Grain.CENTURY))
        return stream_lines(
            self.spark, self.inbox, self._line_end
        ).writeStream.foreachBatch(self._load_files)

    def read(self) -> DataFrame:
        return read_totals(self._table()).select(
            "city", "century", "readings", *statistics_from_totals()
        )

    def _load_files(self, lines: DataFrame, batch_id: int) -> None:
        """Load a micro-batch. Both tables commit its ID with their rows, so a replay only writes what is missing."""
        batch = Batch("stream", batch_id)
        loaded = load_yearly_totals(with_first_block_line_numbers(lines), CITY)
        self.quarantine.write(loaded.rejected, Mode.APPEND, batch)
        append_totals(
            self._table(), roll_up_to_grain(loaded.rows, "city", Grain.CENTURY), batch
        )


class FeedYearStatistics(StreamingJob):
    """Updates yearly city statistics from deduplicated ``new`` messages, however late they arrive."""

    def writer(self) -> DataStreamWriter:
        feed = stream_feed(self.spark, self.inbox).filter(
            "kind = 'new' AND dt IS NOT NULL AND avg_temp IS NOT NULL"
        )
        readings = without_copies(feed.select("msg_id", "city", "dt", "avg_temp"))
        self._table().create_if_absent(_totals_schema(Grain.YEAR))
        return readings.writeStream.foreachBatch(self._add_readings)

    def read(self) -> DataFrame:
        return read_totals(self._table()).select(
            "city", "year", "readings", *statistics_from_totals()
        )

    def _add_readings(self, readings: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's yearly totals.

        A replayed batch is not rewritten, but must still be evaluated so its IDs reach the deduplication state.
        """
        totals = checkpoint(totals_by_grain(readings, "city", Grain.YEAR))
        append_totals(self._table(), totals, Batch("stream", batch_id))
