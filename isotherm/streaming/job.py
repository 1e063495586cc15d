"""Base class for streaming jobs: input directory, checkpoint and table locations, and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from isotherm.session import defaults
from isotherm.sinks.merges import upsert
from isotherm.sinks.stored_table import StoredTable

# State grows with the feed, so keep it in RocksDB rather than on the heap and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Streams files from ``inbox`` and stores its checkpoint and output table under ``home``.

    A job restarted with the same ``home`` resumes without losing or double-counting input.
    """

    def __init__(self, spark: SparkSession, inbox: str, home: str):
        self.spark = spark
        self.inbox = inbox
        self.home = home
        self.table_path = f"{home}/table"

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured, but no checkpoint location or trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a started job's output as of its last completed micro-batch, or no rows if none has completed."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, polling at ``interval`` (e.g. ``"5 minutes"``) or, if omitted, stopping once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with defaults(self.spark, STATE_SETTINGS):
            return (
                self.writer()
                .option("checkpointLocation", f"{self.home}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    def _table(self, partition_by: str | None = None) -> StoredTable:
        return StoredTable(self.spark, self.table_path, partition_by)

    def _upserting(
        self, aggregates: DataFrame, keys: Sequence[str], partition_by: str
    ) -> DataStreamWriter:
        """Return a writer that upserts the updated rows of a streaming aggregation. Batch replays are idempotent."""
        table = self._table(partition_by)
        table.create_if_absent(aggregates.schema)
        # The partition column is derived from the key; adding it to the merge key enables partition pruning.
        keys = [*keys, partition_by]
        return aggregates.writeStream.outputMode("update").foreachBatch(
            lambda updates, _: upsert(table, updates, keys)
        )
