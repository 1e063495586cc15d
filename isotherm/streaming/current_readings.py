"""Maintain the current value of each reading as revisions and withdrawals arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from isotherm.plans.corrections import READING_KEY, ReadingStore
from isotherm.sources.streams import stream_feed
from isotherm.streaming.job import StreamingJob


class CurrentReadings(StreamingJob):
    """Merges each micro-batch into a :class:`ReadingStore`.

    The store tracks which message last updated each reading, so the stream is stateless and safely handles
    duplicates, replays and late messages.
    """

    @property
    def store(self) -> ReadingStore:
        return ReadingStore(self.spark, self.table_path)

    def writer(self) -> DataStreamWriter:
        self.store.create_if_absent()
        return stream_feed(self.spark, self.inbox).writeStream.foreachBatch(
            lambda batch, _: self.store.merge(batch)
        )

    def read(self) -> DataFrame:
        return self.store.read().select(
            *READING_KEY, "avg_temp", "avg_temp_uncertainty", "msg_id", "sent_at"
        )
