"""Streaming file sources. Files must appear atomically, via a rename or completed upload, and never be modified."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from isotherm import settings
from isotherm.schema import FEED_SCHEMA
from isotherm.sources.lines import text_options, with_file_metadata


def _reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.option(
        "maxBytesPerTrigger", settings.bytes_per_batch(spark)
    )


def stream_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream feed messages from the Parquet files that arrive in ``input_dir``."""
    return _reader(spark).schema(FEED_SCHEMA).parquet(input_dir)


def stream_lines(
    spark: SparkSession, input_dir: str, line_sep: str | None = None
) -> DataFrame:
    """Stream lines from the CSV files that arrive in ``input_dir``. Each micro-batch contains whole files."""
    return with_file_metadata(
        _reader(spark).options(**text_options(line_sep)).text(input_dir)
    )


def without_copies(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``msg_id``, regardless of how late the duplicates arrive.

    Streaming deduplication has no map-side combine, so a producer that keeps resending one message would
    overload a single task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["msg_id"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        ["msg_id"]
    )
