"""Size thresholds for choosing between a direct plan and its scale-out counterpart.

They are read from the session config, so they can be tuned per cluster. They never affect results.
"""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.isotherm.broadcastBytes"
ROWS_PER_TASK = "spark.isotherm.rowsPerTask"
BYTES_PER_BATCH = "spark.isotherm.bytesPerBatch"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as a hot key and split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch. Any remaining backlog is deferred to later batches."""
    return int(spark.conf.get(BYTES_PER_BATCH, str(4 * 1024**3)))
