"""A typed archive of city readings, partitioned by century."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, count_distinct, lit, year

from isotherm.functions.periods import century_of
from isotherm.sinks.stored_table import StoredTable

UNDATED_CENTURY = 0


class CenturyArchive:
    """Archive of all records, including duplicates and null temperatures. Undated records go to century 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, partition_by="century")

    def load(self, records: DataFrame) -> None:
        """Overwrite the whole archive. Each task writes its own records, so no shuffle is needed."""
        self.table.write(_with_century(records))

    def reload(self, records: DataFrame, century: int) -> None:
        """Overwrite one century's partition with the matching ``records``, leaving other partitions untouched."""
        self.table.replace_partitions(_with_century(records), [century])

    def latest_century(self) -> int | None:
        return self.table.read().agg(F.max("century")).first()[0]

    def describe(self) -> DataFrame:
        """Return the row, reading and distinct city counts, date range and mean temperature for each century."""
        return (
            self.table.read()
            .groupBy("century")
            .agg(
                count("*").alias("row_count"),
                count("avg_temp").alias("readings"),
                count_distinct("city").alias("cities"),
                F.min("dt").alias("first_date"),
                F.max("dt").alias("last_date"),
                avg("avg_temp").alias("avgtemp"),
            )
        )


def _with_century(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "century", coalesce(century_of(year("dt")), lit(UNDATED_CENTURY))
    )
