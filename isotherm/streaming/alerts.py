"""Streaming alerts for readings outside the archive's historical temperature range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, when
from pyspark.sql.streaming import DataStreamWriter

from isotherm.operators.lookup import lookup
from isotherm.operators.series import filter_valid_readings
from isotherm.operators.totals import total_aggregates
from isotherm.sources.streams import stream_feed, without_copies
from isotherm.streaming.job import StreamingJob

CITY_MONTH_KEY = ("city", "month")
ALERT_SCHEMA = "msg_id bigint, city string, country string, dt date, avg_temp double, side string, record_temp double"


class RecordAlerts(StreamingJob):
    """Appends an alert for each ``new`` reading above or below the archive's range for its city and month.

    A range requires at least ``min_readings`` archive rows and is never updated by incoming messages. Spark's file
    sink commits alerts together with the stream's progress, so each alert is written exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        home: str,
        archive: DataFrame,
        min_readings: int = 30,
    ):
        super().__init__(spark, inbox, home)
        self._archive = filter_valid_readings(archive).withColumn("month", month("dt"))
        self._min_readings = min_readings

    def writer(self) -> DataStreamWriter:
        ranges = self._archive.groupBy(*CITY_MONTH_KEY).agg(*total_aggregates())
        ranges = ranges.filter(col("readings") >= self._min_readings).select(
            *CITY_MONTH_KEY, "maxtemp", "mintemp"
        )
        new_readings = filter_valid_readings(
            stream_feed(self.spark, self.inbox)
        ).filter("kind = 'new'")
        is_record_high = col("avg_temp") > col("maxtemp")
        # Deduplicate last, so the state store only holds the IDs of messages that triggered an alert.
        alerts = (
            lookup(
                new_readings.withColumn("month", month("dt")),
                ranges,
                CITY_MONTH_KEY,
                traffic=self._archive,
            )
            .filter(is_record_high | (col("avg_temp") < col("mintemp")))
            .withColumns(
                {
                    "side": when(is_record_high, "high").otherwise("low"),
                    "record_temp": when(is_record_high, col("maxtemp")).otherwise(
                        col("mintemp")
                    ),
                }
            )
            .select(
                "msg_id", "city", "country", "dt", "avg_temp", "side", "record_temp"
            )
            .transform(without_copies)
        )
        return alerts.writeStream.format("parquet").option("path", self.table_path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(ALERT_SCHEMA).parquet(self.table_path)
