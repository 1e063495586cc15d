"""Feed monitoring: daily message volume and site reporting gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    isnull,
    lead,
    timestamp_micros,
    unix_micros,
    when,
    year,
)
from pyspark.sql.streaming import DataStreamWriter

from isotherm.functions.periods import MICROS_PER_DAY, utc_day
from isotherm.schema import SITE_COLUMNS
from isotherm.sources.streams import stream_feed, without_copies
from isotherm.streaming.job import StreamingJob

LATE_AFTER_DAYS = 90
SILENT_AFTER_MICROS = 60 * MICROS_PER_DAY


class DailyFeedCounts(StreamingJob):
    """Counts messages, corrections, and late or empty readings per country and UTC send date.

    Messages are deduplicated and counted by event time, however late they arrive.
    """

    def writer(self) -> DataStreamWriter:
        kind = col("kind")
        daily_counts = (
            stream_feed(self.spark, self.inbox)
            .select(
                "msg_id",
                "country",
                utc_day(col("sent_at")).alias("sent_day"),
                "kind",
                "dt",
                "avg_temp",
            )
            .transform(without_copies)
            .groupBy("country", "sent_day")
            .agg(
                count("*").alias("messages"),
                count_if(kind == "revised").alias("revisions"),
                count_if(kind == "withdrawn").alias("withdrawals"),
                count_if(
                    (kind == "new") & (datediff("sent_day", "dt") > LATE_AFTER_DAYS)
                ).alias("late_readings"),
                count_if((kind == "new") & (isnull("dt") | isnull("avg_temp"))).alias(
                    "empty_readings"
                ),
            )
            .withColumn("sent_year", year("sent_day"))
        )
        return self._upserting(
            daily_counts, ["country", "sent_day"], partition_by="sent_year"
        )

    def read(self) -> DataFrame:
        return self._table().read().drop("sent_year")


class SilentSites(StreamingJob):
    """Detects gaps of more than 60 days in which a site sent no ``new`` reading.

    A late message can shorten, split or remove a gap, so gaps are computed at read time. No gap fits within
    a 60-day tumbling window, so the stream keeps only each site's first and last timestamp per window.
    """

    def writer(self) -> DataStreamWriter:
        new_ts = when(col("kind") == "new", col("sent_at"))
        site_windows = (
            stream_feed(self.spark, self.inbox)
            .groupBy(
                *SITE_COLUMNS,
                floor(unix_micros("sent_at") / SILENT_AFTER_MICROS).alias("stretch")
            )
            .agg(
                F.min(new_ts).alias("first_heard"),
                F.max(new_ts).alias("last_heard"),
                F.max("sent_at").alias("clock"),
            )
            .withColumn(
                "stretch_year",
                year(utc_day(timestamp_micros(col("stretch") * SILENT_AFTER_MICROS))),
            )
        )
        return self._upserting(
            site_windows, [*SITE_COLUMNS, "stretch"], partition_by="stretch_year"
        )

    def read(self) -> DataFrame:
        """Return one row per gap. ``heard_again`` is null if the gap is still open as of the latest feed message."""
        site_windows = self._table().read()
        max_event_micros = site_windows.agg(F.max(unix_micros("clock"))).scalar()
        gap_micros = coalesce(
            unix_micros("heard_again"), max_event_micros
        ) - unix_micros("last_heard")
        return (
            site_windows.filter(col("last_heard").isNotNull())
            .withColumn(
                "heard_again",
                lead("first_heard").over(
                    Window.partitionBy(*SITE_COLUMNS).orderBy("stretch")
                ),
            )
            .filter(gap_micros > SILENT_AFTER_MICROS)
            .select(*SITE_COLUMNS, "last_heard", "heard_again")
        )
