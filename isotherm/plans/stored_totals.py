"""Statistics derived from persisted totals, so the raw readings are scanned only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, grouping, lit, when

from isotherm.functions.periods import century_of, utc_day, utc_year_start
from isotherm.operators.keyed import deduplicate_messages
from isotherm.operators.totals import (
    Grain,
    roll_up_all_grains,
    statistics_from_totals,
    rollup_aggregates,
    yearly_totals,
)
from isotherm.scratch import scratch_path
from isotherm.sinks.merges import append_totals
from isotherm.sinks.stored_table import Batch, StoredTable
from isotherm.sources.dataset import city_feed, city_temps, country_temps


class CityStatistics:
    """City statistics at all three grains, updated incrementally from batches of new readings.

    The table stores the yearly totals appended by each batch and the IDs of processed messages. Both are
    written atomically, so a failure cannot leave the totals and the processed IDs out of sync.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def start_from(self, archive: DataFrame) -> None:
        self.table.write(_totals(archive))

    def add(self, readings: DataFrame, batch: Batch) -> None:
        """Add ``readings`` to the totals. Replaying the same batch is a no-op."""
        append_totals(self.table, _totals(readings), batch)

    def add_messages(self, messages: DataFrame) -> None:
        """Add messages of kind ``new`` to the totals, skipping any that were already processed."""
        self.table.recover()
        new_messages = messages.filter(col("kind") == "new").select(
            "msg_id", "city", "dt", "avg_temp"
        )
        unseen = deduplicate_messages(
            new_messages, self.table.read().filter(col("msg_id").isNotNull())
        )
        if not unseen.isEmpty():
            append_totals(
                self.table,
                _totals(unseen).unionByName(
                    unseen.select("msg_id"), allowMissingColumns=True
                ),
            )

    def add_feed_by_year(self, feed: DataFrame) -> None:
        """Ingest any subset of the feed, in one batch per UTC year of ``sent_at``."""
        sent_at = col("sent_at")
        for year in sorted(feed.agg(collect_set(F.year(utc_day(sent_at)))).first()[0]):
            self.add_messages(
                feed.filter(
                    (sent_at >= utc_year_start(year))
                    & (sent_at < utc_year_start(year + 1))
                )
            )

    def read(self) -> DataFrame:
        """Return ``grain``, ``city``, ``period`` (year, century or null), ``readings`` and the statistics."""
        totals = roll_up_all_grains(
            self.table.read().filter(col("msg_id").isNull()), "city"
        )
        return totals.select(
            "grain",
            "city",
            coalesce("year", "century").alias("period"),
            "readings",
            *statistics_from_totals()
        )


def _totals(readings: DataFrame) -> DataFrame:
    return yearly_totals(readings, "city").withColumn("msg_id", lit(None).cast("long"))


def roll_up_statistics(yearly_df: DataFrame, key_col: str) -> DataFrame:
    """Roll up yearly totals to century and whole-period statistics, including the number of years in each."""
    grain = when(grouping("century") == 1, Grain.WHOLE_PERIOD.value).otherwise(
        Grain.CENTURY.value
    )
    return (
        yearly_df.withColumn("century", century_of(col("year")))
        .groupingSets([[key_col, "century"], [key_col]], key_col, "century")
        .agg(
            grain.alias("grain"),
            count("year").cast("int").alias("years"),
            *rollup_aggregates()
        )
        .filter(col("century").isNotNull() | (col("grain") == Grain.WHOLE_PERIOD.value))
        .select(
            "grain",
            key_col,
            "century",
            "years",
            "readings",
            "sumtemp",
            *statistics_from_totals()
        )
    )


def city_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize city statistics from the archive, merge the feed's new readings, and return the final state."""
    stats = CityStatistics(spark, scratch_path(spark, "city_statistics"))
    stats.start_from(city_temps(spark, data_dir))
    stats.add_feed_by_year(city_feed(spark, data_dir))
    return stats.read()


def country_grains_from_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist yearly country totals, then derive century and whole-period statistics from that table alone."""
    totals_table = StoredTable.in_scratch(spark, "country_yearly_totals")
    totals_table.write(yearly_totals(country_temps(spark, data_dir), "country"))
    return roll_up_statistics(totals_table.read(), "country")
