"""Revision statistics that measure how reliable the first report of a reading is."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    struct,
    unix_micros,
    when,
    year,
)

from isotherm.functions.numeric import finite_or_null
from isotherm.functions.periods import MICROS_PER_DAY
from isotherm.schema import SITE_COLUMNS
from isotherm.sources.dataset import city_feed


def summarise_revisions(messages: DataFrame) -> DataFrame:
    """Summarise revisions to the readings that the feed sent as ``new``, per country and reading year.

    For each site and date, the first ``new`` message is compared with the latest message of any kind, so duplicates
    and arrival order do not matter. ``mean_change`` shows whether first reports are biased warm or cold.
    """
    message = struct(unix_micros("sent_at").alias("sent"), "msg_id", "kind", "temp")
    readings = (
        messages.filter(col("dt").isNotNull())
        .withColumn("temp", finite_or_null("avg_temp"))
        .groupBy(*SITE_COLUMNS, "dt")
        .agg(
            F.min(when(col("kind") == "new", message)).alias("first"),
            F.max(message).alias("last"),
        )
        .filter(col("first").isNotNull())
    )
    is_revised = col("last.msg_id") != col("first.msg_id")
    is_withdrawn = col("last.kind") == "withdrawn"
    temp_change = when(is_revised & ~is_withdrawn, col("last.temp") - col("first.temp"))
    days_to_final = when(
        is_revised, (col("last.sent") - col("first.sent")) / MICROS_PER_DAY
    )
    return readings.groupBy("country", year("dt").alias("year")).agg(
        count("*").alias("readings"),
        count_if(is_revised & ~is_withdrawn).alias("replaced"),
        count_if(is_withdrawn).alias("withdrawn"),
        avg(temp_change).alias("mean_change"),
        F.max(F.abs(temp_change)).alias("largest_change"),
        avg(days_to_final).alias("mean_days_to_final"),
    )


def feed_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency, size and delay of each country's revisions to its first reports."""
    return summarise_revisions(city_feed(spark, data_dir))
