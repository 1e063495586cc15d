"""City readings modelled as a site dimension with stable surrogate keys and a fact table of readings.

The four strings in a site's natural key are larger than the reading itself, and an integer is a far cheaper join key.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from isotherm.operators.lookup import lookup
from isotherm.schema import CITY, SITE_COLUMNS
from isotherm.scratch import checkpoint, scratch_path
from isotherm.sinks.modes import Mode
from isotherm.sinks.stored_table import Batch, StoredTable
from isotherm.sources.dataset import city_feed, city_temps

SITES_SCHEMA = (
    StructType([CITY.schema[name] for name in SITE_COLUMNS])
    .add("site_id", "long")
    .add("first_load", "integer")
)
# New site IDs are interleaved across this many hash buckets, so that no single task has to assign them all.
ID_BUCKETS = 1_024


class ReferentialIntegrityError(ValueError):
    """Raised when a stored reading does not reference exactly one site."""


class SiteWarehouse:
    """The ``sites`` and ``readings`` tables under ``path``. Loads are append-only, so stored rows never change."""

    def __init__(self, spark: SparkSession, path: str):
        self.sites = StoredTable(spark, f"{path}/sites")
        self.readings = StoredTable(spark, f"{path}/readings", partition_by="load_no")

    def load(self, load_number: int, readings: DataFrame) -> None:
        """Append every row of ``readings``. Idempotent: a ``load_number`` that is already stored is skipped.

        Sites are written first, so a failure between the two writes cannot leave orphaned readings.
        """
        batch = Batch(f"load-{load_number}")
        load_no = lit(load_number).cast("int")
        self.sites.create_if_absent(SITES_SCHEMA)
        self.sites.write(
            self._newly_opened(readings).withColumn("first_load", load_no),
            Mode.APPEND,
            batch,
        )
        keyed_readings = lookup(
            readings,
            self.sites.read().drop("first_load"),
            SITE_COLUMNS,
            "left",
            stored=True,
        )
        facts = keyed_readings.select(
            "site_id",
            "dt",
            "avg_temp",
            "avg_temp_uncertainty",
            load_no.alias("load_no"),
        )
        self.readings.write(facts, Mode.APPEND, batch)
        self.validate(load_number)

    def validate(self, load_number: int | None = None) -> None:
        """Check that every reading in the given load (by default, all loads) references exactly one site."""
        readings = (
            self.readings.read()
            if load_number is None
            else self.readings.read().filter(col("load_no") == load_number)
        )
        site_id_counts = self.sites.read().groupBy("site_id").count()
        referenced_ids = (
            readings.select("site_id")
            .distinct()
            .join(site_id_counts, "site_id", "left")
        )
        if violation := referenced_ids.filter(~col("count").eqNullSafe(1)).first():
            raise ReferentialIntegrityError(
                f"site_id {violation['site_id']} names {violation['count'] or 0} sites"
            )

    def read(self) -> DataFrame:
        """Return the stored readings joined with their site attributes."""
        return lookup(
            self.readings.read(), self.sites.read(), ["site_id"], stored=True
        ).select(*CITY.columns)

    def describe(self, archive_load: int = 1) -> DataFrame:
        """Return every site with its date range and its row counts from the archive load and from other loads."""
        is_archive = col("load_no") == archive_load
        site_stats = (
            self.readings.read()
            .groupBy("site_id")
            .agg(
                count_if(is_archive).alias("archive_rows"),
                count_if(~is_archive).alias("feed_rows"),
                F.min("dt").alias("first_date"),
                F.max("dt").alias("last_date"),
            )
        )
        return (
            self.sites.read()
            .join(site_stats, "site_id")
            .select(*SITES_SCHEMA.names, *site_stats.columns[1:])
        )

    def _newly_opened(self, readings: DataFrame) -> DataFrame:
        """Return new sites with IDs above the stored maximum. The IDs are deterministic across task retries."""
        existing_sites = self.sites.read()
        max_site_id = existing_sites.agg(F.max("site_id")).first()[0] or 0
        new_sites = lookup(
            checkpoint(readings.select(*SITE_COLUMNS).distinct()),
            existing_sites,
            SITE_COLUMNS,
            "left_anti",
            stored=True,
        )
        bucket = pmod(xxhash64(*SITE_COLUMNS), lit(ID_BUCKETS))
        index_in_bucket = (
            row_number()
            .over(Window.partitionBy(bucket).orderBy(*SITE_COLUMNS))
            .cast("long")
            - 1
        )
        return new_sites.withColumn(
            "site_id", max_site_id + 1 + index_in_bucket * ID_BUCKETS + bucket
        )


def site_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city archive and then the feed's new readings into a warehouse, and describe every stored site."""
    warehouse = SiteWarehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.load(1, city_temps(spark, data_dir))
    warehouse.load(
        2,
        checkpoint(city_feed(spark, data_dir).filter(col("kind") == "new").distinct()),
    )
    return warehouse.describe()
