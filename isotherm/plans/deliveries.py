"""Incremental version of the main ETL job that reads only a new or corrected delivery of CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from isotherm.operators.totals import aggregate_totals
from isotherm.plans.etl import quarantine_table
from isotherm.plans.result_tables import Publication
from isotherm.schema import ENTITIES, Entity
from isotherm.scratch import checkpoint
from isotherm.session import run_concurrently
from isotherm.sinks.stored_table import StoredTable
from isotherm.sinks.targets import Target
from isotherm.sources.csv_records import CsvLoad, load_yearly_totals
from isotherm.sources.lines import Paths, read_lines


class DeliveryStore:
    """Yearly totals and rejected lines stored under ``home``, partitioned by delivery number.

    Deliveries are stored separately because a maximum or minimum cannot be retracted from merged totals.
    """

    def __init__(self, spark: SparkSession, home: str):
        self._spark = spark
        self._home = home

    def load(
        self,
        delivery_id: int,
        paths: Mapping[Entity, Paths],
        *,
        strict: bool = False,
        line_end: str | None = None,
    ) -> None:
        """Load city files, country files or both, overwriting each given entity's ``delivery_id`` partition.

        The load is idempotent, so an interrupted run can be retried. If ``strict``, a malformed number fails
        the load before any table is modified.
        """

        def load_entity(entity: Entity) -> CsvLoad:
            return load_yearly_totals(
                read_lines(self._spark, paths[entity], line_end), entity, strict
            )

        for entity, result in zip(
            paths, run_concurrently(self._spark, load_entity, list(paths))
        ):
            for table, df in (
                (self.rejected(entity), result.rejected),
                (self._totals(entity), result.rows),
            ):
                table.replace_partitions(
                    df.withColumn("delivery", lit(delivery_id).cast("long")),
                    [delivery_id],
                )

    def publish(self, target: Target) -> None:
        """Overwrite the result tables in ``target`` with statistics aggregated across all deliveries."""

        def merge_totals(entity: Entity) -> DataFrame:
            return checkpoint(
                aggregate_totals(self._totals(entity).read(), [entity.name, "year"])
            )

        entities = [entity for entity in ENTITIES if self._totals(entity).version]
        Publication(self._spark, target).write(
            dict(zip(entities, run_concurrently(self._spark, merge_totals, entities)))
        )

    def rejected(self, entity: Entity) -> StoredTable:
        """Return the quarantine table of lines with a malformed number, partitioned by ``delivery``."""
        return StoredTable(
            self._spark,
            f"{self._home}/{quarantine_table(entity)}",
            partition_by="delivery",
        )

    def _totals(self, entity: Entity) -> StoredTable:
        return StoredTable(
            self._spark, f"{self._home}/{entity.plural}_totals", partition_by="delivery"
        )
