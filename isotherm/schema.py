"""Schemas for city and country readings and for the feed messages that correct them."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Sites have no ID. These columns form a composite natural key, compared with null-safe equality.
SITE_COLUMNS = ("city", "country", "latitude", "longitude")


@dataclass(frozen=True)
class Entity:
    """The kind of location that readings describe. ``name`` is also the grouping column for statistics."""

    name: str
    plural: str
    place_columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        """The schema of a reading, in CSV field order."""
        return StructType(
            [
                StructField("dt", DateType()),
                StructField("avg_temp", DoubleType()),
                StructField("avg_temp_uncertainty", FloatType()),
                *(StructField(column, StringType()) for column in self.place_columns),
            ]
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


CITY = Entity("city", "cities", SITE_COLUMNS)
COUNTRY = Entity("country", "countries", ("country",))
ENTITIES = (CITY, COUNTRY)

# Each feed message is a change event for a ``new``, ``revised`` or ``withdrawn`` city reading.
FEED_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("kind", StringType()),
        *CITY.schema.fields,
    ]
)
