"""Readers for a dataset directory of Parquet tables: typed readings, raw CSV lines and the message feed."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.schema import CITY, COUNTRY, FEED_SCHEMA, Entity

LINES_SCHEMA = "file_id bigint, line_no bigint, line string"


def readings_path(data_dir: str, entity: Entity) -> str:
    return f"{data_dir}/{entity.name}_temps.parquet"


def read_readings(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read the typed, uncleaned ``city_temps`` or ``country_temps`` table."""
    return spark.read.schema(entity.schema).parquet(readings_path(data_dir, entity))


def city_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, data_dir, CITY)


def country_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, data_dir, COUNTRY)


def read_line_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read the numbered raw CSV lines from ``city_lines`` or ``country_lines``."""
    return spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/{entity.name}_lines.parquet"
    )


def city_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new readings and corrections, which has at-least-once delivery."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/city_feed.parquet")
