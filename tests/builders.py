"""Builders for small test inputs."""

import math
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.odd_dataset import SCHEMAS

CITY_HEADER = "dt,avg_temp,avg_temp_uncertainty,city,country,latitude,longitude"
COUNTRY_HEADER = "dt,avg_temp,avg_temp_uncertainty,country"
ALDER = ("Alder", "Norland", "48.00N", "11.00E")
BIRCH = ("Birch", "Norland", None, None)
FEED_START = datetime(2021, 1, 1, tzinfo=UTC)


def frame(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with the schema of the given dataset table."""
    schema = SCHEMAS[table_name]
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(4)


def make_site(
    city: str, lat: float, lon: float, country: str = "Norland"
) -> tuple[str, str, str, str]:
    return (
        city,
        country,
        f"{abs(lat):.5f}{'S' if lat < 0 else 'N'}",
        f"{abs(lon):.5f}{'W' if lon < 0 else 'E'}",
    )


def make_monthly_readings(
    site: tuple, years: Iterable[int], temp_fn: Callable[[int, int], float | None]
) -> list[tuple]:
    """Build one reading per month with temperature ``temp_fn(year, month)``."""
    return [
        (date(year, month, 1), temp_fn(year, month), 0.5, *site)
        for year in years
        for month in range(1, 13)
    ]


def seasonal_cycle(month: int) -> float:
    return -10 * math.cos((month - 1) * math.pi / 6)


def make_message(
    msg_id: int,
    day: float,
    kind: str,
    dt: date | None,
    temp: float | None,
    site: tuple = ALDER,
) -> tuple:
    """Build a feed message sent ``day`` days after the start of 2021."""
    return (msg_id, FEED_START + timedelta(days=day), kind, dt, temp, None, *site)


def write_file(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def list_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map the path of every file under ``directory`` to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
