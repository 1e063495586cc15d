"""Infill empty cells of the yearly anomaly grid from nearby observed cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, pmod, when

from isotherm.climate.anomalies import CELL_COLUMNS, GRID_DEGREES, compute_yearly_grid
from isotherm.sources.dataset import city_temps


def fill_rings(
    grid: DataFrame, num_rings: int = 3, degrees: int = GRID_DEGREES
) -> DataFrame:
    """Fill empty cells one ring at a time, using the mean of their populated edge-adjacent neighbours.

    ``fill_round`` is the ring number, or 0 for observed cells. Populated cells are never overwritten. Longitude
    wraps around and latitude stops at the poles. Each year's row count is bounded by the grid size, so a single
    shuffle by year is enough for all rings.
    """
    cells = grid.select(
        "year", *CELL_COLUMNS, lit(0).alias("fill_round"), "anomaly"
    ).repartition("year")
    stencil_offsets = expr("stack(5, 0, 0, 1, 0, -1, 0, 0, 1, 0, -1) AS (north, east)")
    is_source_cell = (col("north") == 0) & (col("east") == 0)
    target_coordinates = {
        "cell_lat": col("cell_lat") + col("north") * degrees,
        "cell_lon": pmod(col("cell_lon") + col("east") * degrees + 180, lit(360)) - 180,
    }
    for ring in range(1, num_rings + 1):
        cells = (
            cells.select("*", stencil_offsets)
            .withColumns(target_coordinates)
            .filter(col("cell_lat").between(-90, 90 - degrees))
            .groupBy("year", *CELL_COLUMNS)
            .agg(
                F.min(when(is_source_cell, col("fill_round")).otherwise(ring)).alias(
                    "fill_round"
                ),
                coalesce(
                    F.max(when(is_source_cell, col("anomaly"))), avg("anomaly")
                ).alias("anomaly"),
            )
        )
    return cells


def grid_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly five-degree anomaly grid, extended by three rings of infilled cells."""
    return fill_rings(compute_yearly_grid(city_temps(spark, data_dir)))
