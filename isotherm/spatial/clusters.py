"""Single-linkage clustering of sites with a distance threshold.

Pairwise site comparison is quadratic in site density. Instead, space is partitioned into cubic cells small
enough that all sites in a cell are linked, and only neighbouring cells are compared. The number of cells is
bounded by the surface area of the globe: a few million for a 25 km threshold.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    size,
    struct,
)

from isotherm.functions.geo import km_to_chord, unit_vector
from isotherm.operators.components import connected_components
from isotherm.operators.lookup import lookup
from isotherm.operators.sites import filter_valid_coordinates
from isotherm.schema import SITE_COLUMNS
from isotherm.scratch import checkpoint
from isotherm.sources.dataset import city_temps

# Base used to pack a cell's three indexes into one ID. Large enough for link distances down to 20 m.
CELL_BASE = 2**21
MIN_LINK_KM = 0.02
# Boxes in unresolved pairs are subdivided into this many parts along each axis.
SUBDIVISIONS_PER_AXIS = 4
AXES = range(3)


def cluster_sites(readings: DataFrame, link_km: float = 25.0) -> DataFrame:
    """Label each site that has valid coordinates with its cluster's size and south-westernmost coordinates."""
    if link_km < MIN_LINK_KM:
        raise ValueError(f"link_km must be at least {MIN_LINK_KM}")
    max_chord = km_to_chord(link_km)
    cell_size = 0.999 * max_chord / math.sqrt(3)
    sites = checkpoint(
        filter_valid_coordinates(readings.select(*SITE_COLUMNS).distinct())
        .withColumn("position", unit_vector(col("lat"), col("lon")))
        .withColumn(
            "cell", _encode_cell_id(*(_box_key(cell_size)[axis] for axis in AXES))
        )
    )
    links = _find_linked_cells(
        sites.select("cell", "position").distinct(), cell_size, max_chord
    )
    roots = connected_components(
        links.withColumnRenamed("cell", "node")
    ).withColumnRenamed("node", "cell")

    cells = sites.groupBy("cell").agg(
        count("*").alias("sites"), F.min(struct("lat", "lon")).alias("corner")
    )
    cells = checkpoint(
        cells.join(roots, "cell", "left").withColumn("root", coalesce("root", "cell"))
    )
    clusters = cells.groupBy("root").agg(
        F.min("corner").lat.alias("cluster_lat"),
        F.min("corner").lon.alias("cluster_lon"),
        F.sum("sites").alias("cluster_sites"),
    )
    labelled = lookup(
        sites, lookup(cells.select("cell", "root"), clusters, ["root"]), ["cell"]
    )
    return labelled.select(*SITE_COLUMNS, "cluster_lat", "cluster_lon", "cluster_sites")


def _encode_cell_id(x, y, z):
    return (x * CELL_BASE + y) * CELL_BASE + z


def _box_key(box_size: float) -> Column:
    return array(*(floor(col("position")[axis] / box_size) for axis in AXES))


def _build_bounding_boxes(points: DataFrame, box_size: float) -> DataFrame:
    """Return one ``box`` per occupied cube, with its bounds and up to six extreme points.

    ``complete`` is true if the cube contains no other points.
    """
    minima, maxima = (
        [
            agg_func(struct(col("position")[axis].alias("bound"), "position"))
            for axis in AXES
        ]
        for agg_func in (F.min, F.max)
    )
    extreme_points = array_distinct(
        array(*(point.position for point in minima + maxima))
    )
    return (
        points.groupBy(
            "cell",
            _box_key(box_size * SUBDIVISIONS_PER_AXIS).alias("parent"),
            _box_key(box_size).alias("key"),
        )
        .agg(
            array(*(point.bound for point in minima)).alias("low"),
            array(*(point.bound for point in maxima)).alias("high"),
            extreme_points.alias("outermost"),
            (size(extreme_points) == count("*")).alias("complete"),
        )
        .select(struct("*").alias("box"))
    )


def _check_box_pairs(pairs: DataFrame, max_chord: float) -> DataFrame:
    """Keep box pairs (``a``, ``b``) with bounds within ``max_chord`` and flag those linked by extreme points."""
    squared_gap = " + ".join(
        f"pow(greatest(a.low[{i}] - b.high[{i}], b.low[{i}] - a.high[{i}], 0), 2)"
        for i in AXES
    )
    squared_distance = " + ".join(f"pow(p[{i}] - q[{i}], 2)" for i in AXES)
    return pairs.filter(f"{squared_gap} <= {max_chord**2}D").selectExpr(
        "a.cell AS cell",
        "b.cell AS other",
        "a.key AS key_a",
        "b.key AS key_b",
        f"exists(a.outermost, p -> exists(b.outermost, q -> {squared_distance} <= {max_chord**2}D)) AS linked",
        "a.complete AND b.complete AS complete",
    )


def _find_linked_cells(
    points: DataFrame, box_size: float, max_chord: float
) -> DataFrame:
    """Return the cell pairs (``cell``, ``other``) that have points within ``max_chord`` of each other.

    Bounds and extreme points resolve nearly every pair. The remaining boxes are subdivided until all pairs
    are resolved, so the result is exact.
    """
    id_offsets = [
        id_offset
        for offset in product(range(-2, 3), repeat=3)
        if (id_offset := _encode_cell_id(*offset)) > 0
    ]
    boxes = checkpoint(_build_bounding_boxes(points, box_size))
    boxes_with_offsets = boxes.toDF("a").withColumn(
        "step", explode(expr(f"array({', '.join(map(str, id_offsets))})"))
    )
    pairs = boxes_with_offsets.join(boxes.toDF("b"), expr("a.cell + step = b.cell"))

    links = []
    while True:
        checked_pairs = checkpoint(_check_box_pairs(pairs, max_chord))
        links.append(checked_pairs.filter("linked").select("cell", "other"))
        unresolved = checked_pairs.filter("NOT linked AND NOT complete").join(
            links[-1], ["cell", "other"], "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, links)
        box_size /= SUBDIVISIONS_PER_AXIS
        cells = unresolved.selectExpr("explode(array(cell, other)) AS cell").distinct()
        boxes = _build_bounding_boxes(
            lookup(points, cells, ["cell"], "left_semi"), box_size
        )
        pairs = unresolved.join(boxes.toDF("a"), expr("a.parent = key_a"))
        pairs = pairs.join(boxes.toDF("b"), expr("b.parent = key_b")).select("a", "b")


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites with a 25 km link distance, so an urban area or a site with spelling variants counts once."""
    return cluster_sites(city_temps(spark, data_dir))
