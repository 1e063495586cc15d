"""Distributed k-nearest-neighbour (kNN) search over sites, without an all-pairs comparison.

1. Sites that share a position are pruned to the few that can appear as a neighbour.
2. A bounded sample partitions the space into blocks with equal point counts, so dense areas cause no skew.
3. A search within each block gives every position an upper bound on the distance to its nearest neighbours.
4. Each position queries the other blocks within that radius (usually none), and its own block merges the results.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from isotherm.functions.vectors import as_matrix, pairwise_distances
from isotherm.operators.lookup import lookup
from isotherm.operators.ranking import top_n_per_group
from isotherm.operators.space_partition import SpacePartition
from isotherm.scratch import checkpoint

# A block is a task's unit of work. It is subdivided into boxes small enough for a brute-force search.
MAX_BLOCK_SIZE = 50_000
BOX_SIZE = 128
# Ratio of positions per block to the number of blocks, so that both grow with the data.
BLOCK_ASPECT = 4
# Block boundaries are fitted to a sample of positions, the only data collected to the driver.
SAMPLE_PER_BLOCK = 32
MAX_SAMPLE_SIZE = 1_000_000
# Sites at the same position are jittered this much along an extra axis, so that a boundary can separate them.
MIN_BOX_WIDTH = 1e-9


def nearest_neighbours(
    sites: DataFrame,
    num_neighbours: int,
    order: Callable[[Column], Column] = lambda distance: distance,
    tie_margin: float = 0.0,
    reach: float = 1.0,
) -> DataFrame:
    """Return ``site``, ``rank_no``, ``near_site`` and Euclidean ``distance`` for each site's nearest neighbours.

    ``sites`` has a unique, sortable ``site`` and an array ``position``. Neighbours are ranked by ``order``, a
    non-decreasing function of ``distance``, and then by site; ``tie_margin`` is the largest difference in distance
    that ``order`` treats as equal. The search is exact by default. A ``reach`` below 1 searches only the boxes within
    that fraction of the radius, so a returned neighbour may be up to ``1 / reach`` times as far as the true one.
    """
    k = num_neighbours + 1
    sites = checkpoint(sites.select("site", "position"))
    candidates = checkpoint(top_n_per_group(sites, ["position"], ["site"], k))

    def to_sortable_struct(near_site: Column, distance: Column) -> Column:
        return struct(
            order(distance).alias("order"),
            near_site.alias("near_site"),
            distance.alias("distance"),
        )

    nearest = F.slice(
        sort_array(zip_with("near_sites", "distances", to_sortable_struct)), 1, k
    )
    nearest = transform(nearest, lambda neighbour: neighbour.dropFields("order")).alias(
        "nearest"
    )
    matches_df = _search_blocks(candidates, k, tie_margin, reach)
    per_position = checkpoint(matches_df.select("position", "residents", nearest))

    # Only positions that may have been pruned need a join back to ``sites``; the rest already list all their sites.
    maybe_pruned = size("residents") >= k
    unpruned_df = per_position.where(~maybe_pruned).select(
        explode("residents").alias("site"), "nearest"
    )
    rejoined_df = lookup(
        sites,
        per_position.where(maybe_pruned).drop("residents"),
        ["position"],
        stored=True,
    )
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour.near_site != col("site")),
        1,
        num_neighbours,
    )
    return (
        unpruned_df.union(rejoined_df.select("site", "nearest"))
        .select("site", posexplode(neighbours))
        .select(
            "site", (col("pos") + 1).alias("rank_no"), "col.near_site", "col.distance"
        )
    )


def regions(sites: DataFrame, max_size: int) -> DataFrame:
    """Assign each ``site`` a ``region`` ID shared by up to about ``max_size`` sites with a nearby ``position``."""
    jittered_position = array_append(
        "position", xxhash64("position", "site") / 2.0**64 * MIN_BOX_WIDTH
    )
    jittered_df = sites.select("site", jittered_position.alias("position"))
    return jittered_df.select(
        "site", _block_id_column(_fit_blocks(jittered_df, max_size)).alias("region")
    )


def _search_blocks(
    candidates: DataFrame, k: int, tie_margin: float, reach: float
) -> DataFrame:
    """Return each ``position`` with its sites (``residents``) and at least ``k`` ``near_sites`` and ``distances``.

    Matches within a block are never shuffled. Across blocks, a position is identified by its index in its ``home`` block.
    """
    blocks = _fit_blocks(candidates)

    def search_block(
        block: pa.Table,
        query_points: np.ndarray,
        radius: np.ndarray,
        probe_radius: np.ndarray,
    ) -> pd.DataFrame:
        matches = pd.DataFrame({"asker": [], "point": [], "distance": []}).astype(
            {"asker": int, "point": int}
        )
        if len(query_points) and len(block):
            within_radius = pd.concat(
                [
                    matches,
                    *_search_within_radius(
                        as_matrix(block["position"]), query_points, radius, probe_radius
                    ),
                ]
            )
            matches = _keep_nearest_matches(within_radius, k, tie_margin)
        return matches

    def build_remote_queries(block: pa.Table) -> pa.Table:
        points = as_matrix(block["position"])
        block_id = block["block"][0].as_py()
        query_points, first_indices = np.unique(points, axis=0, return_index=True)
        radius_bound = _knn_radius_bound(points, k)[first_indices] + tie_margin
        kth_matches = (
            search_block(block, query_points, radius_bound, radius_bound * reach)
            .groupby("asker")
            .nth(k - 1)
        )
        radius = radius_bound.copy()
        radius[kth_matches["asker"]] = kth_matches["distance"] + tie_margin
        probe_radius = np.minimum(radius, radius_bound * reach)
        query_ids, target_blocks = blocks.boxes_near(query_points, probe_radius)
        queries = {
            "asked": target_blocks,
            "home": np.full(len(query_ids), block_id),
            "asker": query_ids,
        }
        queries |= {
            "origin": block["position"].take(first_indices[query_ids]),
            "radius": radius[query_ids],
            "sight": probe_radius[query_ids],
        }
        return pa.table(queries).filter(target_blocks != block_id)

    def run_remote_queries(queries: pa.Table, block: pa.Table) -> pa.Table:
        radius = queries["radius"].to_numpy()
        probe_radius = queries["sight"].to_numpy()
        matches = search_block(
            block, as_matrix(queries["origin"]), radius, probe_radius
        )
        results = queries.select(["home", "asker"]).take(matches["asker"].to_numpy())
        results = results.append_column(
            "distance", pa.array(matches["distance"].to_numpy())
        )
        return results.append_column(
            "near_site", block["site"].take(matches["point"].to_numpy())
        )

    def merge_matches(remote_matches: pa.Table, block: pa.Table) -> pa.Table:
        points = as_matrix(block["position"])
        query_points, first_indices, inverse_indices = np.unique(
            points, axis=0, return_index=True, return_inverse=True
        )
        radius_bound = _knn_radius_bound(points, k)[first_indices] + tie_margin
        local_matches = search_block(
            block, query_points, radius_bound, radius_bound * reach
        )
        query_ids, distances = (
            np.append(local_matches[name], remote_matches[name].to_numpy())
            for name in ("asker", "distance")
        )
        neighbour_chunks = [
            block["site"].take(local_matches["point"].to_numpy()).combine_chunks(),
            *remote_matches["near_site"].chunks,
        ]
        return pa.table(
            {
                "position": block["position"].take(first_indices),
                "distances": _group_into_lists(
                    pa.array(distances), query_ids, len(query_points)
                ),
                "near_sites": _group_into_lists(
                    pa.concat_arrays(neighbour_chunks), query_ids, len(query_points)
                ),
                "residents": _group_into_lists(
                    block["site"].combine_chunks(),
                    inverse_indices.ravel(),
                    len(query_points),
                ),
            }
        )

    site_type = candidates.schema["site"].dataType
    query_schema = "asked long, home long, asker long, origin array<double>, radius double, sight double"
    match_schema = StructType.fromDDL("home long, asker long, distance double").add(
        "near_site", site_type
    )
    merged_schema = StructType.fromDDL(
        "position array<double>, distances array<double>"
    )
    merged_schema.add("near_sites", ArrayType(site_type)).add(
        "residents", ArrayType(site_type)
    )

    by_block = candidates.select(
        "site", "position", _block_id_column(blocks).alias("block")
    ).groupBy("block")
    queries_df = by_block.applyInArrow(build_remote_queries, query_schema)
    remote_matches_df = (
        queries_df.groupBy("asked")
        .cogroup(by_block)
        .applyInArrow(run_remote_queries, match_schema)
    )
    return (
        remote_matches_df.groupBy("home")
        .cogroup(by_block)
        .applyInArrow(merge_matches, merged_schema)
    )


def _group_into_lists(
    values: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Group ``values`` by ``group_ids`` into one list for each ID in ``range(num_groups)``."""
    order = np.argsort(group_ids, kind="stable")
    offsets = np.searchsorted(group_ids[order], np.arange(num_groups + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values.take(order))


def _block_id_column(blocks: SpacePartition) -> Column:
    @arrow_udf("long")
    def assign_block(positions: pa.Array) -> pa.Array:
        return pa.array(blocks.box_of(as_matrix(positions)))

    return assign_block("position")


def _fit_blocks(
    candidates: DataFrame, max_size: int = MAX_BLOCK_SIZE
) -> SpacePartition:
    """Fit block boundaries to a hash-based sample, so they are independent of the cluster and the input partitioning."""
    num_candidates = max(candidates.count(), 1)
    block_size = np.clip(np.sqrt(BLOCK_ASPECT * num_candidates), BOX_SIZE, max_size)
    fraction = float(
        min(SAMPLE_PER_BLOCK / block_size, MAX_SAMPLE_SIZE / num_candidates)
    )
    hashed_df = candidates.select(
        "position", (xxhash64("site") / 2.0**64 + 0.5).alias("draw")
    )
    sample = hashed_df.where(col("draw") < fraction).toArrow().sort_by("draw")
    return SpacePartition.fit(as_matrix(sample["position"]), SAMPLE_PER_BLOCK)


def _indices_by_box(box_ids: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(box_ids).groupby(box_ids).indices


def _knn_radius_bound(points: np.ndarray, k: int) -> np.ndarray:
    """Return each point's distance to the ``k``-th nearest point in its own box, counting itself."""
    radius = np.full(len(points), np.inf)
    boxes = SpacePartition.fit(points, max(BOX_SIZE, 4 * k))
    for indices in _indices_by_box(boxes.box_of(points)).values():
        candidates = points[indices] if len(indices) >= k else points
        if len(candidates) >= k:
            radius[indices] = np.partition(
                pairwise_distances(points[indices], candidates), k - 1
            )[:, k - 1]
    return radius


def _search_within_radius(
    points: np.ndarray,
    query_points: np.ndarray,
    radius: np.ndarray,
    probe_radius: np.ndarray,
) -> Iterator[pd.DataFrame]:
    """For each box within ``probe_radius`` of a query point, yield the points within that query's ``radius``."""
    boxes = SpacePartition.fit(points, BOX_SIZE)
    point_ids_by_box = _indices_by_box(boxes.box_of(points))
    probe_query_ids, probe_box_ids = boxes.boxes_near(query_points, probe_radius)
    for box, probe_indices in _indices_by_box(probe_box_ids).items():
        query_ids = probe_query_ids[probe_indices]
        distances = pairwise_distances(
            query_points[query_ids], points[point_ids_by_box[box]]
        )
        row, column = np.nonzero(distances <= radius[query_ids, None])
        yield pd.DataFrame(
            {
                "asker": query_ids[row],
                "point": point_ids_by_box[box][column],
                "distance": distances[row, column],
            }
        )


def _keep_nearest_matches(
    matches: pd.DataFrame, k: int, tie_margin: float
) -> pd.DataFrame:
    """Return the ``k`` nearest matches for each query point, plus any that tie with the ``k``-th."""
    matches = matches.sort_values("distance", ignore_index=True)
    top_k_distances = matches["distance"].where(matches.groupby("asker").cumcount() < k)
    return matches[
        matches["distance"]
        <= top_k_distances.groupby(matches["asker"]).transform("max") + tie_margin
    ]
