"""Remove artificial step changes, such as those caused by relocation, by comparing sites with their neighbours.

Neighbours have similar weather, so their difference series is flat unless one has a step change. A step is
attributed to a site if it appears against most of its neighbours at the same time, as in Menne and Williams,
"Homogenization of Temperature Series via Pairwise Comparisons" (2009).

Neighbours are selected per decade from the sites reporting in that decade, so the early part of a long record is
compared with the few sites active at the time. When a site's steps change, sites that use it as a neighbour are
retested against its adjusted series. This refines true steps, removes false positives and reveals masked steps.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from isotherm.functions.decimals import (
    compress_rows,
    decompress_rows,
    quantise_with_residuals,
)
from isotherm.functions.geo import unit_vector
from isotherm.functions.numeric import MAD_TO_SIGMA, array_sum
from isotherm.functions.periods import decade_of, month_number_from_date, month_start
from isotherm.operators.lookup import lookup
from isotherm.operators.neighbours import regions
from isotherm.operators.series import (
    MAX_PLAUSIBLE_DEPARTURE,
    calendar_month_statistic,
    filter_valid_readings,
    plausible_departures,
    build_year_rows,
)
from isotherm.operators.sites import (
    filter_valid_coordinates,
    unpack_site_struct,
    site_struct,
)
from isotherm.schema import SITE_COLUMNS
from isotherm.scratch import checkpoint, checkpoint_as_parquet
from isotherm.sinks.stored_table import StoredTable
from isotherm.sources.dataset import city_temps
from isotherm.spatial.nearest import nearest_on_globe

MIN_RECORD_YEARS = 10
MIN_NEIGHBOURS = 3
# A step is estimated from up to ten years on each side, at least two of which must overlap with the neighbour.
SIDE_MONTHS = 120
MIN_SIDE_MONTHS = 24
# Lower bound, in degrees, on the year-to-year noise of the difference between two sites.
MIN_YEARLY_NOISE = 0.05
# Convergence tolerances: a step that moves by at most this many months and degrees counts as unchanged.
SAME_MONTHS, SAME_SHIFT = 12, 0.2
# Approximate maximum number of sites compared per batch, with their neighbours' records held in memory.
REGION_SIZE = 1_000
# Size tasks explicitly: Spark sizes them by shuffle bytes, which understate the CPU and memory needed here.
READINGS_PER_TASK = 2_000_000
# A median can fall halfway between two readings, so departures are multiples of 0.0005 degrees.
TICKS_PER_DEGREE = 2_000
MONTH_DTYPE = np.dtype([("year_gap", "<i4"), ("rest", "<f4"), ("ticks", "<i2")])
STEPS_TYPE = "array<struct<month_no: int, shift: double, score: double>>"
FINDINGS_TYPE = f"steps {STEPS_TYPE}, tested array<struct<start: int, end: int>>"


def find_steps(
    readings: DataFrame,
    num_neighbours: int = 10,
    min_score: float = 5.0,
    max_departure: float = MAX_PLAUSIBLE_DEPARTURE,
) -> DataFrame:
    """Return all ``steps`` and ``tested`` intervals for each ``site`` with valid coordinates and ten years of data.

    Each step has the ``month_no`` of the first month at the new level, a ``shift`` in degrees and a ``score`` in
    standard errors. ``tested`` lists the month intervals [``start``, ``end``) in which at least three neighbours
    had enough overlap on both sides to detect a step. Values more than ``max_departure`` degrees from the
    calendar-month median are treated as bad readings and excluded from the comparison.

    Iteration stops when no site's steps change. A site that returns to an earlier result for the second time is
    oscillating with its neighbours and keeps that result, which guarantees termination.
    """
    num_partitions = max(
        math.ceil(readings.count() / READINGS_PER_TASK),
        readings.sparkSession.sparkContext.defaultParallelism,
    )
    records = checkpoint_as_parquet(
        _build_departure_records(readings, max_departure, num_partitions), "departures"
    )
    links = checkpoint(_build_neighbour_links(records, num_neighbours))

    findings = _compare_with_neighbours(records, links, min_score, num_partitions)
    findings = checkpoint(
        findings.withColumns({"so_far": array("steps"), "changed": size("steps") > 0})
    )
    while findings.agg(bool_or("changed")).first()[0]:
        affected_links = checkpoint(
            _filter_links_by_neighbour(links, findings.where("changed"))
        )
        findings = checkpoint(
            _update_findings(
                findings,
                _compare_with_neighbours(
                    records, affected_links, min_score, num_partitions, known=findings
                ),
            )
        )
    return findings.join(records.select("site", "name"), "site").select(
        col("name").alias("site"), "steps", "tested"
    )


def adjust_readings(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``adjustment`` and ``adjusted_temp`` to all readings, aligning them with each site's latest segment.

    ``tested`` is false where there were too few neighbours, or too few years on either side, to detect a step.
    Readings with a null date cannot be ordered relative to a step and are not adjusted.
    """
    month_no = month_number_from_date("dt")
    adjustment = coalesce(
        array_sum(F.filter("steps", lambda step: step.month_no > month_no)["shift"]),
        lit(0.0),
    )
    is_tested = exists(
        "tested", lambda span: (span["start"] <= month_no) & (month_no < span["end"])
    )
    return lookup(
        readings,
        steps.select(*unpack_site_struct("site"), "steps", "tested"),
        SITE_COLUMNS,
        "left",
    ).select(
        *readings.columns,
        adjustment.alias("adjustment"),
        (col("avg_temp") + adjustment).alias("adjusted_temp"),
        coalesce(is_tested, lit(False)).alias("tested"),
    )


def _build_departure_records(
    readings: DataFrame, max_departure: float, num_partitions: int
) -> DataFrame:
    """Return each eligible site's serialized ``record`` of years and departures, and its reporting ``decades``.

    ``site`` is a numeric surrogate key with the same sort order as the wider ``name``, which it replaces in
    shuffles once the records are stored.
    """
    years = (
        filter_valid_coordinates(
            build_year_rows(
                filter_valid_readings(readings), SITE_COLUMNS, ranges=num_partitions
            )
        )
        .withColumn("usual", calendar_month_statistic(SITE_COLUMNS, "median({})"))
        .withColumn(
            "record_years", F.count("*").over(Window.partitionBy(*SITE_COLUMNS))
        )
        .where(col("record_years") >= MIN_RECORD_YEARS)
        .withColumn(
            "departures", plausible_departures(max_departure).cast("array<float>")
        )
        .withColumns(
            {
                "decade": decade_of(col("year")),
                "months": size(array_compact("departures")),
            }
        )
    )

    def has_enough_months(decade: Column) -> Column:
        return (
            array_sum(F.filter("series", lambda year: year.decade == decade).months)
            >= MIN_SIDE_MONTHS
        )

    @arrow_udf("binary")
    def serialize_record_udf(years: pa.Array, departures: pa.Array) -> pa.Array:
        series = (
            [field.values.to_numpy(zero_copy_only=False) for field in row]
            for row in zip(years, departures)
        )
        return pa.array([_serialize_record(*arrays) for arrays in series], pa.binary())

    return (
        years.groupBy(*SITE_COLUMNS, "lat", "lon")
        .agg(
            sort_array(
                collect_list(struct("year", "decade", "months", "departures"))
            ).alias("series")
        )
        .orderBy(*SITE_COLUMNS)
        .select(
            monotonically_increasing_id().alias("site"),
            site_struct().alias("name"),
            "lat",
            "lon",
            col("series.year").alias("years"),
            flatten("series.departures").alias("departures"),
            F.filter(array_distinct("series.decade"), has_enough_months).alias(
                "decades"
            ),
        )
        .withColumn("record", serialize_record_udf("years", "departures"))
        .drop("years", "departures")
    )


def _serialize_record(years: np.ndarray, departures: np.ndarray) -> bytes:
    """Serialize a record losslessly for storage and shuffling, using about two bytes per month."""
    months = np.zeros(len(departures), MONTH_DTYPE)
    months["year_gap"][::12] = np.diff(years, prepend=0) - 1
    months["ticks"], months["rest"] = quantise_with_residuals(
        departures, TICKS_PER_DEGREE
    )
    return compress_rows(months)


def _deserialize_record(record: bytes) -> dict:
    """Deserialize a record into ``years`` and twelve ``departures`` per year, with NaN for missing months."""
    months = decompress_rows(record, MONTH_DTYPE)
    departures = (months["ticks"] / TICKS_PER_DEGREE).astype(np.float32) + months[
        "rest"
    ]
    return {"years": np.cumsum(months["year_gap"][::12] + 1), "departures": departures}


def _build_neighbour_links(records: DataFrame, num_neighbours: int) -> DataFrame:
    """Return the ``region`` and parallel ``near_sites`` and ``decades`` arrays for each ``site`` with neighbours."""
    site_decades = records.select(
        "site", "lat", "lon", explode("decades").alias("decade")
    )
    nearest = nearest_on_globe(
        site_decades.withColumn("site", struct("site", "decade")),
        num_neighbours,
        among="decade",
    )
    links = (
        nearest.select("site.site", "near_site")
        .groupBy("site")
        .agg(collect_list("near_site").alias("near"))
    )
    positions = records.select(
        "site", unit_vector(col("lat"), col("lon")).alias("position")
    )
    adjacency_lists = links.select(
        "site",
        col("near.site").alias("near_sites"),
        col("near.decade").alias("decades"),
    )
    return adjacency_lists.join(regions(positions, REGION_SIZE), "site")


def _filter_links_by_neighbour(links: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the rows of ``links`` that have at least one neighbour in ``sites``."""
    pairs = links.select(
        "site", explode(array_distinct("near_sites")).alias("near_site")
    )
    matched_pairs = lookup(
        pairs,
        sites.select(col("site").alias("near_site")),
        ["near_site"],
        "left_semi",
        stored=True,
    )
    return lookup(links, matched_pairs.select("site").distinct(), ["site"], "left_semi")


def _compare_with_neighbours(
    records: DataFrame,
    links: DataFrame,
    min_score: float,
    num_partitions: int,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return ``site``, ``steps`` and ``tested`` per row of ``links``, adjusting neighbours for ``known`` steps.

    Most of a site's neighbours are in its own region, so each record is shuffled once per region that needs it
    rather than once per site.
    """

    def detect_region_steps(
        region_links: pd.DataFrame, region_records: pd.DataFrame
    ) -> pd.DataFrame:
        records_by_site = {
            row.site: _deserialize_record(row.record) | {"steps": row.steps}
            for row in region_records.itertuples()
        }
        findings = []
        for site, near_sites, decades in zip(
            region_links["site"], region_links["near_sites"], region_links["decades"]
        ):
            target = records_by_site[site]
            neighbours = [
                _slice_neighbour_record(
                    records_by_site[near_site], decades[near_sites == near_site], target
                )
                for near_site in np.unique(near_sites)
            ]
            comparison = _NeighbourComparison(target, neighbours)
            findings.append((site, comparison.steps(min_score), comparison.tested()))
        return pd.DataFrame(findings, columns=["site", "steps", "tested"], dtype=object)

    region_sites = links.select(
        "region", explode(array_union("near_sites", array("site"))).alias("site")
    ).distinct()
    required_sites = region_sites.groupBy("site").agg(
        collect_list("region").alias("regions")
    )
    if known is None:
        required_sites = required_sites.withColumn("steps", lit(None).cast(STEPS_TYPE))
    else:
        required_sites = required_sites.join(
            known.where("size(steps) > 0").select("site", "steps"), "site", "left"
        )
    required_records = lookup(
        records.select("site", "record"), required_sites, ["site"]
    )
    required_records = required_records.withColumn(
        "steps", coalesce("steps", array())
    ).withColumn("region", explode("regions"))
    grouped_links, required_records = (
        df.repartition(num_partitions, "region").groupBy("region")
        for df in (links, required_records.drop("regions"))
    )
    return grouped_links.cogroup(required_records).applyInPandas(
        detect_region_steps, f"site long, {FINDINGS_TYPE}"
    )


def _slice_neighbour_record(neighbour: dict, decades: np.ndarray, target: dict) -> dict:
    """Restrict a neighbour's record to ``decades`` and any adjacent decades in which the target site has data."""
    decade = neighbour["years"][:, None] // 10 * 10
    in_window = (np.abs(decade - decades) * 12 <= SIDE_MONTHS).any(axis=1)
    year_mask = in_window & (decade == target["years"] // 10 * 10).any(axis=1)
    return neighbour | {
        "years": neighbour["years"][year_mask],
        "departures": neighbour["departures"].reshape(-1, 12)[year_mask],
    }


def _update_findings(findings: DataFrame, retested: DataFrame) -> DataFrame:
    """Merge one iteration's results into ``findings``. ``changed`` flags sites whose neighbours need retesting."""
    new_steps = col("new")

    def exceeds_tolerance(left: Column, right: Column) -> Column:
        return (F.abs(left.month_no - right.month_no) > SAME_MONTHS) | (
            F.abs(left.shift - right.shift) > SAME_SHIFT
        )

    def matches_new_steps(old_steps: Column) -> Column:
        return (size(old_steps) == size(new_steps)) & ~array_contains(
            zip_with(old_steps, new_steps, exceeds_tolerance), True
        )

    has_changed = (
        isnotnull("new")
        & ~matches_new_steps(col("steps"))
        & (size(F.filter("so_far", matches_new_steps)) < 2)
    )
    return (
        findings.join(
            retested.select("site", col("steps").alias("new")), "site", "left"
        )
        .withColumn("changed", has_changed)
        .withColumn(
            "so_far",
            when(col("changed"), array_append("so_far", new_steps)).otherwise(
                col("so_far")
            ),
        )
        .select(
            "site",
            coalesce(new_steps, "steps").alias("steps"),
            "tested",
            "so_far",
            "changed",
        )
    )


class _NeighbourComparison:
    """Monthly difference series between a site and its adjusted neighbours, stored as cumulative sums."""

    def __init__(self, target: dict, neighbours: Sequence[dict]):
        year_range = np.arange(target["years"][0], target["years"][-1] + 1)
        self._months = np.arange(year_range[0] * 12, year_range[-1] * 12 + 12)
        differences = np.stack(
            [
                (
                    _align_to_years(year_range, target)
                    - _align_to_years(year_range, neighbour)
                ).ravel()
                for neighbour in neighbours
            ]
        )
        for difference, neighbour in zip(differences, neighbours):
            for step in neighbour["steps"]:
                difference[self._months < step["month_no"]] -= step["shift"]
        self._noise = _yearly_noise(
            differences.reshape(len(neighbours), len(year_range), 12)
        )
        self._running = [
            np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))
            for values in (np.nan_to_num(differences), ~np.isnan(differences))
        ]

    def steps(self, min_score: float) -> list[dict]:
        """Detect steps by greedy binary segmentation, then prune breakpoints made redundant by later splits."""
        breakpoints = np.array([0, len(self._months)])
        while True:
            candidates = np.delete(np.arange(breakpoints[-1] + 1), breakpoints)
            _, scores = self._test(candidates, breakpoints)
            if scores.max() < min_score:
                break
            breakpoints = np.union1d(breakpoints, candidates[scores.argmax()])

        while len(interior_breakpoints := breakpoints[1:-1]):
            shifts, scores = self._test(interior_breakpoints, breakpoints)
            if scores.min() >= min_score:
                detected_steps = zip(
                    self._months[interior_breakpoints],
                    _median(shifts, MIN_NEIGHBOURS),
                    scores,
                )
                return [
                    {"month_no": month_no, "shift": shift, "score": score}
                    for month_no, shift, score in detected_steps
                ]
            breakpoints = np.delete(breakpoints, 1 + scores.argmin())
        return []

    def tested(self) -> list[dict]:
        """Return the month intervals with enough neighbour coverage to detect a step."""
        shifts, _ = self._test(
            np.arange(1, len(self._months)), np.array([0, len(self._months)])
        )
        is_testable = (~np.isnan(shifts / self._noise[:, None])).sum(
            axis=0
        ) >= MIN_NEIGHBOURS
        boundaries = self._months[1] + np.flatnonzero(
            np.diff(is_testable, prepend=False, append=False)
        )
        return [
            {"start": start, "end": end} for start, end in boundaries.reshape(-1, 2)
        ]

    def _test(
        self, positions: np.ndarray, breakpoints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-neighbour shifts and the median score at each position. Windows never cross a breakpoint."""
        start = np.maximum(
            positions - SIDE_MONTHS,
            breakpoints[np.searchsorted(breakpoints, positions) - 1],
        )
        end = np.minimum(
            positions + SIDE_MONTHS,
            breakpoints[np.searchsorted(breakpoints, positions, side="right")],
        )
        sums, counts = (
            np.diff(cumulative[:, [start, positions, end]], axis=1)
            for cumulative in self._running
        )
        counts = np.where(counts >= MIN_SIDE_MONTHS, counts, np.nan)
        shifts = np.diff(sums / counts, axis=1)[:, 0]
        scores = shifts / (self._noise[:, None] * np.sqrt((12 / counts).sum(axis=1)))
        return shifts, np.nan_to_num(np.abs(_median(scores, MIN_NEIGHBOURS)))


def _align_to_years(year_range: np.ndarray, record: dict) -> np.ndarray:
    """Reindex a record's departures to one row per year in ``year_range``, filling gaps with NaN."""
    departures = np.full((len(year_range), 12), np.nan)
    in_range = (record["years"] >= year_range[0]) & (record["years"] <= year_range[-1])
    departures[record["years"][in_range] - year_range[0]] = record[
        "departures"
    ].reshape(-1, 12)[in_range]
    return departures


def _yearly_noise(differences: np.ndarray) -> np.ndarray:
    """Estimate the standard deviation of the yearly mean difference for each neighbour.

    Uses the median absolute year-to-year change, which is robust to a few steps.
    """
    month_counts = (~np.isnan(differences)).sum(axis=2)
    yearly_means = np.nansum(differences, axis=2) / np.where(
        month_counts >= 6, month_counts, np.nan
    )
    return np.maximum(
        _median(np.abs(np.diff(yearly_means)).T, 5) * MAD_TO_SIGMA / np.sqrt(2),
        MIN_YEARLY_NOISE,
    )


def _median(values: np.ndarray, min_count: int) -> np.ndarray:
    """Return each column's median ignoring NaNs, or NaN if fewer than ``min_count`` values remain."""
    count = (~np.isnan(values)).sum(axis=0)
    middle = np.take_along_axis(
        np.sort(values, axis=0), np.stack([(count - 1) // 2, count // 2]), axis=0
    )
    return np.where(count >= min_count, middle.mean(axis=0), np.nan)


def site_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps detected by homogenisation, for validation against each site's history."""
    steps = find_steps(city_temps(spark, data_dir)).select(
        *unpack_site_struct("site"), inline("steps")
    )
    return steps.select(
        *SITE_COLUMNS,
        month_start(col("month_no")).alias("first_month"),
        "shift",
        "score",
    )


def homogenised_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all city readings with artificial steps removed."""
    readings = city_temps(spark, data_dir)
    table = StoredTable.in_scratch(spark, "homogenised_readings")
    table.write(adjust_readings(readings, find_steps(readings)))
    return table.read()
