"""Tests for incrementally merging new readings and corrections into stored tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, count_distinct
from isotherm.plans.sql import CITY_STATS_INCREMENTAL, SITE_WAREHOUSE_WITHOUT_IDS
from isotherm.plans.stored_totals import CityStatistics
from isotherm.plans.warehouse import (
    ReferentialIntegrityError,
    SiteWarehouse,
    site_warehouse_load,
)
from isotherm.sinks import stored_table
from isotherm.sinks.stored_table import Batch
from isotherm.sources.dataset import city_feed, city_temps
from tests.builders import ALDER, BIRCH, frame, make_message
from tests.comparison import assert_matches_sql, assert_same_rows

OLD = date(1950, 1, 1)
RECENT = date(2000, 1, 1)
NEW = date(2021, 1, 1)


@pytest.fixture
def archive(spark):
    readings = [
        (OLD, 1.0, ALDER),
        (OLD, 2.0, ALDER),
        (RECENT, 6.0, ALDER),
        (None, 7.0, ALDER),
        (OLD, 5.0, BIRCH),
    ]
    return frame(
        spark, "city_temps", [(day, temp, None, *site) for day, temp, site in readings]
    )


def test_overlapping_loads_match_full_recompute_after_compaction(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "TOLERATED_APPENDS", 0)
    stats = CityStatistics(spark, str(tmp_path))
    feed_df = city_feed(spark, odd_dir)
    stats.start_from(city_temps(spark, odd_dir))
    stats.add_feed_by_year(feed_df.filter("pmod(msg_id, 3) != 0"))
    stats.add_messages(feed_df.filter("pmod(msg_id, 3) != 1"))
    assert_matches_sql(stats.read(), odd_dir, CITY_STATS_INCREMENTAL)
    assert (
        stats.table.read()
        .groupBy("city", "year", "msg_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_redelivered_batch_is_counted_exactly_once(spark, tmp_path, archive):
    CityStatistics(spark, str(tmp_path)).start_from(archive.filter("city = 'Birch'"))
    feed_df = frame(
        spark, "city_feed", [make_message(1, 0, "new", OLD, 7.0, BIRCH)] * 2
    )
    for _ in range(2):
        stats = CityStatistics(spark, str(tmp_path))
        stats.add(
            frame(spark, "city_temps", [(None, 0.0, None, *BIRCH)]), Batch("by hand")
        )
        stats.add_feed_by_year(feed_df)
    expected = [
        ("year", "Birch", 1950, 2, 6.0, 7.0, 5.0),
        ("century", "Birch", 20, 2, 6.0, 7.0, 5.0),
        ("whole_period", "Birch", None, 3, 4.0, 7.0, 0.0),
    ]
    assert_same_rows(stats.read(), expected)


def test_incremental_load_preserves_site_ids_and_round_trips_readings(
    spark, tmp_path, archive
):
    warehouse = SiteWarehouse(spark, str(tmp_path))
    warehouse.load(1, archive)
    initial_sites = warehouse.sites.read().collect()
    increment_df = frame(
        spark,
        "city_temps",
        [(OLD, 1.0, None, *site) for site in (BIRCH, ("Birch", "Norland", "", None))],
    )
    for _ in range(2):
        warehouse.load(2, increment_df)
    sites = warehouse.sites.read().collect()
    assert (
        set(initial_sites) < set(sites)
        and len({site.site_id for site in sites}) == len(sites) == 3
    )
    assert_same_rows(warehouse.read(), archive.unionByName(increment_df))

    warehouse.sites.write(warehouse.sites.read().limit(1), "append")
    with pytest.raises(ReferentialIntegrityError, match="names 2 sites"):
        warehouse.validate()


def test_warehouse_loads_every_site_with_unique_id(spark, data_dir):
    sites_df = site_warehouse_load(spark, data_dir)
    assert_matches_sql(sites_df.drop("site_id"), data_dir, SITE_WAREHOUSE_WITHOUT_IDS)
    assert sites_df.agg(count_distinct("site_id") == count("*")).first()[0]
