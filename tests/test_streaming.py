"""Tests for streaming jobs across multiple deliveries, each replayed to simulate crash recovery."""

import math
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest

from isotherm import settings
from isotherm.cli import STREAMING_JOBS
from isotherm.operators.totals import Grain, statistics_from_totals, totals_by_grain
from isotherm.sources.dataset import city_feed
from isotherm.sources.streams import without_copies
from isotherm.streaming.alerts import RecordAlerts
from isotherm.streaming.current_readings import CurrentReadings
from isotherm.streaming.monitoring import DailyFeedCounts, SilentSites
from isotherm.streaming.statistics import CsvCenturyStatistics, FeedYearStatistics
from tests.builders import (
    ALDER,
    BIRCH,
    CITY_HEADER,
    FEED_START,
    frame,
    make_message,
    make_monthly_readings,
    write_file,
)
from tests.comparison import assert_same_rows, physical_plan
from tests.conftest import configured

OLD, NEW = date(1950, 1, 1), date(2020, 12, 1)


def run_with_last_batch_replay(job) -> None:
    """Run the job, then replay its last micro-batch as if it crashed between the write and the checkpoint commit."""
    job.catch_up()
    commits_dir = Path(job.home, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()
    job.catch_up()


@pytest.fixture
def deliver(spark, tmp_path):
    def deliver_to_new_job(job_factory, *messages):
        job = job_factory(spark, str(tmp_path / "inbox"), str(tmp_path / "home"))
        frame(spark, "city_feed", messages).write.parquet(job.inbox, mode="append")
        run_with_last_batch_replay(job)
        return job.read()

    return deliver_to_new_job


def get_feed_date(day_offset: float):
    return FEED_START + timedelta(days=day_offset)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_job_without_input_files_returns_no_rows(spark, tmp_path, name):
    (tmp_path / "inbox").mkdir()
    job_kwargs = (
        {"archive": frame(spark, "city_temps", [])}
        if STREAMING_JOBS[name] is RecordAlerts
        else {}
    )
    job = STREAMING_JOBS[name](
        spark, str(tmp_path / "inbox"), str(tmp_path / "home"), **job_kwargs
    )
    job.catch_up()
    assert job.read().isEmpty()


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd_dir, tmp_path
):
    original_conf = spark.conf.getAll
    query = DailyFeedCounts(
        spark, f"{odd_dir}/city_feed.parquet", str(tmp_path)
    ).start()
    query.awaitTermination()
    assert [
        "rocksdbSstFileSize" in state.customMetrics
        for state in query.lastProgress.stateOperators
    ] == [True] * 2
    assert spark.conf.getAll == original_conf


def test_deduplicates_map_side_before_shuffle(spark):
    skewed_df = spark.range(300_000, numPartitions=4).selectExpr(
        "if(id < 1000, id, 0) AS msg_id"
    )
    plan = physical_plan(without_copies(skewed_df))
    assert plan.index("Exchange") < plan.index("MapInArrow")
    assert_same_rows(without_copies(skewed_df), [(msg_id,) for msg_id in range(1000)])


def test_csv_rows_are_counted_or_quarantined_exactly_once(spark, tmp_path):
    job = CsvCenturyStatistics(spark, str(tmp_path / "inbox"), str(tmp_path / "home"))
    # The malformed number is synthetic test data.
    write_file(
        tmp_path / "inbox/a.csv",
        CITY_HEADER,
        "1999-01-01,1,,A",
        "1999-01-01,n/a,,A",
        CITY_HEADER.upper(),
    )
    write_file(
        tmp_path / "inbox/b.csv",
        "Month,Temp",
        "2000-01-01,NaN,,A",
        "undated,9,,A",
        "1999-01-01,,,B",
    )
    run_with_last_batch_replay(job)
    write_file(tmp_path / "inbox/c.csv", CITY_HEADER, "1900-01-01,4,,A")
    run_with_last_batch_replay(job)
    assert_same_rows(
        job.read(),
        [("A", 20, 2, 2.5, 4.0, 1.0), ("A", 21, 1, math.nan, math.nan, math.nan)],
    )
    assert_same_rows(
        job.quarantine.read().select("line", "copies"), [("1999-01-01,n/a,,A", 1)]
    )


def test_yearly_statistics_count_messages_exactly_once_including_late_arrivals(deliver):
    message = make_message(1, 900, "new", NEW, 1.0)
    deliver(
        FeedYearStatistics,
        message,
        message,
        make_message(2, 900, "revised", NEW, 50.0),
        make_message(3, 900, "new", None, 1.0),
    )
    result = deliver(
        FeedYearStatistics,
        message,
        make_message(4, 0, "new", NEW, 3.0),
        make_message(5, 0, "new", OLD, 5.0),
    )
    assert_same_rows(
        result, [("Alder", 2020, 2, 2.0, 3.0, 1.0), ("Alder", 1950, 1, 5.0, 5.0, 5.0)]
    )


def test_backlog_split_into_micro_batches_matches_batch_result(
    spark, odd_dir, tmp_path, scaled_out
):
    job = FeedYearStatistics(spark, f"{odd_dir}/city_feed.parquet", str(tmp_path))
    with configured(spark, {settings.BYTES_PER_BATCH: "1"}):
        job.catch_up()
    assert len(list(tmp_path.glob("progress/commits/[0-9]"))) == 3
    totals_df = totals_by_grain(
        city_feed(spark, odd_dir).distinct().filter("kind = 'new'"), "city", Grain.YEAR
    )
    assert_same_rows(
        job.read(),
        totals_df.select("city", "year", "readings", *statistics_from_totals()),
    )


def test_current_readings_ignore_superseded_late_messages(deliver):
    deliver(
        CurrentReadings,
        make_message(5, 9, "revised", NEW, 2.0),
        make_message(6, 9, "withdrawn", OLD, None),
        make_message(1, 1, "new", OLD, 1.0, BIRCH),
    )
    result = deliver(
        CurrentReadings,
        make_message(2, 2, "new", NEW, 1.0),
        make_message(3, 2, "new", OLD, 1.0),
        make_message(7, 9, "withdrawn", OLD, None, BIRCH),
    )
    assert_same_rows(result, [(*ALDER, NEW, 2.0, None, 5, get_feed_date(9))])


def test_daily_counts_group_by_utc_send_date(deliver):
    on_time_date = date(2021, 1, 1) - timedelta(days=90)
    late_date = date(2021, 1, 1) - timedelta(days=91)
    message = make_message(1, 0.99, "new", on_time_date, 1.0)
    deliver(DailyFeedCounts, message, make_message(2, 400, "withdrawn", OLD, None))
    result = deliver(
        DailyFeedCounts,
        message,
        make_message(3, 0, "new", late_date, None),
        make_message(4, 0.5, "new", None, 1.0),
        make_message(5, 0, "revised", OLD, 1.0),
    )
    expected = [
        ("Norland", date(2021, 1, 1), 4, 1, 0, 1, 2),
        ("Norland", get_feed_date(400).date(), 1, 0, 1, 0, 0),
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("large_archive", [False, True])
def test_alerts_are_written_exactly_once(spark, deliver, request, large_archive):
    if large_archive:
        request.getfixturevalue("scaled_out")
    readings = (
        make_monthly_readings(ALDER, range(1961, 1991), lambda year, _: year - 1961.0)
        * 10
    )
    readings += make_monthly_readings(BIRCH, range(1962, 1991), lambda *_: 0.0)
    job_factory = partial(RecordAlerts, archive=frame(spark, "city_temps", readings))
    record_high_message = make_message(1, 0, "new", NEW, 40.0)
    deliver(
        job_factory,
        record_high_message,
        make_message(2, 0, "new", NEW, 29.0),
        make_message(3, 0, "new", NEW, 40.0, BIRCH),
        make_message(4, 0, "new", NEW, math.inf),
    )
    result = deliver(
        job_factory,
        record_high_message,
        make_message(5, 0, "new", NEW, 30.0),
        make_message(6, 0, "new", OLD, -0.5),
        make_message(7, 0, "revised", NEW, 50.0),
    )
    expected = [(1, "high", 29.0), (5, "high", 29.0), (6, "low", 0.0)]
    assert_same_rows(result.select("msg_id", "side", "record_temp"), expected)


def test_late_arrivals_shorten_split_and_remove_reporting_gaps(deliver):
    def make_messages(*days):
        return [make_message(day, day, "new", None, None) for day in days]

    result = deliver(
        SilentSites,
        *make_messages(0, 60, 130, 300, 400),
        make_message(999, 461, "revised", OLD, 1.0, BIRCH),
    )
    expected_gaps = [
        (get_feed_date(60), get_feed_date(130)),
        (get_feed_date(130), get_feed_date(300)),
        (get_feed_date(300), get_feed_date(400)),
        (get_feed_date(400), None),
    ]
    assert_same_rows(result.select("last_heard", "heard_again"), expected_gaps)

    result = deliver(SilentSites, *make_messages(100, 200, 310, 401))
    expected_gaps = [
        (get_feed_date(130), get_feed_date(200)),
        (get_feed_date(200), get_feed_date(300)),
        (get_feed_date(310), get_feed_date(400)),
    ]
    assert_same_rows(result.select("last_heard", "heard_again"), expected_gaps)
