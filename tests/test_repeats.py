"""Tests for deduplicating readings by site and date."""

import math
import random
from datetime import date
from isotherm.quality.sql import CITY_READINGS_DEDUP
from isotherm.quality.suspect_readings import deduplicate_readings, city_readings_dedup
from tests.builders import frame
from tests.comparison import physical_plan
from tests.shuffles import READING_COUNT, measure_shuffle_bytes, create_archive


def test_deduplication_avoids_sort_and_per_reading_shuffle(spark, tmp_path):
    deduplicated_df = deduplicate_readings(create_archive(spark, tmp_path))
    assert "Sort" not in physical_plan(deduplicated_df)
    assert measure_shuffle_bytes(spark, deduplicated_df.toArrow) < 18 * READING_COUNT
