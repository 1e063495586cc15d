"""Tests for the shuffle cost of homogenisation when no input is small enough to broadcast."""

from isotherm.spatial.homogenise import homogenised_series
from tests.shuffles import READING_COUNT, measure_shuffle_bytes, create_archive


def test_site_series_is_not_shuffled_once_per_neighbour(spark, tmp_path, scaled_out):
    create_archive(spark, tmp_path)
    assert (
        measure_shuffle_bytes(spark, lambda: homogenised_series(spark, str(tmp_path)))
        < 80 * READING_COUNT
    )
