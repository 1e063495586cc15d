"""Helpers to measure shuffle size and generate an archive large enough for meaningful measurements."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.builders import frame, make_monthly_readings, seasonal_cycle, make_site

SITES = [make_site(f"site {i}", 40 + i % 8, 5 + i // 8) for i in range(60)]
YEARS = range(1940, 2000)
READING_COUNT = len(SITES) * len(YEARS) * 12


def create_archive(spark: SparkSession, output_dir: Path) -> DataFrame:
    """Write and return noisy monthly readings for all ``SITES``, with a +3 degree step at the first site from 1970."""
    rng = np.random.default_rng(1)
    path = str(output_dir / "city_temps.parquet")

    def generate_series(site: tuple) -> list[tuple]:
        step = 3.0 * (site == SITES[0])
        return make_monthly_readings(
            site,
            YEARS,
            lambda year, month: seasonal_cycle(month)
            + step * (year >= 1970)
            + rng.normal(0, 0.3),
        )

    frame(
        spark, "city_temps", [row for site in SITES for row in generate_series(site)]
    ).sort("city", "dt").write.parquet(path)
    return spark.read.parquet(path)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes ``action`` writes in a local session, polling as it runs since Spark deletes the files."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    initial_sizes, observed_sizes = get_file_sizes(), {}
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.1).not_done:
            observed_sizes |= get_file_sizes()
        future.result()
    return sum(
        size
        for path, size in (observed_sizes | get_file_sizes()).items()
        if path not in initial_sizes
    )
