"""Principal component analysis (PCA) of the year-to-year temperature variation shared across sites."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, transform

from isotherm.operators.year_matrix import annual_series, sum_outer_products
from isotherm.scratch import checkpoint
from isotherm.sources.dataset import city_temps

# A squared singular value below either threshold (fraction of the total, or degrees squared) is floating-point noise.
MIN_VARIANCE_RATIO = 1e-12
MIN_SUM_OF_SQUARES = 1e-18


def compute_principal_components(
    readings: DataFrame, num_components: int = 3, min_years: int = 30
) -> DataFrame:
    """Return the leading right singular vectors of the site-by-year matrix of departures from each site's mean.

    Missing years count as zero departure. Each vector has unit length and its largest-magnitude entry is positive.
    ``variance_share`` is its explained variance ratio. The full matrix is never materialised, because the
    eigenvectors of its year-by-year Gram matrix are the same vectors.
    """

    def decompose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for years, matrix in (
            row for batch in batches for row in zip(batch["years"], batch["matrix"])
        ):
            eigenvalues, eigenvectors = np.linalg.eigh(
                matrix.reshape(len(years), len(years))
            )
            rank = np.count_nonzero(
                eigenvalues
                > max(eigenvalues.sum() * MIN_VARIANCE_RATIO, MIN_SUM_OF_SQUARES)
            )
            for component in range(1, min(num_components, rank) + 1):
                vector = eigenvectors[:, -component]
                loading = vector * np.sign(vector[np.abs(vector).argmax()])
                variance_ratio = eigenvalues[-component] / eigenvalues.sum()
                yield pd.DataFrame(
                    {
                        "component": component,
                        "year": years,
                        "loading": loading,
                        "variance_share": variance_ratio,
                    }
                )

    departures = transform("temps", lambda temp: temp - col("site_mean"))
    sites = checkpoint(annual_series(readings).where(size("years") >= min_years))
    gram_df = sum_outer_products(
        sites.withColumns({"group": lit("all sites"), "values": departures})
    )
    return gram_df.mapInPandas(
        decompose, "component int, year int, loading double, variance_share double"
    )


def anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of annual anomalies for sites with at least 30 complete years."""
    return compute_principal_components(city_temps(spark, data_dir))
