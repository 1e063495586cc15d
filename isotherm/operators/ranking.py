"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked by ``order_by``, with a 1-based ``rank_no`` column.

    Spark optimizes this exact pattern into a window group limit (for ``n`` up to 1,000). Each task keeps only
    its local top N before the shuffle, so no single task receives all rows of a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)
