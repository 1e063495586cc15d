"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive executors."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from isotherm.session import is_local


def _get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``; only local mode may go without one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="isotherm-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint directory and truncate its lineage."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, for input-sized data. Parquet is far smaller on disk and allows column pruning."""
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
