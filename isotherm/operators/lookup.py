"""A many-to-one join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from isotherm import settings
from isotherm.scratch import checkpoint, checkpoint_as_parquet

# Skewed keys are tracked by hash bucket. Regardless of their number or length, this takes at most
# two integers per bucket, or 24 MiB in total as Spark rows.
SKEW_HASH_BUCKETS = 2**20
# Expected number of sampled rows for a key that exactly fills one task.
SAMPLE_PER_TASK = 100


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    stored: bool = False,
    checkpoint_input: bool = False,
    traffic: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per key, using null-safe equality.

    The table is checkpointed, unless it is already ``stored``, and its size is measured. A small table is broadcast
    to avoid shuffling ``rows``. A large one is shuffled, and the skewed keys of ``rows`` are salted across as many
    tasks as they fill. Detecting skew scans ``rows`` again, so set ``checkpoint_input`` if it is expensive to recompute.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A stream cannot be sampled for skew, so pass a
    static ``traffic`` table with a similar key distribution. Pass ``size`` in bytes to skip measuring the table.
    """
    table = table if stored else checkpoint(table)
    size = size_in_bytes(table) if size is None else size
    broadcast_threshold = settings.broadcast_bytes(rows.sparkSession)
    if size <= broadcast_threshold:
        return _join_with_hint(rows, table, keys, how, "broadcast")

    rows = checkpoint_as_parquet(rows, "lookup") if checkpoint_input else rows
    bucket = pmod(key_hash(rows, table, keys), lit(SKEW_HASH_BUCKETS))
    skewed_buckets = broadcast(
        checkpoint(
            _find_skewed_buckets(rows if traffic is None else traffic, keys, bucket)
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_slot", bucket).join(
            skewed_buckets, "_slot", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_slot", "_salts")

    # Salting by input partition ID spreads even identical rows and, unlike a random salt, is stable across retries.
    salted_rows = add_salt(rows, pmod(spark_partition_id(), num_salts))
    salted_table = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    # The table's keys are unique, so it partitions evenly. If a partition fits in memory, a hash join avoids sorting.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strategy = (
        "shuffle_hash" if size / num_partitions <= broadcast_threshold else "merge"
    )
    return _join_with_hint(
        salted_rows, salted_table, [*keys, "_salt"], how, strategy
    ).drop("_salt")


def key_hash(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting to their common type, since equal values of different types hash differently."""
    key_schema = (
        rows.select(*keys).schema
        if rows.isStreaming
        else rows.select(*keys).union(table.select(*keys)).schema
    )
    return xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))


def size_in_bytes(table: DataFrame) -> int:
    """Estimate the uncompressed size of a table by scanning its rows."""
    row_bytes = _value_size_in_bytes(struct(*table.columns), table.schema)
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _value_size_in_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _value_size_in_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_bytes,
        )
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = word_bytes * array_size(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _value_size_in_bytes(x, data_type.elementType),
        )
    else:
        return word_bytes
    return word_bytes + coalesce(payload_bytes, lit(0))


def _find_skewed_buckets(
    rows: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Return the hash buckets of keys that fill more than one task, with salt counts estimated from a sample."""
    rows_per_task = settings.rows_per_task(rows.sparkSession)
    fraction = min(1.0, SAMPLE_PER_TASK / rows_per_task)
    return (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / (fraction * rows_per_task)).cast("int").alias("_salts"))
        .filter(col("_salts") > 1)
        .groupBy(bucket.alias("_slot"))
        .agg(F.max("_salts").alias("_salts"))
    )


def _join_with_hint(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, strategy: str
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(key_aliases).hint(strategy), join_conditions, how
    ).drop(*key_aliases.values())
