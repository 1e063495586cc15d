"""Read and sample a corpus: a directory of Parquet tables for documents, labels, embeddings and raw web pages."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from isotherm.llm.expressions import alias_passthrough_columns
from isotherm.operators.lookup import lookup

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Label and embedding schemas are inferred because their numeric types vary."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def with_stored_position(docs: DataFrame) -> DataFrame:
    """Add ``position``: each row's relative offset (0 to 1) in its Parquet table, by file path and row index.

    Spark reads files in arbitrary order, so this is needed to recover the order of a sorted table. Rows not read
    directly from Parquet have no stored order and fall back to a hash of ``doc_id`` and ``text``.
    """
    aliased_cols, restored_cols = alias_passthrough_columns(docs, "position")
    try:
        metadata = docs.metadataColumn("_metadata")
        df = docs.select(
            *aliased_cols,
            metadata["file_path"].alias("path"),
            metadata["row_index"].alias("row"),
        )
    except AnalysisException:
        return docs.withColumn("position", xxhash64("doc_id", "text") / 2.0**64 + 0.5)

    df = df.withColumn("file", xxhash64("path"))
    files = df.groupBy("file", "path").agg((F.max("row") + 1).alias("rows"))
    # These unpartitioned windows hold one row per file, no more than Spark already lists to read the table.
    by_path = Window.orderBy("path")
    total = F.sum("rows").over(
        by_path.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    offsets = files.select(
        "file",
        (F.sum("rows").over(by_path) - col("rows")).alias("start"),
        total.alias("total"),
    )
    position = (col("start") + col("row") + 0.5) / col("total")
    return lookup(df, offsets, ["file"]).select(
        *restored_cols, position.alias("position")
    )


def sample_training_rows(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` training rows with the lowest ``key`` hashes, independent of file layout.

    A prefilter keeps about twice that many, so the final top-k stays small regardless of the number of tasks.
    """
    normalized_hash = xxhash64(key) / 2.0**64 + 0.5
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction).orderBy(normalized_hash).limit(max_rows)
    )
