"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last return the five
document columns, and extra columns are ignored. Every stage accepts nulls in any column, empty and very long texts,
duplicate rows and empty input; see the operators' docstrings for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from isotherm.llm import recipe
from isotherm.llm.corpus import read_table, with_stored_position
from isotherm.llm.mixing import explode_in_training_order
from isotherm.llm.secret_scan import redact_secrets
from isotherm.llm.simhash import drop_near_duplicates
from isotherm.llm.toxicity import drop_toxic
from isotherm.scratch import checkpoint_as_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the corpus labels."""
    return drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), recipe.train_toxicity_model(docs, corpus_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each cluster. All texts without words form one cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for redacted texts. No documents are dropped."""
    redacted = redact_secrets(
        recipe.fit_and_scan_secrets(docs.select(*DOCUMENT_COLUMNS))
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Resample documents in curriculum order. Each appears zero, one or two times and keeps its original id."""
    return explode_in_training_order(
        recipe.plan_curriculum_mix(docs.select(*DOCUMENT_COLUMNS))
    ).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Build the manifest of chunk positions in the training sequences. Each copy of an upsampled document is packed.

    Ordering the sequences by ``sequence_position`` reproduces the document order written by the mixing stage.
    """
    return recipe.build_curriculum_manifest(with_stored_position(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, corpus_dir), name)
    return docs
