"""Production configuration for the corpus operators, shared by the reports and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, lit, struct

from isotherm.llm.corpus import read_table
from isotherm.llm.markov import fit_randomness_model, generate_labelled_samples
from isotherm.llm.mixing import plan_mix, assign_schedules_round_robin
from isotherm.llm.packing import tokenize_and_split, pack_pieces_in_order, pack_pieces
from isotherm.llm.secret_scan import scan_secrets
from isotherm.llm.tokenizer_files import tokenizer_path
from isotherm.llm.toxicity import ToxicityModel, fit_toxicity_model
from isotherm.llm.url_filter import ALLOW, BLOCK

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

# Mean weights are 5, 2 and 1. Training starts with a broad mix and shifts towards the highest-weighted sources.
CURRICULUM = ((4.0, 5.0, 6.0), (2.5, 2.0, 1.5), (1.5, 1.0, 0.5))
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used for training."""
    return crc32(doc_id.cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~is_held_out(col("doc_id"))))


def fit_and_scan_secrets(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    return scan_secrets(
        docs, fit_randomness_model(generate_labelled_samples(docs)), whole_matches
    )


def plan_curriculum_mix(docs: DataFrame) -> DataFrame:
    return plan_mix(
        docs,
        assign_schedules_round_robin(docs, CURRICULUM),
        volume=MIX_VOLUME,
        max_epochs=MAX_EPOCHS,
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's placement, with a checksum instead of token ids so a loader can verify what it assembles."""
    return pack_pieces(_build_checksummed_pieces(docs), SEQUENCE_TOKENS)


def build_curriculum_manifest(docs: DataFrame) -> DataFrame:
    """Like :func:`build_packing_manifest`, but pack by ``position`` and add ``sequence_position`` as the read order."""
    return pack_pieces_in_order(
        _build_checksummed_pieces(docs, "position"), SEQUENCE_TOKENS
    ).drop("position")


def build_url_rules(spark: SparkSession) -> DataFrame:
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    return spark.tvf.inline(rules).toDF("host", "path", "verdict")


def _build_checksummed_pieces(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    pieces = tokenize_and_split(
        docs,
        tokenizer_path(TOKENIZER_FILE),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
        passthrough_cols,
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
