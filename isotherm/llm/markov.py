"""Character-level Markov models that distinguish random strings from ordinary identifiers.

Two first-order chains are trained on labelled samples. A string is scored by its log-likelihood ratio under the two
chains, which is a sum over its character bigrams. Spark counts the bigrams and computes that sum; only the table of
transition counts, whose size is bounded by the alphabet, is collected to the driver.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    elt,
    explode,
    get,
    initcap,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    reverse,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from isotherm.llm.corpus import sample_training_rows
from isotherm.llm.expressions import evaluate_once

# Classes of similar characters: lowercase and uppercase vowels and consonants, digits and separators.
CHAR_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHAR_CLASSES)
# State 0 represents the start of a string and any character outside the alphabet.
NUM_STATES = len(ALPHABET) + 1
CLASS_BY_STATE = (
    0,
    *(class_id for class_id, chars in enumerate(CHAR_CLASSES, 1) for _ in chars),
)
# Interpolation weight for class-level probabilities, so that words from an unseen language do not look random.
CLASS_SMOOTHING_WEIGHT = 0.5
THREE_WORD_PATTERN = r"(?<!\S)[A-Za-z]{2,}+ [A-Za-z]{2,}+ [A-Za-z]{2,}+(?![^\s.,])"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random versus ordinary strings, one per state transition."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of ``token`` being random rather than ordinary."""
        # Spark constant-folds this into one array, far faster than it builds one from thousands of literals.
        table = split(
            lit(",".join(f"{ratio:.2f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda total, transition: total + table[transition],
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit on the ``sample`` and ``is_random`` columns, ignoring rows with nulls. Empty input gives all-zero ratios."""
    transitions = samples.select(
        "is_random", explode(_transition_indices(col("sample"))).alias("transition")
    )
    rows = transitions.groupBy("is_random", "transition").count().collect()
    random_log_probs, ordinary_log_probs = (
        _log_probabilities(
            {
                row["transition"]: row["count"]
                for row in rows
                if row["is_random"] is label
            }
        )
        for label in (True, False)
    )
    return RandomnessModel(
        tuple(a - b for a, b in zip(random_log_probs, ordinary_log_probs))
    )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 500, num_digests: int = 4_000
) -> DataFrame:
    """Generate synthetic training samples for an unlabelled corpus.

    Ordinary samples are phrases from at most ``max_documents`` documents, formatted as identifiers.
    Random samples are hash digests in encodings commonly used for keys.
    """
    sampled = sample_training_rows(
        docs.select("doc_id", "text"), col("doc_id"), max_documents
    )
    ordinary = _generate_identifiers(sampled).withColumn("is_random", lit(False))
    return ordinary.unionByName(
        _generate_random_keys(docs.sparkSession, num_digests).withColumn(
            "is_random", lit(True)
        )
    )


def _generate_identifiers(docs: DataFrame) -> DataFrame:
    phrase = lower("phrase")
    phrase_hash = xxhash64("phrase")
    variants = [
        *(translate(phrase, " ", separator) for separator in ("", "_", "-", "/")),
        *(translate(upper(phrase), " ", separator) for separator in ("", "_")),
        *(translate(initcap(phrase), " ", separator) for separator in ("", "-")),
        concat_ws("_", translate(phrase, " ", "_"), pmod(phrase_hash, lit(2_111))),
    ]
    phrases = docs.select(
        explode(regexp_extract_all("text", lit(THREE_WORD_PATTERN), 0)).alias("phrase")
    )
    return phrases.select(
        elt(pmod(phrase_hash, lit(len(variants))).cast("int") + 1, *variants).alias(
            "sample"
        )
    )


def _generate_random_keys(spark: SparkSession, num_digests: int) -> DataFrame:
    hex_digest = sha2(col("id").cast("string"), 384)
    base64 = F.base64(unhex(hex_digest))
    prefixes = [
        substring(key, 1, 16) for key in (hex_digest, translate(base64, "+/", ""))
    ]
    encodings = [
        base64,
        translate(reverse(base64), "+/", "-_"),
        *map(lower, prefixes),
        *map(upper, prefixes),
    ]
    return spark.range(num_digests).select(explode(array(*encodings)).alias("sample"))


def _transition_indices(token: Column) -> Column:
    """Return the flattened ``(previous state, current state)`` transition index for each character."""

    def encode_pairs(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * NUM_STATES + state,
        )

    return evaluate_once(
        transform(split(token, ""), lambda char: position(char, lit(ALPHABET))),
        encode_pairs,
    )


def _log_probabilities(counts: Mapping[int, int]) -> list[float]:
    """Return the smoothed log probability of every state transition."""
    class_sizes = Counter(CLASS_BY_STATE)
    class_counts = Counter()
    for transition, count in counts.items():
        class_counts[
            CLASS_BY_STATE[transition // NUM_STATES],
            CLASS_BY_STATE[transition % NUM_STATES],
        ] += count

    log_probs = []
    for state, src in enumerate(CLASS_BY_STATE):
        class_total = sum(class_counts[src, dst] for dst in class_sizes)
        priors = [
            (class_counts[src, dst] / class_sizes[dst] + 1) / (class_total + NUM_STATES)
            for dst in CLASS_BY_STATE
        ]
        observed_counts = [
            counts.get(state * NUM_STATES + next_state, 0)
            for next_state in range(NUM_STATES)
        ]
        total = sum(observed_counts) + NUM_STATES
        log_probs += [
            math.log(
                CLASS_SMOOTHING_WEIGHT * prior
                + (1 - CLASS_SMOOTHING_WEIGHT) * (count + NUM_STATES * prior) / total
            )
            for count, prior in zip(observed_counts, priors)
        ]
    return log_probs
