"""Toxicity scoring based on clauses matched by a weighted grammar of abusive language.

The grammar models how insults are used, but the vocabulary varies by corpus. The lexicon is therefore learned from
labelled documents, starting from a short seed list, and logistic regression converts a text's evidence into a
probability. Scoring takes one pass over the texts without a shuffle.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    get,
    inline,
    length,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from isotherm.llm.abuse_grammar import STEM_LENGTHS, ClauseScorer
from isotherm.llm.corpus import sample_training_rows
from isotherm.llm.expressions import evaluate_once
from isotherm.llm.per_text import map_texts
from isotherm.scratch import checkpoint_as_parquet

# Seed list of common English, German, French and Spanish insults. Labelled data can reinforce or override each one.
KNOWN_SLURS = """
    asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers moron morons pathetic scum
    scumbag stupid worthless arschloch dummkopf trottel vollidiot abruti connard crétin imbécile salaud cabrón
    estúpido gilipollas idiota imbécil
""".split()
# Pseudo-count of toxic contexts added to each known slur.
KNOWN_SLUR_PRIOR_CONTEXTS = 16
# Pseudo-count of clean occurrences added when estimating a word's precision.
PRECISION_SMOOTHING = 4
# Contexts a stem retains from each more specific entry: a stem with many toxic variants is likely to have more.
MIN_STEM_CONTEXTS = 2
MIN_PRECISION, MAX_PRECISION = 0.6, 0.95
# Coefficients used when there are no labels: intercept, log evidence and log length.
PRIOR_COEFFICIENTS = (-4.0, 5.0, 0.0)
# Text length in characters above which spurious matches start to accumulate.
LONG_TEXT_CHARS = 6_000
CLAUSES_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())])
)


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence weights for slurs and their stems, and the logistic regression coefficients."""

    slurs: Mapping[str, float]
    curve: tuple[float, ...] = PRIOR_COEFFICIENTS


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``toxic``) joined to ``docs``.

    Null labels are ignored, and an id with conflicting labels is treated as toxic. If either class is missing, the
    model falls back to the known slurs and the prior coefficients.
    """
    valid_labels_df = labels.dropna(subset=["doc_id", "toxic"]).select(
        "doc_id", col("toxic").cast("boolean")
    )
    sampled_df = (
        sample_training_rows(valid_labels_df, col("doc_id"), max_labelled)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    training_df = checkpoint_as_parquet(
        docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id"), "labelled"
    )
    class_counts = dict(training_df.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel(_build_lexicon({}, clean_weight=0))

    # Upweight clean examples when they are underrepresented.
    clean_weight = max(1.0, 4 * class_counts[True] / class_counts[False])
    lexicon = _build_lexicon(
        _count_lexicon_candidates(training_df, clean_weight), clean_weight
    )
    features = array(*_build_features(col("toxic_clauses"), col("text")))
    scored_df = score_toxicity(training_df, ToxicityModel(lexicon))
    rows = (
        scored_df.groupBy("doc_id", "toxic")
        .agg(F.max(features).alias("features"))
        .collect()
    )
    inputs, targets = zip(*sorted((row["features"], row["toxic"]) for row in rows))
    return ToxicityModel(
        lexicon,
        _fit_logistic_regression(np.array(inputs), np.array(targets, dtype=float)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxic_clauses`` (each with ``start``, ``end`` and ``evidence``) and a ``score`` between 0 and 1.

    The score depends only on the row's full ``text``. Null or empty text has no clauses and scores low. Returns
    one row per input row. Other columns are preserved unless their names collide with an output column.
    """
    clauses_df = docs.withColumn(
        "toxic_clauses",
        map_texts(col("text"), lambda: ClauseScorer(model.slurs), CLAUSES_TYPE),
    )
    features = _build_features(col("toxic_clauses"), col("text"))
    log_odds = sum(
        coefficient * feature
        for coefficient, feature in zip(model.curve, features, strict=True)
    )
    return clauses_df.withColumn("score", 1 / (1 + exp(-log_odds)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all columns unchanged."""
    scored_df = score_toxicity(
        docs.select(struct("*").alias("document"), "text"), model
    )
    return scored_df.filter(col("score") < threshold).select("document.*")


def _build_features(clauses: Column, text: Column) -> list[Column]:
    evidence = aggregate(
        clauses, lit(0.0), lambda acc, clause: acc + clause["evidence"]
    )
    return [
        lit(1.0),
        log1p(evidence),
        log1p(coalesce(length(text), lit(0)) / LONG_TEXT_CHARS),
    ]


def _smoothed_precision(toxic_contexts, clean_count, clean_weight: float):
    return toxic_contexts / (
        toxic_contexts + clean_weight * clean_count + PRECISION_SMOOTHING
    )


def _count_lexicon_candidates(
    training_df: DataFrame, clean_weight: float
) -> dict[str, tuple[int, int]]:
    """Count toxic contexts and clean occurrences for known slurs and for words and stems that reach ``MIN_PRECISION``.

    A context is the pair of words on either side of an occurrence. Counting distinct contexts prevents duplicates
    of one toxic text from making all of its words look like slurs.
    """

    def attach_contexts(words: Column) -> Column:
        def attach_context(word: Column, index: Column) -> Column:
            context = when(
                col("toxic"), F.hash(get(words, index - 1), get(words, index + 1))
            )
            return struct(word.alias("word"), context.alias("context"))

        return transform(words, attach_context)

    word = col("word")
    stems = [
        when(length(word) >= size, concat(word.substr(1, size), lit("*")))
        for size in STEM_LENGTHS
    ]
    entry_counts_df = (
        training_df.select(
            inline(
                evaluate_once(
                    regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0),
                    attach_contexts,
                )
            )
        )
        .groupBy("word", "context")
        .agg(count_if(col("context").isNull()).alias("clean"))
        .select(explode(array(word, *stems)).alias("entry"), "context", "clean")
        .filter(col("entry").isNotNull())
        .groupBy("entry")
        .agg(count("context").alias("toxic"), F.sum("clean").alias("clean"))
    )
    meets_min_precision = (
        _smoothed_precision(col("toxic"), col("clean"), clean_weight) >= MIN_PRECISION
    )
    rows = entry_counts_df.filter(
        meets_min_precision | col("entry").isin(KNOWN_SLURS)
    ).collect()
    return {row["entry"]: (row["toxic"], row["clean"]) for row in rows}


def _build_lexicon(
    counts: Mapping[str, tuple[int, int]], clean_weight: float
) -> dict[str, float]:
    """Return each entry's evidence as log odds. Stems are scored on counts not covered by more specific entries."""
    residual_counts = {
        entry: np.array(counts.get(entry, (0, 0))) for entry in (*KNOWN_SLURS, *counts)
    }
    evidence = {}
    for entry in sorted(
        residual_counts, key=lambda entry: (entry.endswith("*"), -len(entry), entry)
    ):
        toxic_contexts, clean_count = residual_counts.pop(entry)
        precision = _smoothed_precision(
            toxic_contexts + KNOWN_SLUR_PRIOR_CONTEXTS * (entry in KNOWN_SLURS),
            clean_count,
            clean_weight,
        )
        if (precision := min(precision, MAX_PRECISION)) >= MIN_PRECISION:
            evidence[entry] = math.log(precision / (1 - precision))
            for stem in {
                entry[:size] + "*" for size in STEM_LENGTHS
            } & residual_counts.keys():
                residual_counts[stem] -= (
                    toxic_contexts - MIN_STEM_CONTEXTS,
                    clean_count,
                )
    return evidence


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, n_iterations: int = 500
) -> tuple[float, ...]:
    """Fit logistic regression, L2-regularized towards the prior, using a fixed upper bound on the Hessian."""
    coefficients = np.array(PRIOR_COEFFICIENTS)
    inverse_hessian_bound = np.linalg.inv(
        inputs.T @ inputs / 4 + np.eye(len(coefficients))
    )
    for _ in range(n_iterations):
        probabilities = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        coefficients += inverse_hessian_bound @ (
            inputs.T @ (targets - probabilities) - (coefficients - PRIOR_COEFFICIENTS)
        )
    return tuple(coefficients.tolist())
