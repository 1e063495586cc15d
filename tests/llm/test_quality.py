"""Tests for quality metrics against brute force, and for outlier thresholds using synthetic low-quality documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, sort_array, struct
from isotherm.llm.quality import METRIC_COLUMNS, evaluate_quality, filter_by_quality
from isotherm.llm.quantile_sketch import RELATIVE_ERROR, bucket_index, quantile
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    make_prose,
    table,
    with_clashing_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated,
        base_failed,
    )


def test_metrics_and_base_rules_match_brute_force(spark):
    rng = random.Random(6)
    distinct = [f"w{i}" for i in range(60)]
    texts = [
        "".join(rng.choices("ab#\U0001f600   \n\n\r\t\xa0", k=rng.randint(0, 250)))
        for _ in range(300)
    ]
    texts += [
        "a a a",
        "a a a a",
        "a " * 30_000,
        " ".join(distinct[:49]),
        " ".join(distinct[:50]),
    ]
    texts += [" ".join(distinct + distinct[:n_repeated]) for n_repeated in (20, 21)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    evaluated_df = evaluate_quality(with_clashing_columns(make_documents(spark, rows)))
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert_same_rows(
        evaluated_df.select("doc_id", *METRIC_COLUMNS[:5], "base_failed"), expected
    )
    assert evaluated_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_sketch_quantiles_are_within_relative_error(spark):
    values = [0.0] * 300 + np.random.default_rng(7).lognormal(0, 3, 900).tolist()
    fractions = [0, 0.25, 0.26, 0.75, 1]
    counts_df = (
        table(spark, "value double", zip(values))
        .groupBy(bucket_index(col("value")).alias("bucket"))
        .count()
    )
    sketch_df = counts_df.agg(
        sort_array(collect_list(struct("bucket", "count"))).alias("sketch")
    )
    estimates = sketch_df.select(
        *(quantile(col("sketch"), fraction) for fraction in fractions)
    ).first()
    assert list(estimates) == pytest.approx(
        np.quantile(values, fractions, method="inverted_cdf"), rel=RELATIVE_ERROR
    )


def test_outlier_thresholds_adapt_to_language_and_source(spark, scaled_out):
    def make_markup_text(seed: int) -> str:
        return make_prose(seed, 100).replace(" ", "* ")

    def make_long_word_text(seed: int) -> str:
        return make_prose(seed, 100).replace(" ", "ungen ")

    valid = [(make_prose(seed, 100), "en", "news") for seed in range(300)]
    valid += [(make_markup_text(seed), "en", "code") for seed in range(60)]
    valid += [(make_long_word_text(seed), None, None) for seed in range(60)]
    valid += [
        (make_long_word_text(0), None, "small source"),
        (make_prose(0, 100), "rare language", "news"),
    ]
    invalid = [
        (make_markup_text(0), "en", "news"),
        (make_long_word_text(0), "en", "news"),
        (make_prose(0, 100), None, "small source"),
    ]
    invalid += [
        (make_markup_text(0), "rare language", "news"),
        (make_prose(0, 20), "en", "news"),
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, [(i, *row) for i, row in enumerate(valid + invalid)])
    )
    filtered_rows = filter_by_quality(docs_df).collect()
    assert sorted(row.doc_id for row in filtered_rows) == list(range(len(valid)))
    assert_extra_columns_preserved(filtered_rows)


def test_corpus_without_valid_documents_retains_nothing(spark):
    assert evaluate_quality(make_documents(spark, [])).isEmpty()
    assert_same_rows(
        evaluate_quality(make_documents(spark, [(1, None)])).select(
            "base_failed", "kept"
        ),
        [(True, False)],
    )
