"""Quality filtering with adaptive thresholds per language and source.

Typical word length varies by language and symbol frequency varies by source, so no global threshold works. Each
signal's quartiles are estimated from mergeable quantile sketches per language and source, and a document fails if
it is an extreme outlier (beyond Tukey's outer fences). Unlike a percentile cutoff, these bounds drop nothing from
a source that is entirely clean.

The text is scanned once and never shuffled; later stages use only a few metrics per document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    greatest,
    grouping_id,
    length,
    lit,
    posexplode,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from isotherm.llm.expressions import WORD_PATTERN, evaluate_once, split_words
from isotherm.llm.quantile_sketch import bucket_index, quantile
from isotherm.operators.lookup import lookup
from isotherm.scratch import checkpoint, checkpoint_as_parquet

SYMBOL_PATTERN = r"[#*$%&|<>]"
NGRAM_SIZE = 3
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two metrics. ``min_spread`` stops the bounds from collapsing when most documents share a value."""

    name: str
    numerator: str
    denominator: str
    min_spread: float
    low_is_bad: bool = False

    @property
    def value(self) -> Column:
        return col(self.numerator) / greatest(self.denominator, lit(1))


QUALITY_SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", min_spread=0.5, low_is_bad=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", min_spread=0.04),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", min_spread=0.12),
)


def evaluate_quality(
    docs: DataFrame,
    *,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    reach: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return the columns of :func:`compute_text_metrics`, plus ``base_failed``, ``kept`` and ``failed_signals``.

    A document fails the base rules if it has fewer than ``min_words`` words (including null and empty texts) or more
    than ``max_repeat_percent`` of its words are in repeated n-grams. The remaining documents determine the outlier
    bounds, which lie ``reach`` times the interquartile range beyond the quartiles. A source with fewer than
    ``min_documents`` such documents in a language falls back to the language's bounds, and a language below that
    minimum falls back to the corpus bounds.

    A null language or source is treated as a regular group, and bounds are inclusive. Every input row produces one
    output row and counts in the sketches, even with a null or duplicate id. Other columns are ignored.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    metrics = checkpoint_as_parquet(
        compute_text_metrics(docs), "quality-measures"
    ).withColumn("base_failed", (col("n_words") < min_words) | too_repetitive)
    bounds = compute_outlier_bounds(metrics, signals, reach, min_documents)
    outlier_checks = [
        when(_is_outlier(signal, col("fences")[signal.name]), signal.name)
        for signal in signals
    ]
    failed_signals = array_compact(array(*outlier_checks))
    return lookup(metrics, bounds, ["lang", "source"], "left").select(
        *metrics.columns,
        (~col("base_failed") & (size(failed_signals) == 0)).alias("kept"),
        failed_signals.alias("failed_signals"),
    )


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Keep rows whose id passes :func:`evaluate_quality`. Rows sharing an id, even null, are all kept if any passes."""
    passing_ids = evaluate_quality(docs, **options).filter("kept").select("doc_id")
    return docs.join(
        passing_ids, docs["doc_id"].eqNullSafe(passing_ids["doc_id"]), "left_semi"
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and metrics computed over the full text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line), ``n_repeat_words`` (words in trigrams that occur more than once)
    and ``n_lines`` (lines that contain a word).
    """
    text = coalesce("text", lit(""))
    parsed_docs = docs.select(
        "doc_id",
        "lang",
        "source",
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("symbols"),
    )
    counts = (
        size("words"),
        length(array_join("words", "")),
        col("symbols"),
        size("lines") - size(array_distinct("lines")),
        when(size("words") > NGRAM_SIZE, _count_repeated_words(col("words"))).otherwise(
            0
        ),
        size("lines"),
    )
    metric_cols = [
        count.cast("long").alias(name)
        for name, count in zip(METRIC_COLUMNS, counts, strict=True)
    ]
    return parsed_docs.select("doc_id", "lang", "source", *metric_cols)


def compute_outlier_bounds(
    metrics: DataFrame,
    signals: Sequence[QualitySignal],
    reach: float,
    min_documents: int,
) -> DataFrame:
    """Return ``fences``, the low and high bound of each signal, for each ``lang`` and ``source``.

    Each task builds partial sketches of its own rows. These are merged per group, then rolled up per language and
    for the whole corpus. Every merge is keyed by bucket, so a large source does not cause task skew.
    """
    buckets = array(*(bucket_index(signal.value) for signal in signals))
    bucket_keys = ["signal", "bucket"]
    levels = (["lang", "source"], ["lang"], [])
    sketch_cols = [
        sort_array(
            collect_list(when(col("signal") == index, struct("bucket", "count")))
        ).alias(signal.name)
        for index, signal in enumerate(signals)
    ]
    sketches = (
        metrics.filter(~col("base_failed"))
        .select("lang", "source", posexplode(buckets).alias(*bucket_keys))
        .groupBy("lang", "source", *bucket_keys)
        .count()
        .groupingSets(
            [bucket_keys + level for level in levels], *bucket_keys, "lang", "source"
        )
        .agg(grouping_id().alias("level"), F.sum("count").alias("count"))
        .groupBy("level", "lang", "source")
        .agg((F.sum("count") / len(signals)).alias("documents"), *sketch_cols)
    )
    is_group_level, is_language_level, is_corpus_level = (
        col("level") == level for level in (0b00, 0b01, 0b11)
    )
    raw_bounds = struct(
        *(_signal_bounds(signal, reach).alias(signal.name) for signal in signals)
    )
    reliable_bounds = when(
        is_corpus_level | (col("documents") >= min_documents), raw_bounds
    )
    bounds = checkpoint(
        sketches.select("level", "lang", "source", reliable_bounds.alias("fences"))
    )

    language_bounds = bounds.filter(is_language_level).select(
        "lang", col("fences").alias("of_language")
    )
    corpus_bounds = bounds.filter(is_corpus_level).select("fences").scalar()
    return lookup(
        bounds.filter(is_group_level), language_bounds, ["lang"], stored=True
    ).select(
        "lang",
        "source",
        coalesce("fences", "of_language", corpus_bounds).alias("fences"),
    )


def _signal_bounds(signal: QualitySignal, reach: float) -> Column:
    q1, q3 = (quantile(col(signal.name), probability) for probability in (0.25, 0.75))
    margin = reach * greatest(q3 - q1, lit(signal.min_spread))
    return struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))


def _is_outlier(signal: QualitySignal, bounds: Column) -> Column:
    too_high = signal.value > bounds["high"]
    return too_high | (signal.value < bounds["low"]) if signal.low_is_bad else too_high


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams: sort by hash to find the few candidates, then by text to confirm them."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(NGRAM_SIZE)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - NGRAM_SIZE)
    hash_and_start = transform(
        starts, lambda start: shiftleft(xxhash64(*ngram_at(start)), 32).bitwiseOR(start)
    )
    candidates = _find_duplicates_by_key(
        hash_and_start, lambda packed: shiftright(packed, 32)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram["window"]
    )
    word_indices = transform(
        duplicates,
        lambda ngram: sequence(ngram["start"], ngram["start"] + (NGRAM_SIZE - 1)),
    )
    return size(array_distinct(flatten(word_indices)))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. The items' natural order must sort by that key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return evaluate_once(sort_array(items), keep_adjacent_duplicates)
