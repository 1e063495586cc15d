"""Detection and redaction of credentials in text.

Regular expressions match well-known credential formats. Other long tokens are scored by two character-level Markov
models to detect keys that no pattern covers. The scan is a single projection of built-in functions, with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from isotherm.llm.expressions import evaluate_once, exclusive_scan
from isotherm.llm.markov import RandomnessModel

MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class SecretDetector:
    """A regex detector. Group 1 of ``pattern`` is the secret and must end the match; ``accepts`` filters matches."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda secret: lit(True)


PATTERN_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda secret: length(secret) >= 6,
    ),
    SecretDetector("access", r"(AKIA[A-Z0-9]{16,})"),
    SecretDetector("hex", r"([0-9a-f]{24,})"),
)


def build_markov_detector(
    model: RandomnessModel, min_length: int = 16, min_evidence: float = 10.0
) -> SecretDetector:
    """Build a detector of kind ``random`` for tokens whose log-likelihood ratio is at least ``min_evidence``.

    Plain numbers and tokens with few distinct characters fit neither model and are not flagged.
    """

    def looks_random(token: Column) -> Column:
        is_eligible = token.rlike("[A-Za-z]") & (
            size(array_distinct(split(token, ""))) >= MIN_DISTINCT_CHARACTERS
        )
        return (
            model.log_likelihood_ratio(rtrim(token, lit("="))) >= min_evidence
        ) & is_eligible

    return SecretDetector(
        "random", rf"([A-Za-z0-9+/_-]{{{min_length},}}={{0,2}})", looks_random
    )


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, whole_matches: bool = False, **options
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret in the full ``text``.

    Offsets are zero-based code point indices, and the end is exclusive. Matches of the same kind are leftmost and
    non-overlapping; different kinds may overlap. Spans are sorted by start, then by detector order, with the Markov
    detector last. ``options`` are forwarded to :func:`build_markov_detector`.

    For an assignment, the span covers only the value, which is what redaction removes. With ``whole_matches``, it
    starts at the keyword, such as ``password``.

    A null or empty text has no secrets. Each row is scanned independently, regardless of its other columns. Those
    columns are passed through, except that an existing ``secrets`` column is replaced.
    """
    detectors = (*PATTERN_DETECTORS, build_markov_detector(model, **options))
    text = coalesce("text", lit(""))
    spans_by_kind = (
        _find_secret_spans(text, detector, index, whole_matches)
        for index, detector in enumerate(detectors)
    )
    spans = sort_array(concat(*spans_by_kind))
    secrets = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(scanned_docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace the ``secrets`` in each ``text``. Overlapping spans share one placeholder, and a null text stays null."""
    spans = col("secrets")

    def build_redacted_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            substring = array_join(
                transform(sequence(start, end - 1), lambda i: characters[i]), ""
            )
            return when(start < end, substring).otherwise("")

        def redact_span(span: Column, prev_end: Column) -> Column:
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), lit(placeholder)),
            )

        parts = zip_with(
            spans,
            exclusive_scan(spans["end"], lambda a, b: greatest(a, b)),
            redact_span,
        )
        return concat(
            array_join(parts, ""), slice_text(array_max(spans["end"]), size(characters))
        )

    redacted = when(
        size(spans) > 0, evaluate_once(split("text", ""), build_redacted_text)
    ).otherwise(col("text"))
    return scanned_docs.withColumn("text", redacted)


def _find_secret_spans(
    text: Column, detector: SecretDetector, detector_index: int, whole_matches: bool
) -> Column:
    """Return the spans of accepted matches.

    No built-in function returns all match offsets, so they are derived from the length of the text up to each match.
    """

    def locate_spans(candidates: Column) -> Column:
        segments = regexp_extract_all(text, lit(rf"\G(?s:.*?){detector.pattern}"), 0)
        segment_lengths = transform(segments, lambda segment: length(segment))
        ends = evaluate_once(
            segment_lengths,
            lambda lengths: zip_with(exclusive_scan(lengths, _add), lengths, _add),
        )
        return F.filter(
            zip_with(candidates, ends, build_span), lambda span: span.isNotNull()
        )

    def build_span(match: Column, end: Column) -> Column:
        start = end - match["length"]
        kind = lit(detector.kind)
        fields = (
            start.alias("start"),
            lit(detector_index).alias("order"),
            end.alias("end"),
            kind.alias("kind"),
        )
        return when(match["accepted"], struct(*fields))

    def evaluate_match(match_text: Column) -> Column:
        secret = (
            regexp_extract(match_text, detector.pattern, 1)
            if whole_matches
            else match_text
        )
        return struct(
            length(match_text).alias("length"),
            evaluate_once(secret, detector.accepts).alias("accepted"),
        )

    matches = transform(
        regexp_extract_all(text, lit(detector.pattern), 0 if whole_matches else 1),
        evaluate_match,
    )
    return evaluate_once(
        matches,
        lambda candidates: when(
            exists(candidates, lambda match: match["accepted"]),
            locate_spans(candidates),
        ).otherwise(array()),
    )


def _add(left: Column, right: Column) -> Column:
    return left + right
