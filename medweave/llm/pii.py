"""Detect and redact personally identifiable information (PII).

Strict formats match unambiguous PII. Loose formats generate many more candidate spans, which may overlap, and boosted
trees score each one on its shape and surrounding words. A candidate is accepted if its calibrated probability meets
the threshold for its kind. Detection is a single column expression, so it runs in the JVM without a shuffle.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.functions.generic import let, map_from_dict
from medweave.llm.boosting import (
    MAX_FEATURE,
    BoostedTrees,
    find_best_threshold,
    fit_boosted_trees,
)
from medweave.llm.corpus import text_or_empty
from medweave.llm.pii_formats import (
    BASE_FORMATS,
    NON_PII_CUE_PATTERN,
    LOOSE_FORMATS,
    UNIT_PATTERN,
    PiiFormat,
)
from medweave.llm.spans import find_matches, running_max_end, redact

MAX_CANDIDATES = 50_000

# Each pattern yields one feature: its match count within a candidate.
_SHAPE_PATTERNS = [
    "(?s).",
    "[0-9]",
    "[A-Za-z]",
    "[0-9A-Za-z]+",
    " ",
    r"\.",
    "-",
    "/",
    ":",
    r"[(\[{<]",
    "^0",
    "(?i)dot|@",
]
_HOLDOUT_INTERVAL = 4


class PiiDetector(NamedTuple):
    """A boosted-tree model and, for each loose kind, the minimum probability at which a candidate counts as PII."""

    model: BoostedTrees
    thresholds: dict[str, float]


def _find_candidates(text: Column, formats: dict[str, PiiFormat]) -> Column:
    """Run ``find_matches`` for every format, adding ``kind``, ``valid`` and ``cued`` fields to each match."""

    def match_format(kind: str, pii_format: PiiFormat, has_digit: Column) -> Column:
        def annotate(match: Column) -> Column:
            has_cue = match["before"].rlike(rf"(?iu)\b(?:{pii_format.cue})")
            validated = match.withField("kind", F.lit(kind)).withField(
                "valid", pii_format.check(match["value"])
            )
            return validated.withField("cued", has_cue)

        return F.transform(
            find_matches(
                text, pii_format.pattern, has_digit if pii_format.has_digit else True
            ),
            annotate,
        )

    return let(
        text.rlike("[0-9]"),
        lambda has_digit: F.concat(
            *(match_format(*entry, has_digit) for entry in formats.items())
        ),
    )


def _extract_features(candidate: Column) -> list[Column]:
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    digit_run_lengths = F.transform(
        F.split(value, "[^0-9]+"), lambda run: F.length(run)
    )
    features = [
        *(candidate["kind"] == kind for kind in LOOSE_FORMATS),
        candidate["valid"],
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _SHAPE_PATTERNS),
        F.array_max(digit_run_lengths),
        F.element_at(digit_run_lengths, -1),
        candidate["cued"],
        before.rlike(rf"(?i)\b(?:{NON_PII_CUE_PATTERN})\b.{{0,12}}\z"),
        after.rlike(rf"(?i)\A ?(?:{UNIT_PATTERN})"),
        before.rlike(r"\p{Lu}\p{L}{2,} \z"),
        before.rlike(r"[0-9] \z"),
        before.rlike(r"[0-9][.,:/-]\z") | after.rlike(r"\A[.,:/-][0-9]"),
    ]
    return [F.least(feature.cast("int"), F.lit(MAX_FEATURE)) for feature in features]


def train_detector(
    examples: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    recall_weight: float = 1.5,
) -> PiiDetector:
    """Train a detector on ``examples(text, spans array<struct<start, end, kind>>)``, in which all PII must be labeled.

    A candidate is positive if a labeled span of the same kind covers more than half of it. At most ``max_candidates``,
    sampled by hash, are collected to the driver for fitting. A quarter of the texts are held out to calibrate the
    probabilities and to choose each kind's threshold by maximizing the F-score, with recall weighted
    ``recall_weight`` times as much as precision.
    """

    def covers_candidate(span: Column) -> Column:
        start = F.col("candidate.start")
        end = F.col("candidate.end")
        overlap = F.least(end, span["end"]) - F.greatest(start, span["start"])
        return (span["kind"] == F.col("candidate.kind")) & (2 * overlap > end - start)

    candidates = examples.select(
        "text",
        "spans",
        F.explode(_find_candidates(text_or_empty(), LOOSE_FORMATS)).alias("candidate"),
    )
    features = F.array(*_extract_features(F.col("candidate")))
    labeled = candidates.select(
        F.xxhash64("text"),
        "candidate.kind",
        features,
        F.exists("spans", covers_candidate),
    )
    sample = (
        labeled.toDF("draw", "kind", "features", "label")
        .orderBy(1, 2, 3, 4)
        .take(max_candidates)
    )
    if not sample:
        raise ValueError("the examples hold no candidate to learn from")
    text_hashes, kinds, feature_matrix, labels = (
        np.array(column) for column in zip(*sample)
    )
    labels, is_holdout = labels.astype(bool), text_hashes % _HOLDOUT_INTERVAL == 0
    model, probabilities = fit_boosted_trees(feature_matrix, labels, is_holdout)
    holdout_masks = {kind: is_holdout & (kinds == kind) for kind in LOOSE_FORMATS}
    return PiiDetector(
        model,
        {
            kind: find_best_threshold(probabilities[mask], labels[mask], recall_weight)
            for kind, mask in holdout_masks.items()
        },
    )


def _build_span(match: Column, probability: Column) -> Column:
    return F.struct(
        *(match[name].alias(name) for name in ("start", "end", "kind")),
        probability.alias("probability"),
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Sort spans by start and drop loose ones contained in another. For identical ranges, keep the more probable."""

    def with_sort_key(span: Column) -> Column:
        sort_key = (
            span["start"],
            -span["end"],
            ~span["kind"].isin(*BASE_FORMATS),
            -span["probability"],
        )
        return F.struct(
            *(part.alias(f"rank_{n}") for n, part in enumerate(sort_key)),
            span.alias("span"),
        )

    def drop_nested(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, n: span["kind"].isin(*BASE_FORMATS)
            | (span["end"] > max_ends[n]),
        )

    sorted_spans = F.sort_array(F.transform(spans, with_sort_key))["span"]
    return let(
        sorted_spans,
        lambda ordered: let(
            running_max_end(ordered), lambda max_ends: drop_nested(ordered, max_ends)
        ),
    )


def personal_data(text: Column, detector: PiiDetector) -> Column:
    """Return the ``(start, end, kind, probability)`` PII spans in a non-null text, sorted by start."""
    valid_matches = F.filter(
        _find_candidates(text, BASE_FORMATS), lambda match: match["valid"]
    )
    strict_spans = F.transform(
        valid_matches, lambda match: _build_span(match, F.lit(1.0))
    )
    scored_spans = F.transform(
        _find_candidates(text, LOOSE_FORMATS),
        lambda match: _build_span(
            match, let(F.array(*_extract_features(match)), detector.model.probability)
        ),
    )
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["probability"]
        >= map_from_dict(detector.thresholds)[span["kind"]],
    )
    return _drop_nested_spans(F.concat(strict_spans, accepted_spans))


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add ``personal_data`` (the detected spans) and ``redacted_text`` columns, overwriting any with those names.

    Valid strict-format matches are always kept, with probability 1, even if they overlap. Null and empty texts have no
    spans and are left unchanged; texts are searched in full regardless of length. Only the text is read, so duplicate
    rows get the same result and other columns may be null. Empty input returns an empty result.
    """
    with_spans = docs.withColumn(
        "personal_data", personal_data(text_or_empty(), detector)
    )
    return with_spans.withColumn(
        "redacted_text", redact(F.col("text"), F.col("personal_data"))
    )
