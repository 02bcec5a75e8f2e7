"""Rule-based document quality filtering, with host-level rejection based on document failure rates.

If a host serves mostly low-quality content, even its documents that pass the rules are dropped. A raw failure rate
would reject a small host for one bad page, so rates are shrunk towards a beta prior fitted across all hosts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.llm.corpus import document_key, semi_join_by_key, text_or_empty
from medweave.llm.words import hash_ngrams, hash_words
from medweave.operators.skew import skew_join
from medweave.sources.scratch import materialize

REPEAT_WINDOW = 8
# Minimum and maximum strength of the prior, as a pseudo-count of documents per host.
PRIOR_STRENGTHS = (4.0, 1_000.0)

_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    "n_capitals",
)
_SYMBOLS = list(b"#*$%&|<>")
_WHITESPACE = list(b" \t\n\v\f\r")
_CAPITALS = slice(ord("A"), ord("Z") + 1)
_UTF8_CONTINUATION = slice(0x80, 0xC0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document rules (in words, characters or percent) and for the host failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_percent: int = 10
    # Percentage of non-blank lines. A short, clean text can legitimately repeat one line in three.
    max_dup_lines_percent: int = 40
    max_echo_percent: int = 20
    max_capitals_percent: int = 40
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions, by rule name, of the two base rules that any usable text must pass."""
        return {
            "too_short": F.col("n_words") < self.min_words,
            "repeated_passages": _exceeds_percent(
                "n_repeat_words", self.max_repeat_percent
            ),
        }

    def failures(self) -> dict[str, Column]:
        """Return the failure conditions of all rules, by rule name."""
        min_chars, max_chars = (
            length * F.col("n_words") for length in self.mean_word_length
        )
        return self.base_failures() | {
            "symbols": _exceeds_percent("n_symbols", self.max_symbols_percent),
            "repeated_lines": _exceeds_percent(
                "n_dup_lines", self.max_dup_lines_percent, "n_lines"
            ),
            "echoed_words": _exceeds_percent("n_echo_words", self.max_echo_percent),
            "capitals": _exceeds_percent(
                "n_capitals", self.max_capitals_percent, "word_chars"
            ),
            "word_length": ~F.col("word_chars").between(min_chars, max_chars),
        }


def _exceeds_percent(
    count_col: str, percent: int, total_col: str = "n_words"
) -> Column:
    return 100 * F.col(count_col) > percent * F.col(total_col)


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once."""
    ngrams = hash_ngrams(word_hashes, REPEAT_WINDOW)
    sorted_ngrams = np.sort(ngrams)
    duplicates = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates[np.searchsorted(duplicates, ngrams) % len(duplicates)] == ngrams
    )
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _compute_signals(text: bytes) -> tuple[int, ...]:
    """Compute the values of ``_SIGNALS`` for one UTF-8 text."""
    word_hashes = hash_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return (
        len(word_hashes),
        len(text)
        - byte_counts[_WHITESPACE].sum()
        - byte_counts[_UTF8_CONTINUATION].sum(),
        byte_counts[_SYMBOLS].sum(),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(word_hashes),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        byte_counts[_CAPITALS].sum(),
    )


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals for a non-null text.

    The fields count, in order: words, code points in words, the symbols ``#*$%&|<>``, non-blank lines, non-blank
    lines that duplicate an earlier line, words in repeated 8-grams, words equal to the previous word, and the
    uppercase letters A to Z.
    """

    def compute_batch_signals(texts: pa.Array) -> pa.Array:
        rows = np.array(
            [_compute_signals(text.as_py()) for text in texts], np.int64
        ).reshape(-1, len(_SIGNALS))
        return pa.StructArray.from_arrays(list(rows.T), _SIGNALS)

    return F.arrow_udf(
        compute_batch_signals, ", ".join(f"{name} long" for name in _SIGNALS)
    )(text.cast("binary"))


def estimate_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit ``(alpha, beta)`` to the failure rates of ``hosts(documents, failures)`` by the method of moments.

    Hosts are weighted equally regardless of size. Sampling variance is subtracted from the observed variance of
    the rates; the less variance remains, the stronger the prior.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS
    if variance is None or sampling_noise == 1 or mean in (0, 1):
        return min_strength / 2, min_strength / 2
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(outcomes: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``outcomes(host, failed)`` into ``(host, documents, failures, host_failure_rate, host_rejected)``.

    The rate is the posterior mean. A host is rejected if its rate exceeds ``max_failure_rate`` by more than two
    standard deviations.
    """
    by_host = outcomes.filter("host IS NOT NULL").groupBy("host")
    hosts = materialize(
        by_host.agg(
            F.count("*").alias("documents"), F.count_if("failed").alias("failures")
        )
    )
    alpha, beta = estimate_beta_prior(hosts)
    effective_count = F.col("documents") + alpha + beta
    rate = (F.col("failures") + alpha) / effective_count
    margin = 2 * F.sqrt(rate * (1 - rate) / (effective_count + 1))
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate - margin > max_failure_rate}
    )


def _row_key(host: Column) -> Column:
    return F.struct(document_key().alias("document"), host.alias("host"))


def evaluate_documents(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules and return one result per row of ``docs``, without the text.

    The columns are ``doc_id``, the counts from ``text_signals``, ``base_failed``, ``kept``, the rule names in
    ``failed_rules``, ``host``, ``host_failure_rate``, ``host_rejected`` and the row's ``key``. A document is kept
    if it passes every rule and its host is not rejected. A value exactly at a threshold passes.

    Null and empty texts have no words, so they fail. Texts are never truncated. A null host is never rejected and
    has a null rate. Duplicate rows are counted separately, and other columns are ignored. Empty input produces
    empty output.
    """
    nested_signals = docs.select(
        _row_key(host).alias("key"), text_signals(text_or_empty()).alias("signals")
    )
    signals = materialize(
        nested_signals.select("key", "key.document.doc_id", "key.host", "signals.*")
    )
    failed_rules = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in rules.failures().items())
        )
    )
    doc_results = signals.withColumn("failed_rules", failed_rules).withColumn(
        "failed", F.size("failed_rules") > 0
    )
    host_results = evaluate_hosts(doc_results, rules.max_host_failure_rate)
    joined = skew_join(doc_results, host_results, "host", "left").fillna(
        {"host_rejected": False}
    )
    return joined.select(
        "doc_id",
        *_SIGNALS,
        F.arrays_overlap("failed_rules", F.lit(list(rules.base_failures()))).alias(
            "base_failed"
        ),
        (~F.col("failed") & ~F.col("host_rejected")).alias("kept"),
        "failed_rules",
        "host",
        "host_failure_rate",
        "host_rejected",
        "key",
    )


def filter_by_quality(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all their original columns."""
    return semi_join_by_key(
        docs, _row_key(host), evaluate_documents(docs, host, rules).filter("kept")
    )
