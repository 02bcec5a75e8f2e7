"""Tests for rule-based quality filtering. The low-quality texts are synthetic."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from medweave.llm.quality_rules import (
    PRIOR_STRENGTHS,
    estimate_beta_prior,
    evaluate_hosts,
    evaluate_documents,
    filter_by_quality,
)
from medweave.llm.queries import rule_verdicts
from tests.llm.support import (
    documents,
    random_text,
    with_colliding_columns,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    sample_dir,
    read_sample_rows,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_python_reference_on_edge_cases(spark):
    rng = random.Random(7)
    passage = random_text(1, 15)
    parts = [
        "a ",
        "b ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        "\x0b",
        "é😀",
        "\xa0",
        "\x1c",
        "#<",
        " \n",
    ]
    rows = [
        (n, "".join(rng.choices(parts[: rng.randint(2, 12)], k=rng.randrange(90))))
        for n in range(300)
    ]
    rows += [
        (300, None),
        (301, ""),
        (None, "x"),
        rows[5],
        (302, random_text(2, 100_000) + " z" * 9),
        (303, "z " * 100_000),
    ]
    rows += [
        (304 + extra, f"{passage} {random_text(3, 69 + extra)} {passage}")
        for extra in (0, 1)
    ]
    rows += [(306, random_text(4, 19)), (307, random_text(4, 20))]
    result_df = evaluate_documents(
        with_colliding_columns(documents(spark, rows)), F.col("lang")
    )
    assert_rows_equal(result_df.select(*BASE_COLUMNS), [counts(*row) for row in rows])
    assert collect_sorted_rows(
        result_df.filter("kept AND doc_id >= 300"), "doc_id"
    ) == [(302,), (305,), (307,)]


def test_filters_only_low_quality_documents_from_sample_data(spark):
    result_df = rule_verdicts(spark, sample_dir("sf0.01"))
    expected = [
        counts(row["doc_id"], row["text"])
        for row in read_sample_rows("sf0.01", "documents")
    ]
    assert_rows_equal(result_df.select(*BASE_COLUMNS), expected)
    kept_by_id = dict(
        collect_sorted_rows(result_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    assert all(
        kept_by_id[r["doc_id"]] == r["quality"]
        for r in read_sample_rows("sf0.01", "labels")
        if r["doc_id"] in kept_by_id
    )


def test_reports_name_of_each_failed_rule(spark):
    words = random_text(5, 40).split()
    text_by_rule = {
        "symbols": " | ".join(words),
        "capitals": " ".join(words).upper(),
        "echoed_words": " ".join(f"{word} {word}" for word in words),
        "repeated_lines": "\nmenu\n".join(words),
        "word_length": " ".join(word * 4 for word in words),
    }
    result_df = evaluate_documents(
        documents(spark, [(1, text, rule) for rule, text in text_by_rule.items()]),
        F.col("source"),
    )
    assert_rows_equal(
        result_df.select("host", "failed_rules"),
        [(rule, [rule]) for rule in text_by_rule],
    )


def test_duplicate_line_ratio_ignores_blank_lines(spark):
    def make_text_with_menu(copies):
        return "\n\n \n".join(
            random_text(n, 60) + "\nmain menu" * (n < copies) for n in range(14)
        )

    docs_df = documents(
        spark, [(copies, make_text_with_menu(copies)) for copies in (8, 11, 12)]
    )
    result_df = evaluate_documents(docs_df, F.col("lang")).select(
        "doc_id", "n_dup_lines", "failed_rules"
    )
    assert_rows_equal(
        result_df, [(8, 7, []), (11, 10, []), (12, 11, ["repeated_lines"])]
    )


def test_rejects_host_only_when_failure_rate_is_significantly_high(spark):
    host_counts = {"farm": (90, 10), "tiny": (2, 1), None: (90, 10)} | {
        f"site{n}": (n % 4, 20) for n in range(20)
    }
    rows = [
        (-n, "junk", host)
        for host, (n_failed, _) in host_counts.items()
        for n in range(n_failed)
    ]
    rows += [
        (n, random_text(n, 30), host)
        for host, (_, n_passed) in host_counts.items()
        for n in range(n_passed)
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    filtered_df = filter_by_quality(docs_df, F.col("source"))
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.source for row in filtered_df.collect()) == {
        h: n_passed for h, (_, n_passed) in host_counts.items() if h != "farm"
    }
    rates = dict(
        collect_sorted_rows(
            evaluate_documents(docs_df, F.col("source")), "host", "host_failure_rate"
        )
    )
    assert (
        rates["tiny"] < 0.5 < 0.8 < rates["farm"] < 0.9
        and rates["site0"] > 0
        and rates[None] is None
    )


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 80, 5_000)
    host_counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(3, 12, len(sizes))).tolist()
    )
    assert estimate_beta_prior(
        spark.createDataFrame(host_counts, "documents long, failures long")
    ) == pytest.approx((3, 12), rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, []), F.col("source")).collect() == []


def test_host_evaluation_matches_python_reference(spark):
    rng = random.Random(7)
    hosts = {
        f"h{n}": [rng.random() < n / 29 for _ in range(rng.randint(1, 40))]
        for n in range(30)
    }
    rates = [statistics.mean(failed) for failed in hosts.values()]
    mean = statistics.mean(rates)
    noise = statistics.mean(1 / len(failed) for failed in hosts.values())
    strength = (1 - noise) / (
        statistics.variance(rates) / (mean * (1 - mean)) - noise
    ) - 1
    strength = min(max(strength, PRIOR_STRENGTHS[0]), PRIOR_STRENGTHS[1])
    expected = []
    for host, failed in hosts.items():
        alpha = sum(failed) + mean * strength
        beta = failed.count(False) + (1 - mean) * strength
        rate = alpha / (alpha + beta)
        stddev = (alpha * beta / (alpha + beta + 1)) ** 0.5 / (alpha + beta)
        expected.append((host, len(failed), sum(failed), rate, rate - 2 * stddev > 0.5))
    assert 3 < sum(row[-1] for row in expected) < 15
    outcomes = [(host, outcome) for host, failed in hosts.items() for outcome in failed]
    assert_rows_equal(
        evaluate_hosts(
            spark.createDataFrame(outcomes, "host string, failed boolean"), 0.5
        ),
        expected,
    )
