"""Tests for model performance on held-out data and for the absence of label leakage."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from medweave.functions.dates import timestamp_ntz_literal
from medweave.models.failure import predict_failures
from medweave.models.latency import fit_chunk_overhead
from medweave.models.predicates import recommend
from medweave.operators.citations import get_citation_pairs
from medweave.operators.registry import DEFAULT_SINCE
from medweave.plans import models
from medweave.sources.tables import load_table, read_table
from tests.brute_force import parse_slash_date, timings
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    sample_dir,
    read_sample_rows,
    table,
)


def load_metrics_row(spark, output_dir):
    return load_table(spark, str(output_dir), "metrics").first()


def get_earliest_dates(submissions):
    dates_by_device = defaultdict(list)
    for row in submissions:
        if row["knumber"] is not None and (
            decision_date := parse_slash_date(row["decisiondate"])
        ):
            dates_by_device[row["knumber"]].append(decision_date)
    return {device: min(dates) for device, dates in dates_by_device.items()}


def test_latency_fit_matches_numpy_least_squares(spark):
    chunk_bytes = {
        f"{n}{unit}": n * size
        for n in range(1, 1001)
        for unit, size in (("KB", 10**3), ("MB", 10**6))
    }
    samples = np.array(
        [
            (1, size / 1e6, -(-size // chunk_bytes[attempt["pdu_label"]]), seconds)
            for attempt, seconds in timings(
                read_sample_rows("sf0.01", "transfer_attempts")
            )
            if attempt["pdu_label"] in chunk_bytes
            and (size := attempt["image_bytes"] or 0) > 0
        ]
    )
    coefficients, (residual_sum_of_squares,), *_ = np.linalg.lstsq(
        samples[:, :3], samples[:, 3]
    )
    mse = residual_sum_of_squares / len(samples)
    expected = (len(samples), *coefficients, mse**0.5, 1 - mse / samples[:, 3].var())
    assert_rows_equal(models.fit_latency_model(spark, sample_dir("sf0.01")), [expected])


@pytest.mark.parametrize(
    "transfers, expected",
    [
        (
            [
                ("0KB", 5, 1.0),
                ("1GB", 5, 1.0),
                ("1MB", 0, 1.0),
                ("1234567890KB", 5, 1.0),
            ],
            (0, *[None] * 5),
        ),
        ([("100KB", n * 300_000, n * 1.5) for n in range(1, 9)], (8, *[None] * 5)),
        (
            [("1MB", 10, 2.0), ("1KB", 7_000, 2.0), ("1MB", 900, 2.0)],
            (3, 2.0, 0.0, 0.0, 0.0, None),
        ),
    ],
    ids=["no usable timing", "collinear features", "constant seconds"],
)
def test_latency_fit_handles_degenerate_timings(spark, transfers, expected):
    defaults = {"established": True, "store_status": 0, "start_time": 0.0}
    rows = [
        defaults
        | {
            "attempt_id": n,
            "pdu_label": label,
            "image_bytes": size,
            "end_time": seconds,
        }
        for n, (label, size, seconds) in enumerate(transfers)
    ]
    assert_rows_equal(
        fit_chunk_overhead(table(spark, "transfer_attempts", rows * 2)), [expected]
    )


def test_failure_model_beats_base_rate_on_held_out_attempts(spark, tmp_path):
    scored = models.predict_transfer_failure(
        spark, sample_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    failures = scored.failed.sum()
    successes = (~scored.failed).sum()
    auc = (
        scored.probability.rank()[scored.failed].sum() - failures * (failures + 1) / 2
    ) / (failures * successes)
    metrics = load_metrics_row(spark, tmp_path)
    log_loss = -np.log(
        np.where(scored.failed, scored.probability, 1 - scored.probability)
    ).mean()
    assert (
        auc > 0.58
        and log_loss == pytest.approx(metrics.log_loss)
        and log_loss < metrics.baseline_log_loss
    )


def test_failure_predictions_have_no_label_leakage(spark, odd_dir, odd_rows, tmp_path):
    attempts_df = read_table(spark, odd_dir, "transfer_attempts")
    cutoff = datetime(2025, 3, 12)
    relabeled_df = attempts_df.withColumn(
        "established",
        F.col("established") & (F.col("sent_at") < timestamp_ntz_literal(cutoff)),
    )
    original_scores, relabeled_scores = (
        collect_sorted_rows(
            predict_failures(df, cutoff, str(tmp_path)), "attempt_id", "probability"
        )
        for df in (attempts_df, relabeled_df)
    )
    held_out_ids = {
        row["attempt_id"]
        for row in odd_rows["transfer_attempts"]
        if row["sent_at"] >= cutoff
    }
    assert original_scores == relabeled_scores and [
        attempt_id for attempt_id, _ in original_scores
    ] == sorted(held_out_ids)
    assert all(0 < probability < 1 for _, probability in original_scores)


def test_failure_model_predicts_even_odds_without_training_data(spark, odd_dir):
    scored_df = models.predict_transfer_failure(
        spark, odd_dir, cutoff=datetime(2000, 1, 1)
    )
    assert set(collect_sorted_rows(scored_df, "probability")) == {(0.5,)}


def test_panel_model_beats_majority_class_on_held_out_texts(spark, tmp_path):
    scored = models.classify_summary_panel(
        spark, sample_dir("sf0.1"), str(tmp_path)
    ).toPandas()
    held_out = scored[~scored.trained].dropna()
    accuracy = (held_out.predicted_panel == held_out.known_panel).mean()
    assert accuracy == pytest.approx(load_metrics_row(spark, tmp_path).accuracy)
    assert accuracy > held_out.known_panel.value_counts(normalize=True).max() + 0.5


@pytest.mark.parametrize("cutoff", [DEFAULT_SINCE, date(1900, 1, 1)])
def test_panel_model_assigns_every_text_a_training_label_or_null_if_untrained(
    spark, odd_dir, odd_rows, cutoff
):
    scored = models.classify_summary_panel(spark, odd_dir, cutoff=cutoff).collect()
    text_paths = [
        row["file_path"]
        for row in odd_rows["summary_texts"]
        if row["body"] and row["file_path"].endswith(".txt")
    ]
    assert sorted(row.file_path for row in scored) == sorted(text_paths)
    assert {row.predicted_panel for row in scored} <= (
        {row.known_panel for row in scored if row.trained} or {None}
    )


def test_recommendations_beat_same_product_code_recency_baseline(spark, tmp_path):
    submissions = read_sample_rows("sf0.01", "submissions")
    cited_pairs = {
        (row["device"], row["predicate"])
        for row in read_sample_rows("sf0.01", "citations")
    }
    dates = get_earliest_dates(submissions)
    product_codes = defaultdict(set)
    for row in submissions:
        product_codes[row["knumber"]] |= {row["productcode"]} - {None}
    latest_first = sorted(
        dates, key=lambda device: (-dates[device].toordinal(), device)
    )
    baseline_pairs = {
        (device, candidate)
        for device in dates
        if dates[device] > DEFAULT_SINCE
        for candidate in [
            k
            for k in latest_first
            if dates[k] < dates[device] and product_codes[k] & product_codes[device]
        ][:10]
    }
    recommendations_df = models.recommend_predicates(
        spark, sample_dir("sf0.01"), str(tmp_path)
    )
    recommended_pairs = set(
        collect_sorted_rows(recommendations_df, "device", "predicate")
    )
    assert tuple(load_metrics_row(spark, tmp_path)) == (
        len(recommended_pairs & cited_pairs),
        len(baseline_pairs & cited_pairs),
    )
    assert len(recommended_pairs & cited_pairs) > 1.1 * len(
        baseline_pairs & cited_pairs
    )


def test_recommendations_predate_target_and_ignore_held_out_citations(
    spark, odd_dir, odd_rows, tmp_path
):
    dates = get_earliest_dates(odd_rows["submissions"])
    training_citations = [
        row
        for row in odd_rows["citations"]
        if dates.get(row["device"], date.min) <= DEFAULT_SINCE
    ]
    leak_free_df = recommend(
        read_table(spark, odd_dir, "submissions"),
        get_citation_pairs(table(spark, "citations", training_citations)),
        DEFAULT_SINCE,
        str(tmp_path),
    )
    recommendations = collect_sorted_rows(models.recommend_predicates(spark, odd_dir))
    ranks_by_device = defaultdict(dict)
    assert recommendations == collect_sorted_rows(leak_free_df) and recommendations
    for device, rank, predicate in recommendations:
        assert dates[predicate] < dates[device] and dates[device] > DEFAULT_SINCE
        ranks_by_device[device][predicate] = rank
    assert all(
        list(ranks.values()) == list(range(1, 11))[: len(ranks)]
        for ranks in ranks_by_device.values()
    )


def test_zero_learning_period_yields_recommendations_but_no_rates(
    spark, odd_dir, tmp_path
):
    assert not models.recommend_predicates(
        spark, odd_dir, str(tmp_path), learning_period=timedelta(0)
    ).isEmpty()
    assert load_table(spark, str(tmp_path), "rates").isEmpty()
