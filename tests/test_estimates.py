"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from medweave.operators import archive
from medweave.operators.citations import (
    HEAVY_HITTER_MIN_SHARE,
    find_frequent_predicates,
)
from medweave.plans.citations import approx_heavy_predicates
from medweave.plans.imaging import approx_archive_counts
from medweave.plans.latency import approx_latency_percentiles
from tests.brute_force import timings
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    sample_dir,
    read_sample_rows,
)


def assert_percentiles_close(estimates, attempts):
    latencies_by_group = defaultdict(list)
    for attempt, seconds in timings(attempts):
        for period in (attempt["sent_at"].date().isoformat(), "all"):
            latencies_by_group[attempt["pdu_label"], period].append(seconds)
    rows = collect_sorted_rows(estimates)
    assert Counter(row[:2] for row in rows) == Counter(latencies_by_group.keys())
    for label, period, count, *percentiles in rows:
        values = sorted(latencies_by_group[label, period])
        assert count == len(values) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_latency_percentiles_on_sample_data(spark):
    estimates = approx_latency_percentiles(spark, sample_dir("sf0.1"))
    assert_percentiles_close(estimates, read_sample_rows("sf0.1", "transfer_attempts"))


def test_latency_percentiles_on_edge_case_data(spark, odd_dir, odd_rows):
    assert_percentiles_close(
        approx_latency_percentiles(spark, odd_dir), odd_rows["transfer_attempts"]
    )


def test_rolling_distinct_counts_on_edge_case_data(spark, odd_dir, odd_rows):
    arrivals = odd_rows["received_instances"]
    expected = []
    for institution, day in {
        (row["institution_name"], row["received_at"].date()) for row in arrivals
    }:
        window_rows = [
            row
            for row in arrivals
            if row["institution_name"] == institution
            and day - timedelta(6) <= row["received_at"].date() <= day
        ]
        counts = (
            len({row[name] for row in window_rows} - {None})
            for name in ("patient_id", archive.STUDY, archive.UID)
        )
        expected.append((institution, day, *counts))
    assert_rows_equal(approx_archive_counts(spark, odd_dir), expected)


def test_daily_sketches_merge_across_date_range(spark):
    arrivals = spark.range(300_000).selectExpr(
        "'North' AS institution_name",
        "TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(int(id % 30)) AS received_at",
        "string(id % 70001) AS patient_id",
        f"string(NULL) AS {archive.STUDY}",
        f"string(id) AS {archive.UID}",
    )
    (monthly_counts,) = collect_sorted_rows(
        archive.merge_sketches(archive.daily_sketches(arrivals))
    )
    assert monthly_counts == pytest.approx((70_001, 0, 300_000), rel=0.03)


def test_heavy_hitters_are_exact_for_small_inputs(
    spark, like_a_cluster, odd_dir, odd_rows, empty_dir
):
    counts = Counter(
        row["predicate"]
        for row in odd_rows["citations"]
        if row["predicate"] is not None
    )
    assert_rows_equal(
        approx_heavy_predicates(spark, odd_dir),
        [(*entry, counts.total()) for entry in counts.items()],
    )
    assert_rows_equal(approx_heavy_predicates(spark, empty_dir), [])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total, row_id = 2_000_000, F.col("id")
    predicate = (
        F.when(row_id % 3 == 0, "hub")
        .when(row_id % 4998 == 1, "heavy")
        .when(row_id % 10_500 == 2, "light")
    )
    citations = spark.range(0, total, 1, 4).select(
        predicate.otherwise(row_id.cast("string")).alias("predicate")
    )
    actual = dict(
        collect_sorted_rows(
            find_frequent_predicates(citations), "predicate", "mentions"
        )
    )
    assert actual == pytest.approx(
        {"hub": total / 3, "heavy": total / 4998},
        abs=total * HEAVY_HITTER_MIN_SHARE / 4,
    )
