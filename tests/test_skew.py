"""Tests that operators return complete results and distribute work across tasks under data skew."""

import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from medweave.operators.ordered import (
    ScalableWindow,
    compute_exact_percentiles,
    with_global_position,
)
from medweave.operators.skew import deduplicate_by_max, skew_join, tiled_self_join
from tests.support import assert_rows_equal, physical_plan, settings

LOW_SKEW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.fixture
def lopsided():
    """Return skewed ``(key, id, value)`` rows in id order, with one hot key and some null keys."""
    rng = random.Random(3)
    return [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), row_id, rng.randint(-5, 5))
        for row_id in range(600)
    ]


def create_keyed_df(spark, rows):
    return spark.createDataFrame(rows, "key string, id bigint, value bigint")


def test_skew_join_splits_hot_key_between_aggregation_stages(spark):
    df = spark.range(0, 60_000, 1, 8).select(
        F.greatest(F.col("id"), F.lit(40_000)).alias("key"), F.hash("id")
    )
    joined_df = skew_join(
        df.toDF("key", "value"), df.groupBy("key").count(), "key", "left"
    )
    aggregated_df = joined_df.groupBy("key").agg(F.max("count"), F.max("value"))
    with settings(spark, LOW_SKEW_THRESHOLDS):
        assert len(aggregated_df.collect()) == 20_000
    assert "skew=true" in physical_plan(aggregated_df)


def test_deduplicate_by_max_keeps_entire_row_including_nulls(spark):
    df = create_keyed_df(
        spark, [("a", 1, 7), ("a", 2, None), ("a", None, 9), (None, 1, 1)]
    )
    assert_rows_equal(
        deduplicate_by_max(df, "key", "id"), [("a", 2, None), (None, 1, 1)]
    )


def test_tiled_self_join_returns_all_pairs_across_multiple_tasks(spark):
    df = create_keyed_df(
        spark,
        [("big", n, 0) for n in range(40)]
        + [("small", 1, 0), ("small", 50, 0), ("one", 7, 0)],
    )
    pairs_df = tiled_self_join(df, "key", "id", tile_side=6).select(
        "a.id", "b.id", F.spark_partition_id().alias("task")
    )
    assert_rows_equal(pairs_df.drop("task"), [*combinations(range(40), 2), (1, 50)])
    assert len({row.task for row in pairs_df.collect()}) > 4


def test_global_position_is_consecutive_across_partitions(
    spark, like_a_cluster, lopsided
):
    sorted_rows = sorted(lopsided, key=lambda row: (-row[2], row[1]))
    numbered_df = with_global_position(
        create_keyed_df(spark, lopsided), F.desc("value"), "id"
    )
    assert_rows_equal(
        numbered_df, [(*row, position) for position, row in enumerate(sorted_rows)]
    )


def test_exact_percentiles_use_nearest_rank_method(spark, like_a_cluster):
    df = create_keyed_df(
        spark, [("a", n, n) for n in range(1, 202)] + [(None, 0, 5), (None, 1, 6)]
    )
    result_df = compute_exact_percentiles(
        with_global_position(df, "key", "value"),
        ["key"],
        "value",
        {"low": 1, "mid": 50, "top": 100},
    )
    assert_rows_equal(result_df, [("a", 3, 101, 201), (None, 5, 5, 6)])


def test_scalable_window_carries_values_across_hot_key_partitions(
    spark, like_a_cluster, lopsided
):
    window = (
        ScalableWindow(create_keyed_df(spark, lopsided), "key", "id")
        .running_sum("total", F.col("value"))
        .running_max("record", F.col("id") * F.col("value"))
        .previous("before", F.col("id"))
        .following("after", F.col("id"))
    )
    expected = []
    for key in ("hot", "a", "z", None):
        _, ids, values = zip(*(row for row in lopsided if row[0] == key))
        running_maxima = accumulate(
            (row_id * value for row_id, value in zip(ids, values)), max
        )
        expected += zip(
            [key] * len(ids),
            ids,
            values,
            accumulate(values),
            running_maxima,
            (None, *ids),
            (*ids[1:], None),
        )
    assert_rows_equal(window.rows, expected)
    hot_key_df = window.rows.filter("key = 'hot' AND total IS NOT NULL")
    assert len(set(hot_key_df.select(F.spark_partition_id()).collect())) > 1
