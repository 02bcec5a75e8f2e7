import math
import random

import pytest
from pyspark.sql import functions as F

from medweave.llm.queries import nearest_vectors
from medweave.llm.queries_sql import NEAREST_VECTORS
from medweave.llm.top_k import quantize, top_k
from tests.llm.support import with_colliding_columns
from tests.support import assert_matches_sql, assert_rows_equal, sample_dir


def run_top_k(spark, queries, candidates, k, **options):
    queries_df = spark.createDataFrame(queries, "query_id long, vector array<long>")
    candidates_df = spark.createDataFrame(candidates, "vec_id long, vector array<long>")
    return top_k(
        with_colliding_columns(queries_df),
        with_colliding_columns(candidates_df),
        k,
        **options,
    )


def brute_force_top_k(queries, candidates, k):
    def drop_nulls(rows):
        return [
            (row_id, vector)
            for row_id, vector in rows
            if None not in (row_id, vector, *(vector or []))
        ]

    for query_id, query in drop_nulls(queries):
        scores = (
            (sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in drop_nulls(candidates)
            if n != query_id
        )
        top_matches = sorted((-score, n) for score, n in scores)[:k]
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(top_matches, 1)
        )


def test_matches_brute_force_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        nearest_vectors(spark, data_dir),
        NEAREST_VECTORS,
        data_dir,
        tables=["embeddings"],
    )


def test_handles_ties_and_edge_cases_across_multiple_blocks_and_passes(spark):
    rng = random.Random(5)
    rows = [
        (n, [3, 3, 3] if n % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)])
        for n in range(-20, 130)
    ]
    rows += [
        (200, None),
        (201, [1, None, 1]),
        (None, [9, 9, 9]),
        (202, []),
        (203, [5]),
        (204, [0, 0, 0]),
    ]
    rows += [(205, [4, 4, 4, 7])] * 2
    rng.shuffle(rows)
    assert_rows_equal(
        run_top_k(spark, rows, rows, 5, bins=6, block_values=200),
        brute_force_top_k(rows, rows, 5),
    )


def test_scores_are_exact_beyond_double_precision(spark):
    large_value = 2**30
    rows = [
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [large_value, 3]),
        (4, [-large_value, 5]),
        (5, [2_200_000_000, 0]),
    ]
    rows += [(6, [2_200_000_000, 1]), (7, [3_000_000_000, 1]), (8, [-3_000_000_000, 1])]
    assert_rows_equal(
        run_top_k(spark, rows, rows, 7, bins=2**16), brute_force_top_k(rows, rows, 7)
    )


def test_supports_large_components_and_clamps_scores_to_long_range(spark):
    rows = [(0, [0.0, 1.0]), (50, [1.0, 0.0]), (1, [3e38, 2.0]), (2, [-3e38, 1.0])]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = vectors_df.withColumn("vector", quantize(F.col("embedding")))
    result_df = top_k(
        vectors_df.selectExpr("vec_id AS query_id", "vector").filter(
            "query_id % 50 = 0"
        ),
        vectors_df,
        3,
        2**16,
    )
    expected = [
        (0, 1, 2**17),
        (0, 2, 2**16),
        (0, 50, 0),
        (50, 1, 2**63 - 1),
        (50, 0, 0),
        (50, 2, -(2**63)),
    ]
    assert_rows_equal(result_df.drop("rank"), expected)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = [(n, [n - 1, 2]) for n in range(count)]
    assert_rows_equal(run_top_k(spark, rows, rows, 5), brute_force_top_k(rows, rows, 5))


def test_quantize_rounds_down_and_returns_null_for_null_or_non_finite_values(spark):
    embeddings = [
        [0.5, -0.001, 1.0],
        [],
        None,
        [None],
        [math.nan],
        [1.0, -math.inf],
        [2.0**127],
    ]
    embeddings_df = spark.createDataFrame(
        enumerate(embeddings), "n int, embedding array<float>"
    )
    expected = [[128, -1, 256], [], *[None] * 4, [2**135]]
    assert_rows_equal(
        embeddings_df.select("n", quantize(F.col("embedding"))), enumerate(expected)
    )
