import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from medweave.llm.mixing import apply_mix, pivot, plan_mix, assign_cyclic_weights
from medweave.llm.queries import source_mix
from tests.llm.support import documents, with_colliding_columns, split_words
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    sample_dir,
    read_sample_rows,
)


def compute_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, budget = {}, 1.5 * sum(sizes.values())
    while over_cap := [
        s
        for s, weight in uncapped_weights.items()
        if budget * weight / sum(uncapped_weights.values()) > 2 * sizes[s]
    ]:
        for source in over_cap:
            targets[source] = 2.0 * sizes[source]
            budget -= targets[source]
            del uncapped_weights[source]
    return targets | {
        source: budget * weight / sum(uncapped_weights.values())
        for source, weight in uncapped_weights.items()
    }


def assert_valid_plan(plan, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_source_targets(sizes)
    expected = [
        (doc_id, source, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_rows_equal(
        plan.select("doc_id", "source", "size", "source_size", "target"), expected
    )
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        epochs = row.target / row.source_size if row.size else 0
        assert (
            row.copies in (math.floor(epochs), math.ceil(epochs))
            and row.taken == row.copies * row.size
        )
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(6)
    sources = ["hot"] * 12 + [
        None,
        "",
        "B",
        "a",
        "é",
        "\uffff",
        "😀",
        *(f"s{n}" for n in range(12)),
    ]
    rows = [(n, "w\t" * rng.randint(1, 60), rng.choice(sources)) for n in range(500)]
    rows += [
        (500, None, "hot"),
        (501, " \n", "a"),
        (502, "", "empty"),
        (None, "no\xa0id", None),
    ]
    return rows + [(503, "w " * 99_999, "z")] + [rows[0]] * 40


def test_plan_meets_targets_on_sample_data(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows("sf0.01", "documents")
    ]
    assert_valid_plan(source_mix(spark, sample_dir("sf0.01")), rows)


def test_plan_with_small_fan_in_meets_targets_regardless_of_partitioning(
    spark, like_a_cluster, odd_rows
):
    rows = [row for row in odd_rows if row[2] != "z"]
    docs = with_colliding_columns(documents(spark, rows))
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights, fan_in=6)
    assert_valid_plan(plan, rows)
    assert collect_sorted_rows(
        plan_mix(documents(spark, rows[::-1]).repartition(5), weights, fan_in=6)
    ) == collect_sorted_rows(plan)
    assert collect_sorted_rows(plan_mix(docs, weights, seed=1)) != collect_sorted_rows(
        plan
    )


def test_apply_mix_replicates_rows_as_planned(spark, odd_rows):
    docs = with_colliding_columns(documents(spark, odd_rows))
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert_valid_plan(plan, odd_rows)
    expected = [
        (row.doc_id, "extra") for row in plan.collect() for _ in range(row.copies)
    ]
    for mixed_df in apply_mix(docs, plan), apply_mix(docs, plan, copies_at_once=3):
        assert mixed_df.columns == docs.columns
        assert_rows_equal(mixed_df.select("doc_id", "copies"), expected)


def test_small_documents_offset_rounding_error_from_large_documents(spark):
    rng = random.Random(3)
    sizes_by_source = {
        f"s{n}": [5_000, 300 * n, *(rng.randint(5, 200) for _ in range(50))]
        for n in range(9)
    }
    rows = [
        (n, "w " * size, source)
        for source, sizes in sizes_by_source.items()
        for n, size in enumerate(sizes)
    ]
    docs = documents(spark, rows)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert_valid_plan(plan, rows)
    for _, target, sampled_size in (
        plan.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.01)


def test_pivotal_sampling_preserves_total_and_expected_values():
    sizes = [1, 5, 20, 7, 7]
    probabilities = np.array([0.5, 0.1, 0.3, 0.9, 0.6])
    rng = np.random.default_rng(0)
    outcomes = []
    for _ in range(20_000):
        masses = (probabilities * sizes).tolist()
        fractional_index = pivot(masses, sizes, range(5), rng.random(5).tolist())
        assert all(
            masses[n] in (0, sizes[n]) for n in range(5) if n != fractional_index
        )
        outcomes.append(masses)
    assert np.allclose(np.sum(outcomes, axis=1), probabilities @ sizes)
    assert np.allclose(np.mean(outcomes, axis=0) / sizes, probabilities, atol=0.015)


def test_unweighted_sources_get_zero_copies_and_others_are_capped(spark):
    docs = documents(
        spark, [(1, "a b", "wanted"), (2, "a b c d", "unlisted"), (3, "a", "nulled")]
    )
    weights = spark.createDataFrame(
        [("wanted", 1.0), ("nulled", None)], "source string, weight double"
    )
    assert collect_sorted_rows(
        plan_mix(docs, weights), "doc_id", "target", "copies"
    ) == [(1, 4.0, 2), (2, 0.0, 0), (3, 0.0, 0)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, (1,)))).collect()
        == []
    )
