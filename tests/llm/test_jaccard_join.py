import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from medweave.llm import jaccard_join
from medweave.llm.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_sets,
)
from medweave.llm.queries import near_duplicates
from medweave.llm.queries_sql import NEAR_DUPLICATES
from medweave.llm.set_skipping import BlockIndex, OverlapCache, TokenSet
from tests.llm.support import (
    documents,
    apply_random_edits,
    reference_connected_components,
    random_text,
    with_colliding_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    sample_dir,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(sets, threshold):
    for left_id, right_id in combinations(sorted(sets), 2):
        overlap = len(sets[left_id] & sets[right_id])
        union_size = len(sets[left_id] | sets[right_id])
        if overlap and Fraction(overlap, union_size) >= Fraction(str(threshold)):
            yield left_id, right_id, overlap, overlap / union_size


@pytest.fixture(scope="module")
def tangle():
    """Near-duplicate groups with and without their original, a chain of edits, a shared prefix and very short texts."""
    rng = random.Random(8)
    texts = [random_text(1, 120)] * 3
    texts += [
        apply_random_edits(random_text(seed, 120), n + 100 * seed, n % 5 + 1)
        for seed in (1, 2)
        for n in range(50)
    ]
    for n in range(40):
        texts.append(apply_random_edits(texts[-1], 1_000 + n, 1))
    texts += [f"{random_text(3, 60)} {random_text(2_000 + n, n)}" for n in range(30)]
    texts += [" ".join(rng.choices("abcdefg", k=rng.randrange(12))) for _ in range(120)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_data_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        near_duplicates(spark, data_dir),
        NEAR_DUPLICATES,
        data_dir,
        tables=["documents"],
    )


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_groups_match_brute_force_with_small_tiles(spark, tangle, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in tangle}
    component_ids = reference_connected_components(
        sets, (pair[:2] for pair in brute_force_similar_pairs(sets, threshold))
    )
    groups = group_near_duplicates(
        documents(spark, tangle), width, threshold, tile_tokens=5_000
    ).drop("key")
    assert_rows_equal(
        groups,
        [(n, len(sets[n]), component_ids[n], component_ids[n] == n) for n in sets],
    )


@pytest.mark.parametrize("width, threshold", [(1, 0.6), (3, 0.9)])
def test_join_returns_each_similar_class_pair_once(spark, tangle, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in tangle}
    class_ids = {
        n: min(m for m in sets if sets[m] == sets[n]) if sets[n] else n for n in sets
    }
    members, pairs = find_similar_sets(
        documents(spark, tangle), width, threshold, tile_tokens=9_000
    )
    assert_rows_equal(members, [(n, len(sets[n]), class_ids[n]) for n in sets])
    assert_rows_equal(
        pairs,
        brute_force_similar_pairs({n: sets[n] for n in class_ids.values()}, threshold),
    )


def test_handles_edge_cases_and_threshold_boundary(spark):
    base_text = random_text(1, 12)
    other_text = random_text(2, 11)
    long_text = random_text(3, 60_000)
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Two\tWords", 1, 4),
        (5, "two words", 1, 4),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, base_text, 10, 8),
        (9, base_text.rsplit(" ", 1)[0], 9, 8),
        (9, base_text.rsplit(" ", 1)[0], 9, 8),
        (None, base_text, 10, 8),
        (None, "alone", 1, None),
        (10, other_text, 9, 10),
        (11, other_text.rsplit(" ", 1)[0], 8, 11),
        (11, long_text, 59_998, 11),
        (12, "new " + long_text, 59_999, 11),
    ]
    docs = with_colliding_columns(documents(spark, [case[:2] for case in cases]))
    groups = group_near_duplicates(docs, 3, 0.9).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows_equal(groups, [(doc_id, *expected) for doc_id, _, *expected in cases])


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 200)
    edited_text = apply_random_edits(random_text(1, 200), 1, 2)
    docs = with_colliding_columns(
        documents(
            spark, [(3, text), (2, edited_text), (2, edited_text), (4, None), (5, "")]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_sorted_rows(
        deduplicated, "doc_id"
    ) == [(2,), (4,), (5,)]


def test_large_near_duplicate_group_avoids_skew_and_has_linear_cost(spark, monkeypatch):
    def spy_join_tiles(tile_assignments, *args):
        tile_sizes.extend(
            count for _, count in tile_assignments.groupBy("tile").count().collect()
        )
        return original_join_tiles(tile_assignments, *args)

    original_join_tiles = jaccard_join._join_tiles
    tile_sizes = []
    text = random_text(1, 200)
    monkeypatch.setattr(jaccard_join, "_join_tiles", spy_join_tiles)
    docs = documents(
        spark, [(n, apply_random_edits(text, n, n % 3)) for n in range(3_000)]
    )
    assert (
        group_near_duplicates(docs, tile_tokens=60_000)
        .agg(F.max("component_id"))
        .first()[0]
        == 0
    )
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 3_000


def test_block_index_prunes_by_size_and_position():
    def make_token_set(set_id, size, position):
        return TokenSet(set_id, set_id, frozenset(range(size)), [(position, 0)])

    index = BlockIndex(
        [
            make_token_set(1, 100, 0),
            make_token_set(2, 100, 6),
            make_token_set(3, 89, 0),
            make_token_set(4, 95, 2),
            make_token_set(5, 101, 0),
        ],
        Fraction(9, 10),
    )
    assert [
        [
            candidate.set_id
            for candidate in index.candidates(make_token_set(9, 100, pos))
        ]
        for pos in (0, 7, 8)
    ] == [[1, 4], [4], []]


def test_overlap_cache_derives_overlaps_from_similar_set():
    sets = [
        TokenSet(n, n, frozenset(range(100)) - {n} | {-n}, []) for n in range(1, 31)
    ]
    cache = OverlapCache()
    for i, probe in enumerate(sets):
        assert all(
            cache.between(probe, other) == len(probe.tokens & other.tokens)
            for other in sets[:i]
        )
    assert cache.full_intersections == len(sets) - 1


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
