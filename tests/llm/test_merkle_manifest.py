"""Tests for Merkle manifests, using synthetic documents and modifications."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medweave.llm.merkle_manifest import (
    Manifest,
    audit_corpus,
    build_manifest,
    find_discrepancies,
    compute_root_from_proof,
    update_manifest,
    with_proofs,
)
from medweave.llm.merkle_tree import TOP_TREE_ID, find_proof_positions
from medweave.llm.queries import audit_report
from tests.llm.support import DOCUMENTS_SCHEMA, random_text, with_colliding_columns
from tests.support import assert_rows_equal, collect_sorted_rows


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_tree_levels(leaves):
    levels = [leaves]
    while len(level := levels[-1]) > 1:
        levels.append([digest(*level[n : n + 2]) for n in range(0, len(level), 2)])
    return levels


def climbed(levels, index, node_hash, siblings):
    for level in levels[:-1]:
        pair_start = index - index % 2
        left_sibling = level[pair_start:index]
        right_sibling = level[index + 1 : pair_start + 2]
        siblings += left_sibling + right_sibling
        index = index // 2
        node_hash = digest(*left_sibling, node_hash, *right_sibling)
    return node_hash


def brute_force_report(rows, transform):
    """Yield the expected audit report for a copy with ``transform`` applied to each row, using full in-memory trees."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(*row))
    )
    lang_groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [
        build_tree_levels([hash_leaf(*row) for row in lang_rows])
        for lang_rows in lang_groups
    ]
    top_tree = build_tree_levels([tree[-1][0] for tree in trees])
    for tree_index, (lang_rows, tree) in enumerate(zip(lang_groups, trees)):
        for leaf_index, row in enumerate(lang_rows):
            siblings, root = [], top_tree[-1][0]
            computed_root = climbed(
                top_tree,
                tree_index,
                climbed(tree, leaf_index, hash_leaf(*transform(row)), siblings),
                siblings,
            )
            yield row[0], hash_leaf(*row), tree[-1][0], root, digest(
                *siblings
            ), computed_root, computed_root == root


def make_corpus(sizes):
    langs = [
        lang
        for lang, size in zip([None, "", "zh", "é", "😀", "￮"], sizes)
        for _ in range(size)
    ]
    sources = [None, "web"]
    return [
        (n * 37 % 1_009 - 500, random_text(n, n % 4), lang, sources[n % 2], n or None)
        for n, lang in enumerate(langs)
    ]


def longer(row):
    return row if row[0] % 7 or row[4] is None else (*row[:4], row[4] + 1)


@pytest.mark.parametrize("sizes", [[1], [1, 2, 3, 16, 17, 90]])
def test_audit_report_matches_in_memory_reference(spark, sizes):
    rows = make_corpus(sizes)
    original_df, tampered_df = (
        with_colliding_columns(spark.createDataFrame(data, DOCUMENTS_SCHEMA))
        for data in (rows, list(map(longer, rows)))
    )
    assert_rows_equal(
        audit_report(original_df, tampered_df), brute_force_report(rows, longer)
    )


def test_saved_manifest_yields_valid_proofs_across_many_small_partitions(
    spark, like_a_cluster, tmp_path
):
    rows = make_corpus([5, 1, 33, 64, 2])
    build_manifest(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), levels_at_once=2
    ).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    expected = [row for row in brute_force_report(rows, tuple) if row[0] % 3]
    proofs_df = with_proofs(
        manifest.leaves.filter("doc_id % 3 != 0"), manifest, levels_at_once=2
    )
    actual = proofs_df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        compute_root_from_proof(F.col("leaf"), F.col("proof")),
    )
    assert_rows_equal(actual, [(*row[:4], manifest.root()) for row in expected])


@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(
            st.just(size), st.sets(st.integers(0, size - 1), min_size=1)
        )
    )
)
def test_proof_positions_are_a_minimal_cover_of_remaining_leaves(case):
    size, known_leaves = case
    proof_positions = list(
        find_proof_positions(
            [(0, 0, index) for index in known_leaves], {0: size, TOP_TREE_ID: 1}
        )
    )
    covered_leaves = [
        leaf
        for _, level, index in proof_positions
        for leaf in range(size)
        if leaf >> level == index
    ]
    assert sorted([*covered_leaves, *known_leaves]) == list(range(size))
    assert all(
        any(leaf >> level == index ^ 1 for leaf in known_leaves)
        for _, level, index in proof_positions
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None, None),
        (2, "", None, "", 0),
        (3, random_text(1, 200_000), "en", "-", 1),
    ]
    rows += [(None, "a", "en", "x", 1), *[(4, "twice", "en", "x", 5)] * 2]
    rows += [(5, "one", "en", "x", 3), (5, "other", "de", "x", 5)]
    manifest = build_manifest(
        with_colliding_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    )
    assert (
        manifest.leaves.count() == len(rows)
        and manifest.root() == next(brute_force_report(rows, tuple))[3]
    )
    tampered_rows = [(1, "", None, None, None), (3, f"{rows[2][1]}.", *rows[2][2:])]
    tampered_rows += [(5, "third", "en", "x", 5), (6, *rows[4][1:])]
    audited_df = audit_corpus(
        spark.createDataFrame(rows + tampered_rows, DOCUMENTS_SCHEMA), manifest
    )
    expected = [(row[0], row in rows, row[0] != 6) for row in rows + tampered_rows]
    assert_rows_equal(
        audited_df.select("doc_id", "verified", F.isnotnull("proof")), expected
    )


def test_missing_and_duplicated_rows_pass_audit_but_are_reported_as_discrepancies(
    spark,
):
    def make_docs(data):
        return with_colliding_columns(spark.createDataFrame(data, DOCUMENTS_SCHEMA))

    missing_row = (None, None, None, None, None)
    duplicated_row = (2, "", "en", "x", 0)
    deduplicated_row = (3, "a", "de", "x", 1)
    long_row = (4, random_text(1, 200_000), "en", "x", 1)
    manifest = build_manifest(
        make_docs(
            rows := [
                missing_row,
                duplicated_row,
                deduplicated_row,
                deduplicated_row,
                long_row,
            ]
        )
    )
    assert_rows_equal(find_discrepancies(make_docs(rows[::-1]), manifest), [])
    assert_rows_equal(
        audit_corpus(
            make_docs([duplicated_row, duplicated_row, deduplicated_row]), manifest
        ).select("verified"),
        [(True,)] * 3,
    )
    tampered_row = (4, f"{long_row[1]}.", *long_row[2:])
    counts_by_row = {
        missing_row: (1, 0),
        duplicated_row: (1, 2),
        deduplicated_row: (2, 1),
        long_row: (1, 0),
        tampered_row: (0, 1),
    }
    actual = find_discrepancies(
        make_docs([duplicated_row, duplicated_row, deduplicated_row, tampered_row]),
        manifest,
    )
    assert_rows_equal(
        actual,
        [(row[0], hash_leaf(*row), *counts) for row, counts in counts_by_row.items()],
    )
    assert find_discrepancies(make_docs([]), manifest).count() == len(set(rows))


def test_incremental_update_matches_full_rebuild(spark):
    def make_docs(data):
        return with_colliding_columns(spark.createDataFrame(data, DOCUMENTS_SCHEMA))

    unchanged_rows = make_corpus([3, 0, 9])
    duplicated_row = (1_002, "", "new", None, 0)
    deleted_rows = [(None, None, "gone", None, None), *[(1_000, "a", "zh", "x", 1)] * 2]
    upserted_rows = [
        (1_001, random_text(1, 200_000), None, "x", 1),
        duplicated_row,
        duplicated_row,
    ]
    old_manifest = build_manifest(
        make_docs([*unchanged_rows, *deleted_rows, (1_001, "b", "zh", "x", 1)])
    )
    new_manifest = update_manifest(
        old_manifest,
        make_docs(upserted_rows),
        make_docs([*deleted_rows, (1_003, None, None, None, None)]),
    )
    rows = unchanged_rows + upserted_rows
    actual = audit_corpus(make_docs(rows), new_manifest).select(
        "doc_id", "leaf", "subroot", "root", "verified"
    )
    assert_rows_equal(
        actual, [(*row[:4], True) for row in brute_force_report(rows, tuple)]
    )
    assert (
        update_manifest(old_manifest, make_docs([]), make_docs([])).root()
        == old_manifest.root()
        != new_manifest.root()
    )


def test_empty_input_returns_no_root_and_no_rows(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    manifest = build_manifest(empty_df)
    assert (
        manifest.root() is None
        and collect_sorted_rows(audit_corpus(empty_df, manifest)) == []
    )
    assert_rows_equal(find_discrepancies(empty_df, manifest), [])
