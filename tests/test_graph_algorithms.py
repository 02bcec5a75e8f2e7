"""Tests for graph algorithms on topologies missing from the sample tables: long chains, hubs and overlapping cycles."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import pytest

from medweave.operators.graph import ancestry, components, cycles, iteration
from medweave.operators.graph import communities as merging
from medweave.operators.graph.backbone import backbone
from medweave.operators.graph.communities import detect_communities
from medweave.operators.graph.overlap import find_overlapping_pairs
from medweave.plans.lineage import approx_descendant_counts, lineage_communities
from tests.brute_force import compute_reachability
from tests.support import (
    assert_rows_equal,
    make_edges_df,
    collect_sorted_rows,
    sample_dir,
    read_sample_rows,
)


def chain(length: int, prefix: str = "n") -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{n:04d}" for n in range(length + 1)))


def get_citation_pairs(citations: list[dict]) -> set[tuple[str, str]]:
    return {
        pair
        for row in citations
        if None not in (pair := (row["predicate"], row["device"]))
    }


def symmetrize_pairs(pairs) -> set[tuple[str, str]]:
    return {pair for a, b in pairs for pair in ((a, b), (b, a))}


def test_finds_cycles_and_their_outgoing_edges(spark):
    edges = make_edges_df(spark, map(tuple, ["11", "12", "21", "23", "31", "34"]))
    cycles_df = cycles.simple_cycles(edges)
    assert_rows_equal(cycles_df, [(["1"],), (["1", "2"],), (["1", "2", "3"],)])
    assert collect_sorted_rows(
        cycles.join_cycle_out_edges(cycles_df, edges).filter("node = '3'")
    ) == [
        ("1>2>3", 2, "3", "1"),
        ("1>2>3", 2, "3", "4"),
    ]


@pytest.mark.parametrize("max_length", [math.inf, 3])
def test_finds_each_cycle_of_complete_graph_once(spark, max_length):
    paths = (
        path
        for size in range(2, min(max_length, 5) + 1)
        for path in permutations("abcde", size)
    )
    cycles_df = cycles.simple_cycles(
        make_edges_df(spark, permutations("abcde", 2)), max_length
    )
    assert_rows_equal(
        cycles_df, [(list(path),) for path in paths if path[0] == min(path)]
    )


def test_cycle_search_prunes_exponentially_many_paths_between_cycles(spark):
    ladder = [(f"{a}{n}", f"{b}{n + 1}") for n in range(40) for a in "lr" for b in "lr"]
    cycle_edges = [("l0", "r0"), ("r0", "l0"), ("l40", "r40"), ("r40", "l40")]
    assert_rows_equal(
        cycles.simple_cycles(make_edges_df(spark, ladder + cycle_edges)),
        [(["l0", "r0"],), (["l40", "r40"],)],
    )


@pytest.mark.parametrize("log_size", [4, components.REACHABILITY_SKETCH_LG_K])
def test_finds_cycle_edges_in_random_graph(spark, log_size):
    rng = random.Random(5)
    pairs = {
        (f"n{n}", f"n{n + rng.choice([-2, -1, 1, 2, 3])}")
        for n in range(40)
        for _ in range(2)
    }
    reachable = compute_reachability(pairs)
    actual = collect_sorted_rows(
        components.find_cycle_edges(make_edges_df(spark, pairs), log_size)
    )
    assert [(a, b) for a, b, _ in actual] == sorted(
        (a, b) for a, b in pairs if a in reachable[b]
    )
    assert all(
        (scc_a == scc_b) == (reachable[a] == reachable[b])
        for (a, _, scc_a), (b, _, scc_b) in combinations(actual, 2)
    )


def test_finds_small_sccs_between_large_sccs_that_saturate_sketches(spark):
    large_sccs = symmetrize_pairs(
        (hub, f"{hub}{n}") for hub in "ab" for n in range(300)
    )
    small_sccs = symmetrize_pairs((f"x{n}", f"y{n}") for n in range(5))
    cross_edges = [
        edge for n in range(5) for edge in pairwise(["a", f"x{n}", f"z{n}", "b"])
    ]
    actual = components.find_cycle_edges(
        make_edges_df(spark, [*large_sccs, *small_sccs, *cross_edges]), log_size=4
    )
    assert (
        collect_sorted_rows(actual, "source", "target")
        == sorted(large_sccs | small_sccs)
        and len(set(collect_sorted_rows(actual, "group"))) == 7
    )


def test_finds_ancestors_in_long_cycle(spark):
    ring = chain(69) + [("n0069", "n0000")]
    expected = [
        (f"n{(n + hops) % 70:04d}", f"n{n:04d}", hops)
        for n in range(70)
        for hops in range(1, 70)
    ]
    assert_rows_equal(ancestry.find_ancestors(make_edges_df(spark, ring)), expected)


def test_each_iteration_materializes_only_updated_rows(spark, monkeypatch):
    def spy_materialize_counted(*args):
        result = original_materialize_counted(*args)
        row_counts.append(result[0].count())
        return result

    original_materialize_counted = iteration.materialize_counted
    row_counts = []
    monkeypatch.setattr(iteration, "materialize_counted", spy_materialize_counted)
    edges = make_edges_df(spark, chain(8) + [("n0000", f"leaf{n}") for n in range(100)])
    assert (
        ancestry.compute_exposure(
            edges, spark.createDataFrame([("n0000",)], "device string")
        ).count()
        == 108
    )
    assert row_counts == [103, 3, 2]


def test_backbone_excludes_only_edges_implied_by_path_through_another_scc(spark):
    edge_kinds = dict.fromkeys(
        [*chain(9), ("x", "z"), ("y", "z"), ("z", "w")], "backbone"
    )
    edge_kinds |= dict.fromkeys(
        [("n0000", "n0009"), ("n0002", "n0004"), ("y", "w")], "implied"
    )
    edge_kinds |= dict.fromkeys([("x", "y"), ("y", "x"), ("z", "z")], "loop")
    assert_rows_equal(
        backbone(make_edges_df(spark, edge_kinds)),
        [(*edge, kind) for edge, kind in edge_kinds.items()],
    )


def test_finds_connected_components_of_long_chains(spark):
    actual = components.find_connected_components(
        make_edges_df(spark, chain(1500, "a") + chain(2, "b") + [("c", "c")])
    )
    assert Counter(collect_sorted_rows(actual, "family", "family_size")) == {
        ("a0000", 1501): 1501,
        ("b0000", 3): 3,
        ("c", 1): 1,
    }


def test_overlapping_pairs_avoid_join_explosion_on_hub(spark):
    # A self-join on the hub predicate would produce five billion device pairs.
    hub_citations = spark.range(100_000).selectExpr(
        "concat('d', id) AS device", "'hub' AS predicate"
    )
    other_citations = spark.createDataFrame(
        [("d1", "p"), ("d2", "p"), ("d2", "q"), ("x", "p")], hub_citations.schema
    )
    assert_rows_equal(
        find_overlapping_pairs(
            hub_citations.union(other_citations), "device", "predicate"
        ),
        [("d1", "d2", 2, 2 / 3)],
    )


def test_descendant_counts_are_exact_below_sketch_capacity(spark, odd_dir, odd_rows):
    pairs = get_citation_pairs(odd_rows["citations"])
    out_degrees = Counter(source for source, target in pairs if source != target)
    expected = [
        (node, out_degrees[node], len(reachable) - 1)
        for node, reachable in compute_reachability(pairs).items()
    ]
    assert_rows_equal(approx_descendant_counts(spark, odd_dir), expected)


def test_saturated_sketches_converge_on_cycle_within_tolerance(spark):
    leaf_edges = [(f"mid{n % 3}", f"leaf{n // 2}") for n in range(24_000)]
    root_edges = [("a", "b"), ("b", "a"), ("b", "mid0"), ("b", "mid1"), ("a", "mid2")]
    estimates = dict(
        collect_sorted_rows(
            ancestry.estimate_descendants(
                make_edges_df(spark, leaf_edges + root_edges)
            ),
            "node",
            "descendants",
        )
    )
    assert estimates["a"] == estimates["b"] == pytest.approx(12_004, rel=0.1)
    assert (
        estimates["mid0"] == pytest.approx(8_000, rel=0.1) and estimates["leaf7"] == 0
    )


def test_cliques_connected_by_hub_remain_separate_communities(spark):
    cliques = [[f"{clique}{n}" for n in range(6)] for clique in "abcdefgh"]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    pairs += [("hub", node) for clique in cliques for node in clique[:2]]
    actual = detect_communities(make_edges_df(spark, pairs)).filter("node != 'hub'")
    assert collect_sorted_rows(actual, "node", "community") == [
        (node, clique[0]) for clique in cliques for node in clique
    ]


def test_converged_communities_are_excluded_from_later_iterations(spark, monkeypatch):
    def spy_chosen_hosts(community_edges, total):
        edge_counts.append(community_edges.count())
        return original_chosen_hosts(community_edges, total)

    original_chosen_hosts = merging._chosen_hosts
    edge_counts = []
    monkeypatch.setattr(merging, "_chosen_hosts", spy_chosen_hosts)
    isolated_edges = [(f"a{n}", f"b{n}") for n in range(500)]
    path_edges = [(f"c{n}", f"c{n + 1}") for n in range(15)]
    actual = detect_communities(make_edges_df(spark, isolated_edges + path_edges))
    assert Counter(collect_sorted_rows(actual, "community_size")) == {
        (2,): 1_000,
        (16,): 16,
    }
    assert edge_counts[0] == 1_030 and max(edge_counts[2:]) < 30


def test_single_clique_forms_one_community(spark):
    assert (
        collect_sorted_rows(
            detect_communities(make_edges_df(spark, combinations("abcdefgh", 2))),
            "community",
        )
        == [("a",)] * 8
    )


def test_communities_on_edge_case_data_are_connected_and_cover_every_node(
    spark, odd_dir, odd_rows
):
    pairs = get_citation_pairs(odd_rows["citations"])
    actual = collect_sorted_rows(lineage_communities(spark, odd_dir))
    community = {node: name for node, name, _ in actual}
    internal_edges = [
        (a, b if community[a] == community[b] else a)
        for a, b in symmetrize_pairs(pairs)
    ]
    assert actual == sorted(
        (node, min(members), len(members))
        for node, members in compute_reachability(internal_edges).items()
    )


def test_communities_split_giant_component_of_sample_data(spark):
    edges = {
        (a, b)
        for a, b in symmetrize_pairs(
            get_citation_pairs(read_sample_rows("sf0.01", "citations"))
        )
        if a != b
    }
    community = dict(
        collect_sorted_rows(
            lineage_communities(spark, sample_dir("sf0.01")), "node", "community"
        )
    )
    volumes = Counter(community[a] for a, _ in edges).values()
    internal_edge_count = sum(community[a] == community[b] for a, b in edges)
    assert (
        internal_edge_count / len(edges)
        - sum((volume / len(edges)) ** 2 for volume in volumes)
        > 0.85
    )
    assert (
        max(Counter(community.values()).values())
        < max(map(len, compute_reachability(edges).values())) / 2
    )
