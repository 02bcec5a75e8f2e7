"""Connected components (device families) and strongly connected components (SCCs)."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.functions.text import sha256
from medweave.operators.graph.ancestry import build_reachability_sketches
from medweave.operators.graph.groups import (
    join_node_attributes,
    contract_edges,
    apply_merges,
    label_groups_by_min_node,
    init_singleton_groups,
)
from medweave.operators.graph.iteration import HOPS_PER_PASS, follow_edges, traverse
from medweave.operators.graph.model import (
    EDGE_KEYS,
    compute_degrees,
    reverse_edges,
    drop_self_loops,
)
from medweave.operators.skew import skew_join, tagged_union, union_all
from medweave.sources.scratch import materialize, materialize_counted, release

# A node's ancestor and descendant sketches each keep at most 2**8 hashes.
REACHABILITY_SKETCH_LG_K = 8


class Condensation(NamedTuple):
    """The DAG obtained by contracting each strongly connected component to a single node."""

    loops: DataFrame  # (node, group, size) for SCCs of two or more nodes, labelled by their minimum id
    hierarchy: DataFrame  # the distinct edges between different SCCs
    layers: DataFrame  # (group, layer): length of the longest path to each SCC that has an incoming edge


def _random_rank(node_col: str, salt: int) -> Column:
    """Return a pseudorandom sort key. Ids increase along citation chains, the worst case for min-label propagation."""
    return F.struct(
        F.xxhash64(node_col, F.lit(salt)).alias("rank"), F.col(node_col).alias("id")
    )


def _replace_checkpoint(
    previous_edges: DataFrame, next_edges: DataFrame
) -> tuple[DataFrame, int]:
    """Materialize and count the edges for the next pass, then release the previous checkpoint."""
    checkpoint_and_count = materialize_counted(next_edges)
    release(previous_edges)
    return checkpoint_and_count


def _group_by_local_minimum(edges: DataFrame, salt: int) -> DataFrame:
    """Label each node with the node of lowest random rank within ``HOPS_PER_PASS + 1`` undirected hops."""
    self_loops = edges.select(
        F.explode(F.array(*EDGE_KEYS)).alias("source")
    ).withColumn("target", F.col("source"))
    adjacency = union_all([edges, reverse_edges(edges), self_loops.distinct()])
    min_ranks = adjacency.groupBy(F.col("target").alias("node")).agg(
        F.min(_random_rank("source", salt)).alias("first")
    )
    for _ in range(HOPS_PER_PASS):
        min_ranks = (
            follow_edges(min_ranks, adjacency)
            .groupBy("node")
            .agg(F.min("first").alias("first"))
        )
    return min_ranks.select("node", F.col("first.id").alias("group"))


def find_connected_components(
    edges: DataFrame, previous_components: DataFrame | None = None
) -> DataFrame:
    """Return weakly connected components as ``(node, family, family_size)``, labelled by their minimum id.

    Each pass groups nearby nodes and contracts the graph to those groups. That shrinks it by a constant
    factor, so even a long chain takes only logarithmically many passes.

    For an incremental update, pass ``previous_components`` and only the newly added ``edges``. Each existing
    component is then treated as one node, and the old edges are not read.
    """
    assignments = init_singleton_groups(edges)
    active_edges = drop_self_loops(edges)
    if previous_components is not None:
        existing = previous_components.select("node", F.col("family").alias("group"))
        assignments = existing.unionByName(
            assignments.join(existing, "node", "left_anti")
        )
        active_edges = contract_edges(active_edges, existing)
    merge_levels = []
    active_edges, edge_count = materialize_counted(active_edges)
    while edge_count:
        merge_levels.append(
            materialize(_group_by_local_minimum(active_edges, salt=len(merge_levels)))
        )
        active_edges, edge_count = _replace_checkpoint(
            active_edges, contract_edges(active_edges, merge_levels[-1])
        )
    return label_groups_by_min_node(apply_merges(assignments, merge_levels)).toDF(
        "node", "family", "family_size"
    )


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges incident to a node with zero in-degree or zero out-degree."""
    inner_nodes = compute_degrees(edges).filter("role = 'inner'").select("node")
    return join_node_attributes(edges, inner_nodes, "left_semi")


def _relatives(edges: DataFrame, log_size: int, salt: int) -> DataFrame:
    """Hash each node's ancestor and descendant sketches into ``kin``, and their intersection into ``group``.

    Both sets include the node itself, so the intersection is a sample of its strongly connected component.
    ``group`` therefore identifies that component, and is null if the intersection retains none of its members.
    """
    sketches = build_reachability_sketches(
        tagged_union({True: edges, False: reverse_edges(edges)}, "down"),
        log_size,
        salt,
        ["down"],
    )
    ancestors, descendants = (
        F.max(F.when(F.col("down") == is_forward, F.col("sketch")))
        for is_forward in (True, False)
    )
    intersection = F.theta_intersection(ancestors, descendants)
    return sketches.groupBy("node").agg(
        sha256(F.concat(ancestors, descendants)).alias("kin"),
        F.when(F.theta_sketch_estimate(intersection) > 0, sha256(intersection)).alias(
            "group"
        ),
    )


def find_cycle_edges(
    edges: DataFrame, log_size: int = REACHABILITY_SKETCH_LG_K
) -> DataFrame:
    """Return ``(source, target, group)`` for the edges that lie on a cycle, excluding self-loops.

    ``group`` identifies the edge's strongly connected component. Most citations point back in time, so sources and
    sinks are trimmed first, for as long as each pass removes at least a third of the edges. ``_relatives`` then
    computes a reachability hash per node. All members of a component share that hash, so edges whose endpoints
    differ are dropped. A component that is small relative to its ancestor or descendant set may remain unlabelled;
    it is retried on the remaining edges.
    """
    previous_count, (active_edges, edge_count) = math.inf, materialize_counted(
        _trim_sources_and_sinks(drop_self_loops(edges))
    )
    while 0 < 3 * edge_count <= 2 * previous_count:
        previous_count, (active_edges, edge_count) = edge_count, _replace_checkpoint(
            active_edges, _trim_sources_and_sinks(active_edges)
        )
    results, is_unlabelled = [], F.isnull("group")
    while edge_count or not results:
        matching_edges = join_node_attributes(
            active_edges, _relatives(active_edges, log_size, salt=len(results))
        ).filter("source_kin = target_kin")
        labelled_edges = matching_edges.select(
            *EDGE_KEYS, F.coalesce("source_group", "target_group").alias("group")
        )
        checkpoint, edge_count = materialize_counted(labelled_edges, is_unlabelled)
        results.append(checkpoint.filter(~is_unlabelled))
        active_edges = checkpoint.filter(is_unlabelled).drop("group")
    return union_all(results)


def condense(edges: DataFrame) -> Condensation:
    """Compute the SCCs, condensation DAG and topological layers. ``edges`` should already be materialized."""
    cycle_nodes = (
        find_cycle_edges(edges)
        .select(F.col("source").alias("node"), "group")
        .distinct()
    )
    sccs = materialize(label_groups_by_min_node(cycle_nodes))
    dag_edges = materialize(contract_edges(edges, sccs.drop("size")))
    seeds = dag_edges.select(F.col("target").alias("node")).distinct()
    reached = traverse(
        seeds, lambda frontier: follow_edges(frontier, dag_edges).distinct()
    )
    layers = reached.groupBy(F.col("node").alias("group")).agg(
        (F.max("hops") + 1).alias("layer")
    )
    return Condensation(sccs, dag_edges, layers)


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's strongly connected component and that component's ``layer`` in the condensation DAG.

    The layer is the length of the longest path that ends at the component.
    """
    edges = materialize(edges)
    sccs, _, layers = condense(edges)
    nodes = (
        compute_degrees(edges)
        .join(sccs, "node", "left")
        .select(
            "node",
            F.coalesce("group", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (F.col("group").isNotNull() | F.col("self_cited")).alias("cyclic"),
        )
    )
    return skew_join(
        nodes, layers.toDF("group_id", "layer"), "group_id", "left"
    ).fillna({"layer": 0})
