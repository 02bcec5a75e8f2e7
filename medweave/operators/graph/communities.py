"""Community detection by greedy agglomerative modularity optimization.

Modularity (Newman and Girvan, 2004) discounts an edge by the degrees of its endpoints, so a widely cited
predicate does not pull its whole connected component into one community, as it does in label propagation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medweave.operators.graph.groups import (
    join_node_attributes,
    apply_merges,
    label_groups_by_min_node,
    init_singleton_groups,
)
from medweave.operators.graph.model import reverse_edges, drop_self_loops
from medweave.operators.skew import skew_join
from medweave.sources.scratch import materialize, materialize_counted, release

# Number of hash buckets for merge candidates with similar connection strength to their target.
_TURNS = 64


def _merge_priority(end: str) -> Column:
    return F.struct(
        F.col(f"{end}_volume").alias("volume"), F.xxhash64(end), F.col(end).alias("id")
    )


def _chosen_hosts(ties: DataFrame, total: int) -> DataFrame:
    """Choose the best merge target for each group that has an edge with higher than expected weight.

    Only neighbours with a higher merge priority are eligible. If there are none, the target columns are null.
    """
    volumes = ties.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("volume")
    )
    expected_weight = F.col("source_volume") * F.col("target_volume") / total
    residual = (F.col("weight") - expected_weight) / F.sqrt(expected_weight)
    candidates = join_node_attributes(ties, volumes).filter(
        (F.col("source") != F.col("target")) & (residual > 0)
    )
    candidate = F.struct(
        residual.alias("surprise"), "target", "weight", "source_volume", "target_volume"
    )
    best_candidate = F.max(
        F.when(_merge_priority("source") < _merge_priority("target"), candidate)
    )
    return (
        candidates.groupBy("source")
        .agg(best_candidate.alias("best"))
        .select("source", "best.*")
    )


def _select_merges(choices: DataFrame, total: int) -> DataFrame:
    """Select merges that can be applied simultaneously, each increasing modularity.

    Returns ``(node, group)``, mapping each group to its target if the merge is accepted and to itself otherwise.
    A group that is itself a merge target does not move in this pass. Each target's candidates are bucketed, most
    strongly connected first. A candidate is accepted if its modularity gain stays positive even when all candidates
    up to and including its bucket are merged. The first candidate is always accepted.
    """
    weight = F.col("weight")
    source_volume = F.col("source_volume")
    target_volume = F.col("target_volume")
    bucket = F.floor(8 * F.log2(source_volume / weight)) * _TURNS + F.pmod(
        F.xxhash64("source"), F.lit(_TURNS)
    )
    merge_targets = choices.select(
        F.col("target").alias("source"), F.lit(True).alias("is_host")
    ).distinct()
    candidates = choices.join(merge_targets, "source", "left").withColumn(
        "turn", F.when(F.isnull("is_host"), bucket)
    )
    cumulative_window = Window.partitionBy("target").orderBy("turn")
    cumulative_volumes = (
        candidates.filter("turn IS NOT NULL")
        .groupBy("target", "turn")
        .agg(
            F.sum(F.sum(source_volume)).over(cumulative_window).alias("queue"),
            F.first(F.min("source")).over(cumulative_window).alias("first"),
        )
    )
    has_guaranteed_gain = (
        weight
        > source_volume * (target_volume + F.col("queue") - source_volume) / total
    )
    is_accepted = has_guaranteed_gain | (F.col("source") == F.col("first"))
    group = F.when(is_accepted, F.col("target")).otherwise(F.col("source"))
    return (
        skew_join(candidates, cumulative_volumes, ["target", "turn"], "left")
        .select("source", group)
        .toDF("node", "group")
    )


def _contract_weighted_edges(ties: DataFrame, assignments: DataFrame) -> DataFrame:
    """Sum the edge weights between the groups in ``assignments``, pruning groups that do not appear in it.

    A pruned group has no modularity gain with any neighbour, nor with any union of them, since gains are additive.
    An edge to it becomes a self-loop on the other endpoint, which preserves that endpoint's volume.
    """
    active_edges = join_node_attributes(ties, assignments, "left").filter(
        "source_group IS NOT NULL"
    )
    endpoints = F.col("source_group").alias("source"), F.coalesce(
        "target_group", "source_group"
    ).alias("target")
    return active_edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return ``(node, community, community_size)`` for every node, labelling each community by its minimum id.

    Edge direction is ignored. Each pass merges groups and contracts the graph, until no merge would increase
    modularity. Converged communities are pruned, so later passes process only the active groups. Every community
    is connected, and the result is deterministic.
    """
    edges = materialize(edges)
    non_loop_edges = drop_self_loops(edges)
    weighted_edges, total_weight = materialize_counted(
        non_loop_edges.unionByName(reverse_edges(non_loop_edges))
        .distinct()
        .withColumn("weight", F.lit(1.0))
    )
    merge_levels = []
    while total_weight:
        candidates, candidate_count = materialize_counted(
            _chosen_hosts(weighted_edges, total_weight)
        )
        if not candidate_count:
            break
        assignments = materialize(_select_merges(candidates, total_weight))
        merge_levels.append(assignments.filter("node != group"))
        contracted_edges = materialize(
            _contract_weighted_edges(weighted_edges, assignments)
        )
        release(candidates, weighted_edges)
        weighted_edges = contracted_edges
    return label_groups_by_min_node(
        apply_merges(init_singleton_groups(edges), merge_levels)
    ).toDF("node", "community", "community_size")
