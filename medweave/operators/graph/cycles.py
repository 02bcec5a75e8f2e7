"""Citation cycle detection. A device cannot be its own ancestor, so each cycle indicates a data quality issue."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.operators.graph.components import find_cycle_edges
from medweave.operators.graph.groups import join_node_attributes
from medweave.operators.graph.iteration import follow_edges, traverse
from medweave.operators.graph.model import CHAIN_SEPARATOR, compute_degrees
from medweave.operators.skew import skew_join
from medweave.sources.scratch import materialize


def simple_cycles(edges: DataFrame, max_length: float = math.inf) -> DataFrame:
    """Return each simple directed cycle once, as the array ``cycle`` starting at its minimum id.

    A self-loop is a cycle of one node. Paths are extended only along edges that lie on some cycle, and only
    from a cycle's highest-degree node through lower-ranked ones. This finds each cycle once and avoids fan-out
    through hubs. The edges are read several times, so materialize them first if they are expensive to compute.
    """
    cycle_edges = find_cycle_edges(edges).drop("group")
    degree_rank = F.struct(F.col("predicates") + F.col("cited_by"), "node").alias(
        "rank"
    )
    ranked_edges = materialize(
        join_node_attributes(
            cycle_edges, compute_degrees(cycle_edges).select("node", degree_rank)
        )
    )
    is_closed = F.col("node") == F.col("path")[0]

    def extend_paths(frontier: DataFrame) -> DataFrame:
        open_paths = frontier.filter(~is_closed).withColumn(
            "path", F.array_append("path", F.col("node"))
        )
        can_visit = (F.col("target_rank") < F.col("start_rank")) & ~F.array_contains(
            "path", F.col("node")
        )
        return (
            follow_edges(open_paths, ranked_edges.drop("source_rank"))
            .filter(is_closed | can_visit)
            .drop("target_rank")
        )

    seeds = ranked_edges.filter("source_rank > target_rank").select(
        F.array("source").alias("path"),
        F.col("source_rank").alias("start_rank"),
        F.col("target").alias("node"),
    )
    closed_paths = traverse(
        seeds, extend_paths, max_length - 1, multiplies=True
    ).filter(is_closed)
    canonical_cycle = F.slice(
        F.concat("path", "path"),
        F.array_position("path", F.array_min("path")),
        F.size("path"),
    )
    self_loops = edges.filter("source = target").select(
        F.array("source").alias("cycle")
    )
    return self_loops.unionByName(closed_paths.select(canonical_cycle.alias("cycle")))


def explode_cycle_members(cycles: DataFrame) -> DataFrame:
    """Explode each cycle into ``(cycle, position, node)`` rows, with ``cycle`` formatted as a string."""
    cycle_label = F.array_join("cycle", CHAIN_SEPARATOR).alias("name")
    return cycles.select(cycle_label, F.posexplode("cycle")).toDF(
        "cycle", "position", "node"
    )


def join_cycle_out_edges(cycles: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per cycle member and outgoing edge ``target``, including edges that are not on the cycle."""
    return skew_join(
        explode_cycle_members(cycles),
        edges.select(F.col("source").alias("node"), "target"),
        "node",
    )


def build_cycle_report(cycles: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per cycle member, with its targets as a human-readable, comma-separated list.

    The list is built once per node, however many cycles the node is on. It grows with the node's out-degree, so use
    ``join_cycle_out_edges`` if a node on a cycle has more targets than fit in one value.
    """
    members = explode_cycle_members(cycles)
    out_edges = skew_join(
        edges,
        members.select(F.col("node").alias("source")).distinct(),
        "source",
        "left_semi",
    )
    targets = out_edges.groupBy(F.col("source").alias("node")).agg(
        F.array_join(F.sort_array(F.collect_list("target")), ",").alias("out_targets")
    )
    return skew_join(members, targets, "node")
