"""Helpers for ``(node, group)`` assignments, where each group is identified by one of its members."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.operators.graph.model import (
    EDGE_KEYS,
    get_edge_endpoints,
    drop_self_loops,
)
from medweave.operators.skew import skew_join
from medweave.sources.scratch import materialize


def init_singleton_groups(edges: DataFrame) -> DataFrame:
    """Assign each edge endpoint to its own group."""
    return get_edge_endpoints(edges).select("id", "id").toDF("node", "group")


def join_node_attributes(
    edges: DataFrame, node_attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``node_attributes(node, ...)`` to both edge endpoints, as ``source_<column>`` and ``target_<column>``."""
    for endpoint in EDGE_KEYS:
        column_names = [
            endpoint if name == "node" else f"{endpoint}_{name}"
            for name in node_attributes.columns
        ]
        edges = skew_join(edges, node_attributes.toDF(*column_names), endpoint, how)
    return edges


def contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the distinct edges between different groups. Unassigned nodes are treated as singleton groups."""
    endpoints = (
        F.coalesce(f"{endpoint}_group", endpoint).alias(endpoint)
        for endpoint in EDGE_KEYS
    )
    return drop_self_loops(
        join_node_attributes(edges, groups, "left").select(*endpoints)
    ).distinct()


def apply_merges(groups: DataFrame, merges: Iterable[DataFrame]) -> DataFrame:
    """Apply each old-to-new group mapping in ``merges``, in order. Unmapped groups are unchanged."""
    for mapping in merges:
        joined = skew_join(groups, mapping.toDF("group", "merged"), "group", "left")
        groups = joined.select("node", F.coalesce("merged", "group").alias("group"))
    return groups


def label_groups_by_min_node(groups: DataFrame) -> DataFrame:
    """Return ``(node, group, size)``, with each group relabelled by its minimum node id."""
    groups = materialize(groups)
    labels = groups.groupBy("group").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    return skew_join(groups, labels, "group").select(
        "node", F.col("name").alias("group"), "size"
    )
