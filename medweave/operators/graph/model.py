"""The graph data model (node and edge tables) and functions to build and update it from citations."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.functions.json_text import json_to_text

NODE_KEYS = ["id"]
EDGE_KEYS = ["source", "target"]
CHAIN_SEPARATOR = ">"


class Graph(NamedTuple):
    """Distinct ``nodes(id)`` and distinct ``edges(source, target)``; self-loops are allowed.

    Both may have ``attributes``, a map from attribute name to JSON-encoded value, null if there are none.
    """

    nodes: DataFrame
    edges: DataFrame


def build_citation_edges(citations: DataFrame) -> DataFrame:
    """Return the distinct predicate-to-device edges, skipping citations where either id is null."""
    valid_citations = citations.filter("predicate IS NOT NULL AND device IS NOT NULL")
    return valid_citations.select("predicate", "device").toDF(*EDGE_KEYS).distinct()


def get_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct ``id`` values of all edge endpoints."""
    return edges.select(F.explode(F.array(*EDGE_KEYS)).alias("id")).distinct()


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops, which are common because a summary usually mentions its own device."""
    return edges.filter("source != target")


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``source`` and ``target``, so that citation edges point from device to predicate."""
    return edges.withColumns({"source": F.col("target"), "target": F.col("source")})


def build_graph(citations: DataFrame) -> Graph:
    """Build a graph from possibly duplicated citations. Every edge endpoint is a node, with or without a document."""
    edges = build_citation_edges(citations)
    return Graph(get_edge_endpoints(edges), edges)


def merge_attributes(df: DataFrame, keys: list[str], rank: Column) -> DataFrame:
    """Merge ``attributes`` into one map per key. On conflict, keep the value (``json``) with the lowest ``rank``."""
    exploded = df.select("*", F.explode_outer("attributes").alias("name", "json"))
    resolved = exploded.groupBy(*keys, "name").agg(F.min_by("json", rank).alias("json"))
    entries = F.sort_array(
        F.collect_list(F.when(F.isnotnull("name"), F.struct("name", "json")))
    )
    return resolved.groupBy(*keys).agg(
        F.when(F.count("name") > 0, F.map_from_entries(entries)).alias("attributes")
    )


def consolidate_graph(nodes: DataFrame, edges: DataFrame) -> Graph:
    """Build a graph by deduplicating nodes and edges and merging their ``attributes``.

    Every attribute is kept. Conflicts resolve to the smallest value by text order, with nulls last.
    """
    endpoints = edges.select(F.explode(F.array(*EDGE_KEYS)).alias("id"))
    text_value = json_to_text(F.col("json"))
    rank = F.struct(text_value.isNull(), text_value, "json")
    return Graph(
        merge_attributes(
            nodes.unionByName(endpoints, allowMissingColumns=True), NODE_KEYS, rank
        ),
        merge_attributes(edges, EDGE_KEYS, rank),
    )


def merge_graph(graph: Graph, citations: DataFrame) -> Graph:
    """Merge new citations into a graph, flagging added nodes and edges with ``is_new``. Nothing is removed."""

    def merge(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
        return (
            existing.withColumn("is_new", F.lit(False))
            .join(incoming, keys, "full")
            .fillna({"is_new": True})
        )

    incoming_graph = build_graph(citations)
    return Graph(
        merge(graph.nodes, incoming_graph.nodes, NODE_KEYS),
        merge(graph.edges, incoming_graph.edges, EDGE_KEYS),
    )


def union_nodes_and_edges(graph: Graph) -> DataFrame:
    """Union nodes and edges into one table, tagged by ``kind``. Node rows have the id in ``source`` and an empty target.

    If present, the ``attributes`` column is replaced by its ``note`` entry.
    """
    nodes = graph.nodes.withColumnRenamed("id", "source").withColumn(
        "target", F.lit("")
    )
    elements = graph.edges.select(F.lit("edge").alias("kind"), "*").unionByName(
        nodes.withColumn("kind", F.lit("node"))
    )
    note = json_to_text(F.col("attributes.note")).alias("note")
    return elements.select(
        *(note if name == "attributes" else name for name in elements.columns)
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each node's in-degree (``predicates``), out-degree (``cited_by``) and ``role``, excluding self-loops."""
    is_self_loop = F.col("source") == F.col("target")
    endpoints = edges.select(
        is_self_loop.alias("loop"),
        F.posexplode(F.array(*EDGE_KEYS)).alias("end", "node"),
    )
    degrees = endpoints.groupBy("node").agg(
        F.count_if(~F.col("loop") & (F.col("end") == 1)).alias("predicates"),
        F.count_if(~F.col("loop") & (F.col("end") == 0)).alias("cited_by"),
        F.bool_or("loop").alias("self_cited"),
    )
    has_predicates = F.col("predicates") > 0
    is_cited = F.col("cited_by") > 0
    role = (
        F.when(has_predicates & is_cited, "inner")
        .when(has_predicates, "leaf")
        .when(is_cited, "root")
        .otherwise("alone")
    )
    return degrees.withColumn("role", role)
