"""Transitive reduction of the citation graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.operators.graph.components import condense
from medweave.operators.graph.groups import join_node_attributes
from medweave.operators.graph.iteration import follow_edges, traverse
from medweave.operators.graph.model import EDGE_KEYS, reverse_edges
from medweave.operators.skew import skew_join
from medweave.sources.scratch import materialize


def _find_transitive_pairs(dag_edges: DataFrame, layers: DataFrame) -> DataFrame:
    """Find ``(source, target)`` pairs of a DAG that are connected by a path of two or more edges.

    The result includes every such pair that is also a direct edge, but may omit others. The search runs backwards
    from the parents of each node with multiple parents and stops at their minimum layer, which avoids computing
    the full transitive closure.
    """
    layered_edges = skew_join(
        dag_edges, layers.toDF("source", "layer"), "source", "left"
    ).fillna({"layer": 0})
    reversed_edges = materialize(reverse_edges(layered_edges))
    min_parent_layers = reversed_edges.groupBy("source").agg(
        F.min("layer").alias("top")
    )
    seeds = (
        skew_join(reversed_edges, min_parent_layers, "source")
        .filter("layer > top")
        .select("source", "top", "target")
    )

    def step(frontier: DataFrame) -> DataFrame:
        return (
            follow_edges(frontier, reversed_edges)
            .filter("layer >= top")
            .drop("layer")
            .distinct()
        )

    reached = traverse(seeds.toDF("origin", "top", "node"), step).filter("hops > 0")
    return reached.select("node", "origin").toDF(*EDGE_KEYS).distinct()


def backbone(edges: DataFrame) -> DataFrame:
    """Classify each edge by ``kind``. Dropping all ``implied`` edges preserves reachability.

    An edge is a ``loop`` if its endpoints are in the same strongly connected component, ``implied`` if they are also
    connected by a path through a third component, and ``backbone`` otherwise.
    """
    edges = materialize(edges)
    sccs, dag_edges, layers = condense(edges)
    group_cols = {
        f"{endpoint}_group": F.coalesce(f"{endpoint}_group", endpoint)
        for endpoint in EDGE_KEYS
    }
    grouped_edges = join_node_attributes(edges, sccs.drop("size"), "left").withColumns(
        group_cols
    )
    transitive_pairs = (
        _find_transitive_pairs(dag_edges, layers)
        .toDF(*group_cols)
        .withColumn("implied", F.lit(True))
    )
    kind = F.when(F.col("source_group") == F.col("target_group"), "loop").when(
        F.col("implied"), "implied"
    )
    flagged_edges = skew_join(grouped_edges, transitive_pairs, list(group_cols), "left")
    return flagged_edges.select(*EDGE_KEYS, kind.otherwise("backbone").alias("kind"))
