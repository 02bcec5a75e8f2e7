"""PageRank over the citation graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.operators.graph.iteration import follow_edges, traverse
from medweave.operators.graph.model import (
    get_edge_endpoints,
    reverse_edges,
    drop_self_loops,
)
from medweave.operators.skew import skew_join
from medweave.sources.scratch import materialize

DAMPING_FACTOR = 0.85
DEFAULT_ITERATIONS = 20


def _compute_teleport_scores(
    mass_by_hop: dict[int, float], iterations: int
) -> list[float]:
    """Return each iteration's per-node teleport score: the mass not propagated along an edge, split uniformly.

    ``mass_by_hop[k]`` is the total mass remaining after ``k`` hops when every node starts with a score of 1.
    """
    teleport_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            score * mass_by_hop.get(hops, 0.0)
            for hops, score in enumerate(reversed(teleport_scores), 1)
        )
        teleport_scores.append((1 - propagated_mass) / mass_by_hop.get(0, 1.0))
    return teleport_scores


def page_rank(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DAMPING_FACTOR,
) -> DataFrame:
    """Return PageRank as ``(node, score)`` after ``iterations``, with score flowing from a device to its predicates.

    The teleport mass and the score of dangling nodes (those without predicates) are distributed uniformly. By
    linearity, a final score is the sum over all iterations of that uniform score propagated for the remaining
    hops, so one unit per node is propagated once and weighted afterwards. The result matches power iteration,
    but nodes that no longer receive any mass leave the frontier, which most soon do in a citation graph.
    """
    edges = materialize(edges)
    reversed_edges = reverse_edges(drop_self_loops(edges))
    transition_weights = reversed_edges.groupBy("source").agg(
        (damping / F.count("*")).alias("part")
    )
    weighted_edges = materialize(
        skew_join(reversed_edges, transition_weights, "source")
    )

    def step(frontier: DataFrame) -> DataFrame:
        return (
            follow_edges(frontier, weighted_edges)
            .groupBy("node")
            .agg(F.sum(F.col("weight") * F.col("part")).alias("weight"))
        )

    contributions = traverse(
        get_edge_endpoints(edges).select("id", F.lit(1.0)).toDF("node", "weight"),
        step,
        iterations,
    )
    mass_by_hop = dict(
        contributions.groupBy("hops").sum("weight").collect()
    )  # Collects only one row per iteration.
    teleport_score = F.lit(_compute_teleport_scores(mass_by_hop, iterations))[
        iterations - F.col("hops")
    ]
    return contributions.groupBy("node").agg(
        F.sum(F.col("weight") * teleport_score).alias("score")
    )
