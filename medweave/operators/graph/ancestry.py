"""Ancestor and descendant queries on the device graph. Paths may have any length and may contain cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medweave.operators.graph.iteration import (
    FRESH,
    KNOWN,
    PASSED_ON,
    follow_edges,
    propagate_until_converged,
    traverse,
)
from medweave.operators.graph.model import (
    CHAIN_SEPARATOR,
    EDGE_KEYS,
    compute_degrees,
    get_edge_endpoints,
    reverse_edges,
    drop_self_loops,
)
from medweave.operators.skew import skew_join, union_all
from medweave.sources.scratch import materialize

# A sketch keeps up to 2**11 hashes: exact below that, with a standard error of about 2% above.
SKETCH_LG_K = 11


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as ``(device, ancestor, hops)``, with shortest-path hops and no self-pairs.

    Uses path doubling: each pass extends the paths of exactly the current maximum length by all known paths.
    Only the newly discovered pairs are materialized in each pass.
    """
    direct_ancestors = (
        drop_self_loops(edges)
        .select("target", "source", F.lit(1))
        .toDF("device", "ancestor", "hops")
    )
    deltas = [materialize(direct_ancestors)]
    path_length = 1
    while not (frontier := deltas[-1].filter(F.col("hops") == path_length)).isEmpty():
        known_paths = union_all(deltas)
        extended_paths = (
            skew_join(
                frontier.drop("hops").toDF("via", "ancestor"),
                known_paths.toDF("device", "via", "hops"),
                "via",
            )
            .filter("device != ancestor")
            .groupBy("device", "ancestor")
            .agg((F.min("hops") + path_length).alias("hops"))
        )
        deltas.append(
            materialize(
                extended_paths.join(known_paths, ["device", "ancestor"], "left_anti")
            )
        )
        path_length *= 2
    return union_all(deltas)


def compute_exposure(edges: DataFrame, flagged_devices: DataFrame) -> DataFrame:
    """Return each device's number of flagged ancestors, the ``nearest`` one and its distance in ``hops``.

    A device is not its own ancestor, and devices without a flagged ancestor are omitted. The search starts from
    the flagged devices to avoid computing the full transitive closure.
    """
    non_loop_edges = materialize(drop_self_loops(edges))

    def step(frontier: DataFrame) -> DataFrame:
        return (
            follow_edges(frontier, non_loop_edges)
            .groupBy("node", "origin")
            .agg((F.min("hops") + 1).alias("hops"))
        )

    def select_shortest_paths(paths: DataFrame) -> DataFrame:
        return paths.groupBy("node", "origin").agg(
            F.min("hops").alias("hops"), F.min("news").alias("news")
        )

    seeds = flagged_devices.select("device", "device", F.lit(0)).toDF(
        "node", "origin", "hops"
    )
    reached = propagate_until_converged(seeds, step, select_shortest_paths).filter(
        "node != origin"
    )
    return reached.groupBy(F.col("node").alias("device")).agg(
        F.count("*").alias("flagged_ancestors"),
        F.min_by("origin", F.struct("hops", "origin")).alias("nearest"),
        F.min("hops").alias("hops"),
    )


def find_oldest_ancestors(edges: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each device's earliest dated ancestor, if any, and the lexicographically first shortest path from it.

    Origins are propagated along the edges, and each node keeps only the two oldest. Two are needed because the
    oldest may be the node itself, which is a valid result for its descendants but not for the node.
    """
    non_loop_edges = materialize(drop_self_loops(edges))
    origin_date_window = Window.partitionBy("node").orderBy("origin_date", "origin")

    def select_two_oldest(paths: DataFrame, *tie_breakers: str) -> DataFrame:
        shortest_path = F.min(F.struct("hops", "chain", *tie_breakers)).alias("way")
        shortest_paths = paths.groupBy("node", "origin_date", "origin").agg(
            shortest_path
        )
        # Spark applies the rank limit in each task before the shuffle.
        top_two = shortest_paths.withColumn(
            "rank", F.row_number().over(origin_date_window)
        ).filter("rank <= 2")
        return top_two.select("node", "origin_date", "origin", "way.*")

    def step(frontier: DataFrame) -> DataFrame:
        path_updates = {
            "hops": F.col("hops") + 1,
            "chain": F.array_append("chain", F.col("node")),
        }
        return select_two_oldest(
            follow_edges(frontier, non_loop_edges).withColumns(path_updates)
        )

    seeds = dates.select(
        "device", "decided", "device", F.lit(0), F.array("device")
    ).toDF("node", "origin_date", "origin", "hops", "chain")
    reached = propagate_until_converged(
        seeds, step, lambda df: select_two_oldest(df, "news")
    ).filter("node != origin")
    oldest = reached.groupBy("node").agg(
        F.min(F.struct("origin_date", "origin", "hops", "chain")).alias("way")
    )
    return oldest.select(
        F.col("node").alias("device"),
        "way.origin",
        "way.origin_date",
        "way.hops",
        F.array_join("way.chain", CHAIN_SEPARATOR).alias("chain"),
    )


def compute_generations(edges: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the length, start node and time span of the longest predicate chain ending at each dated node.

    Only edges that go strictly forward in time are followed, so the graph is acyclic and the traversal terminates.
    """
    edges = materialize(edges)
    dated_nodes = materialize(
        dates.toDF("id", "decided").join(get_edge_endpoints(edges), "id", "left_semi")
    )
    dated_edges = edges
    for endpoint in ("source", "target"):
        dated_edges = skew_join(
            dated_edges, dated_nodes.toDF(endpoint, f"{endpoint}_date"), endpoint
        )
    days = F.datediff("target_date", "source_date").alias("days")
    forward_edges = materialize(
        dated_edges.select("source", "target", days).filter("days > 0")
    )

    def step(frontier: DataFrame) -> DataFrame:
        chain = F.struct(
            "chain_start", (F.col("span_days") + F.col("days")).alias("span_days")
        )
        return (
            follow_edges(frontier, forward_edges)
            .groupBy("node")
            .agg(F.min(chain).alias("chain"))
            .select("node", "chain.*")
        )

    chains = traverse(
        dated_nodes.select("id", "id", F.lit(0)).toDF(
            "node", "chain_start", "span_days"
        ),
        step,
    )
    longest_chain = F.max(
        F.struct(F.col("hops").alias("generation"), "chain_start", "span_days")
    ).alias("longest")
    return (
        chains.groupBy(F.col("node").alias("device"))
        .agg(longest_chain)
        .select("device", "longest.*")
    )


def build_reachability_sketches(
    edges: DataFrame, log_size: int, salt: int = 0, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a theta ``sketch`` of each node and its ancestors, separately for each value of ``group_cols``.

    Sketches are propagated along the edges until convergence. Each holds at most ``2**log_size`` hashes, so full
    ancestor sets are never materialized. Equal sets produce equal sketches.
    """
    keys = ["node", *group_cols]

    def step(frontier: DataFrame) -> DataFrame:
        propagated = follow_edges(frontier, drop_self_loops(edges), group_cols)
        return propagated.groupBy(keys).agg(
            F.theta_union_agg("sketch", log_size).alias("sketch")
        )

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        known_sketch, propagated_sketch, merged_sketch = (
            F.theta_union_agg(
                F.when(F.col("news") <= max_status, F.col("sketch")), log_size
            )
            for max_status in (KNOWN, PASSED_ON, FRESH)
        )
        status = (
            F.when(merged_sketch == known_sketch, KNOWN)
            .when(merged_sketch == propagated_sketch, PASSED_ON)
            .otherwise(FRESH)
        )
        return sketches.groupBy(keys).agg(
            merged_sketch.alias("sketch"), status.alias("news")
        )

    # Hash the id first, because sketches ignore the empty string.
    initial_sketch = F.theta_sketch_agg(
        F.xxhash64("node", F.lit(salt)), log_size
    ).alias("sketch")
    nodes = edges.select(F.explode(F.array(*EDGE_KEYS)).alias("node"), *group_cols)
    return propagate_until_converged(
        nodes.groupBy(keys).agg(initial_sketch), step, merge_sketches
    )


def estimate_descendants(edges: DataFrame, log_size: int = SKETCH_LG_K) -> DataFrame:
    """Return each node's exact count of ``direct`` descendants and approximate count of all ``descendants``."""
    edges = materialize(edges)
    sketches = build_reachability_sketches(reverse_edges(edges), log_size)
    estimates = sketches.select(
        "node", (F.theta_sketch_estimate("sketch") - 1).alias("estimate")
    )
    return (
        compute_degrees(edges)
        .join(estimates, "node")
        .select(
            "node",
            F.col("cited_by").alias("direct"),
            F.greatest("estimate", "cited_by").alias("descendants"),
        )
    )
