"""Iteration primitives for the graph algorithms: frontier traversal and fixed-point propagation.

Both advance rows a few hops per pass and then materialize them, which truncates the lineage and bounds the work
lost on executor failure. Only a row count is returned to the driver, to decide whether another pass is needed.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.operators.skew import skew_join, tagged_union, union_all
from medweave.sources.scratch import materialize, materialize_counted

HOPS_PER_PASS = 3

# Row status in a ``propagate_until_converged`` pass: known before it, found and propagated in it, or found in its last hop.
KNOWN, PASSED_ON, FRESH = range(3)

Step = Callable[[DataFrame], DataFrame]


def follow_edges(
    frontier: DataFrame, edges: DataFrame, extra_join_keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row to the outgoing edges of its ``node`` and replace ``node`` with the edge's target."""
    joined = skew_join(
        frontier, edges.withColumnRenamed("source", "node"), ["node", *extra_join_keys]
    )
    return joined.drop("node").withColumnRenamed("target", "node")


def _unroll_steps(frontier: DataFrame, step: Step, count: int) -> list[DataFrame]:
    """Return ``frontier`` followed by the result of each of ``count`` successive applications of ``step``."""
    return list(accumulate(range(count), lambda df, _: step(df), initial=frontier))


def traverse(
    start: DataFrame, step: Step, max_hops: float = math.inf, multiplies: bool = False
) -> DataFrame:
    """Apply ``step`` repeatedly to ``start`` and return the initial and all generated rows, tagged with ``hops``.

    Stops when a step returns no rows or after ``max_hops``. Steps do not read earlier results, so their cost depends
    only on the frontier. Set ``multiplies`` if a step fans out rows without aggregating them. The frontier is then
    rebalanced before each pass, since a broadcast join would leave all output rows in their original partition.
    """
    results = [start.withColumn("hops", F.lit(0))]
    frontier = start
    completed_hops = 0
    while completed_hops < max_hops:
        pass_input = frontier.hint("rebalance") if multiplies else frontier
        _, *hop_results = _unroll_steps(
            pass_input, step, min(HOPS_PER_PASS, max_hops - completed_hops)
        )
        results_by_hop = dict(enumerate(hop_results, completed_hops + 1))
        completed_hops = completed_hops + len(hop_results)
        checkpoint, frontier_count = materialize_counted(
            tagged_union(results_by_hop, "hops"), F.col("hops") == completed_hops
        )
        results.append(checkpoint)
        frontier = checkpoint.filter(F.col("hops") == completed_hops).drop("hops")
        if not frontier_count:
            break
    return union_all(results)


def propagate_until_converged(
    seeds: DataFrame, step: Step, merge_candidates: Step
) -> DataFrame:
    """Propagate ``seeds`` with ``step`` until no row improves, and return the best rows.

    ``merge_candidates`` reduces competing rows, whose status is in the ``news`` column. It must give each merged row
    the lowest status at which that result was already available. Each pass materializes only the improved rows.
    """
    deltas = [frontier := materialize(seeds)]
    while True:
        _, *intermediate_hops, last_hop = _unroll_steps(frontier, step, HOPS_PER_PASS)
        candidates_by_status = {
            KNOWN: union_all(deltas),
            PASSED_ON: union_all(intermediate_hops),
            FRESH: last_hop,
        }
        merged = merge_candidates(tagged_union(candidates_by_status, "news"))
        improved, frontier_count = materialize_counted(
            merged.filter(F.col("news") != KNOWN), F.col("news") == FRESH
        )
        deltas.append(improved.drop("news"))
        if not frontier_count:
            return merge_candidates(
                union_all(deltas).withColumn("news", F.lit(KNOWN))
            ).drop("news")
        frontier = improved.filter(F.col("news") == FRESH).drop("news")
