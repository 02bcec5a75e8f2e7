"""Set similarity join for nodes with common neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.operators.skew import skew_join, tiled_self_join
from medweave.sources.scratch import materialize


def find_overlapping_pairs(
    pairs: DataFrame, item_col: str, neighbour_col: str
) -> DataFrame:
    """Return ``(a, b, shared, jaccard)`` for each pair of items with at least two common neighbours.

    ``pairs`` must be unique on ``(item_col, neighbour_col)``. Uses prefix filtering (Chaudhuri, Ganti and Kaushik,
    2006): two items that share two neighbours still share one after each drops its most frequent neighbour. This
    keeps hubs from generating a quadratic number of candidates. The dropped neighbour is counted afterwards by
    a lookup, so the result is exact.
    """
    edges = materialize(
        pairs.select(
            F.col(item_col).alias("item"), F.col(neighbour_col).alias("neighbour")
        )
    )
    neighbour_counts = edges.groupBy("neighbour").agg(F.count("*").alias("popularity"))
    edges_with_counts = skew_join(edges, neighbour_counts, "neighbour")
    item_stats = edges_with_counts.groupBy("item").agg(
        F.count("*").alias("size"),
        F.max(F.struct("popularity", "neighbour")).alias("top"),
    )
    prefixes = skew_join(
        edges_with_counts.filter("popularity > 1"), item_stats, "item"
    ).filter("neighbour != top.neighbour")

    # Look up only the less frequent of the two dropped neighbours: the other cannot be shared unless they are equal.
    candidates = (
        tiled_self_join(materialize(prefixes.drop("popularity")), "neighbour", "item")
        .select(
            F.col("a.item").alias("a"),
            F.col("b.item").alias("b"),
            (F.col("a.size") + F.col("b.size")).alias("sizes"),
            F.when(F.col("a.top") < F.col("b.top"), F.col("b.item"))
            .otherwise(F.col("a.item"))
            .alias("item"),
            F.least("a.top", "b.top").neighbour.alias("neighbour"),
        )
        .groupBy("a", "b", "sizes", "item", "neighbour")
        .count()
    )
    checked_candidates = skew_join(
        candidates, edges.withColumn("also", F.lit(1)), ["item", "neighbour"], "left"
    )
    shared_count = F.col("count") + F.zeroifnull("also")
    jaccard = shared_count / (F.col("sizes") - shared_count)
    return checked_candidates.filter(shared_count >= 2).select(
        "a", "b", shared_count.alias("shared"), jaccard.alias("jaccard")
    )
