"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target gives each of its documents a fractional number of copies. Rounding each one independently would
miss the target by a random amount. Instead, two fractional documents randomly exchange mass (in words), preserving
their sum and each one's expectation, until one is integral; the other is then paired with the next document. Each
task processes a contiguous range of documents, and the remainders are merged in a tree reduction, so a source never
has to fit in a single task.

Exchanges with small documents cannot round a very large one. Large documents are therefore sampled first, each
against the pool of all smaller documents, which absorbs the difference.
"""

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.functions.draws import cycle
from medweave.functions.generic import integer_divide
from medweave.llm.corpus import (
    document_key,
    unique_column_name,
    text_or_empty,
    left_join_by_key,
)
from medweave.llm.words import WORD_PATTERN
from medweave.operators.ordered import with_global_position
from medweave.operators.skew import skew_join, repartition_by_load, union_all
from medweave.sources.scratch import materialize, materialize_counted, release

FAN_IN = 1_024
MAX_COPIES_PER_TASK = 10_000

# A document is large if its size exceeds its source's total size divided by this value.
_LARGE_DOC_DIVISOR = 100


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    sources = with_global_position(
        docs.select("source").distinct(), F.asc_nulls_last("source")
    )
    return sources.select("source", cycle(weights, F.col("position")).alias("weight"))


def compute_source_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to ``sources(source_size, weight, ...)``.

    A budget of ``total_share`` times the total size is allocated by weight. Each source is capped at ``max_epochs``
    times its own size, and the excess is redistributed among the rest in the same way. Only aggregates are collected
    to the driver.
    """
    cap = F.col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate > cap
        total_size, capped_total, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_rate := (total_size * total_share - capped_total) / uncapped_weight
            )
            <= rate
        ):
            return sources.withColumn("target", F.least(cap, F.col("weight") * rate))
        rate = next_rate


def pivot(
    masses: list[float],
    sizes: Sequence[int],
    indexes: Sequence[int],
    random_draws: Sequence[float],
) -> int | None:
    """Shift mass in place among ``indexes`` until at most one is fractional; return that index, if any.

    An entry is fractional if its mass is strictly between zero and its size.
    """
    pending = None
    for current in indexes:
        if pending is not None:
            total = masses[pending] + masses[current]
            upper = min(total, sizes[pending])
            lower = max(total - sizes[current], 0)
            if random_draws[current] * (upper - lower) < masses[pending] - lower:
                masses[pending], masses[current] = upper, total - upper
            else:
                masses[pending], masses[current] = lower, min(total, sizes[current])
        pending = next(
            (
                row
                for row in (pending, current)
                if row is not None and 0 < masses[row] < sizes[row]
            ),
            None,
        )
    return pending


def _sample_large_documents(docs: DataFrame, seed: int) -> DataFrame:
    """Round the large documents in ``docs(..., source_size, fraction)``; return ``(position, source, size, mass)``.

    Large documents are sampled in descending order of size, each with probability equal to the remaining mass over
    the remaining pool. If the rest of the source cannot compensate for one of the two outcomes, the outcome with the
    smaller error is chosen.
    """

    def sample_document(state: Column, doc: Column) -> Column:
        mass = state["mass"]
        size = doc["size"]
        remaining_pool = state["pool"] - doc["size"]
        shortfall = F.greatest(mass - remaining_pool, F.lit(0.0))
        overshoot = F.greatest(size - mass, F.lit(0.0))
        is_selected = F.when(
            shortfall == overshoot, doc["coin"] * state["pool"] < mass
        ).otherwise(overshoot < shortfall)
        selected = F.when(
            is_selected, F.array_append(state["winners"], doc["position"])
        ).otherwise(state["winners"])
        return F.struct(
            (mass - size * is_selected.cast("int")).alias("mass"),
            remaining_pool.alias("pool"),
            selected.alias("winners"),
        )

    is_large = F.col("size") * _LARGE_DOC_DIVISOR > F.col("source_size")
    random_draw = (
        F.shiftrightunsigned(F.xxhash64("key", "position", F.lit(seed)), 11) / 2**53
    ).alias("coin")
    large_docs = (
        docs.filter(is_large)
        .groupBy("source", "source_size", "fraction")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "size", random_draw))
            ).alias("large")
        )
    )
    initial_state = F.expr(
        "struct(fraction * source_size AS mass, source_size AS pool, array()::array<bigint> AS winners)"
    )
    final_states = large_docs.select(
        "source", F.aggregate("large", initial_state, sample_document).alias("left")
    )
    probability = F.coalesce(F.expr("try_divide(left.mass, left.pool)"), "fraction")
    probability = F.when(
        is_large, F.array_contains("left.winners", F.col("position")).cast("double")
    ).otherwise(probability)
    mass = (
        F.least(F.greatest(probability, F.lit(0.0)), F.lit(1.0)) * F.col("size")
    ).alias("mass")
    return skew_join(docs, final_states, "source", "left").select(
        "position", "source", "size", mass
    )


def _reduce_level(
    fractions: DataFrame, node_width: int, is_root: bool, seed: int
) -> DataFrame:
    """Run pivotal rounding within each node of the reduction tree, which covers ``node_width`` consecutive positions.

    Positions are ordered by source, so only a node's first and last source can have documents in other nodes. Those
    two may pass a remainder to the next level; any other source's remainder is final and is rounded to the nearer of
    zero and its full size.
    """

    def round_node(node_key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns("node").sort_by("position")
        sources, sizes, masses = (
            rows[name].to_pylist() for name in ("source", "size", "mass")
        )
        random_draws = (
            np.random.default_rng([seed % 2**64, node_width, node_key[0].as_py()])
            .random(len(rows))
            .tolist()
        )
        for source, indexes in groupby(range(len(rows)), sources.__getitem__):
            pending = pivot(masses, sizes, list(indexes), random_draws)
            if pending is not None and (
                is_root or source not in (sources[0], sources[-1])
            ):
                masses[pending] = sizes[pending] * (
                    2 * masses[pending] >= sizes[pending]
                )
        return rows.drop_columns("mass").append_column(
            "mass", pa.array(masses, pa.float64())
        )

    nodes = fractions.withColumn("node", integer_divide(F.col("position"), node_width))
    return nodes.groupBy("node").applyInArrow(round_node, fractions.schema)


def _select_rounded_up(
    fractions: DataFrame, num_rows: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``position`` of each row of ``fractions(position, source, size, mass)`` that is rounded up."""
    rounded_up = [fractions.filter("0 < size AND size <= mass").select("position")]
    node_width = 1
    while node_width == 1 or node_width < num_rows:
        node_width *= fan_in
        pending = fractions.filter("0 < mass AND mass < size")
        fractions = materialize(
            _reduce_level(pending, node_width, node_width >= num_rows, seed)
        )
        rounded_up.append(fractions.filter("mass >= size").select("position"))
    return union_all(rounded_up)


def _row_key() -> Column:
    return F.struct(document_key().alias("document"), "source")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``(doc_id, size, source_size, target, taken, copies, source, key)`` for each row of ``docs``. Sizes are in
    words, and ``taken`` is ``copies * size``. Targets are derived from ``weights(source, weight)``, ``total_share``
    and ``max_epochs``; see ``compute_source_targets``. ``copies`` is the source's ``target / source_size`` rounded
    down or up. Each source misses its target by at most half of one document, and that document is a small one
    whenever the small documents can compensate for the large ones. To meet this bound, each source's final remainder
    is rounded to nearest, and documents too large to compensate for are decided deterministically; all other draws
    are unbiased. Documents are paired in order of size, which preserves each source's length distribution. The plan
    depends on the rows and the seed, not on partitioning.

    A null source is treated like any other, and sources without a positive weight get no copies. Null and empty texts
    have size 0 and no copies. Duplicate rows are counted and sampled separately. Other columns are ignored, and empty
    input returns an empty result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes, num_rows = materialize_counted(
        docs.select(
            _row_key().alias("key"),
            "source",
            size.alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = skew_join(
        source_sizes,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        "source",
        "left",
    )
    sources = materialize(
        weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    with_targets = skew_join(
        doc_sizes,
        compute_source_targets(sources, total_share, max_epochs).drop("weight"),
        "source",
    )
    ordered = with_global_position(
        with_targets,
        "source",
        F.desc("size"),
        F.xxhash64("key", F.lit(seed)),
        "key",
        "row",
    )
    release(doc_sizes, sources)

    epochs = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    fractions = materialize(
        _sample_large_documents(ordered.withColumn("fraction", epochs % 1), seed)
    )
    rounded_up = _select_rounded_up(fractions, num_rows, fan_in, seed).withColumn(
        "extra", F.lit(1)
    )
    plan = ordered.join(rounded_up, "position", "left").withColumn(
        "copies", F.floor(epochs) + F.zeroifnull("extra")
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "key.document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "source",
        "key",
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, copies_at_once: int = MAX_COPIES_PER_TASK
) -> DataFrame:
    """Replicate each document according to the copy counts from ``plan_mix``.

    For duplicate rows, one representative is replicated by their combined count. Counts above ``copies_at_once`` are
    split across several tasks.
    """
    copies_name = unique_column_name(docs, "_copies")
    copies = F.col(copies_name)
    totals = plan.groupBy("key").agg(F.sum("copies").alias(copies_name))
    copy_counts, num_oversized = materialize_counted(totals, copies > copies_at_once)
    selected = left_join_by_key(docs, _row_key(), copy_counts, once=True).filter(
        copies > 0
    )
    if num_oversized:
        remaining_counts = F.sequence(copies, F.lit(1), F.lit(-copies_at_once))
        batch_sizes = F.transform(
            remaining_counts,
            lambda remaining: F.least(remaining, F.lit(copies_at_once)),
        )
        selected = repartition_by_load(
            selected.withColumn(copies_name, F.explode(batch_sizes))
        )
    return selected.withColumn(
        copies_name, F.explode(F.sequence(F.lit(1), copies))
    ).drop(copies_name)
