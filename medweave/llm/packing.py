"""Pack token pieces into training sequences, with a lower bound on the sequence count as an optimality certificate.

Packing uses only the lengths; token ids are joined back at the end. Pieces are hashed into partitions of bounded
size, each of which runs best-fit decreasing and compares its sequence count with a lower bound. A partition that
meets the bound is optimal and final. Underfilled sequences from the others are pooled, reshuffled and packed again.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.llm.bin_packing import best_fit_decreasing, lower_bound
from medweave.llm.corpus import unique_column_name, left_join_by_key
from medweave.llm.tokens import SEQUENCE_LENGTH
from medweave.operators.skew import union_all
from medweave.sources.scratch import materialize, materialize_counted

PIECES_PER_PARTITION = 20_000

_PLACEMENT_SCHEMA = """key long, length long, sequence_id long, offset long, exchanged boolean,
    partition long, sequences long, lower_bound long, saved long"""


class PackingResult(NamedTuple):
    """The packed pieces, and a ``(step, partition, sequences, lower_bound)`` certificate for each packed partition."""

    pieces: DataFrame
    certificates: DataFrame


def _repack(
    pool: DataFrame, num_partitions: int, step: int, capacity: int
) -> DataFrame:
    """Hash-partition by sequence and repack each partition, keeping the new packing only if it has fewer sequences."""

    def pack_partition(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("key")
        keys, lengths, sequence_ids, offsets, partition_ids = (
            column.to_numpy() for column in pieces.columns
        )
        bins, new_offsets = best_fit_decreasing(lengths, capacity)
        num_saved = max(len(np.unique(sequence_ids)) - len(np.unique(bins)), 0)
        if num_saved:
            sequence_ids, offsets = keys[bins], new_offsets
        unique_ids, inverse = np.unique(sequence_ids, return_inverse=True)
        bound = lower_bound(lengths, capacity)
        needs_repack = (np.bincount(inverse, lengths)[inverse] < capacity) & (
            len(unique_ids) > bound
        )
        columns = {
            "key": keys,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
        stats = {
            "partition": partition_ids[0],
            "sequences": len(unique_ids),
            "lower_bound": bound,
            "saved": num_saved,
        }
        stat_columns = {
            name: np.full(len(keys), value) for name, value in stats.items()
        }
        return pa.table(columns | {"exchanged": needs_repack} | stat_columns)

    partitioned = pool.withColumn(
        "partition",
        F.pmod(F.xxhash64("sequence_id", F.lit(step)), F.lit(num_partitions)),
    )
    # Repartition explicitly: the rows are so narrow that AQE would otherwise coalesce many partitions into one task.
    return (
        partitioned.repartition(num_partitions, "partition")
        .groupBy("partition")
        .applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    partition_pieces: int = PIECES_PER_PARTITION,
) -> PackingResult:
    """Assign each row of ``pieces(length, ...)`` a ``sequence_id`` and an ``offset``, contiguous from 0 per sequence.

    Repacking continues until every partition meets its lower bound or a round saves no sequences. A round never
    increases the sequence count, and every piece is placed regardless of input size. Duplicate rows are separate
    pieces, existing columns with the output names are overwritten, and empty input returns an empty result. A length
    that is null or not between 1 and ``capacity`` raises an error. Pieces of equal length are placed in read order.
    """
    key_name = unique_column_name(pieces, "_piece")
    keyed, num_pending = materialize_counted(
        pieces.withColumn(key_name, F.monotonically_increasing_id())
    )
    length_error = F.raise_error(f"a piece's length must be between 1 and {capacity}")
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).otherwise(length_error)
    pool = keyed.select(key_name, length, key_name, F.lit(0).cast("long")).toDF(
        "key", "length", "sequence_id", "offset"
    )
    finalized, certificates = [], []
    for step in count():
        num_partitions = max(math.ceil(num_pending / partition_pieces), 1)
        packed = materialize(_repack(pool, num_partitions, step, capacity))
        certificates.append(
            packed.select(
                F.lit(step).alias("step"), "partition", "sequences", "lower_bound"
            )
        )
        finalized.append(packed.filter("NOT exchanged").select(pool.columns))
        pool = packed.filter("exchanged").select(pool.columns)
        num_pending, max_saved = packed.agg(
            F.count_if("exchanged"), F.max("saved")
        ).first()
        if not num_pending or (step and not max_saved) or num_partitions == 1:
            break
    placements = union_all([*finalized, pool]).drop("length")
    return PackingResult(
        left_join_by_key(keyed, F.col(key_name), placements).drop(key_name),
        union_all(certificates).distinct(),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Assemble ``(sequence_id, ids, offsets, doc_ids)`` from packed pieces that have an ``ids`` column.

    The offsets mark the start of each piece, so attention can be masked at document boundaries.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )
