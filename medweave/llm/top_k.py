"""Exact top-k inner product search using histogram-based selection.

Queries and candidates are partitioned into blocks, and each pair of blocks is scored in a task by matrix
multiplication. The score matrix is never shuffled. Each pass aggregates score histograms across tasks and narrows
every query's range to the bin containing its kth score, until the range is a single value. A final pass returns
the candidates that meet this threshold.
"""

import math
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from medweave.functions.generic import integer_divide
from medweave.operators.skew import repartition_by_load
from medweave.sources.scratch import materialize, materialize_counted, release

DEFAULT_NUM_BINS = 512
VALUES_PER_BLOCK = 2**19

_LEAST_LONG, _GREATEST_LONG = -(2**63), 2**63 - 1
_MAX_EXACT_DOUBLE = 2.0**53
_SCORES_PER_BATCH = 2**19

ScoreReducer = Callable[[pa.Table, np.ndarray, np.ndarray], dict[str, np.ndarray]]


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component.

    The integer results are stored as doubles, which represent them exactly at any magnitude.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        clamped = F.signum(scaled) * F.least(F.abs(scaled), F.lit(sys.float_info.max))
        return F.when(
            F.abs(scaled) < _MAX_EXACT_DOUBLE, F.floor(scaled).cast("double")
        ).otherwise(clamped)

    # Spark orders NaN above every number, so this check rejects NaN as well as infinities.
    return F.when(
        F.forall(embedding, lambda x: F.abs(x) < math.inf),
        F.transform(embedding, quantize_component),
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors into a matrix with one zero-padded row per vector."""
    vectors = vectors.combine_chunks()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = components
    return matrix


def _exact_dot_product(left: np.ndarray, right: np.ndarray) -> int:
    return min(
        max(math.sumprod(map(int, left), map(int, right)), _LEAST_LONG), _GREATEST_LONG
    )


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table, width: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield query batches with their exact scores, using integer arithmetic where doubles could lose precision."""
    candidate_matrix = _to_padded_matrix(candidates["vector"], width)
    clipped_candidates = candidate_matrix.T.clip(-_MAX_EXACT_DOUBLE, _MAX_EXACT_DOUBLE)
    batch_size = max(_SCORES_PER_BATCH // len(candidate_matrix), 1)
    max_magnitude = np.abs(clipped_candidates).max(initial=0)
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        query_matrix = _to_padded_matrix(batch["vector"], width)
        clipped_queries = query_matrix.clip(-_MAX_EXACT_DOUBLE, _MAX_EXACT_DOUBLE)
        scores = (
            (clipped_queries @ clipped_candidates)
            .clip(-_MAX_EXACT_DOUBLE, _MAX_EXACT_DOUBLE)
            .astype(np.int64)
        )
        if (
            np.abs(clipped_queries).sum(axis=1).max() * max_magnitude
            >= _MAX_EXACT_DOUBLE
        ):
            for row, column in np.argwhere(
                np.abs(clipped_queries) @ np.abs(clipped_candidates)
                >= _MAX_EXACT_DOUBLE
            ):
                scores[row, column] = _exact_dot_product(
                    query_matrix[row], candidate_matrix[column]
                )
        yield batch, scores


def _to_column_vectors(queries: pa.Table, *names: str) -> list[np.ndarray]:
    return [queries[name].to_numpy()[:, None] for name in names]


def _build_score_histogram(
    queries: pa.Table, scores: np.ndarray, ids: np.ndarray
) -> dict[str, np.ndarray]:
    """Count scores per query and bin of its range, pruning bins that this block alone proves are below the top k."""
    query, query_id, low, high, step, remaining_k = _to_column_vectors(
        queries, "query", "query_id", "low", "high", "step", "wanted"
    )

    def to_bin_index(values: np.ndarray) -> np.ndarray:
        return ((values - low).view(np.uint64) // step.view(np.uint64)).view(np.int64)

    discard_bin = int(to_bin_index(high).max()) + 1
    bin_indices = np.where(
        (scores >= low) & (scores <= high) & (ids != query_id),
        to_bin_index(scores),
        discard_bin,
    )
    bin_indices += np.arange(len(queries))[:, None] * (discard_bin + 1)
    counts = np.bincount(
        bin_indices.ravel(), minlength=len(queries) * (discard_bin + 1)
    ).reshape(len(queries), -1)[:, :-1]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (counts_above < remaining_k))
    return {"query": query[rows, 0], "bin": bins, "count": counts[rows, bins]}


def _select_top_candidates(
    queries: pa.Table, scores: np.ndarray, ids: np.ndarray
) -> dict[str, np.ndarray]:
    """Select the candidates above each query's kth score, plus up to ``wanted`` ties in ascending id order."""
    query, query_id, kth_score, remaining_k = _to_column_vectors(
        queries, "query", "query_id", "low", "wanted"
    )
    is_tie = (scores == kth_score) & (ids != query_id)
    is_above = (scores > kth_score) & (ids != query_id)
    rows, columns = np.nonzero(
        is_above | (is_tie & (is_tie.cumsum(axis=1) <= remaining_k))
    )
    return {
        "query": query[rows, 0],
        "query_id": query_id[rows, 0],
        "vec_id": ids[columns],
        "score": scores[rows, columns],
    }


class _BlockCrossJoin(NamedTuple):
    """Cross joins query blocks with candidate blocks. ``width`` is the vector dimension."""

    candidates: DataFrame
    width: int
    query_blocks: int
    candidate_blocks: int

    def score(
        self, queries: DataFrame, reducer: ScoreReducer, *columns: str
    ) -> DataFrame:
        """Score every query-candidate pair and apply ``reducer``, which must return the given long ``columns``."""
        width = self.width
        schema = pa.schema({name: pa.int64() for name in columns})

        def score_tile(query_block: pa.Table, candidates: pa.Table) -> pa.Table:
            if not (len(query_block) and len(candidates)):
                return schema.empty_table()
            candidates = candidates.sort_by("vec_id")
            ids = candidates["vec_id"].to_numpy()
            score_batches = _iter_score_batches(query_block, candidates, width)
            return pa.concat_tables(
                pa.table(reducer(batch, scores, ids), schema)
                for batch, scores in score_batches
            )

        left = self._tiles(
            queries,
            _assign_block("query", self.query_blocks),
            _explode_block_ids(self.candidate_blocks),
        )
        right = self._tiles(
            self.candidates,
            _explode_block_ids(self.query_blocks),
            _assign_block("row", self.candidate_blocks),
        )
        return left.cogroup(right).applyInArrow(score_tile, from_arrow_schema(schema))

    def _tiles(
        self, df: DataFrame, query_block: Column, candidate_block: Column
    ) -> GroupedData:
        tile_keys = {"query_block": query_block, "candidate_block": candidate_block}
        return repartition_by_load(df.withColumns(tile_keys), *tile_keys).groupBy(
            *tile_keys
        )


def _assign_block(row_id_column: str, num_blocks: int) -> Column:
    return F.pmod(F.hash(row_id_column), F.lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _widen_long(name: str) -> Column:
    """Cast a long column to decimal so that computing a range's width cannot overflow."""
    return F.col(name).cast("decimal(20)")


def _narrow_score_ranges(ranges: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each query's range to the bin containing its kth score, or its lowest score if it has fewer than k."""
    higher_bins_window = (
        Window.partitionBy("query")
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_counts = histograms.groupBy("query", "bin").agg(
        F.zeroifnull(F.sum(F.sum("count")).over(higher_bins_window)).alias("above")
    )
    top_k_bins = cumulative_counts.join(
        ranges.select("query", "wanted"), "query"
    ).where("above < wanted")
    threshold_bins = top_k_bins.groupBy("query").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    low = F.col("low") + _widen_long("bin") * F.col("step")
    high = low + F.least(F.col("high") - low, F.col("step") - 1)
    updates = {
        "low": low.cast("long"),
        "high": high.cast("long"),
        "wanted": F.col("wanted") - F.col("above"),
    }
    return (
        ranges.join(threshold_bins, "query")
        .withColumns(updates)
        .drop("bin", "above", "step")
    )


def _stored(df: DataFrame, id_column: str, row_id_column: str) -> DataFrame:
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    vectors = df.select(
        F.col(id_column).cast("long"),
        "vector",
        F.monotonically_increasing_id().alias(row_id_column),
    )
    return materialize(
        vectors.withColumn("norm", norm).dropna(subset=[id_column, "norm"])
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = DEFAULT_NUM_BINS,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` largest inner products, ranked from 1.

    ``queries(query_id, vector)`` and ``candidates(vec_id, vector)`` must be integer-valued, as from ``quantize``;
    other columns are ignored. Each block has about ``block_values`` components, which bounds task memory.

    Ties are broken by ascending ``vec_id``. Candidates with the query's own id are excluded, and if fewer than ``k``
    remain, all are returned. Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Scores that fit in a long are exact; others are clamped to the long range for both ranking and output. Duplicate
    candidates can occupy several ranks, and duplicate queries each get their own results. If either input is empty,
    the result is empty.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1 and bins at least 2")
    queries = _stored(queries, "query_id", "query")
    candidates = _stored(candidates, "vec_id", "row")
    stats_exprs = (
        F.count("*"),
        F.zeroifnull(F.max(F.size("vector"))),
        F.zeroifnull(F.max("norm")),
    )
    query_count, query_width, _ = queries.agg(*stats_exprs).first()
    candidate_count, candidate_width, max_norm = candidates.agg(*stats_exprs).first()
    width = max(query_width, candidate_width, 1)
    block_counts = (
        max(math.ceil(count * width / block_values), 1)
        for count in (query_count, candidate_count)
    )
    block_join = _BlockCrossJoin(candidates, width, *block_counts)

    # By Cauchy-Schwarz, the product of the norms bounds the inner product; the margin covers rounding error.
    bound = F.col("norm") * max_norm * 1.001 + 1
    high = F.when(bound < float(_GREATEST_LONG), bound.cast("long")).otherwise(
        _GREATEST_LONG
    )
    ranges = queries.withColumns({"low": -high - 1, "high": high, "wanted": F.lit(k)})
    num_unconverged = query_count
    while num_unconverged:
        binned = ranges.withColumn(
            "step",
            F.least(
                integer_divide(_widen_long("high") - F.col("low"), bins), F.lit(2**62)
            )
            + 1,
        )
        histograms = block_join.score(
            binned, _build_score_histogram, "query", "bin", "count"
        )
        narrowed_ranges, num_unconverged = materialize_counted(
            _narrow_score_ranges(binned, histograms), F.col("low") < F.col("high")
        )
        release(ranges)
        ranges = narrowed_ranges

    top_candidates = block_join.score(
        ranges, _select_top_candidates, "query", "query_id", "vec_id", "score"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)
