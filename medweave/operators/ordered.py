"""Skew-resistant row numbering, running aggregates and exact percentiles.

A standard window sends all rows of a group to one task. These operators use range partitioning instead,
which splits a large group into consecutive slices that exchange only one aggregate each. The slices are
materialized so that their boundaries are stable across consumers and after executor loss.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medweave.functions.generic import integer_divide
from medweave.operators.skew import skew_join
from medweave.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33


def with_global_position(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``position``, a zero-based global row number in the given sort order."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(
        sorted_df.groupBy(partition_id).count().collect()
    )  # One row per shuffle partition.
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    )
    partition_offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
        partition_id
    ]
    return sorted_df.withColumn(
        "position", partition_offset + F.col("position").bitwiseAND(2**_ROW_BITS - 1)
    )


def percentile_rank(percent: int, count: Column) -> Column:
    """Return the 1-based rank of a percentile among ``count`` ascending values: ceil(percent * count / 100)."""
    return integer_divide(count * percent + 99, 100)


def compute_exact_percentiles(
    numbered_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    **aggregates: Column
) -> DataFrame:
    """Return one row per group with the given ``aggregates`` and each named percentile of ``value_col``.

    ``numbered_df`` must come from ``with_global_position(df, *keys, value_col)``, so that each percentile's
    position can be derived from its group's first position and row count.
    """
    target_positions = [
        F.struct(
            F.lit(name).alias("_name"),
            (F.min("position") + percentile_rank(percent, F.count("*")) - 1).alias(
                "position"
            ),
        )
        for name, percent in percentiles.items()
    ]
    group_stats = numbered_df.groupBy(*keys).agg(
        F.array(*target_positions).alias("_wanted"),
        *(column.alias(name) for name, column in aggregates.items()),
    )
    percentile_values = group_stats.select(
        *keys, *aggregates, F.inline("_wanted")
    ).join(numbered_df.select("position", value_col), "position")
    return percentile_values.groupBy(*keys).agg(
        *(F.first(name).alias(name) for name in aggregates),
        *(
            F.max(F.when(F.col("_name") == name, F.col(value_col))).alias(name)
            for name in percentiles
        ),
    )


def summarize_day_counts(
    df: DataFrame, keys: Sequence[str], days_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``count``, ``mean``, ``max`` and the named exact percentiles of ``days_col`` per group.

    Rows are pre-aggregated into a histogram, so window size is bounded by the number of distinct day counts.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, days_col)
        .count()
        .withColumns(
            {
                "_up_to": F.sum("count").over(group_window.orderBy(days_col)),
                "_all": F.sum("count").over(group_window),
            }
        )
    )
    percentile_exprs = (
        F.min(
            F.when(
                F.col("_up_to") >= percentile_rank(percent, F.col("_all")),
                F.col(days_col),
            )
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        (F.sum(F.col(days_col) * F.col("count")) / F.sum("count")).alias("mean"),
        F.max(days_col).alias("max"),
        *percentile_exprs,
    )


class ScalableWindow:
    """Window functions for arbitrarily large groups. Each method adds a column to ``rows``."""

    def __init__(self, df: DataFrame, key: str, *order: str):
        self._slice_key = [key, "_slice"]
        self._order = order
        self._within_slice = Window.partitionBy(self._slice_key).orderBy(*order)
        self._across_slices = Window.partitionBy(key).orderBy("_slice")
        self._earlier_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        partitioned_df = df.repartitionByRange(key, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        self._rows = self._stored = materialize(partitioned_df)

    @property
    def rows(self) -> DataFrame:
        """The input DataFrame with all columns added so far."""
        return self._rows.drop("_slice")

    def running_sum(self, name: str, value: Column | str) -> Self:
        """Add the cumulative sum of ``value`` within the group, including rows tied with the current row."""
        cumulative_sum = F.sum(value).over(self._within_slice) + F.zeroifnull("_carry")
        return self._add(
            name,
            cumulative_sum,
            self._rows,
            F.sum(F.sum(value)).over(self._earlier_slices),
        )

    def running_max(self, name: str, value: Column | str) -> Self:
        """Add the cumulative maximum of ``value`` within the group, including rows tied with the current row."""
        cumulative_max = F.greatest(F.max(value).over(self._within_slice), "_carry")
        return self._add(
            name,
            cumulative_max,
            self._rows,
            F.max(F.max(value)).over(self._earlier_slices),
        )

    def previous(self, name: str, column: str) -> Self:
        """Add the lag of ``column``, which must be a non-null input column; null for a group's first row."""
        return self._add_neighbour(name, column, F.lag, F.max_by)

    def following(self, name: str, column: str) -> Self:
        """Add the lead of ``column``, which must be a non-null input column; null for a group's last row."""
        return self._add_neighbour(name, column, F.lead, F.min_by)

    def _add_neighbour(
        self, name: str, column: str, offset_fn: Callable, boundary_agg: Callable
    ) -> Self:
        adjacent_slice_value = offset_fn(
            boundary_agg(column, F.struct(*self._order))
        ).over(self._across_slices)
        neighbour = F.coalesce(offset_fn(column).over(self._within_slice), "_carry")
        return self._add(name, neighbour, self._stored, adjacent_slice_value)

    def _add(
        self, name: str, value: Column, source_df: DataFrame, carry: Column
    ) -> Self:
        """Add ``value``, which may reference ``_carry``, the value propagated from the group's other slices.

        At most one group spans each partition boundary, so there are fewer carry rows than shuffle
        partitions and they are safe to broadcast.
        """
        carry_df = (
            source_df.groupBy(self._slice_key)
            .agg(carry.alias("_carry"))
            .filter("_carry IS NOT NULL")
        )
        joined_df = skew_join(
            self._rows, F.broadcast(carry_df), self._slice_key, "left"
        )
        self._rows = joined_df.withColumn(name, value).drop("_carry")
        return self
