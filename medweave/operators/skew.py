"""Joins and per-key aggregations that stay balanced under data skew."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.sources.scratch import materialize

TILE_SIZE = 1_000


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def tagged_union(
    dfs_by_tag: Mapping[str | bool | int, DataFrame], tag_col: str, *columns: str
) -> DataFrame:
    """Union DataFrames, optionally selecting only ``columns``, and record each row's source in ``tag_col``."""
    return union_all(
        df.select(*(columns or ["*"]), F.lit(tag).alias(tag_col))
        for tag, df in dfs_by_tag.items()
    )


def estimate_num_partitions(df: DataFrame, load: Column | float | None = None) -> int:
    """Estimate a partition count by summing ``load``, each row's cost as a fraction of one task.

    Without ``load``, use ``spark.sql.shuffle.partitions``. The result is at least the default parallelism.
    """
    spark = df.sparkSession
    if load is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        num_partitions = math.ceil(df.agg(F.zeroifnull(F.sum(F.lit(load)))).first()[0])
    return max(spark.sparkContext.defaultParallelism, num_partitions)


def repartition_by_load(
    df: DataFrame, *keys: str, load: Column | float | None = None
) -> DataFrame:
    """Repartition small but expensive rows, such as file names, that Spark would otherwise coalesce."""
    return df.repartition(estimate_num_partitions(df, load), *keys)


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join that lets adaptive query execution split a hot key across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning. A plain join against a per-key aggregate fails the first condition, and one
    followed by a per-key aggregate fails the second. Null-safe join keys get their own partitioning,
    which satisfies both. A side that turns out to be small is still broadcast.
    """
    right_keys = {
        key: f"_other_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def deduplicate_by_max(df: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """Keep one row per key, the one with the maximum ``order`` value. Nulls rank lowest.

    Map-side partial aggregation emits one row per key per task, so a hot key shuffles few rows.
    """
    non_key_struct = F.struct(*(name for name in df.columns if name != key))
    deduplicated_df = df.groupBy(key).agg(
        F.max_by(non_key_struct, F.struct(*order)).alias("_best")
    )
    return deduplicated_df.select(
        *(name if name == key else f"_best.{name}" for name in df.columns)
    )


def split_by_key_uniqueness(
    df: DataFrame, key: str, other: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a unique key and rows whose key is duplicated in ``df`` or occurs in ``other``.

    Intended for wide rows with few duplicate keys. These are computed from the key column alone and
    materialized, so Spark broadcasts them if they are few. Only rows with duplicate keys then need a shuffle.
    """
    all_keys = tagged_union(
        {True: df} if other is None else {True: df, False: other}, "own", key
    )
    flagged_keys = all_keys.groupBy(key).agg(
        (F.bool_or("own") & (F.count("*") > 1)).alias("shared")
    )
    duplicate_keys = materialize(flagged_keys.filter("shared").select(key))
    return skew_join(df, duplicate_keys, key, "left_anti"), skew_join(
        df, duplicate_keys, key, "left_semi"
    )


def tiled_self_join(
    df: DataFrame, group_col: str, member_col: str, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return each pair of rows in a group as structs ``a`` and ``b``, where ``a`` has the smaller ``member_col``.

    Output is quadratic in group size, so use this only for pairwise results and prune the groups first. Large
    groups are hashed into blocks of about ``tile_side`` rows, and the block pairs are distributed across tasks.
    """
    block_counts = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / tile_side).alias("blocks")
    )
    replicated_df = skew_join(df, block_counts, group_col).select(
        group_col,
        F.struct(*df.drop(group_col).columns).alias("row"),
        F.pmod(F.xxhash64(member_col), "blocks").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"),
    )
    tile_keys = [group_col, "block_a", "block_b"]
    left = repartition_by_load(
        replicated_df.toDF(group_col, "a", "block_a", "block_b"), *tile_keys
    )
    right = repartition_by_load(
        replicated_df.toDF(group_col, "b", "block_b", "block_a"), *tile_keys
    )
    pairs = left.join(right.hint("merge"), tile_keys)
    return pairs.filter(F.col("a")[member_col] < F.col("b")[member_col]).select(
        "a", "b"
    )
