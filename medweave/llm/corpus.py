"""Shared helpers for corpus operators: reading tables, building document keys and joining results back to rows.

A document is identified by its ``doc_id`` and a hash of its ``text``. Rows with a null or reused id therefore stay
distinct, while rows with the same id and text count as one document. Operators work on narrow tables with that key
and join their results back to the caller's DataFrame, whatever other columns it has.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Return the composite key that identifies a row's document. Keys sort by id, with null ids last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id, F.xxhash64("text").alias("text_hash")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _add_join_key(
    df: DataFrame, key: Column, other_df: DataFrame, once: bool
) -> tuple[DataFrame, str]:
    """Add the join key as a new column, and return the DataFrame and that column's name.

    The key is cast to its exact type in ``other_df`` so that deduplication and the join share one shuffle.
    """
    key_col = unique_column_name(df, "_key")
    keyed_df = df.withColumn(key_col, key.cast(other_df.schema["key"].dataType))
    return keyed_df.dropDuplicates([key_col]) if once else keyed_df, key_col


def left_join_by_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, once: bool = False
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df(key, ...)``, which must have one row per key, onto ``df``.

    Joined columns replace existing columns of the same name. Struct keys match even if their fields are null. With
    ``once``, the rows of ``df`` are deduplicated by key.
    """
    (keyed_df, key_col), match_col = _add_join_key(
        df, key, lookup_df, once
    ), unique_column_name(df, "_found")
    joined_df = keyed_df.join(
        lookup_df.select(F.struct("*").alias(match_col)),
        F.col(key_col) == F.col(match_col)["key"],
        "left",
    )
    return joined_df.withColumns(
        {c: F.col(match_col)[c] for c in lookup_df.columns if c != "key"}
    ).drop(key_col, match_col)


def semi_join_by_key(
    df: DataFrame, key: Column, keys_df: DataFrame, once: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df(key)``. With ``once``, deduplicate them by key."""
    keyed_df, key_col = _add_join_key(df, key, keys_df, once)
    return keyed_df.join(
        keys_df.select(F.col("key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)
