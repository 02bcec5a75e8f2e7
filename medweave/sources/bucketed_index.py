"""A narrow, bucketed Spark table that supports batch key lookups without shuffling the table."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.operators.skew import deduplicate_by_max
from medweave.sources.paths import get_file_count_and_size, make_folder, qualify_path
from medweave.sources.scratch import materialize
from medweave.sources.versions import (
    current_version_path,
    mark_complete,
    next_version_path,
)

MIN_BUCKETS = 8
BYTES_PER_BUCKET = 128 * 2**20


class BucketedIndex:
    """An index bucketed by ``key``, where the row with the greatest ``order_by`` values is the latest for its key.

    Concurrent writers are not supported. Each batch appends one file to every bucket it has rows for. Once the
    buckets average more than ``max_batches`` files or ``bytes_per_bucket`` bytes, the latest rows are compacted into
    a new version with enough buckets for the data to double in size.

    Spark reads bucketing metadata only from its catalog, so the directory is registered as a table in the current
    database while in use. The table is external, so dropping it does not delete any files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: str,
        order_by: Sequence[str],
        max_batches: int,
        bytes_per_bucket: int = BYTES_PER_BUCKET,
    ):
        self._spark = spark
        self._path = path
        self._key = key
        self._schema = schema
        self._newest_by = order_by
        self._max_batches = max_batches
        self._bytes_per_bucket = bytes_per_bucket

    @contextmanager
    def matching(self, keys_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows whose key is in ``keys_df``, including superseded rows.

        The result is readable only inside the ``with`` block. Only the buckets for those keys are scanned, so the
        cost of a small lookup does not grow with the index. ``keys_df`` is evaluated twice, so materialize it first.
        """
        with self._table(version_path := self._version()) as table_name:
            index_df = self._spark.table(table_name)
            keys_df = keys_df.select(
                F.col(self._key).cast(index_df.schema[self._key].dataType)
            )
            yield index_df.filter(
                _bucket_filter(keys_df, _parse_bucket_count(version_path))
            ).join(keys_df, self._key, "left_semi")

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Materialize and return the result of ``matching`` for the given keys."""
        with self.matching(keys_df) as matched_df:
            return materialize(matched_df)

    def add(self, batch_df: DataFrame) -> None:
        """Append a batch, compacting if needed. An interrupted write may be partial, but is safe to retry."""
        self._append(batch_df, version_path := self._version())
        file_count, total_bytes = get_file_count_and_size(self._spark, version_path)
        if max(
            file_count / self._max_batches, total_bytes / self._bytes_per_bucket
        ) > _parse_bucket_count(version_path):
            with self._table(version_path) as table_name:
                compacted_path = self._new_version(
                    math.ceil(2 * total_bytes / self._bytes_per_bucket)
                )
                self._append(
                    deduplicate_by_max(
                        self._spark.table(table_name), self._key, *self._newest_by
                    ),
                    compacted_path,
                )
                mark_complete(self._spark, compacted_path)

    def _version(self) -> str:
        return current_version_path(self._spark, self._path) or mark_complete(
            self._spark, self._new_version(MIN_BUCKETS)
        )

    def _new_version(self, num_buckets: int) -> str:
        return make_folder(
            self._spark,
            f"{next_version_path(self._spark, self._path)}-{max(num_buckets, MIN_BUCKETS)}",
        )

    def _append(self, df: DataFrame, version_path: str) -> None:
        # Repartitioning uses the same hash as bucketing, so each task writes one file.
        with self._table(version_path) as table_name:
            aligned_df = df.to(self._spark.table(table_name).schema)
            aligned_df.repartition(
                _parse_bucket_count(version_path), self._key
            ).write.insertInto(table_name)

    @contextmanager
    def _table(self, version_path: str) -> Iterator[str]:
        table_name = f"medweave_index_{uuid.uuid4().hex}"
        location = (
            qualify_path(self._spark, version_path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} ({self._schema}) USING parquet CLUSTERED BY ({self._key}) SORTED BY ({self._key}) "
            f"INTO {_parse_bucket_count(version_path)} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _parse_bucket_count(version_path: str) -> int:
    return int(version_path.rpartition("-")[2])


def _bucket_filter(keys_df: DataFrame, num_buckets: int) -> Column:
    """Build a filter that selects the bucket files for the given keys. Spark only prunes buckets on literal keys."""
    bucket_rows = (
        keys_df.select(F.pmod(F.hash(*keys_df.columns), num_buckets))
        .distinct()
        .collect()
    )  # At most one row per bucket.
    bucket_ids_sql = ", ".join(str(bucket_id) for (bucket_id,) in bucket_rows) or "NULL"
    return F.expr(
        f"int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]')) IN ({bucket_ids_sql})"
    )
