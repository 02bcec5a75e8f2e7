"""Upserts on plain Parquet."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medweave.operators.skew import skew_join
from medweave.sources.versions import (
    list_versions,
    is_complete,
    writer_with_success_marker,
    next_version_path,
)

# Path suffix of an incremental batch, which contains only changed rows.
_CHANGES = "-changes"

MAX_BATCHES = 100


class KeyedTable:
    """A merge-on-read table of numbered Parquet batches, where the latest batch containing a key provides its row.

    An upsert writes only the changed rows and never modifies earlier batches, so its cost is independent of
    table size and an interrupted job cannot lose stored rows. A batch is visible only once fully written.
    Upserts are idempotent, which makes replays safe. To keep reads fast, the table is compacted once it
    has more than ``max_batches`` batches. Concurrent writers are not supported.

    With ``newest_by``, the row with the greatest values in those columns wins, regardless of batch. Compaction
    sorts by ``cluster_by``, so filters on that column can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        max_batches: float = MAX_BATCHES,
        newest_by: Sequence[str] = (),
        cluster_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._max_batches = max_batches
        self._schema = StructType.fromDDL(schema)
        self._newest_by = newest_by
        self._cluster_by = cluster_by

    def upsert(self, df: DataFrame) -> None:
        """Insert or update the rows of ``df`` by key. Keys must be unique within ``df``."""
        self._write(df, _CHANGES)
        if (
            math.isfinite(self._max_batches)
            and len(self._live_batches()) > self._max_batches
        ):
            self.compact()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Earlier batches are no longer read and may be expired."""
        self._write(df)

    def compact(self) -> None:
        """Rewrite the current rows as a single batch, which can be read without a shuffle."""
        self.replace(
            self.current().orderBy(self._cluster_by)
            if self._cluster_by
            else self.current()
        )

    def is_new(self) -> bool:
        """Return whether the table has no committed batches yet."""
        return not self._live_batches()

    def all_rows(self) -> DataFrame:
        """Return all stored rows without a shuffle, including superseded rows not yet removed by compaction."""
        return self._spark.read.schema(self._schema).parquet(*self._live_batches())

    def current(
        self, *columns: Column | str, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key.

        Pass ``columns`` to select only the keys and those columns, which keeps wide columns out of the
        deduplication shuffle. Pass ``among``, a DataFrame with a subset of the key columns, to return
        only the matching rows.
        """
        batch_paths = self._live_batches()
        selected_cols = (
            [*self._keys, *columns] if columns else self._schema.fieldNames()
        )
        batch_name = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        row_version = F.struct(*self._newest_by, batch_name).alias("_newness")
        df = (
            self._spark.read.schema(self._schema)
            .parquet(*batch_paths)
            .select(*selected_cols, row_version)
        )
        if among is not None:
            df = skew_join(df, among, among.columns, "left_semi")
        if len(batch_paths) > 1:
            # Each key has at most one row per batch, so this window has no hot keys.
            recency_rank = F.row_number().over(
                Window.partitionBy(*self._keys).orderBy(F.desc("_newness"))
            )
            df = df.withColumn("_age", recency_rank).filter(F.col("_age") == 1)
        return df.drop("_newness", "_age")

    def _live_batches(self) -> list[str]:
        batch_paths = []
        for path in list_versions(self._spark, self._path):
            if is_complete(self._spark, path):
                batch_paths.append(path)
                if not path.endswith(_CHANGES):
                    break
        return batch_paths

    def _write(self, df: DataFrame, suffix: str = "") -> None:
        conformed_df = df.select(*self._schema.fieldNames()).to(self._schema)
        writer_with_success_marker(conformed_df).parquet(
            next_version_path(self._spark, self._path) + suffix
        )
