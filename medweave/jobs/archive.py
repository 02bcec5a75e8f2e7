"""The persistent image archive and its version history. Merges are idempotent and order-independent."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.operators.archive import (
    ARRIVAL_ORDER,
    UID,
    get_instances_to_upsert,
    hash_arrival_contents,
    deduplicate_by_uid,
    get_latest_instances,
    versions,
)
from medweave.operators.skew import skew_join
from medweave.sources.bucketed_index import BucketedIndex
from medweave.sources.keyed_table import MAX_BATCHES, KeyedTable
from medweave.sources.scratch import materialize, release
from medweave.sources.side_by_side import run_concurrently
from medweave.sources.tables import SCHEMAS


class Archive:
    """Stores the latest full record per UID in ``<folder>/archive``. Records without a UID go to ``quarantine``.

    A merge looks up existing UIDs only in ``uid_index``, a narrow, bucketed table of each UID's latest arrival time.
    It reads just the buckets for the incoming UIDs and does not shuffle them. The index only avoids redundant writes:
    the archive can determine each UID's latest row without it. Any ``schema`` that includes the UID and the arrival
    order columns is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_batches: int = MAX_BATCHES,
        schema: str = SCHEMAS["received_instances"],
    ):
        # Compaction rewrites all pixel data in the archive, so it only runs on request.
        self.table = KeyedTable(
            spark, f"{folder}/archive", [UID], schema, math.inf, ARRIVAL_ORDER
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", ["arrival_id"], schema, math.inf
        )
        index_schema = f"{UID} string, received_at timestamp_ntz, arrival_id bigint"
        self.index = BucketedIndex(
            spark, f"{folder}/uid_index", UID, index_schema, ARRIVAL_ORDER, max_batches
        )

    def merge(self, received: DataFrame) -> None:
        """Upsert a batch of arrivals without reading or rewriting pixel data that is already archived."""
        without_uid = received.filter(F.isnull(UID)).dropDuplicates(["arrival_id"])
        run_concurrently(
            received.sparkSession,
            lambda: self._store(received),
            lambda: self.quarantine.upsert(without_uid),
        )

    def instances(self, uids: DataFrame | None = None) -> DataFrame:
        """Return the latest full record for each UID, optionally filtered to ``uids``.

        Duplicate UIDs are detected from the UID column alone. As long as they are few enough to
        broadcast, only their pixel data is shuffled.
        """
        rows = self.table.all_rows()
        return deduplicate_by_uid(
            rows
            if uids is None
            else rows.join(uids, UID, "left_semi").select(rows.columns)
        )

    def compact(self) -> None:
        """Rewrite ``instances`` as one batch, so earlier batches and their superseded images can be expired."""
        self.table.replace(self.instances())

    def _store(self, received: DataFrame) -> None:
        latest = materialize(get_latest_instances(received.select(UID, *ARRIVAL_ORDER)))
        existing = self.index.look_up(latest)
        self.table.upsert(get_instances_to_upsert(existing, received))
        self.index.add(latest)
        release(latest, existing)


class VersionHistory:
    """Stores every version of each UID in ``<folder>/history``.

    A late arrival can split a version in two, so each arrival's content hash is kept in ``<folder>/arrivals``.
    It can never merge two versions, so a UID's recomputed versions always overwrite all its old version numbers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.arrivals = KeyedTable(
            spark,
            f"{folder}/arrivals",
            ["arrival_id"],
            f"{UID} string, received_at timestamp_ntz, arrival_id bigint, content string",
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/history",
            [UID, "version"],
            f"{UID} string, version int, arrival_id bigint, arrivals bigint, "
            "valid_from timestamp_ntz, valid_to timestamp_ntz",
        )

    def merge(self, received: DataFrame) -> None:
        """Upsert a batch of arrivals and recompute the versions of the affected UIDs."""
        content_hashes = materialize(hash_arrival_contents(received))
        self.arrivals.upsert(content_hashes)
        affected = skew_join(
            self.arrivals.all_rows(),
            content_hashes.select(UID).distinct(),
            UID,
            "left_semi",
        )
        self.table.upsert(versions(affected.distinct()))
