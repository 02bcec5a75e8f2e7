"""Streaming jobs for received imaging instances."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medweave.jobs.archive import Archive
from medweave.operators.archive import (
    STUDY,
    UID,
    pixel_bytes,
    pixel_digest,
    filter_with_uid,
)
from medweave.operators.skew import skew_join
from medweave.sources.day_log import DayPartitionedLog
from medweave.sources.keyed_table import KeyedTable
from medweave.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=10)


class ArchiveIngestJob(StreamJob):
    """Merges arrivals into an ``Archive`` and records each in the narrow ``arrivals`` table to count resends.

    All state is kept in the tables, so pixel data never enters a state store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.archive = Archive(spark, folder)
        self.arrivals = KeyedTable(
            spark,
            f"{folder}/arrivals",
            ["arrival_id"],
            f"arrival_id bigint, {UID} string, received_at timestamp_ntz",
        )

    def changes(self, received: DataFrame) -> DataFrame:
        return received

    def store(self, changes: DataFrame) -> None:
        self.arrivals.upsert(
            filter_with_uid(changes).select("arrival_id", UID, "received_at").distinct()
        )
        self.archive.merge(changes)

    def result(self) -> DataFrame:
        arrival_stats = (
            self.arrivals.current()
            .groupBy(UID)
            .agg(
                F.count("*").alias("arrivals"),
                F.min("received_at").alias("first_received_at"),
            )
        )
        archived = self.archive.table.current(
            "arrival_id", "received_at", "study_description", pixel_digest()
        )
        return archived.join(arrival_stats, UID)


class StudySessionizer(StreamJob):
    """Groups each study's arrivals into sessions separated by more than ``gap`` of inactivity.

    Arrivals in the same slot (a tumbling window of length ``gap``) always share a session, so a micro-batch only
    re-aggregates the affected rows of the ``slots`` table. A study's slots are then merged into sessions. The slot
    count is bounded by the study's time span, regardless of its image count. Each session is stored under its first
    slot and the other slots hold null values, so a late arrival that bridges two sessions clears the second.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(folder)
        self._gap = gap
        self._seen = DayPartitionedLog(spark, f"{folder}/seen", "received_at")
        schema = (
            f"{STUDY} string, slot timestamp_ntz, session_start timestamp_ntz, session_end timestamp_ntz, "
            "arrivals bigint, pixel_bytes bigint"
        )
        self.slots = KeyedTable(spark, f"{folder}/slots", [STUDY, "slot"], schema)
        self.sessions = KeyedTable(spark, f"{folder}/sessions", [STUDY, "slot"], schema)

    def changes(self, received: DataFrame) -> DataFrame:
        return received.filter(F.col(STUDY).isNotNull()).select(
            "arrival_id", STUDY, "received_at", pixel_bytes()
        )

    def store(self, changes: DataFrame) -> None:
        slot = F.window("received_at", f"{self._gap.total_seconds()} seconds")[
            "start"
        ].alias("slot")
        candidates = self._seen.record(changes, self._gap).select("*", slot)
        affected_rows = skew_join(
            candidates,
            changes.select(STUDY, slot).distinct(),
            [STUDY, "slot"],
            "left_semi",
        )
        slot_stats = (
            affected_rows.distinct()
            .groupBy(STUDY, "slot")
            .agg(
                F.min("received_at").alias("session_start"),
                F.max("received_at").alias("session_end"),
                F.count("*").alias("arrivals"),
                F.sum("pixel_bytes").alias("pixel_bytes"),
            )
        )
        self.slots.upsert(slot_stats)
        self.sessions.upsert(
            self._chain(self.slots.current(among=changes.select(STUDY).distinct()))
        )

    def result(self) -> DataFrame:
        return self.sessions.current().filter("session_start IS NOT NULL").drop("slot")

    def _chain(self, slots: DataFrame) -> DataFrame:
        study_window = Window.partitionBy(STUDY).orderBy("slot")
        continues_session = (
            F.col("session_start")
            <= F.lag("session_end").over(study_window) + self._gap
        )
        sessionized = slots.withColumn(
            "opens", ~continues_session.eqNullSafe(True)
        ).withColumn("session", F.count_if("opens").over(study_window))
        aggregations = {
            "session_start": F.min,
            "session_end": F.max,
            "arrivals": F.sum,
            "pixel_bytes": F.sum,
        }
        session_window = Window.partitionBy(STUDY, "session")
        return sessionized.withColumns(
            {
                name: F.when(F.col("opens"), agg_fn(name).over(session_window))
                for name, agg_fn in aggregations.items()
            }
        )
