"""Streaming jobs for timing log lines and transfer attempts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.dates import as_utc
from medweave.functions.generic import integer_divide
from medweave.operators.archive import UID, filter_with_uid
from medweave.operators.skew import skew_join, union_all
from medweave.operators.sweeps import summarize_latency, parse_timing_lines
from medweave.operators.transfers import is_timed, seconds, succeeded
from medweave.sources.day_log import DayPartitionedLog
from medweave.sources.keyed_table import KeyedTable
from medweave.streaming.job import StreamJob

WINDOW_LENGTH = timedelta(minutes=10)
WINDOW_SLIDE = timedelta(minutes=5)
ALERT_FAILURE_THRESHOLD = 5
RECEIPT_TIMEOUT = timedelta(seconds=120)


class LogSummary(StreamJob):
    """Maintains a running latency summary per chunk size across all sweeps. State is one row per label."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.summary = KeyedTable(
            spark,
            f"{folder}/summary",
            ["label"],
            "label string, requests bigint, invalid_lines bigint, mean_s double, min_s double, max_s double",
        )

    def changes(self, lines: DataFrame) -> DataFrame:
        return summarize_latency(parse_timing_lines(lines), "label")

    def store(self, changes: DataFrame) -> None:
        self.summary.upsert(changes)

    def result(self) -> DataFrame:
        return self.summary.current()


class LatencyMonitor(StreamJob):
    """Aggregates transfer latency and failures per sender over sliding windows.

    ``alert`` is set when most attempts in a window fail and failures reach ``ALERT_FAILURE_THRESHOLD``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._seen = DayPartitionedLog(spark, f"{folder}/seen", "sent_at")
        self.windows = KeyedTable(
            spark,
            f"{folder}/windows",
            ["window_start", "sender"],
            "window_start timestamp_ntz, sender string, attempts bigint, failures bigint, mean_s double, "
            "max_s double, alert boolean",
        )

    def changes(self, attempts: DataFrame) -> DataFrame:
        latency = F.when(succeeded() & is_timed(), seconds()).alias("seconds")
        return attempts.select(
            "attempt_id", "sent_at", "sender", (~succeeded()).alias("failed"), latency
        )

    def store(self, changes: DataFrame) -> None:
        window = F.window(
            "sent_at",
            *(
                f"{span.total_seconds()} seconds"
                for span in (WINDOW_LENGTH, WINDOW_SLIDE)
            ),
        )
        start = window["start"].alias("window_start")
        keys = ["window_start", "sender"]
        failures = F.count_if("failed")
        candidates = self._seen.record(changes, WINDOW_LENGTH).select("*", start)
        affected_rows = skew_join(
            candidates, changes.select(start, "sender").distinct(), keys, "left_semi"
        )
        window_stats = (
            affected_rows.distinct()
            .groupBy(keys)
            .agg(
                F.count("*").alias("attempts"),
                failures.alias("failures"),
                F.avg("seconds").alias("mean_s"),
                F.max("seconds").alias("max_s"),
                (
                    (failures >= ALERT_FAILURE_THRESHOLD)
                    & (2 * failures > F.count("*"))
                ).alias("alert"),
            )
        )
        self.windows.upsert(window_stats)

    def result(self) -> DataFrame:
        return self.windows.current()


class ReceiptMatcher(StreamJob):
    """Matches each successful send to arrivals with the same UID within the timeout.

    Arrivals can be streamed arbitrarily late, so a send can never be finalized as unmatched. Each send is stored
    immediately with a null arrival, and that row appears in the result until a matching receipt is stored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = RECEIPT_TIMEOUT
    ):
        super().__init__(folder)
        self._timeout = timeout
        self._seen = DayPartitionedLog(spark, f"{folder}/seen", "at")
        self.receipts = KeyedTable(
            spark,
            f"{folder}/receipts",
            ["attempt_id", "arrival_id"],
            f"attempt_id bigint, arrival_id bigint, {UID} string, delay_us bigint",
        )

    def changes(self, attempts: DataFrame, received: DataFrame) -> DataFrame:
        sends = attempts.filter(succeeded()).select(
            "attempt_id", UID, F.col("sent_at").alias("at")
        )
        arrivals = received.select("arrival_id", UID, F.col("received_at").alias("at"))
        return filter_with_uid(sends.unionByName(arrivals, allowMissingColumns=True))

    def store(self, changes: DataFrame) -> None:
        candidates = skew_join(
            self._seen.record(changes, self._timeout),
            changes.select(UID).distinct(),
            UID,
            "left_semi",
        )
        sends = changes.filter("attempt_id IS NOT NULL").select("attempt_id", UID)
        receipts = [
            self._matches(changes, candidates),
            self._matches(candidates, changes),
            sends,
        ]
        self.receipts.upsert(union_all(receipts, fill_missing=True).distinct())

    def result(self) -> DataFrame:
        receipts = self.receipts.current()
        matched = receipts.filter("arrival_id IS NOT NULL")
        matched_ids = matched.select("attempt_id").distinct()
        return matched.unionByName(
            receipts.filter("arrival_id IS NULL").join(
                matched_ids, "attempt_id", "left_anti"
            )
        )

    def _matches(self, sent: DataFrame, received: DataFrame) -> DataFrame:
        """Join the sends in ``sent`` to the arrivals in ``received`` that follow within the timeout.

        A matching arrival falls in the send's time slot or the next one. Adding the slot to the join key spreads a
        skewed UID across tasks and compares each send only with arrivals close in time.
        """
        timeout_us = self._timeout // timedelta(microseconds=1)
        event_time_us = F.unix_micros(as_utc(F.col("at")))
        sends = (
            sent.select("attempt_id", UID, event_time_us.alias("sent"))
            .dropna()
            .distinct()
        )
        arrivals = (
            received.select("arrival_id", UID, event_time_us.alias("received"))
            .dropna()
            .distinct()
        )
        send_slot = integer_divide(F.col("sent"), timeout_us)
        pairs = skew_join(
            sends.withColumn("slot", F.explode(F.array(send_slot, send_slot + 1))),
            arrivals.withColumn("slot", integer_divide(F.col("received"), timeout_us)),
            [UID, "slot"],
        )
        delay = F.col("received") - F.col("sent")
        return pairs.filter(delay.between(0, timeout_us)).select(
            "attempt_id", "arrival_id", UID, delay.alias("delay_us")
        )
