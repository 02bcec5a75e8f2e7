"""Queries that run a streaming job until it has processed all available input.

Rerunning a query with the same ``output`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from medweave.sources.scratch import new_scratch_folder
from medweave.sources.tables import read_table, stream_table
from medweave.streaming.archive import ArchiveIngestJob, StudySessionizer
from medweave.streaming.lineage import DocumentIngestJob, LineageUpdateJob
from medweave.streaming.transfers import LatencyMonitor, LogSummary, ReceiptMatcher


def stream_store_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store accepted documents as fetch results arrive, deduplicating by object name and recording failures."""
    job = DocumentIngestJob(
        output or new_scratch_folder(spark),
        read_table(spark, data_dir, "stored_objects"),
    )
    return job.catch_up(stream_table(spark, data_dir, "http_responses"))


def stream_lineage_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the lineage graph from new summary texts and return the added edges."""
    job = LineageUpdateJob(
        output or new_scratch_folder(spark), read_table(spark, data_dir, "citations")
    )
    return job.catch_up(stream_table(spark, data_dir, "summary_texts"))


def stream_log_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running latency summary per chunk size across all sweeps as their logs are written."""
    job = LogSummary(spark, output or new_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "log_lines"))


def stream_latency_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate latency and failures per sender over sliding windows, flagging windows with a high failure rate."""
    job = LatencyMonitor(spark, output or new_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "transfer_attempts"))


def stream_transfer_receipts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Left join successful sends to their arrivals, with null arrival columns if none was received in time."""
    job = ReceiptMatcher(spark, output or new_scratch_folder(spark))
    return job.catch_up(
        stream_table(spark, data_dir, "transfer_attempts"),
        stream_table(spark, data_dir, "received_instances"),
    )


def stream_archive_instances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert received instances into the archive, keeping the latest record for each UID."""
    job = ArchiveIngestJob(spark, output or new_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "received_instances"))


def stream_study_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the image arrivals of each study, closing a session after an inactivity gap."""
    job = StudySessionizer(spark, output or new_scratch_folder(spark))
    return job.catch_up(stream_table(spark, data_dir, "received_instances"))
