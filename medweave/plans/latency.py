"""Queries on the benchmark sweep logs and the transfer attempt log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.timing import size_label_bytes
from medweave.jobs.latency import log_transfers
from medweave.operators import sweeps, transfers
from medweave.sources.scratch import new_scratch_folder
from medweave.sources.tables import read_table
from medweave.sources.timing_logs import scan_request_times, write_request_times


def _read_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweeps.parse_timing_lines(read_table(spark, data_dir, "log_lines"))


def _read_transfer_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfer_attempts")


def request_durations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the request duration of each logged transfer. Writes CSV per label to ``request_times``."""
    durations = sweeps.compute_request_durations(_read_timings(spark, data_dir))
    write_request_times(durations, output or new_scratch_folder(spark))
    return durations.select("file_path", "line_no", "label", "request_time")


def export_request_times(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the request durations per label as CSV and return the rows read back from the files."""
    durations = sweeps.compute_request_durations(_read_timings(spark, data_dir))
    return scan_request_times(
        spark, write_request_times(durations, output or new_scratch_folder(spark))
    )


def latency_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum request latency per chunk size across all sweeps."""
    return sweeps.summarize_latency(_read_timings(spark, data_dir), "label")


def logs_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's chunk size and its rank by size within its sweep."""
    return sweeps.order_by_size(
        _read_timings(spark, data_dir).select("file_path", "label").distinct()
    )


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted summary line for each log."""
    return sweeps.build_sweep_report(_read_timings(spark, data_dir)).select(
        "file_path", "report_line"
    )


def chunk_sizes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk size label used by senders, with its size in bytes and distinct attempt count."""
    return (
        _read_transfer_attempts(spark, data_dir)
        .groupBy("pdu_label")
        .agg(
            size_label_bytes(F.col("pdu_label")).alias("size_bytes"),
            F.count_distinct("attempt_id").alias("attempts"),
        )
    )


def sweep_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second for each sweep configuration and its speedup over the 16KB default."""
    totals = sweeps.run_totals(read_table(spark, data_dir, "log_lines"))
    return sweeps.compute_throughput(_read_timings(spark, data_dir), totals)


def compare_pdu_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean latency between each pair of chunk sizes using paired differences within sweeps."""
    return sweeps.compare_label_pairs(_read_timings(spark, data_dir))


def successful_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts that connected, were stored successfully and have a recorded duration."""
    return transfers.filter_successful_transfers(
        _read_transfer_attempts(spark, data_dir)
    )


def log_successful_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the attempt log to ``timing_logs`` and write the excluded attempts to ``unlogged``."""
    return log_transfers(
        _read_transfer_attempts(spark, data_dir), output or new_scratch_folder(spark)
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact percentiles of transfer latency per chunk size."""
    return transfers.compute_latency_distribution(
        _read_transfer_attempts(spark, data_dir)
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transfer latency percentiles per chunk size, both daily and for the whole period."""
    return transfers.estimate_latency_percentiles(
        _read_transfer_attempts(spark, data_dir)
    )


def transfer_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the failures omitted from timing logs by sender, chunk size and cause."""
    return transfers.compute_failure_rates(_read_transfer_attempts(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed peak and mean concurrency and the total busy time for each run."""
    return transfers.compute_concurrency(_read_transfer_attempts(spark, data_dir))


def latency_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transfer latency by chunk size and number of concurrent transfers."""
    return transfers.compute_latency_by_concurrency(
        _read_transfer_attempts(spark, data_dir)
    )


def best_pdu_by_image_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank chunk sizes by mean transfer latency within each image size bucket."""
    return transfers.rank_chunk_sizes(_read_transfer_attempts(spark, data_dir))


def slow_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-latency outliers among transfers with the same chunk size and image size bucket."""
    return transfers.find_latency_outliers(_read_transfer_attempts(spark, data_dir))


def transfer_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages (streaks of consecutive failed transfers) in each run and report when each ended."""
    return transfers.detect_outages(_read_transfer_attempts(spark, data_dir))


def reconcile_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sender logs with received instances to find lost and unexpected images."""
    return transfers.reconcile(
        _read_transfer_attempts(spark, data_dir),
        read_table(spark, data_dir, "received_instances"),
    )
