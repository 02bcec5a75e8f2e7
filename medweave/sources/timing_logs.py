"""Readers and writers for the files of a chunk size sweep.

``<label>.txt`` logs the ``start end`` timestamps of each successful transfer at one chunk size, and
``<label>_time.txt`` holds the total wall time for that configuration.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.text import drop_last_chars, split_lines
from medweave.functions.timing import plain_decimal
from medweave.operators.sweeps import (
    is_log_file,
    is_total_file,
    parse_timing_lines,
    run_totals,
    with_start_end_times,
)
from medweave.sources.file_sources import read_lines, union_skipped_files
from medweave.sources.files import decode_body_utf8
from medweave.sources.joined_files import FileLayout, write_joined_files
from medweave.sources.listing import list_files, scan_files
from medweave.sources.versions import (
    writer_with_success_marker,
    next_version_path,
    resolve_read_path,
)


def scan_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse every line of the ``*B.txt`` logs under ``folder``, recursively. See ``parse_timing_lines``."""
    log_files = list_files(spark, folder).filter(is_log_file(F.col("file_path")))
    return parse_timing_lines(
        union_skipped_files(read_lines(spark, folder, "*B.txt"), log_files, folder)
    )


def scan_run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the wall time from every ``*_time.txt`` file under ``folder``, recursively. See ``run_totals``."""
    files = decode_body_utf8(
        scan_files(spark, folder, is_total_file(F.col("file_path")))
    )
    lines = F.posexplode_outer(split_lines(F.col("body"))).alias("line_no", "line")
    return run_totals(files.select("file_path", lines))


def write_log_request_times(durations: DataFrame, folder: str) -> None:
    """For each log ``<sweep>/<label>.txt``, write ``<sweep>/<label>_request_times.txt`` under ``folder``.

    It is a one-column CSV headed ``RequestTime``, in ascending order.
    """
    items = durations.select(
        F.concat(
            drop_last_chars(F.col("file_path"), len(".txt")),
            F.lit("_request_times.txt"),
        ).alias("file_path"),
        F.lit(0).alias("section"),
        plain_decimal(F.col("request_time")).alias("text"),
        "request_time",
    )
    write_joined_files(
        items, folder, FileLayout(["RequestTime\n"], "\n", "\n"), "request_time"
    )


def write_request_times(durations: DataFrame, folder: str) -> str:
    """Write the ``RequestTime`` values of all logs as single-column CSV partitioned by label, and return the path."""
    path = f"{folder}/request_times"
    times = durations.select(
        "label", plain_decimal(F.col("request_time")).alias("RequestTime")
    )
    writer_with_success_marker(times).partitionBy("label").csv(
        next_version_path(times.sparkSession, path), header=True
    )
    return path


def scan_request_times(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_request_times`` as ``(label, request_time)``."""
    times = spark.read.schema("RequestTime double, label string").csv(
        resolve_read_path(spark, path), header=True
    )
    return times.select("label", F.col("RequestTime").alias("request_time"))


def _format_timing_line() -> Column:
    return F.concat_ws(
        " ", plain_decimal(F.col("start_time")), plain_decimal(F.col("end_time"))
    )


def write_timing_log(transfers: DataFrame, sweep: str, label: str) -> None:
    """Overwrite ``<sweep>/<label>.txt`` with one line per transfer that has both timestamps, sorted by start time."""
    timed_transfers = transfers.filter(
        "start_time IS NOT NULL AND end_time IS NOT NULL"
    )
    lines = timed_transfers.select(
        F.concat(_format_timing_line(), F.lit("\n")).alias("text"),
        "start_time",
        "end_time",
    )
    # An empty placeholder row ensures the file is written even if no transfer was timed.
    placeholder = transfers.sparkSession.range(1).select(F.lit("").alias("text"))
    items = lines.unionByName(placeholder, allowMissingColumns=True)
    file_items = items.withColumns(
        {"file_path": F.lit(f"{label}.txt"), "section": F.lit(0)}
    )
    write_joined_files(
        file_items, sweep, FileLayout([""], "", ""), "start_time", "end_time"
    )


def write_transfer_logs(transfers: DataFrame, folder: str) -> str:
    """Write headerless ``start end`` lines partitioned by ``pdu_label``, and return the path."""
    path = f"{folder}/timing_logs"
    logs = transfers.select(F.col("pdu_label").alias("label"), _format_timing_line())
    writer_with_success_marker(logs).partitionBy("label").text(
        next_version_path(logs.sparkSession, path)
    )
    return path


def scan_transfer_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_transfer_logs`` as ``(label, line, StartTime, EndTime)``."""
    lines = spark.read.schema("value string, label string").text(
        resolve_read_path(spark, path)
    )
    return with_start_end_times(
        lines.select("label", F.col("value").alias("line")), signed=True
    )
