"""Analyze chunk size sweeps from the ``(file_path, line_no, line)`` rows of their output files.

A sweep is a folder of results from repeating the same transfers at several chunk sizes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medweave.functions.text import (
    base_name,
    drop_last_chars,
    parent_folder,
    is_full_match,
    strip_ascii,
)
from medweave.functions.timing import (
    TIMESTAMP_PATTERN,
    from_hundredths,
    format_latency_line,
    size_label_bytes,
    to_hundredths,
)
from medweave.operators.skew import tiled_self_join
from medweave.sources.scratch import materialize

DEFAULT_LABEL = "16KB"

_LOG_ENDING, _TOTAL_ENDING = ".txt", "_time.txt"


def is_log_file(path: Column) -> Column:
    """Check whether a path is a timing log, whose label ends in a byte unit."""
    return path.endswith(f"B{_LOG_ENDING}")


def is_total_file(path: Column) -> Column:
    """Check whether a path is a configuration's wall time file."""
    return path.endswith(_TOTAL_ENDING)


def _label_from_path(suffix: str) -> Column:
    return drop_last_chars(base_name(F.col("file_path")), len(suffix))


def with_start_end_times(lines: DataFrame, signed: bool = False) -> DataFrame:
    """Add ``StartTime`` and ``EndTime``, both null unless ``line`` is exactly two numbers separated by a space."""
    line = F.col("line")
    number_pattern = f"-?{TIMESTAMP_PATTERN}" if signed else TIMESTAMP_PATTERN
    valid_line = F.when(is_full_match(line, f"{number_pattern} {number_pattern}"), line)
    return lines.withColumns(
        {
            "StartTime": F.substring_index(valid_line, " ", 1).cast("double"),
            "EndTime": F.substring_index(valid_line, " ", -1).cast("double"),
        }
    )


def parse_timing_lines(lines: DataFrame) -> DataFrame:
    """Parse timestamps from ``*B.txt`` logs and add the ``label`` from the file name. Invalid lines are kept."""
    log_lines = lines.filter(is_log_file(F.col("file_path")))
    return with_start_end_times(
        log_lines.withColumn("label", _label_from_path(_LOG_ENDING))
    )


def _duration_hundredths() -> Column:
    return to_hundredths(F.col("EndTime") - F.col("StartTime"))


def compute_request_durations(timings: DataFrame) -> DataFrame:
    """Keep valid lines and add ``request_time``: end minus start, rounded half to even to two decimal places."""
    valid_df = timings.filter(F.col("StartTime").isNotNull())
    return valid_df.withColumn("request_time", from_hundredths(_duration_hundredths()))


def summarize_latency(timings: DataFrame, *keys: str) -> DataFrame:
    """Compute valid and invalid line counts and the mean, minimum and maximum request time per group.

    The statistics use rounded request times, and the mean is rounded again. Supports streaming DataFrames.
    """
    return (
        timings.withColumn("hundredths", _duration_hundredths())
        .groupBy(*keys)
        .agg(
            F.count("hundredths").alias("requests"),
            F.count_if(F.isnull("hundredths")).alias("invalid_lines"),
            from_hundredths(F.avg("hundredths")).alias("mean_s"),
            from_hundredths(F.min("hundredths")).alias("min_s"),
            from_hundredths(F.max("hundredths")).alias("max_s"),
        )
    )


def summarize_logs(timings: DataFrame) -> DataFrame:
    """Return the ``summarize_latency`` statistics for each log with at least one valid line."""
    return (
        summarize_latency(timings, "file_path", "label")
        .filter("requests > 0")
        .drop("invalid_lines")
    )


def order_by_size(logs: DataFrame) -> DataFrame:
    """Add each log's ``size_bytes`` and its ``position`` by size within its sweep, with unknown sizes last."""
    # A sweep has one log per label, so each window partition is bounded by the number of labels.
    sweep_window = Window.partitionBy(parent_folder(F.col("file_path")))
    position = F.row_number().over(
        sweep_window.orderBy(F.asc_nulls_last("size_bytes"), "label")
    )
    return logs.withColumn("size_bytes", size_label_bytes(F.col("label"))).withColumn(
        "position", position
    )


def build_sweep_report(timings: DataFrame) -> DataFrame:
    """Return one row per log with its latency summary, size rank within its sweep and formatted report line."""
    stat_cols = ["mean_s", "min_s", "max_s"]
    report_line = format_latency_line(F.col("label"), *map(F.col, stat_cols))
    return order_by_size(summarize_logs(timings)).select(
        "file_path",
        "label",
        "size_bytes",
        "position",
        "requests",
        *stat_cols,
        report_line.alias("report_line"),
    )


def run_totals(lines: DataFrame) -> DataFrame:
    """Parse ``wall_seconds`` from the last numeric line of each wall time file and count its ``other_lines``.

    The file may also contain output from the timed command, but the timer always writes last.
    """
    stripped_line = strip_ascii(F.col("line"))
    seconds = F.when(
        is_full_match(stripped_line, TIMESTAMP_PATTERN), stripped_line
    ).cast("double")
    wall_seconds = F.max_by(seconds, F.when(seconds.isNotNull(), F.col("line_no")))
    return (
        lines.filter(is_total_file(F.col("file_path")))
        .groupBy("file_path")
        .agg(
            parent_folder(F.col("file_path")).alias("folder"),
            _label_from_path(_TOTAL_ENDING).alias("label"),
            wall_seconds.alias("wall_seconds"),
            (F.count("line") - wall_seconds.isNotNull().cast("long")).alias(
                "other_lines"
            ),
        )
    )


def compute_throughput(
    timings: DataFrame, totals: DataFrame, default_label: str = DEFAULT_LABEL
) -> DataFrame:
    """Compute each configuration's requests per second and ``speedup`` over its sweep's default chunk size."""
    join_keys = ["folder", "label"]
    request_counts = timings.groupBy(
        parent_folder(F.col("file_path")).alias("folder"), "label"
    ).agg(F.count("StartTime").alias("requests"))
    wall_times = totals.filter(F.col("label").endswith("B")).select(
        *join_keys, "wall_seconds"
    )
    rates = request_counts.join(wall_times, join_keys, "full").withColumn(
        "requests_per_second", F.try_divide("requests", "wall_seconds")
    )
    # A sweep has one row per label, so each window partition is bounded by the number of labels.
    rate_if_default = F.when(
        F.col("label") == default_label, F.col("requests_per_second")
    )
    baseline_rate = F.max(rate_if_default).over(Window.partitionBy("folder"))
    return rates.withColumn(
        "speedup", F.try_divide("requests_per_second", baseline_rate)
    )


def compare_label_pairs(timings: DataFrame) -> DataFrame:
    """Summarize the mean latency differences for each pair of labels, across the sweeps that ran both.

    Pairing within a sweep controls for the machine and network that the sweep ran on.
    """
    mean_latencies = summarize_logs(timings).select(
        parent_folder(F.col("file_path")).alias("folder"),
        "label",
        to_hundredths(F.col("mean_s")).alias("mean"),
    )
    difference = F.col("a.mean") - F.col("b.mean")
    return (
        tiled_self_join(materialize(mean_latencies), "folder", "label")
        .groupBy(F.col("a.label").alias("label_a"), F.col("b.label").alias("label_b"))
        .agg(
            F.count("*").alias("sweeps"),
            F.count_if(difference < 0).alias("a_faster"),
            F.count_if(difference > 0).alias("b_faster"),
            (F.avg(difference) / 100).alias("mean_diff_s"),
            (F.stddev_samp(difference) / 100 / F.sqrt(F.count("*"))).alias(
                "std_error_s"
            ),
        )
    )
