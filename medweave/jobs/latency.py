"""Write timing logs and report latency for chunk size sweeps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.text import parent_folder
from medweave.operators.sweeps import compute_request_durations, build_sweep_report
from medweave.operators.transfers import (
    filter_successful_transfers,
    find_unlogged_attempts,
)
from medweave.sources.scratch import materialize
from medweave.sources.side_by_side import run_concurrently
from medweave.sources.tables import save_table
from medweave.sources.timing_logs import (
    scan_timings,
    write_log_request_times,
    write_transfer_logs,
)


def report_latency(spark: SparkSession, sweeps_dir: str, output: str) -> DataFrame:
    """Summarise each timing log under ``sweeps_dir``, ordered by sweep and then by chunk size.

    Each log's request durations are written to ``<output>/request_times``, mirroring the input directory layout.
    Invalid lines are written to ``<output>/quarantine``.
    """
    timings = materialize(scan_timings(spark, sweeps_dir))
    run_concurrently(
        spark,
        lambda: save_table(
            timings.filter(F.isnull("StartTime")).select("file_path", "line"),
            output,
            "quarantine",
        ),
        lambda: write_log_request_times(
            compute_request_durations(timings), f"{output}/request_times"
        ),
    )
    return build_sweep_report(timings).orderBy(
        parent_folder(F.col("file_path")), "position"
    )


def log_transfers(attempts: DataFrame, output: str) -> DataFrame:
    """Write the successful attempts to ``<output>/timing_logs`` and return them.

    All other attempts are written to ``<output>/unlogged`` with the reason they were excluded.
    """
    transfers = materialize(filter_successful_transfers(attempts))
    run_concurrently(
        attempts.sparkSession,
        lambda: write_transfer_logs(transfers, output),
        lambda: save_table(find_unlogged_attempts(attempts), output, "unlogged"),
    )
    return transfers
