"""Tests for reading a sweep's timing logs and generating timing logs from transfer attempts."""

from medweave.jobs.latency import log_transfers, report_latency
from medweave.operators.sweeps import summarize_latency
from medweave.sources.tables import load_table
from medweave.sources.timing_logs import scan_run_totals, scan_transfer_logs
from tests.support import assert_rows_equal, make_files, collect_sorted_rows, table

# The malformed lines and log messages are synthetic.
LATENCY_SWEEP_FILES = {
    "s/1MB.txt": "10 13.4\n10.0 17.92\n10 nan\n",
    "s/100KB.txt": "0 0.125\n0 0.13\n\n",
    "s/1GB.txt": "1 2\n",
    "s/16KB.txt": "0 12.5",
    "s/2MB.txt": "aborted\n",
    "s/16KB_time.txt": "1.5\na warning\n 136.263\r\n",
    "s/1MB_time.txt": "78,9\n",
    "2MB_time.txt": "",
}


def test_report_sorts_by_size_and_quarantines_malformed_lines(spark, tmp_path):
    report = report_latency(
        spark, make_files(tmp_path / "sweeps", LATENCY_SWEEP_FILES), str(tmp_path)
    )
    assert [
        (row.position, row.requests, row.report_line) for row in report.collect()
    ] == [
        (1, 1, "16KB   : mean=12.5s min=12.5s max=12.5s"),
        (2, 2, "100KB  : mean=0.12s min=0.12s max=0.13s"),
        (3, 2, "1MB    : mean=5.66s min=03.4s max=7.92s"),
        (4, 1, "1GB    : mean=01.0s min=01.0s max=01.0s"),
    ]
    quarantine_df = load_table(spark, str(tmp_path), "quarantine")
    assert_rows_equal(
        quarantine_df,
        [("s/1MB.txt", "10 nan"), ("s/100KB.txt", ""), ("s/2MB.txt", "aborted")],
    )
    assert (
        tmp_path / "request_times/s/1MB_request_times.txt"
    ).read_text() == "RequestTime\n3.4\n7.92\n"


def test_request_times_output_mirrors_deeply_nested_input_folders(spark, tmp_path):
    sweep = "/".join(["a long folder name"] * 20)
    report_latency(
        spark,
        make_files(tmp_path / "sweeps", {f"{sweep}/1MB.txt": "1 2\n"}),
        str(tmp_path),
    )
    assert (
        tmp_path / "request_times" / sweep / "1MB_request_times.txt"
    ).read_text() == "RequestTime\n1.0\n"


def test_run_totals_use_last_numeric_line(spark, tmp_path):
    assert collect_sorted_rows(
        scan_run_totals(spark, make_files(tmp_path, LATENCY_SWEEP_FILES))
    ) == [
        ("2MB_time.txt", "", "2MB", None, 0),
        ("s/16KB_time.txt", "s", "16KB", 136.263, 2),
        ("s/1MB_time.txt", "s", "1MB", None, 1),
    ]


def test_transfer_logs_round_trip_exactly_and_unlogged_attempts_have_reasons(
    spark, tmp_path
):
    valid_attempt = {
        "run_id": 1,
        "established": True,
        "store_status": 0,
        "start_time": 1e-5,
        "end_time": 123456789.00000001,
    }
    overrides = [
        {"pdu_label": "1MB"},
        {"start_time": -2.0, "end_time": -3.0},
        {"established": None},
        {"store_status": None},
        {"store_status": 45056},
        {"end_time": float("nan")},
    ]
    attempts = [
        valid_attempt | override | {"attempt_id": attempt_id}
        for attempt_id, override in enumerate(overrides)
    ]
    assert (
        log_transfers(
            table(spark, "transfer_attempts", attempts * 2), str(tmp_path)
        ).count()
        == 2
    )
    logs = scan_transfer_logs(spark, str(tmp_path / "timing_logs"))
    assert collect_sorted_rows(logs, "label", "StartTime", "EndTime") == [
        ("1MB", 1e-5, 123456789.00000001),
        (None, -2.0, -3.0),
    ]
    assert collect_sorted_rows(summarize_latency(logs, "label"), "mean_s") == [
        (-1.0,),
        (123456789.0,),
    ]
    reasons = collect_sorted_rows(
        load_table(spark, str(tmp_path), "unlogged"), "attempt_id", "reason"
    )
    assert reasons == [
        (2, "not_connected"),
        (3, "no_answer"),
        (4, "refused"),
        (5, "untimed"),
    ]
