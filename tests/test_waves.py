"""Tests for batched fetching, conversion and sending, using a fake site, documents and receiver."""

import json
import subprocess
import sys
from collections import Counter
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from medweave.jobs import documents
from medweave.jobs.latency import report_latency
from medweave.jobs.sending import send_instances
from medweave.operators.synthetic import generate_instances
from medweave.sources import waves
from medweave.sources.dicom_format import decode
from medweave.sources.pdf_tools import PLAIN_TOOLS
from medweave.sources.receiver import SendResult, Receiver, store_over_network
from medweave.sources.web import Response, fetch_documents
from tests.odd_tables import make_pdf
from tests.support import assert_rows_equal, make_files, collect_sorted_rows, table

# Local Spark retries failed tasks only if the master URL enables retries, so this script needs its own session.
TASK_FAILURE_SCRIPT = """
import json, os, sys
from pyspark import TaskContext
from pyspark.sql import SparkSession
from medweave.sources.web import Response, fetch_documents

def fetch(url, log=sys.argv[1]):
    task = TaskContext.get()
    with open(log, "a") as requests:
        requests.write(json.dumps([url, task.stageId(), task.partitionId()]) + "\\n")
    if url == "site/99" and not task.attemptNumber():
        os._exit(1)
    return Response(200, None, b"")

settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": 2, "spark.checkpoint.dir": sys.argv[2]}
spark = SparkSession.builder.master("local[2,2]").config(map=settings).getOrCreate()
plan = spark.range(120).selectExpr("concat('site/', id) AS url")
print(fetch_documents(plan, fetch, parallelism=4, calls_per_task=10).where("status_code = 200").count())
"""


def test_task_retry_refetches_only_one_partition_of_one_batch(tmp_path):
    command = [
        sys.executable,
        "-c",
        TASK_FAILURE_SCRIPT,
        tmp_path / "log",
        tmp_path / "scratch",
    ]
    assert subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True
    ).stdout.split()[-1:] == [b"120"]
    requests = [
        json.loads(line) for line in (tmp_path / "log").read_text().splitlines()
    ]
    task_by_url = {
        url: (stage_id, partition_id) for url, stage_id, partition_id in requests
    }
    retried_urls = {
        url for url, count in Counter(url for url, *_ in requests).items() if count > 1
    }
    assert len(set(task_by_url.values())) == 3 * 4
    assert (
        retried_urls
        == {url for url in task_by_url if task_by_url[url] == task_by_url["site/99"]}
        and len(retried_urls) < 20
    )


def test_tasks_per_batch_match_parallelism(spark, monkeypatch):
    def fetch(url):
        return Response(
            TaskContext.get().stageId(), str(TaskContext.get().partitionId()), b""
        )

    monkeypatch.setattr(waves, "_WAVES_PER_TABLE", 2)
    urls_df = spark.range(300).selectExpr("concat(id % 2, '/', id % 75) AS url")
    responses_df = fetch_documents(urls_df, fetch, parallelism=3, calls_per_task=10)
    assert_rows_equal(
        responses_df.select("url"), {(f"{n % 2}/{n % 75}",) for n in range(300)}
    )
    assignments = (
        responses_df.selectExpr("status_code", "content_type", "substring(url, 3)")
        .distinct()
        .collect()
    )
    assert (
        len(assignments) == 75
        and list(
            Counter(
                stage_id for stage_id, _ in {row[:2] for row in assignments}
            ).values()
        )
        == [3] * 5
    )


@pytest.mark.parametrize(
    "seconds, sizes", [(1, [1, 4, 7]), (30, [1, 2, 4, 5]), (600, [1] * 12)]
)
def test_batch_size_grows_only_while_latency_is_low(spark, monkeypatch, seconds, sizes):
    def process_batch(batch_df):
        batch_sizes.append(len(batch_df.inputFiles()))
        assert batch_df.rdd.getNumPartitions() == 2
        return spark.createDataFrame(batch_df.toArrow())

    batch_sizes = []
    monkeypatch.setattr(
        waves,
        "time",
        SimpleNamespace(monotonic=lambda: len(batch_sizes) * seconds),
        raising=False,
    )
    result_df = waves.process_in_batches(
        spark.range(12_000), F.col("id"), process_batch, parallelism=2
    )
    assert batch_sizes == sizes and sorted(
        result_df.toArrow()["id"].to_pylist()
    ) == list(range(12_000))


class TestConvertingWhatChanged:
    @pytest.fixture
    def convert(self, spark, tmp_path):
        folders = str(tmp_path / "raw"), str(tmp_path / "text")
        return partial(
            documents.convert_changed_documents,
            spark,
            *folders,
            dry_run=False,
            tools=PLAIN_TOOLS,
        )

    @staticmethod
    def texts_in(folder):
        return {path.name: path.read_text() for path in folder.glob("*.txt")}

    def test_incremental_run_skips_up_to_date_documents_and_matches_full_run(
        self, spark, convert, tmp_path
    ):
        names = [
            "same.pdf",
            "rewritten.pdf",
            "textless.pdf",
            "twin.PDF",
            "twin.pdf",
            "old/ignored.pdf",
        ]
        raw_dir = make_files(
            tmp_path / "raw",
            {name: make_pdf(name) for name in names} | {"damaged.pdf": ""},
        )
        assert convert().count() == 6
        make_files(
            tmp_path / "raw",
            {
                name: make_pdf(name.upper())
                for name in ("rewritten.pdf", "twin.PDF", "new.pdf")
            },
        )
        (tmp_path / "text/textless.txt").unlink()
        expected_names = [
            "damaged.pdf",
            "new.pdf",
            "rewritten.pdf",
            "textless.pdf",
            "twin.PDF",
            "twin.pdf",
        ]
        full_run_df = documents.convert_documents(
            spark, raw_dir, str(tmp_path / "whole"), dry_run=False, tools=PLAIN_TOOLS
        )
        assert_rows_equal(
            convert(),
            [
                row
                for row in full_run_df.collect()
                if row.object_name.removeprefix("raw/") in expected_names
            ],
        )
        assert self.texts_in(tmp_path / "text") == self.texts_in(tmp_path / "whole")

    def test_interrupted_job_keeps_completed_batches(
        self, convert, tmp_path, monkeypatch
    ):
        def interrupt_after_first_batch(conversions, folder):
            if self.texts_in(tmp_path / "text"):
                raise KeyboardInterrupt
            original_add_texts(conversions, folder)

        original_add_texts = documents.add_texts
        make_files(
            tmp_path / "raw", {f"{n}.pdf": make_pdf(f"text {n}") for n in range(300)}
        )
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(documents, "add_texts", interrupt_after_first_batch)
            convert(calls_per_task=1)
        completed_count = len(self.texts_in(tmp_path / "text"))
        assert 0 < convert().count() == 300 - completed_count
        assert len(self.texts_in(tmp_path / "text")) == 300 and convert().count() == 0


def test_resumed_run_skips_already_stored_instances(spark, tmp_path):
    def run_job(arrival_ids, end_time, rejected_uid=None, **options):
        def send(_, instance):
            return SendResult(
                True, int(instance["sop_instance_uid"] == rejected_uid), 0.0, end_time
            )

        base_row = {"sop_class_uid": "9", "file_meta": {"transfer_syntax_uid": "8"}}
        rows = [
            base_row | {"sop_instance_uid": uid, "arrival_id": n}
            for uid, n in arrival_ids.items()
        ]
        send_log_df = send_instances(
            table(spark, "received_instances", rows),
            str(tmp_path),
            sender=send,
            **options,
        )
        return collect_sorted_rows(send_log_df, "sop_instance_uid", "end_time")

    assert run_job({"1": None, "2": 2, "3": 3, "4": 4}, 1.0, "2", resume=True)[:2] == [
        ("1", 1.0),
        ("2", None),
    ]
    assert run_job({"1": None, "2": 2, "3": 5}, 2.0, resume=True) == [
        ("1", 1.0),
        ("2", 2.0),
        ("3", 2.0),
    ]
    assert sorted((tmp_path / "16KB.txt").read_text().splitlines()) == [
        "0.0 1.0",
        "0.0 2.0",
        "0.0 2.0",
    ]
    assert run_job({"1": None}, 3.0) == [("1", 3.0)]
    assert run_job(
        {"1": None}, 4.0, resume=True, receiver=Receiver(pdu_size=10**6)
    ) == [("1", 4.0)]


def test_logs_each_send_outcome_and_isolates_failures(spark, tmp_path):
    def send(receiver, instance):
        assert (
            instance["pixel_data"] == b""
            and instance["arrival_id"] > 0
            and receiver.timeout == 120
        )
        return results_by_uid[instance["sop_instance_uid"]]

    results_by_uid = {
        "1": SendResult(True, 0, 1.5, 4.0),
        "2": SendResult(True, 0),
        "3": SendResult(True, 7, 1.0, 2.0),
    }
    results_by_uid |= {"4": SendResult(True), "5": SendResult(None, 0, 1.0, 2.0)}
    base_row = {
        "sop_class_uid": "9",
        "file_meta": {"transfer_syntax_uid": "8"},
        "pixel_data": b"",
    }
    rows = [
        base_row | {"arrival_id": n, "sop_instance_uid": uid}
        for n, uid in enumerate([*"1123456", None])
    ]
    rows += [
        rows[1],
        base_row | {"arrival_id": 8, "sop_instance_uid": "7", "file_meta": None},
    ]
    send_log_df = send_instances(
        table(spark, "received_instances", rows), str(tmp_path), sender=send
    )
    assert collect_sorted_rows(
        send_log_df.selectExpr(
            "sop_instance_uid",
            "outcome",
            "store_status",
            "end_time",
            "len(pixel_sha256)",
        )
    ) == [
        ("1", "stored", 0, 4.0, 64),
        ("2", "stored", 0, None, 64),
        ("3", "bad_status", 7, None, None),
        ("4", "no_answer", None, None, None),
        ("5", "not_connected", None, None, None),
        ("6", "not_connected", None, None, None),
        ("7", "unsendable", None, None, None),
    ]
    assert (tmp_path / "16KB.txt").read_text() == "1.5 4.0\n"
    assert spark.read.parquet(str(tmp_path / "send_log")).count() == 7


def test_latency_report_has_one_row_per_pdu_size(spark, tmp_path):
    def send(receiver, instance):
        return SendResult(True, 0, 1.0, 2.0 + 10**5 / receiver.pdu_size)

    for size in 1_000_000, 100_000:
        send_instances(
            generate_instances(spark, 12),
            str(tmp_path),
            Receiver(pdu_size=size),
            send,
            2,
            3,
        )
    report_df = report_latency(spark, str(tmp_path), str(tmp_path / "report"))
    assert collect_sorted_rows(
        report_df, "position", "label", "requests", "mean_s"
    ) == [(1, "100KB", 12, 2.0), (2, "1MB", 12, 1.1)]


def test_missing_package_aborts_job_instead_of_failing_each_send(spark, tmp_path):
    with pytest.raises(PythonException, match="no_such_package"):
        send_instances(
            generate_instances(spark, 1),
            str(tmp_path),
            sender=lambda *_: __import__("no_such_package"),
        )


def test_network_sender_requests_instance_sop_class_and_transfer_syntax(
    spark, monkeypatch
):
    mock_ae = MagicMock()
    mock_ae.associate().send_c_store.return_value = {"Status": 0}
    monkeypatch.setitem(sys.modules, "pynetdicom", SimpleNamespace(AE=lambda: mock_ae))
    monkeypatch.setitem(
        sys.modules,
        "pydicom",
        SimpleNamespace(dcmread=lambda stream: decode(stream.read())),
    )
    (instance,) = (
        generate_instances(spark, 1, PatientID="made up").toArrow().to_pylist()
    )
    result = store_over_network(Receiver("host", 104, 5_000, 9), instance)
    assert (
        result[:2] == (True, 0)
        and result.start_time <= result.end_time
        and mock_ae.dimse_timeout == 9
    )
    mock_ae.associate.assert_called_with("host", 104, max_pdu=5_000)
    mock_ae.add_requested_context.assert_called_once_with(
        instance["sop_class_uid"], "1.2.840.10008.1.2.1"
    )
    assert mock_ae.associate().send_c_store.call_args.args[0]["patient_id"] == "made up"
