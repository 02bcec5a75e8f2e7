"""Tests that each streaming job converges to the batch result despite out-of-order input and restarts."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from medweave.jobs.documents import convert_documents
from medweave.plans import collection, streams, streams_sql
from medweave.sources.day_log import DayPartitionedLog
from medweave.sources.documents import list_stored_document_ids
from medweave.sources.keyed_table import KeyedTable
from medweave.sources.pdf_tools import PLAIN_TOOLS
from medweave.sources.tables import read_table, stream_table
from medweave.streaming.lineage import DocumentIngestJob, LineageUpdateJob
from tests.odd_tables import make_pdf, write_rows, write_tables
from tests.support import assert_matches_sql, make_files, collect_sorted_rows

STREAMED_TABLES = {
    "stream_store_documents": ["http_responses"],
    "stream_lineage_edges": ["summary_texts"],
    "stream_log_summary": ["log_lines"],
    "stream_latency_windows": ["transfer_attempts"],
    "stream_transfer_receipts": ["transfer_attempts", "received_instances"],
    "stream_archive_instances": ["received_instances"],
    "stream_study_sessions": ["received_instances"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_exactly_once_results_with_late_data_and_mid_batch_failure(
    spark, odd_rows, odd_dir, tmp_path, monkeypatch, name
):
    rng = random.Random(4)
    streamed_rows = {
        table: rng.sample(odd_rows[table], len(odd_rows[table]))
        for table in STREAMED_TABLES[name]
    }
    data_dir = write_tables(
        {table: rows for table, rows in odd_rows.items() if table not in streamed_rows},
        tmp_path,
    )
    original_upsert = KeyedTable.upsert

    def write_part_and_run(part):
        for table, rows in streamed_rows.items():
            write_rows(
                table, rows[part::3], tmp_path / f"{table}.parquet" / f"{part}.parquet"
            )
        return getattr(streams, name)(spark, data_dir, str(tmp_path / "output"))

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    write_part_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        write_part_and_run(1)
    assert_matches_sql(
        write_part_and_run(2), getattr(streams_sql, name.upper()), odd_dir
    )
    # Only the log summary uses a state store, with one row per label.
    assert (tmp_path / "output/checkpoint/state").exists() == (
        name == "stream_log_summary"
    )


def test_rejected_responses_are_stored_with_reason(spark, odd_dir, tmp_path):
    job = DocumentIngestJob(str(tmp_path), read_table(spark, odd_dir, "stored_objects"))
    job.catch_up(stream_table(spark, odd_dir, "http_responses"))
    expected = collect_sorted_rows(
        collection.response_outcomes(spark, odd_dir).filter("outcome != 'ok'")
    )
    assert (
        collect_sorted_rows(job.rejected.current(), "response_id", "url", "outcome")
        == expected
    )


def test_lineage_stream_stores_every_edge_endpoint_as_node(spark, odd_dir, tmp_path):
    job = LineageUpdateJob(str(tmp_path), read_table(spark, odd_dir, "citations"))
    query = job.start(
        stream_table(spark, odd_dir, "summary_texts", bytes_per_batch=1),
        every="1 second",
    )
    query.processAllAvailable()
    query.stop()
    endpoints = {
        (node,)
        for edge in collect_sorted_rows(job.graph.edges.current(), "source", "target")
        for node in edge
    }
    assert collect_sorted_rows(job.graph.nodes.all_rows()) == sorted(endpoints)
    assert_matches_sql(job.result(), streams_sql.STREAM_LINEAGE_EDGES, odd_dir)


def test_ingest_adds_new_documents_without_overwriting_existing_ones(
    spark, empty_dir, tmp_path
):
    # The site and its documents are synthetic.
    base_response = {
        "status_code": 200,
        "content_type": "application/pdf",
        "body": make_pdf("streamed"),
    }
    responses = [
        base_response | {"response_id": n, "url": f"https://site.example/K{n}.pdf"}
        for n in (1, 2)
    ]
    write_rows(
        "http_responses", responses, tmp_path / "http_responses.parquet/0.parquet"
    )
    store_dir = make_files(tmp_path / "store", {"raw/K1.pdf": make_pdf("downloaded")})
    job = DocumentIngestJob(store_dir, read_table(spark, empty_dir, "stored_objects"))
    stored_df = job.catch_up(stream_table(spark, str(tmp_path), "http_responses"))
    assert collect_sorted_rows(stored_df, "object_name") == [("raw/K2.pdf",)]
    assert collect_sorted_rows(list_stored_document_ids(spark, store_dir)) == [
        ("K1",),
        ("K2",),
    ]
    texts_df = convert_documents(
        spark, f"{store_dir}/raw", f"{store_dir}/text", dry_run=False, tools=PLAIN_TOOLS
    )
    assert collect_sorted_rows(texts_df, "text_name", "text") == [
        ("K1.txt", "downloaded"),
        ("K2.txt", "streamed"),
    ]


def test_batch_reads_only_affected_hours(spark, tmp_path):
    def create_timestamps_df(*timestamps):
        return spark.createDataFrame(
            [(timestamp,) for timestamp in timestamps], "at timestamp_ntz"
        )

    log = DayPartitionedLog(spark, str(tmp_path), "at")
    noon_timestamps = [datetime(2025, 3, day, 12) for day in range(1, 29)]
    log.record(create_timestamps_df(*noon_timestamps), timedelta(0))
    late_timestamp = datetime(2025, 3, 9, 23, 55)
    nearby_df = log.record(create_timestamps_df(late_timestamp), timedelta(minutes=10))
    assert (
        collect_sorted_rows(nearby_df) == [(late_timestamp,)]
        and len(nearby_df.inputFiles()) == 3
    )
    next_day_timestamps = [datetime(2025, 3, 10, 0, 1), datetime(2025, 3, 10, 11, 59)]
    nearby_df = log.record(
        spark.createDataFrame(zip(next_day_timestamps), "at timestamp_ntz"),
        timedelta(minutes=10),
    )
    assert collect_sorted_rows(nearby_df) == list(
        zip([late_timestamp, *next_day_timestamps, noon_timestamps[9]])
    )
