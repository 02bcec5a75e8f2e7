"""Tests for the document download, conversion and citation mining jobs, individually and end to end.

The site and external tools are stubbed, and all documents are synthetic.
"""

import io
import os
import subprocess
from datetime import date
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from medweave.jobs import documents, refresh
from medweave.jobs.documents import (
    convert_documents,
    download_documents,
    mine_citations,
)
from medweave.jobs.lineage import AppendOnlyGraph
from medweave.jobs.registry import fetch_releases
from medweave.sources import pdf_tools, web
from medweave.sources.documents import scan_texts
from medweave.sources.edge_lists import scan_edge_list
from medweave.sources.pdf_tools import INSTALLED_TOOLS, PLAIN_TOOLS
from medweave.sources.tables import load_table
from medweave.sources.web import Response, fetch_documents
from tests.odd_tables import make_pdf, make_release_zip
from tests.support import (
    assert_rows_equal,
    make_edges_df,
    make_files,
    collect_sorted_rows,
    table,
)

BASE_URL = "https://site.example"
STUB_RESPONSES = {
    "K200001": Response(200, "application/pdf", make_pdf("like K100000 and K200001")),
    "K200002": Response(200, "application/pdf", make_pdf("like K200001", scanned=True)),
    "K200003": Response(200, "application/pdf", make_pdf("like K100000")[:-7]),
    "K200004": Response(200, "application/pdf; charset=x", make_pdf("like K100000")),
    "K200005": Response(404, "text/html", b"gone"),
}
RECENT_IDS = [*STUB_RESPONSES, "K200006", "K200007"]


@pytest.fixture
def site(tmp_path):
    """Return job options with a stub fetcher, and a function that lists the requested device IDs.

    The fetcher serves ``STUB_RESPONSES`` and raises for any other device.
    """
    log_path = tmp_path / "requests.log"
    responses = STUB_RESPONSES
    log_path.touch()

    def stub_fetch(url):
        device_id = Path(url).stem
        with log_path.open("a") as log_file:
            log_file.write(f"{device_id}\n")
        return responses[device_id]

    return {"site": BASE_URL, "fetcher": stub_fetch}, lambda: sorted(
        log_path.read_text().split()
    )


@pytest.fixture
def store(tmp_path):
    files = {
        "raw/K200007.pdf": b"",
        "raw/K200001.PDF": b"x",
        "raw/old/K200002.pdf": b"x",
    }
    return make_files(tmp_path / "store", files)


@pytest.fixture
def releases(tmp_path):
    lines = [
        f"{device_id}|3/4/2020|1/2/2021" for device_id in [*RECENT_IDS, "K200001", ""]
    ] + ["K100000|1/1/2020|1/1/2021"]
    release = make_release_zip("\n".join(["KNUMBER|DATERECEIVED|DECISIONDATE", *lines]))
    return make_files(tmp_path / "releases", {"r.zip": release})


@pytest.fixture
def registry(spark):
    rows = [
        {"knumber": device_id, "datereceived": "3/4/2020", "decisiondate": "1/2/2021"}
        for device_id in RECENT_IDS
    ]
    return table(spark, "submissions", rows)


def test_download_defaults_to_dry_run(spark, releases, store, site):
    options, get_requests = site
    counts_df = download_documents(
        spark, releases, store, since=date(2020, 12, 31), **options
    )
    assert dict(counts_df.collect()) == {"collected": 1, "to_fetch": 9, "to_convert": 2}
    assert get_requests() == [] and os.listdir(store) == ["raw"]


def test_download_stores_accepted_responses_and_skips_them_on_rerun(
    spark, releases, store, site
):
    options, get_requests = site
    log_df = download_documents(spark, releases, store, dry_run=False, **options)
    outcomes = ["ok", "ok", "ok", "not_pdf", "bad_status", "error"]
    assert collect_sorted_rows(log_df, "url", "outcome") == [
        (f"{BASE_URL}/pdf20/{device_id}.pdf", outcome)
        for device_id, outcome in zip(RECENT_IDS, outcomes)
    ]
    assert get_requests() == RECENT_IDS[:6]
    assert Path(store, "raw/K200001.pdf").read_bytes() == STUB_RESPONSES["K200001"].body
    assert not Path(store, "raw/K200004.pdf").exists()

    download_documents(spark, releases, store, dry_run=False, **options)
    assert get_requests() == sorted(RECENT_IDS[:6] + RECENT_IDS[3:6])
    assert (
        spark.read.parquet(f"{store}/fetch_log")
        .filter("fetch_error LIKE '%K200006%'")
        .count()
        == 2
    )


def test_interrupted_download_keeps_and_logs_completed_batches(
    spark, releases, store, site, monkeypatch
):
    def interrupt_second_batch(*args):
        if get_requests():
            raise KeyboardInterrupt
        return original_write_documents(*args)

    (options, get_requests), original_write_documents = site, documents.write_documents
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(documents, "write_documents", interrupt_second_batch)
        download_documents(
            spark,
            releases,
            store,
            dry_run=False,
            parallelism=1,
            calls_per_task=2,
            **options,
        )
    first_batch_ids = get_requests()
    assert (
        0 < len(first_batch_ids) == spark.read.parquet(f"{store}/fetch_log").count() < 6
    )
    download_documents(spark, releases, store, dry_run=False, **options)
    assert get_requests() == sorted(
        [*RECENT_IDS[:6], *set(first_batch_ids) - set(RECENT_IDS[:3])]
    )


def test_default_fetcher_returns_content_type_and_body_or_error(spark, tmp_path):
    make_files(tmp_path, {"a b.pdf": b"%PDF-"})
    urls_df = spark.createDataFrame(
        [(f"file://{tmp_path}/{name}",) for name in ("a b.pdf", "no.pdf")], "url string"
    )
    responses_df = fetch_documents(urls_df).selectExpr(
        "content_type", "body", "fetch_error IS NULL"
    )
    assert_rows_equal(
        responses_df, [("application/pdf", b"%PDF-", True), (None, None, False)]
    )


def test_default_fetcher_returns_response_for_http_error_status(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(
            url, 503, "busy", {"Content-Type": "text/html"}, io.BytesIO(b"later")
        )

    monkeypatch.setattr(web, "urlopen", raise_http_error)
    assert web.http_get(f"{BASE_URL}/a.pdf") == Response(503, "text/html", b"later")


class TestReleaseAddresses:
    @pytest.fixture
    def fetcher(self):
        lines = [
            "K200007|1/2/2021",
            "K2|1/2/2021",
            "",
            "|1/2/2021",
            "K3|1/1/2021",
            "K4|1/2/2021|",
        ]
        release = make_release_zip("\n".join(["KNUMBER|DECISIONDATE", *lines]))
        responses = {
            "whole": Response(200, None, release),
            "cut": Response(200, None, release[:-9]),
        }
        responses |= {
            "bare": Response(200, None, make_release_zip("KNUMBER")),
            "gone": Response(404, None, release),
        }
        return lambda url: responses[url.rpartition("/")[2]]

    def test_reports_each_release_and_isolates_failures(self, spark, tmp_path, fetcher):
        urls_df = spark.createDataFrame(
            [(name,) for name in ("bare", "cut", "down", "gone", "whole")], "url string"
        )
        collected_df = spark.createDataFrame([("K200007",)], "device string")
        report_df = fetch_releases(
            urls_df, collected_df, str(tmp_path), fetcher=fetcher
        )
        assert collect_sorted_rows(
            report_df.withColumn("body_sha256", report_df.body_sha256.isNotNull())
        ) == [
            ("bare", "loaded", True, 0, 0, 0),
            ("cut", "unreadable", True, None, None, None),
            ("down", "failed", False, None, None, None),
            ("gone", "failed", False, None, None, None),
            ("whole", "loaded", True, 4, 1, 2),
        ]
        assert [
            load_table(spark, str(tmp_path), name).count()
            for name in ("registry", "quarantine")
        ] == [4, 4]

    def test_download_and_refresh_accept_release_url(self, spark, store, fetcher):
        expected_counts = [("collected", 1), ("to_convert", 2), ("to_fetch", 2)]
        assert (
            collect_sorted_rows(
                download_documents(spark, f"{BASE_URL}/whole", store, fetcher=fetcher)
            )
            == expected_counts
        )
        assert (
            collect_sorted_rows(
                refresh.refresh_lineage(f"{BASE_URL}/whole", store, fetcher=fetcher)
            )
            == expected_counts
        )
        with pytest.raises(ConnectionError, match="status 404"):
            download_documents(spark, f"{BASE_URL}/gone", store, fetcher=fetcher)


def test_conversion_routes_documents_and_tolerates_invalid_files(spark, tmp_path):
    files = {
        "A.pdf": make_pdf("é", "b"),
        "B.pdf": make_pdf("c", scanned=True),
        "C.pdf": b"",
        "sub/D.pdf": make_pdf("d"),
    }
    source_dir = make_files(tmp_path / "raw", files)
    output_dir = tmp_path / "text"
    assert_rows_equal(
        convert_documents(spark, source_dir, str(output_dir)), [("to_convert", 3)]
    )
    assert not output_dir.exists()
    for _ in range(2):
        converted_df = convert_documents(
            spark, source_dir, str(output_dir), dry_run=False, tools=PLAIN_TOOLS
        )
    assert collect_sorted_rows(converted_df) == [
        ("raw/A.pdf", "A.txt", "text", True, "é\nb"),
        ("raw/B.pdf", "B.txt", "ocr", True, "c"),
        ("raw/C.pdf", "C.txt", "ocr", False, None),
    ]
    assert {path.name: path.read_text() for path in output_dir.glob("*.*")} == {
        "A.txt": "é\nb",
        "B.txt": "c",
    }


def test_ocr_fallback_applies_to_failed_font_detection_but_not_failed_text_extraction(
    spark, tmp_path
):
    tools = PLAIN_TOOLS._replace(count_fonts=int, recognize_text=bytes.decode)
    source_dir = make_files(tmp_path / "raw", {"A.pdf": "2", "B.pdf": "no number"})
    converted_df = convert_documents(
        spark, source_dir, str(tmp_path / "text"), dry_run=False, tools=tools
    )
    assert collect_sorted_rows(converted_df, "route", "text") == [
        ("ocr", "no number"),
        ("text", None),
    ]


def test_installed_tools_read_stdin_and_raise_on_nonzero_exit(tmp_path, monkeypatch):
    scripts = {
        "pdffonts": "echo name type; echo ---- ----; cat",
        "pdftotext": "cat",
        "ocrmypdf": "exit 6",
    }
    for name, script in scripts.items():
        (tmp_path / name).write_text(f"#!/bin/sh\n{script}\n")
        (tmp_path / name).chmod(0o700)
    monkeypatch.setenv("PATH", str(tmp_path), prepend=os.pathsep)
    assert [
        INSTALLED_TOOLS.count_fonts(fonts) for fonts in (b"", b"Courier\nTimes\n")
    ] == [0, 2]
    assert INSTALLED_TOOLS.read_text("é".encode()) == "é"
    with pytest.raises(subprocess.CalledProcessError):
        INSTALLED_TOOLS.recognize_text(b"")


def test_missing_executable_fails_job_instead_of_each_document(spark, tmp_path):
    tools = PLAIN_TOOLS._replace(
        read_text=lambda body: pdf_tools._run_tool(body, "no-such-program")
    )
    source_dir = make_files(tmp_path / "raw", {"A.pdf": make_pdf("a")})
    with pytest.raises(PythonException, match="no-such-program is not on"):
        convert_documents(
            spark, source_dir, str(tmp_path / "text"), dry_run=False, tools=tools
        )


@pytest.mark.parametrize("job", [download_documents, convert_documents])
def test_missing_input_directory_raises(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "mistyped"), str(tmp_path))


def test_mining_overwrites_edge_list_and_tolerates_missing_directory(spark, tmp_path):
    text_dir = make_files(
        tmp_path / "text",
        {"a/K2.pdf.txt": b"K11111 \xff K11111 DEN22222", "K3.log": "K33333"},
    )
    assert_rows_equal(
        mine_citations(spark, text_dir, str(tmp_path)),
        [("K2", "K11111"), ("K2", "K11111"), ("K2", "DEN22222")],
    )
    assert_rows_equal(
        mine_citations(spark, str(tmp_path / "missing"), str(tmp_path)), []
    )


class TestRefresh:
    SAVED = [("K000001", "K100000"), ("K100000", "K200001")]
    ADDED = [("K200001", "K200001"), ("K200001", "K200002")]
    EXPECTED = [(*edge, False) for edge in SAVED] + [(*edge, True) for edge in ADDED]

    @pytest.fixture
    def run(self, spark, registry, store, site):
        options = site[0] | {
            "saved_edges": make_edges_df(spark, self.SAVED),
            "tools": PLAIN_TOOLS,
        }
        return lambda: refresh.refresh_lineage(
            registry, store, dry_run=False, **options
        )

    def test_defaults_to_dry_run(self, registry, store, site):
        assert (
            dict(refresh.refresh_lineage(registry, store, **site[0]).collect())[
                "to_fetch"
            ]
            == 6
        )
        assert os.listdir(store) == ["raw"]

    def test_records_failures_and_retries_only_failures_on_rerun(
        self, spark, run, store, site
    ):
        assert_rows_equal(run(), self.EXPECTED)
        assert collect_sorted_rows(scan_texts(spark, f"{store}/text"), "file_path") == [
            ("K200001.txt",),
            ("K200002.txt",),
        ]
        failures_df = load_table(spark, f"{store}/runs/v00000001", "responses").filter(
            "outcome != 'ok'"
        )
        assert collect_sorted_rows(failures_df, "outcome") == [
            ("bad_status",),
            ("damaged",),
            ("error",),
            ("not_pdf",),
        ]
        assert not Path(store, "raw/K200003.pdf").exists()
        assert scan_edge_list(spark, f"{store}/runs/v00000001/edges.txt").count() == 3
        assert_rows_equal(run(), [(*edge, False) for edge in self.SAVED + self.ADDED])
        assert site[1]() == sorted(RECENT_IDS[:6] + RECENT_IDS[2:6])
        assert AppendOnlyGraph(spark, f"{store}/graph").nodes.all_rows().count() == 4

    @pytest.mark.parametrize(
        "owner, step", [(refresh, "extract_text"), (AppendOnlyGraph, "add")]
    )
    def test_resumes_after_interruption_without_refetching(
        self, run, site, monkeypatch, owner, step
    ):
        def run_then_interrupt(*args):
            original_step(*args)
            raise KeyboardInterrupt

        original_step = getattr(owner, step)
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(owner, step, run_then_interrupt)
            run()
        assert_rows_equal(run(), self.EXPECTED)
        assert site[1]() == RECENT_IDS[:6]

    def test_keeps_downloaded_documents_when_interrupted_during_fetch(
        self, run, site, monkeypatch
    ):
        def write_then_interrupt(*args):
            original_write_documents(*args)
            raise KeyboardInterrupt

        original_write_documents = refresh.write_documents
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(refresh, "write_documents", write_then_interrupt)
            run()
        assert_rows_equal(run(), self.EXPECTED)
        assert site[1]() == sorted(RECENT_IDS[:6] + RECENT_IDS[2:6])

    def test_mines_all_documents_with_same_name_and_records_failed_conversion(
        self, spark, store
    ):
        def stub_fetch(url):
            return Response(200, "application/pdf", pdfs_by_dir[url.split("/")[-2]])

        rows = [
            {
                "knumber": "K9",
                "datereceived": f"1/1/20{year}",
                "decisiondate": "1/2/2022",
            }
            for year in (19, 20, 21)
        ]
        pdfs_by_dir = {
            "pdf19": make_pdf("K190000", scanned=True),
            "pdf20": make_pdf("K200000"),
            "pdf21": make_pdf("K210000"),
        }
        options = {
            "dry_run": False,
            "fetcher": stub_fetch,
            "tools": PLAIN_TOOLS._replace(recognize_text=int),
        }
        edges_df = refresh.refresh_lineage(
            table(spark, "submissions", rows), store, **options
        )
        assert_rows_equal(edges_df, [("K200000", "K9", True), ("K210000", "K9", True)])
        assert Path(store, "raw/K9.pdf").read_bytes() == pdfs_by_dir["pdf21"]
        assert (
            load_table(spark, f"{store}/runs/v00000001", "conversions")
            .filter("NOT ok")
            .count()
            == 1
        )
