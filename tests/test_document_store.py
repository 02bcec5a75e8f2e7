"""Tests for document store sharding, manifests and inventory. All test files are synthetic."""

import math
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from medweave.jobs.dicom_files import load_instances
from medweave.jobs.documents import convert_documents, mine_citations
from medweave.jobs.inventory import sync_inventory
from medweave.jobs.refresh import refresh_lineage
from medweave.sources import files
from medweave.sources.documents import (
    filter_already_stored,
    list_documents,
    read_documents,
    scan_documents,
    scan_texts,
    list_stored_document_ids,
    write_documents,
    write_texts,
)
from medweave.sources.listing import (
    select_files,
    expand_folders,
    expand_trees,
    list_tree_entries,
)
from medweave.sources.manifest import list_current_files
from medweave.sources.pdf_tools import PLAIN_TOOLS
from medweave.sources.scratch import materialize
from medweave.sources.shards import (
    FILES_PER_SHARD,
    MAX_DIGITS,
    ensure_shard_capacity,
    get_shard_digits,
    enable_sharding,
)
from medweave.sources.tables import load_table
from medweave.sources.timing_logs import scan_timings
from medweave.sources.web import Response
from tests.odd_tables import make_pdf
from tests.support import (
    assert_rows_equal,
    make_files,
    physical_plan,
    collect_sorted_rows,
    table,
)

NESTED_TEXTS = {"K1.txt": "1", "a/K2.txt": "2", "a/b/c/d/K3.txt": "3", "e/K4.txt": "4"}


def store_documents(spark, store, bodies):
    responses = [
        (f"https://site.example/{name}", "ok", body) for name, body in bodies.items()
    ]
    write_documents(
        spark.createDataFrame(responses, "url string, outcome string, body binary"),
        store,
    )


def test_sharded_store_is_listed_in_parallel_and_includes_unsharded_files(
    spark, tmp_path
):
    store = make_files(
        tmp_path,
        {"raw/K0.pdf": "replaced", "raw/flat.pdf": "flat", "raw/old/K999.pdf": ""},
    )
    assert [enable_sharding(spark, f"{store}/raw", digits) for digits in (1, 3)] == [
        1,
        1,
    ]
    store_documents(
        spark, store, bodies := {f"K{n}.pdf": bytes([n]) for n in range(200)}
    )
    assert len(list(tmp_path.glob("raw/shard=?/*.pdf"))) == 200
    partition_counts = (
        select_files(list_tree_entries(spark, store))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert (
        partition_counts.count() > 3
        and partition_counts.agg(F.max("count")).first()[0] < 100
    )
    expected = [
        (f"raw/{name}", body, None)
        for name, body in (bodies | {"flat.pdf": b"flat"}).items()
    ]
    assert_rows_equal(scan_documents(spark, store), expected)
    names = spark.createDataFrame(
        [("raw/K0.pdf",), ("raw/K999.pdf",), ("raw/flat.pdf",)], "object_name string"
    )
    assert collect_sorted_rows(filter_already_stored(names, store)) == [
        ("raw/K0.pdf",),
        ("raw/flat.pdf",),
    ]
    assert collect_sorted_rows(read_documents(names, store), "body", "fault") == [
        (b"\0", None),
        (b"flat", None),
        (None, "missing"),
    ]


def test_growing_store_adds_shard_digits_and_reads_latest_version_of_each_file(
    spark, tmp_path
):
    store, bodies, digits = str(tmp_path), {}, []
    enable_sharding(spark, f"{store}/raw", 0, files_per_shard=4)
    for batch, size in enumerate([5, 70, 30]):
        bodies |= (
            batch_bodies := {f"K{batch}-{n}.pdf": b"" for n in range(size)}
            | {"again.pdf": bytes([batch])}
        )
        store_documents(spark, store, batch_bodies)
        digits.append(get_shard_digits(spark, f"{store}/raw"))
    assert digits == [1, 2, 2]
    assert [
        len(list(tmp_path.glob(f"raw/{shard}*.pdf")))
        for shard in ("", "shard=?/", "shard=??/")
    ] == [6, 71, 31]
    expected = [(f"raw/{name}", body, None) for name, body in bodies.items()]
    assert_rows_equal(scan_documents(spark, store), expected)
    names = spark.createDataFrame(
        [(f"raw/{name}",) for name in [*bodies, "never.pdf"]], "object_name string"
    )
    assert_rows_equal(
        filter_already_stored(names, store), [row[:1] for row in expected]
    )
    assert_rows_equal(
        read_documents(names, store), [*expected, ("raw/never.pdf", None, "missing")]
    )


def test_shard_digits_scale_with_file_count_unless_sharding_is_disabled(
    spark, tmp_path
):
    growing_dir = str(tmp_path / "growing")
    flat_dir = str(tmp_path / "flat")
    assert ensure_shard_capacity(spark, growing_dir, 0) == 0 and not os.path.exists(
        growing_dir
    )
    batch_sizes = [FILES_PER_SHARD, 1, 300 * FILES_PER_SHARD, 1, 10**12]
    assert [
        ensure_shard_capacity(spark, growing_dir, size) for size in batch_sizes
    ] == [0, 1, 3, 3, MAX_DIGITS]
    assert (
        enable_sharding(spark, flat_dir, 0, math.inf)
        == ensure_shard_capacity(spark, flat_dir, 10**12)
        == 0
    )


def test_large_text_batch_is_sharded_before_write(spark, tmp_path):
    enable_sharding(spark, str(tmp_path), 0, files_per_shard=10)
    columns = (
        "true AS ok",
        "id AS object_name",
        "concat(id, '.txt') AS text_name",
        "string(id) AS text",
    )
    write_texts(spark.range(100).selectExpr(*columns), str(tmp_path))
    assert len(list(tmp_path.glob("shard=?/*.txt"))) == 100
    assert_rows_equal(
        scan_texts(spark, str(tmp_path)),
        [(f"{n}.txt", str(n), None) for n in range(100)],
    )


def test_flat_folder_lists_names_first_then_fetches_metadata_in_parallel(
    spark, tmp_path
):
    folder = make_files(tmp_path, {f"K{n}.pdf": "x" * n for n in range(200)})
    names_df = materialize(
        expand_folders(
            spark.createDataFrame([("", "closed")], "file_path string, kind string"),
            folder,
        )
    )
    assert set(
        collect_sorted_rows(names_df.filter("kind != 'folder'"), "kind", "size")
    ) == {("named", None)}
    (tmp_path / "K0.pdf").unlink()
    metadata_df = select_files(expand_trees(names_df, folder))
    expected = [
        ("K0.pdf", None, "missing"),
        *((f"K{n}.pdf", n, None) for n in range(1, 200)),
    ]
    assert_rows_equal(metadata_df.drop("modified"), expected)
    assert metadata_df.select(F.spark_partition_id()).distinct().count() > 3


@pytest.mark.parametrize("digits", [0, 2])
def test_detects_file_added_by_concurrent_external_writer(spark, tmp_path, digits):
    def fetch(url):
        Path(store, "raw/foreign.pdf").write_bytes(b"")
        return Response(200, "application/pdf", body)

    store = make_files(tmp_path, {"raw/old.pdf": ""})
    body = make_pdf("like K100000")
    if digits:
        enable_sharding(spark, f"{store}/raw", digits)
    registry = table(
        spark,
        "submissions",
        [{"knumber": "K2", "datereceived": "1/1/2020", "decisiondate": "1/1/2022"}],
    )
    edges = refresh_lineage(
        registry, store, dry_run=False, fetcher=fetch, tools=PLAIN_TOOLS
    )
    assert collect_sorted_rows(edges) == [("K100000", "K2", True)]
    assert collect_sorted_rows(list_stored_document_ids(spark, store)) == [
        ("K2",),
        ("foreign",),
        ("old",),
    ]
    assert (
        len(list(tmp_path.glob("text/shard=??/K2.txt" if digits else "text/K2.txt")))
        == 1
    )


def test_unchanged_tree_is_listed_from_manifest(spark, tmp_path):
    folder = make_files(tmp_path, NESTED_TEXTS)
    list_current_files(spark, folder, keep=True)
    listing = list_current_files(spark, folder, keep=True)
    assert "Arrow" not in physical_plan(listing)
    assert all("/_manifest/entries/v00000001/" in path for path in listing.inputFiles())
    assert_rows_equal(scan_texts(spark, folder).drop("fault"), NESTED_TEXTS.items())


@pytest.mark.parametrize("folders_have_times", [True, False])
def test_relists_only_folders_that_may_have_changed(
    spark, tmp_path, monkeypatch, folders_have_times
):
    monkeypatch.setattr(files, "_TIMING_FOLDERS", ("local",) * folders_have_times)
    folder = make_files(tmp_path, NESTED_TEXTS)
    list_current_files(spark, folder, keep=True)
    original_stat = (tmp_path / "a").stat()
    make_files(
        tmp_path, {"a/b/c/K5.txt": "", "f/g/h/i/K6.txt": "", "a/disguised.txt": ""}
    )
    os.utime(tmp_path / "a", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    (tmp_path / "e").rename(tmp_path / "moved")
    names = [
        "K1.txt",
        "a/K2.txt",
        "a/b/c/K5.txt",
        "a/b/c/d/K3.txt",
        "f/g/h/i/K6.txt",
        "moved/K4.txt",
    ]
    for _ in range(2):
        actual = list_current_files(spark, folder, keep=True).select("name")
        assert_rows_equal(
            actual, zip(names + ["a/disguised.txt"] * (not folders_have_times))
        )


def test_broken_symlinks_and_deleted_files_produce_error_rows(spark, tmp_path):
    store = make_files(
        tmp_path,
        {
            "raw/whole.pdf": "x",
            "raw/vanishing.pdf": "y",
            os.fsdecode(b"raw/\xff.pdf"): "",
        },
    )
    (tmp_path / "raw/dangling.pdf").symlink_to("nowhere")
    (tmp_path / "raw/circle.pdf").symlink_to("circle.pdf")
    listing = list_documents(spark, store)
    assert collect_sorted_rows(listing.dropna(), "fault") == [
        ("bad_name",),
        ("link_loop",),
        ("missing",),
    ]
    (tmp_path / "raw/vanishing.pdf").unlink()
    assert collect_sorted_rows(read_documents(listing, store)) == [
        ("raw/\\xff.pdf", None, "missing"),
        ("raw/circle.pdf", None, "link_loop"),
        ("raw/dangling.pdf", None, "missing"),
        ("raw/vanishing.pdf", None, "missing"),
        ("raw/whole.pdf", b"x", None),
    ]


def test_jobs_quarantine_broken_symlinks_and_process_remaining_files(spark, tmp_path):
    def read_quarantine(output):
        return collect_sorted_rows(
            load_table(spark, str(tmp_path / output), "quarantine")
        )

    make_files(
        tmp_path, {"raw/K2.pdf": make_pdf("like K100000"), "text/1MB.txt": "0 1\n"}
    )
    for name in "raw/K3.pdf", "text/K4B.txt":
        (tmp_path / name).symlink_to("nowhere")
    raw_dir = str(tmp_path / "raw")
    text_dir = str(tmp_path / "text")
    enable_sharding(spark, raw_dir)
    converted = convert_documents(
        spark, raw_dir, text_dir, dry_run=False, tools=PLAIN_TOOLS
    )
    assert collect_sorted_rows(converted, "ok") == [
        (False,),
        (True,),
    ] and read_quarantine("text") == [("raw/K3.pdf", "missing")]
    assert len(list(tmp_path.glob("text/shard=??/K2.txt"))) == 1
    assert collect_sorted_rows(
        mine_citations(spark, text_dir, str(tmp_path / "mined"))
    ) == [("K2", "K100000")]
    assert read_quarantine("mined") == [("K4B.txt", "missing")]
    load_instances(spark, raw_dir, str(tmp_path / "loaded"))
    assert read_quarantine("loaded") == [
        ("K2.pdf", "not a DICOM file"),
        ("K3.pdf", "missing"),
    ]
    timings = scan_timings(spark, text_dir)
    assert collect_sorted_rows(timings, "label", "EndTime") == [
        ("1MB", 1.0)
    ] and "Arrow" not in physical_plan(timings)


def test_inventory_reports_each_change_once_and_excludes_its_own_files(spark, tmp_path):
    def sync_and_collect():
        return collect_sorted_rows(
            sync_inventory(spark, store),
            "object_name",
            "change",
            "size_bytes",
            "collected_id",
        )

    store = make_files(
        tmp_path,
        {"raw/A.pdf": "a", "raw/B.pdf": "b", "raw/old/C.pdf": "", "raw/D.pdf": "d"},
    )
    assert {row[1] for row in sync_and_collect()} == {"added"}
    enable_sharding(spark, f"{store}/raw")
    store_documents(spark, store, {"E.pdf": b"ee"})
    make_files(tmp_path, {"raw/B.pdf": "B"})
    (tmp_path / "raw/D.pdf").unlink()
    (tmp_path / "raw/F.pdf").symlink_to("nowhere")
    expected = [
        ("raw/A.pdf", "unchanged", 1, "A"),
        ("raw/B.pdf", "changed", 1, "B"),
        ("raw/D.pdf", "removed", None, None),
        ("raw/E.pdf", "added", 2, "E"),
        ("raw/F.pdf", "added", None, "F"),
        ("raw/old/C.pdf", "unchanged", 0, None),
    ]
    assert sync_and_collect() == expected
    assert sync_and_collect() == [
        (name, "unchanged", *rest)
        for name, change, *rest in expected
        if change != "removed"
    ]
