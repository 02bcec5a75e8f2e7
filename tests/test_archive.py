"""Tests for image scanning, UID regeneration and the instance archive."""

import random
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest

from medweave.jobs.archive import Archive, VersionHistory
from medweave.operators.archive import STUDY, UID, get_latest_instances
from medweave.operators.instances import Producer, regenerate_uids
from medweave.plans import imaging, imaging_sql
from medweave.sources import images, keyed_table
from medweave.sources.bucketed_index import BucketedIndex
from medweave.sources.images import scan_images
from medweave.sources.tables import load_table, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_files,
    physical_plan,
    collect_sorted_rows,
    settings,
    table,
)


def make_one_row_png(colour_type: int, width: int, pixels: bytes) -> bytes:
    header = b"IHDR" + struct.pack(">IIBBBBB", width, 1, 8, colour_type, 0, 0, 0)
    chunks = (header, b"IDAT" + zlib.compress(b"\0" + pixels), b"IEND")
    encoded_chunks = (
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)


@pytest.fixture
def batches(spark, odd_rows):
    """Split the edge-case received instances into overlapping, out-of-order batches."""
    shuffled_rows = random.Random(2).sample(
        odd_rows["received_instances"], len(odd_rows["received_instances"])
    )
    return [
        table(spark, "received_instances", rows)
        for rows in (shuffled_rows[:150], shuffled_rows[150:], shuffled_rows[100:200])
    ]


def test_scan_returns_one_row_per_file_and_copies_only_files_spark_skips(
    spark, tmp_path, monkeypatch
):
    def spy_write_files(files_df, root):
        copy_counts.append(files_df.count())
        original_write_files(files_df, root)

    original_write_files = images.write_files
    copy_counts = []
    monkeypatch.setattr(images, "write_files", spy_write_files)
    names = [
        "a.png",
        "_DSC0001.png",
        ".b.png",
        "_set/c.png",
        "10:30.png",
        "[é] *%41+.png",
        "x" * 100,
        "x" * 240,
    ]
    unreadable = {"empty.png": b"", "cut.png": make_one_row_png(2, 1, b"rgb")[:20]}
    image_dir = make_files(
        tmp_path, dict.fromkeys(names, make_one_row_png(2, 1, b"rgb")) | unreadable
    )
    expected = [(name, "RGB", 1, 1, b"rgb") for name in names] + [
        (name, None, None, None, None) for name in unreadable
    ]
    (tmp_path / "dangling.png").symlink_to("nowhere")
    assert_rows_equal(
        scan_images(spark, image_dir),
        [*expected, ("dangling.png", None, None, None, None)],
    )
    assert copy_counts == [4]
    assert_rows_equal(scan_images(spark, f"{image_dir}/missing"), [])


def test_scan_decodes_pixels_and_returns_nulls_for_corrupt_files(spark, tmp_path):
    pixels = bytes([0, 255, 7, 0, 128, 1, 2, 200, 9, 10, 11, 12])
    files = {
        "grey.tif": make_one_row_png(0, 12, pixels),
        "a b/côte.png": make_one_row_png(2, 4, pixels),
        "alpha.png": make_one_row_png(6, 3, pixels),
        "cut.png": make_one_row_png(2, 4, pixels)[:40],
    }
    assert collect_sorted_rows(scan_images(spark, make_files(tmp_path, files))) == [
        ("a b/côte.png", "RGB", 1, 4, pixels),
        ("alpha.png", "RGBA", 1, 3, pixels),
        ("cut.png", None, None, None, None),
        ("grey.tif", "L", 1, 12, pixels),
    ]
    assert_rows_equal(scan_images(spark, str(tmp_path / "missing")), [])


def test_scan_coalesces_small_images_and_preserves_session_config(spark, tmp_path):
    pixels_by_path = {
        f"{n % 50}/{n}.png": n.to_bytes(3)
        for n in range(100 * spark.sparkContext.defaultParallelism)
    }
    files = {
        path: make_one_row_png(2, 1, pixels) for path, pixels in pixels_by_path.items()
    }
    session_conf = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.openCostInBytes": "4m",
    }
    with settings(spark, session_conf):
        images_df = scan_images(
            spark, make_files(tmp_path, files | {"0/empty.png": b""})
        )
        assert {key: spark.conf.get(key) for key in session_conf} == session_conf
    assert len(images_df.inputFiles()) < len(files) / 20
    assert_rows_equal(
        images_df.select("file_path", "pixels"),
        [*pixels_by_path.items(), ("0/empty.png", None)],
    )


def test_scan_avoids_partition_skew_with_mixed_image_sizes(spark, tmp_path):
    large_images = {
        f"large{n}.png": make_one_row_png(0, 60_000, random.Random(n).randbytes(60_000))
        for n in range(20)
    }
    image_dir = make_files(
        tmp_path,
        large_images | {f"{n}.png": make_one_row_png(0, 1, b"a") for n in range(400)},
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400k",
            "spark.sql.files.openCostInBytes": "100k",
        },
    ):
        images_df = scan_images(spark, image_dir)
    assert (
        images_df.filter("width > 1").count() == 20
        and 20 <= len(images_df.inputFiles()) < 60
    )


def test_rekeying_changes_only_uid_and_file_metadata(spark, odd_dir, tmp_path):
    received_by_id = {
        row.arrival_id: row.asDict()
        for row in read_table(spark, odd_dir, "received_instances").collect()
    }
    report = imaging.rekey_instances(spark, odd_dir, str(tmp_path)).collect()
    new_uids = {row.new_uid for row in report}
    assert len(new_uids) == len(report) == len(received_by_id)
    assert not new_uids & {
        row[name]
        for row in received_by_id.values()
        for name in (UID, STUDY, "series_instance_uid")
    }
    assert all(
        re.fullmatch(r"2\.999(\.(0|[1-9]\d*))+", uid) and len(uid) <= 64
        for uid in new_uids
    )
    assert all(row.media_storage_sop_instance_uid == row.new_uid for row in report)
    for stored in load_table(spark, str(tmp_path), "instances").collect():
        original = received_by_id[stored.arrival_id]
        changed_columns = {name for name in original if stored[name] != original[name]}
        assert stored.old_uid == original[UID] and changed_columns <= {
            UID,
            "file_meta",
            "is_implicit_vr",
            "is_little_endian",
        }


def test_rekeying_preserves_transfer_syntax_and_derives_encoding_flags(spark):
    explicit_le = "1.2.840.10008.1.2.1"
    implicit_le = "1.2.840.10008.1.2"
    explicit_be = "1.2.840.10008.1.2.2"
    metadata = [
        None,
        *(
            {"transfer_syntax_uid": syntax}
            for syntax in (None, "", implicit_le, explicit_be, "1.9")
        ),
    ]
    rows = [
        {"arrival_id": n, "file_meta": meta, "is_implicit_vr": True}
        for n, meta in enumerate(metadata)
    ]
    rekeyed_df = regenerate_uids(table(spark, "received_instances", rows))
    actual = collect_sorted_rows(
        rekeyed_df,
        "arrival_id",
        "file_meta.transfer_syntax_uid",
        "is_implicit_vr",
        "is_little_endian",
    )
    expected = [
        *[(explicit_le, False, True)] * 3,
        (implicit_le, True, True),
        (explicit_be, False, False),
        ("1.9", False, True),
    ]
    assert [row[1:] for row in actual] == expected


def test_rekeying_twice_with_same_seed_generates_new_uids(spark):
    rekeyed_df = regenerate_uids(
        table(spark, "received_instances", [{"arrival_id": 5}]),
        "1.2",
        3,
        Producer("V2"),
    )
    assert collect_sorted_rows(
        rekeyed_df, UID, "file_meta.implementation_version_name"
    ) == [("1.2.3.5.0.5", "V2")]
    assert collect_sorted_rows(
        regenerate_uids(rekeyed_df, "1.2", 3), "old_uid", UID
    ) == [("1.2.3.5.0.5", "1.2.3.5.1.5")]


def test_validation_partitions_instances_into_accepted_and_quarantined(
    spark, odd_dir, tmp_path
):
    results = collect_sorted_rows(
        imaging.validate_instances(spark, odd_dir, str(tmp_path)), "valid", "arrival_id"
    )
    for partition, is_valid in (("accepted", True), ("quarantined", False)):
        stored_rows = collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/instances/*/verdict={partition}"),
            "valid",
            "arrival_id",
        )
        assert stored_rows and stored_rows == [
            row for row in results if row[0] == is_valid
        ]


def test_archive_merge_is_idempotent_and_order_independent(
    spark, batches, odd_dir, tmp_path
):
    for batch_df in [*batches, batches[0]]:
        Archive(spark, str(tmp_path)).merge(batch_df)
    archive = Archive(spark, str(tmp_path))
    received_df = read_table(spark, odd_dir, "received_instances")
    assert (
        collect_sorted_rows(archive.table.current())
        == collect_sorted_rows(archive.instances())
        == collect_sorted_rows(get_latest_instances(received_df))
    )
    null_uid_rows = set(
        collect_sorted_rows(received_df.filter(f"{UID} IS NULL"), "arrival_id")
    )
    assert collect_sorted_rows(archive.quarantine.current(), "arrival_id") == sorted(
        null_uid_rows
    )


def test_merge_does_not_read_pixel_batches_or_write_superseded_rows(
    spark, tmp_path, monkeypatch
):
    def spy_is_complete(spark, path):
        checked_paths[-1].append(path)
        return original_is_complete(spark, path)

    original_is_complete = keyed_table.is_complete
    checked_paths = []
    archive = Archive(spark, str(tmp_path), max_batches=1)
    monkeypatch.setattr(keyed_table, "is_complete", spy_is_complete)
    for arrival_id in (5, 6, 3, 7):
        checked_paths.append([])
        archive.merge(
            table(spark, "received_instances", [{"arrival_id": arrival_id, UID: "1.2"}])
        )
    assert not any(checked_paths)
    assert collect_sorted_rows(archive.table.all_rows(), "arrival_id") == [
        (5,),
        (6,),
        (7,),
    ]


def test_large_lookup_shuffles_batch_but_not_index(spark, tmp_path):
    def make_batch(start_id):
        return spark.range(start_id, start_id + 50_000).selectExpr(
            f"concat('1.', id) AS {UID}", "id AS arrival_id"
        )

    index = Archive(spark, str(tmp_path / "it's an archive")).index
    for start_id in 0, 30_000:
        index.add(make_batch(start_id))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 20,
        },
    ):
        with index.matching(make_batch(45_000)) as matched_df:
            plan = physical_plan(matched_df)
            assert matched_df.count() == 5_000 + 35_000
    assert "Bucketed: true" in plan and "SortMergeJoin" in plan
    assert re.findall(r"\) (Range|Exchange|Scan)", plan) == [
        "Scan",
        "Range",
        "Exchange",
    ]


def test_small_lookup_prunes_unrelated_buckets(spark, tmp_path):
    index = BucketedIndex(
        spark, str(tmp_path), "id", "id bigint, age int", ["age"], 100
    )
    for age in 1, 2:
        index.add(spark.range(500).selectExpr("id", f"{age} AS age"))
    unrelated_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if not {7, 8} & set(pq.read_table(path)["id"].to_pylist())
    ]
    assert len(unrelated_files) >= 12
    for path in unrelated_files:
        path.write_bytes(b"damaged for the test, so that opening it fails")
    assert_rows_equal(
        index.look_up(spark.range(7, 9).selectExpr("int(id) AS id")),
        [(7, 1), (7, 2), (8, 1), (8, 2)],
    )
    assert_rows_equal(index.look_up(spark.range(0)), [])


def test_archive_read_and_compaction_shuffle_pixels_only_for_updated_uids(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    columns = (UID, "pixel_data")
    assert collect_sorted_rows(archive.instances()) == []
    for arrival_ids in range(50), range(50, 52):
        rows = [
            {"arrival_id": n, UID: f"1.{n % 50}", "pixel_data": bytes([n])}
            for n in arrival_ids
        ]
        archive.merge(table(spark, "received_instances", rows))
    expected = [(f"1.{n % 50}", bytes([n])) for n in range(2, 52)]
    assert_rows_equal(archive.instances().select(*columns), expected)
    plan_nodes = re.findall(
        r"(?<!\w)Exchange|BroadcastHashJoin \w+",
        physical_plan(archive.instances()).split("\n\n")[0],
    )
    assert plan_nodes == [
        "BroadcastHashJoin LeftAnti",
        "Exchange",
        "BroadcastHashJoin LeftSemi",
    ]
    uids_df = spark.createDataFrame(
        [("1.0",), ("1.0",), ("1.7",), ("2",)], f"{UID} string"
    )
    assert collect_sorted_rows(archive.instances(uids_df), *columns) == [
        ("1.0", bytes([50])),
        ("1.7", bytes([7])),
    ]
    archive.compact()
    assert_rows_equal(archive.table.all_rows().select(*columns), expected)


def test_index_rebuckets_on_growth_and_keeps_latest_rows(spark, tmp_path):
    index = BucketedIndex(
        spark,
        str(tmp_path),
        "id",
        "id bigint, age int",
        ["age"],
        100,
        bytes_per_bucket=2_500,
    )
    for age in 2, 1:
        index.add(spark.range(2_000).selectExpr("id", f"{age} AS age"))
    old_bucket_count, new_bucket_count = (
        int(path.name.partition("-")[2]) for path in sorted(tmp_path.iterdir())
    )
    assert old_bucket_count < new_bucket_count
    assert_rows_equal(
        index.look_up(spark.range(1_990, 2_010)), [(n, 2) for n in range(1_990, 2_000)]
    )
    assert not spark.catalog.listTables()


def test_merge_keeps_latest_record_after_crash_before_index_write(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.table.upsert(
        table(spark, "received_instances", [{"arrival_id": 2, UID: "1.2"}])
    )
    archive.merge(table(spark, "received_instances", [{"arrival_id": 1, UID: "1.2"}]))
    assert collect_sorted_rows(archive.table.current(), "arrival_id") == [(2,)]


def test_version_history_handles_late_arriving_records(
    spark, batches, odd_dir, tmp_path
):
    history = VersionHistory(spark, str(tmp_path))
    for batch_df in batches:
        history.merge(batch_df)
    assert_matches_sql(
        history.table.current(), imaging_sql.ARCHIVE_VERSION_HISTORY, odd_dir
    )
