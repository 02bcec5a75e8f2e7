"""Tests for encoding, decoding, exporting and archiving DICOM files. All files and patient data are synthetic."""

import hashlib
import os
from datetime import datetime

import pyarrow as pa
import pytest

from medweave.functions.dicom import ATTRIBUTE_COLUMNS
from medweave.jobs.archive import Archive
from medweave.jobs.dicom_files import export_instances, load_instances
from medweave.jobs.original_files import OriginalFileArchive
from medweave.operators.archive import get_latest_instances
from medweave.plans.imaging import exam_instances, export_dicom_files, save_exam_files
from medweave.sources import dicom_format
from medweave.sources.dicom_files import COMMON_KEYWORDS
from medweave.sources.dicom_format import (
    DATA_ELEMENTS,
    META_ELEMENTS,
    decode,
    encode,
    encode_file_header,
)
from medweave.sources.tables import load_table, read_table
from tests.odd_tables import write_tables
from tests.support import (
    assert_rows_equal,
    make_files,
    collect_sorted_rows,
    sample_dir,
    table,
)

IMPLICIT = "1.2.840.10008.1.2"
EXPLICIT = "1.2.840.10008.1.2.1"
NULL_ELEMENTS = dict.fromkeys(META_ELEMENTS | DATA_ELEMENTS)


def test_encoded_bytes_conform_to_dicom_standard():
    values = NULL_ELEMENTS | {
        "sop_instance_uid": "1.2",
        "patient_name": "é^A",
        "laterality": "",
        "pixel_rows": 258,
    }
    values |= {"pixel_columns": 2**16, "bits_stored": -1, "pixel_data": b"abc"}
    explicit_bytes = encode(
        values | {"transfer_syntax_uid": EXPLICIT, "study_description": "x" * 2**16}
    )
    assert explicit_bytes == b"".join(
        [
            bytes(128) + b"DICM",
            b"\x02\x00\x00\x00UL\x04\x00\x2a\x00\x00\x00",
            b"\x02\x00\x01\x00OB\x00\x00\x02\x00\x00\x00\x00\x01",
            b"\x02\x00\x10\x00UI\x14\x001.2.840.10008.1.2.1\x00",
            b"\x08\x00\x05\x00CS\x0a\x00ISO_IR 192",
            b"\x08\x00\x18\x00UI\x04\x001.2\x00",
            b"\x10\x00\x10\x00PN\x04\x00\xc3\xa9^A",
            b"\x20\x00\x60\x00CS\x00\x00",
            b"\x28\x00\x10\x00US\x02\x00\x02\x01",
            b"\xe0\x7f\x10\x00OB\x00\x00\x04\x00\x00\x00abc\x00",
        ]
    )
    implicit_bytes = encode(values | {"transfer_syntax_uid": IMPLICIT})
    assert implicit_bytes.endswith(
        b"\x28\x00\x10\x00\x02\x00\x00\x00\x02\x01\xe0\x7f\x10\x00\x04\x00\x00\x00abc\x00"
    )
    tags = [tag for tag, _ in (META_ELEMENTS | DATA_ELEMENTS).values()]
    assert tags == sorted(set(tags))


def test_vectorized_encode_matches_row_encode_with_constant_header_calls(monkeypatch):
    elements = DATA_ELEMENTS | {"LongText": (0x0040_A160, "UT")}
    edge_cases = [
        {},
        {
            "sop_instance_uid": "1.2",
            "media_storage_sop_instance_uid": "1.2",
            "patient_name": "é^A",
            "laterality": "",
        },
        {
            "pixel_data": b"abc",
            "bits_allocated": 16,
            "pixel_rows": 258,
            "pixel_columns": 2**16,
            "bits_stored": -1,
        },
        {
            "pixel_data": b"",
            "bits_allocated": 8,
            "patient_name": "x" * 65_534,
            "study_description": "x" * 65_535,
        },
        {
            "pixel_data": b"a",
            "LongText": "x" * 65_537,
            "media_storage_sop_class_uid": "1" * 65_535,
        },
    ]
    null_row = NULL_ELEMENTS | {"LongText": None}
    rows = [
        null_row | values | {"transfer_syntax_uid": syntax}
        for values in edge_cases
        for syntax in (EXPLICIT, IMPLICIT)
    ]
    expected = [encode(row, elements) for row in rows]
    original_head = dicom_format._head
    header_calls = []
    monkeypatch.setattr(
        dicom_format,
        "_head",
        lambda *args: header_calls.append(args) or original_head(*args),
    )

    def count_header_calls(num_copies):
        header_calls.clear()
        columns = {
            name: pa.array([row[name] for row in rows] * num_copies)
            for name in null_row
        }
        assert encode(columns, elements).to_pylist() == expected * num_copies
        return len(header_calls)

    assert count_header_calls(0) <= count_header_calls(1) == count_header_calls(20)


def test_decode_detects_truncation_in_unrequested_elements():
    values = NULL_ELEMENTS | {
        "transfer_syntax_uid": EXPLICIT,
        "KVP": "80",
        "patient_id": "a",
        "pixel_data": b"ab",
    }
    encoded = encode(values, DATA_ELEMENTS | COMMON_KEYWORDS)
    assert decode(encoded, COMMON_KEYWORDS) == {
        "transfer_syntax_uid": EXPLICIT,
        "KVP": "80",
    }
    with pytest.raises(ValueError, match="cut off"):
        decode(encoded[:-1], COMMON_KEYWORDS)


def test_decode_skips_sequences_and_raises_descriptive_errors():
    encoded = encode(
        NULL_ELEMENTS | {"transfer_syntax_uid": EXPLICIT, "patient_id": "outer"}
    )
    sequence = (
        b"\x40\x00\x75\x02SQ\x00\x00\xff\xff\xff\xff"
        + b"\xfe\xff\x00\xe0\xff\xff\xff\xff"
    )
    sequence += (
        b"\x10\x00\x20\x00LO\x02\x00in"
        + b"\xfe\xff\x0d\xe0"
        + bytes(4)
        + b"\xfe\xff\xdd\xe0"
        + bytes(4)
    )
    assert decode(encoded + sequence) == {
        "transfer_syntax_uid": EXPLICIT,
        "patient_id": "outer",
    }
    for expected_error, content in [
        ("not a DICOM file", b""),
        ("no data set", encoded[:144]),
        ("cut off", encoded[:150]),
        ("cut off", encoded[:-1]),
        ("cut off", encoded + sequence[:-8]),
        ("transfer syntax", encoded.replace(b"1.2.1\0", b"1.2.2\0")),
        ("character set", encoded.replace(b"IR 192", b"IR 144")),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            decode(content)


def test_export_writes_latest_instance_and_quarantines_invalid_rows(spark, tmp_path):
    uids = [
        ("1.2", "9"),
        ("1.2", "8"),
        ("../1", "9"),
        ("1" * 65, "9"),
        ("1.3", ""),
        (None, "9"),
    ]
    rows = [
        {"arrival_id": n, "sop_instance_uid": uid, "sop_class_uid": class_uid}
        for n, (uid, class_uid) in enumerate(uids)
    ]
    make_files(tmp_path, {"files/1.2.dcm": "an earlier export"})
    log_df = export_instances(table(spark, "received_instances", rows), str(tmp_path))
    assert collect_sorted_rows(log_df, "arrival_id", "file_name") == [
        (1, "1.2.dcm"),
        (2, None),
        (3, None),
        (4, None),
    ]
    (exported_path,) = (tmp_path / "files").iterdir()
    assert decode(exported_path.read_bytes())["media_storage_sop_class_uid"] == "8"
    quarantined_rows = collect_sorted_rows(
        load_table(spark, str(tmp_path), "quarantine"), "arrival_id", "fault"
    )
    assert quarantined_rows == [
        (2, "unusable_uid"),
        (3, "unusable_uid"),
        (4, "no_class"),
        (5, "unusable_uid"),
    ]


def test_export_and_load_round_trip_preserves_attributes(spark, tmp_path):
    def normalize_padding(value):
        if isinstance(value, bytes):
            return value + bytes(len(value) % 2)
        return value.rstrip(" ") if isinstance(value, str) else value

    data_dir = sample_dir("sf0.001")
    exported_df = export_dicom_files(spark, data_dir, str(tmp_path)).filter(
        "content IS NOT NULL"
    )
    load_instances(
        spark, str(tmp_path / "files"), str(tmp_path / "loaded"), datetime(2025, 4, 1)
    )
    archive = Archive(spark, str(tmp_path / "archived"))
    archive.merge(load_table(spark, str(tmp_path / "loaded"), "instances"))
    columns = [f"extra.{name}" if name[0].isupper() else name for name in DATA_ELEMENTS]
    source_df = get_latest_instances(
        read_table(spark, data_dir, "received_instances")
    ).join(exported_df, "arrival_id", "semi")
    expected = [
        tuple(map(normalize_padding, row))
        for row in collect_sorted_rows(source_df, *columns)
    ]
    assert len(expected) > 50
    assert_rows_equal(archive.table.current().select(*columns), expected)


def test_export_writes_configured_keywords_and_reports_dropped_keys(spark, tmp_path):
    extra = {"KVP": "80", "ViewPosition": "AP", "Unheard": "x", "Absent": None}
    rows = [
        {
            "arrival_id": 1,
            "sop_instance_uid": "1.2",
            "sop_class_uid": "9",
            "extra": extra,
        }
    ]
    for keywords, dropped_keys, expected_kvp in (None, "KVP,Unheard", None), (
        COMMON_KEYWORDS,
        "Unheard",
        "80",
    ):
        export_instances(
            table(spark, "received_instances", rows), str(tmp_path), keywords=keywords
        )
        assert collect_sorted_rows(load_table(spark, str(tmp_path), "lost_keys")) == [
            ("1.2.dcm", dropped_keys)
        ]
        assert (
            decode((tmp_path / "files/1.2.dcm").read_bytes(), COMMON_KEYWORDS).get(
                "KVP"
            )
            == expected_kvp
        )


def test_saved_exam_files_contain_all_attributes_and_encodable_overrides(
    spark, odd_rows, tmp_path
):
    attributes = [
        {
            "KVP": None,
            "ImageComments": "é ",
            "BodyPartExamined": "",
            "SOPInstanceUID": "1.2",
            "kvp": "1",
            "Z": None,
        },
        {
            "ImageComments": "x" * 65_534,
            "PatientName": "é" * 32_768,
            "Énergie": "",
            "KVP": "9" * 65_535,
        },
    ]
    requests = [
        {"exam_id": 10**6 + n, "num_images": 2, "image_attrs": attrs}
        for n, attrs in enumerate(attributes)
    ]
    requests += odd_rows["exam_requests"]
    (tmp_path / "data").mkdir()
    data_dir = write_tables(odd_rows | {"exam_requests": requests}, tmp_path / "data")
    instances_by_key = {
        (row.exam_id, row.image_index): row
        for row in exam_instances(spark, data_dir).collect()
    }
    overrides_by_exam = {
        row["exam_id"]: {"KVP": "120"} | dict(row.get("image_attrs") or {})
        for row in requests
    }
    supported_keywords = {
        *ATTRIBUTE_COLUMNS,
        *COMMON_KEYWORDS,
        "BodyPartExamined",
        "ViewPosition",
    }

    def to_stored_value(value):
        return (
            None
            if value is None or len(value.encode()) > 65_534
            else value.rstrip(" \0")
        )

    saved_rows = save_exam_files(spark, data_dir, str(tmp_path)).collect()
    assert (
        len(saved_rows)
        == len(instances_by_key)
        == len(list(tmp_path.glob("files/*/*.dcm")))
    )
    sizes_df = load_table(spark, str(tmp_path), "saved").select(
        "exam_id", "image_index", "size"
    )
    assert_rows_equal(
        sizes_df,
        [(row.exam_id, row.image_index, len(row.content)) for row in saved_rows],
    )
    for row in saved_rows:
        instance, overrides, decoded = (
            instances_by_key[row.exam_id, row.image_index],
            overrides_by_exam[row.exam_id],
            decode(row.content),
        )
        non_null_overrides = {
            key: value for key, value in overrides.items() if value is not None
        }
        dropped_keys = sorted(
            key
            for key, value in non_null_overrides.items()
            if key not in supported_keywords or to_stored_value(value) is None
        )
        expected_values = (
            to_stored_value(overrides.get(key))
            for key in ("BodyPartExamined", "KVP", "ImageComments")
        )
        assert (
            row[2:6] == (*expected_values, ",".join(dropped_keys))
            and decoded["transfer_syntax_uid"] == EXPLICIT
        )
        assert all(
            decoded.get(name) == to_stored_value(instance[name])
            for name in ATTRIBUTE_COLUMNS.values()
        )
        if instance.pixel_sha256:
            pixels = decoded["pixel_data"][
                : decoded["pixel_rows"]
                * decoded["pixel_columns"]
                * decoded["samples_per_pixel"]
            ]
            assert hashlib.sha256(pixels).hexdigest() == instance.pixel_sha256


class TestOriginalFiles:
    @staticmethod
    def received(uid, dataset):
        """Build a file with a compressed transfer syntax and an unparseable data set.

        The data set starts with the same group number as the file metadata.
        """
        meta = {
            "media_storage_sop_instance_uid": uid,
            "transfer_syntax_uid": "1.2.840.10008.1.2.4.50",
        }
        return encode_file_header(meta) + b"\x02\x00" + dataset

    def test_restores_latest_file_per_uid_byte_for_byte_regardless_of_batch_order(
        self, spark, tmp_path
    ):
        old_dir = make_files(
            tmp_path / "old",
            {"a/1": self.received("1.2", b"old"), "_2": self.received("1.33", b"\xff")},
        )
        new_dir = make_files(tmp_path / "new", {"1": self.received("1.2", b"new")})
        os.utime(f"{old_dir}/a/1", (0, 0))
        file_archive = OriginalFileArchive(spark, str(tmp_path / "archive"))
        for batch_dir in new_dir, old_dir, new_dir:
            file_archive.take_in(batch_dir)
        log_df = file_archive.restore(str(tmp_path / "back"))
        assert collect_sorted_rows(log_df, "file_name", "dataset_bytes") == [
            ("1.2.dcm", 5),
            ("1.33.dcm", 3),
        ]
        restored = {
            path.name: path.read_bytes() for path in (tmp_path / "back").iterdir()
        }
        assert restored == {
            "1.2.dcm": self.received("1.2", b"new"),
            "1.33.dcm": self.received("1.33", b"\xff"),
        }

    def test_orders_by_receipts_and_quarantines_invalid_files(self, spark, tmp_path):
        files = {
            "first": self.received("1.2", b"1"),
            "second": self.received("1.2", b"2"),
            "text": b"no DICOM",
        }
        files |= {
            "cut": files["first"][:150],
            "escaping": self.received("../1", b""),
            "bare": self.received(None, b""),
        }
        source_dir = make_files(tmp_path / "source", files)
        (tmp_path / "source/dangling").symlink_to("nowhere")
        receipts = [
            ("second", datetime(2025, 1, 1), 1),
            ("first", datetime(2025, 1, 1), 2),
        ]
        schema = "file_path string, received_at timestamp_ntz, arrival_id bigint"
        file_archive = OriginalFileArchive(spark, str(tmp_path / "archive"))
        file_archive.take_in(source_dir, spark.createDataFrame(receipts, schema))
        assert collect_sorted_rows(
            file_archive.archive.table.current(), "file_path"
        ) == [("first",)]
        expected_errors = {
            "text": "not a DICOM file",
            "cut": "cut off",
            "dangling": "missing",
        }
        expected_errors |= dict.fromkeys(["escaping", "bare"], "unusable_uid")
        quarantined_df = file_archive.archive.quarantine.current().select(
            "file_path", "fault", "content"
        )
        assert_rows_equal(
            quarantined_df,
            [(name, error, files.get(name)) for name, error in expected_errors.items()],
        )

    def test_incremental_ingest_reads_only_new_changed_and_unreadable_files(
        self, spark, tmp_path
    ):
        source_dir = make_files(
            tmp_path / "source",
            {"1": self.received("1", b"a"), "2": self.received("2", b""), "3": ""},
        )
        file_archive = OriginalFileArchive(spark, str(tmp_path / "archive"))
        assert [
            file_archive.take_in(source_dir),
            file_archive.take_in(f"{source_dir}/"),
        ] == [3, 0]
        make_files(
            tmp_path / "source",
            {"1": self.received("1", b"b"), "4": self.received("4", b"")},
        )
        (tmp_path / "source/dangling").symlink_to("nowhere")
        assert file_archive.take_in(source_dir) == 3
        receipt_df = spark.sql(
            "SELECT '2' AS file_path, TIMESTAMP_NTZ '2999-01-01' AS received_at, 7L AS arrival_id"
        )
        assert file_archive.take_in(source_dir, receipt_df) == 2
        archived_df = file_archive.archive.instances().selectExpr(
            "content", "arrival_id = 7"
        )
        assert_rows_equal(
            archived_df,
            [(self.received(uid, b"b" * (uid == "1")), uid == "2") for uid in "124"],
        )
