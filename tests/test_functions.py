"""Edge-case tests for column expressions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from medweave.functions import dates, dicom, documents, text, timing
from medweave.functions.dicom import UidKind


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_column_function_results(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_decision_date_requires_valid_date_in_strict_format(spark):
    valid = {
        "1/2/2021": date(2021, 1, 2),
        "02/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid = [
        "2/29/2023",
        "13/1/2021",
        "1/2/21",
        "2021-01-02",
        " 1/2/2021",
        "1/2/2021\n",
        "001/2/2021",
        "",
        None,
    ]
    assert_column_function_results(
        spark, dates.decision_date, valid | dict.fromkeys(invalid)
    )


def test_as_utc_ignores_session_time_zone_dst_transitions(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 999_999),
        datetime(2025, 11, 2, 1, 30),
        datetime(1969, 12, 31, 23, 59),
    ]
    micros = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for ts in timestamps
    }
    assert_column_function_results(
        spark, lambda ts: F.unix_micros(dates.as_utc(ts)), micros, "timestamp_ntz"
    )


def test_document_url_folder_depends_on_year_received(spark):
    folders = {
        "1/1/1999": "pdf",
        "1/1/2001": "pdf",
        "1/1/2002": "pdf2",
        "1/1/2010": "pdf10",
        "2100": "pdf0",
    }
    cases = {
        day: f"{documents.PUBLIC_SITE}/{folder}/K1.pdf"
        for day, folder in folders.items()
    }
    assert_column_function_results(
        spark,
        lambda day: documents.build_document_url(F.lit("K1"), day),
        cases | {"2021-01-01": None},
    )


def test_text_name_replaces_last_three_characters(spark):
    assert_column_function_results(
        spark,
        documents.text_name,
        {"raw/K1.pdf": "K1.txt", "a.pdf.tmp": "a.pdf.txt", "raw/ab": "txt"},
    )


def test_device_ids_ignore_word_boundaries_and_are_case_sensitive(spark):
    cases = {
        "PMA123456 ZIP90210 BK050001 P950037/S012": [
            "PMA123456",
            "P90210",
            "K050001",
            "P950037",
        ],
        "K1234 k123456 K 123456 K１２３４５６": [],
    }
    assert_column_function_results(spark, documents.device_ids, cases)


def test_device_id_from_path_extracts_id_before_extension(spark):
    matching_paths = dict.fromkeys(
        ["a/K101715.pdf.txt", "K101715.txt", "old_K101715.pdf.txt"], "K101715"
    )
    assert_column_function_results(
        spark,
        documents.device_id_from_path,
        matching_paths | {"K1 (2).pdf.txt": "", "K1.TXT": None},
    )


def test_split_lines_splits_on_line_feeds(spark):
    assert_column_function_results(
        spark,
        text.split_lines,
        {"": None, "\n": [""], "a\r\n\nb": ["a\r", "", "b"], "a\n\n": ["a", ""]},
    )


def test_size_labels_use_decimal_units(spark):
    unknown = dict.fromkeys(["1GB", "16kb", "KB", "1.5MB", "9999999999999999MB", None])
    assert_column_function_results(
        spark, timing.size_label_bytes, {"16KB": 16_000, "20MB": 20_000_000} | unknown
    )


def test_request_times_are_scaled_then_rounded_half_to_even(spark):
    cases = {0.125: 0.12, 1.005: 1.0, 2.675: 2.68, 8.345: 8.35}
    assert_column_function_results(
        spark,
        lambda seconds: timing.from_hundredths(timing.to_hundredths(seconds)),
        cases,
        "double",
    )


def test_format_latency_line_pads_without_truncating(spark):
    cases = {
        "1MB": "1MB    : mean=6.65s min=03.4s max=120.0s",
        "10000KB": "10000KB : mean=6.65s min=03.4s max=120.0s",
    }
    assert_column_function_results(
        spark,
        lambda label: timing.format_latency_line(
            label, *map(F.lit, (6.65, 3.4, 120.0))
        ),
        cases,
    )


def test_plain_decimal_round_trips_exactly(spark):
    numbers = [
        0.0,
        36894.095189358,
        12345678.123456789,
        1e22,
        -2.5e-7,
        5e-324,
        1.7976931348623157e308,
    ]
    formatted = apply(spark, timing.plain_decimal, numbers, "double")
    assert [float(number) for number in formatted] == numbers
    assert not any("E" in number for number in formatted)


def test_power_of_two_floor_is_exact_beyond_double_precision(spark):
    assert_column_function_results(
        spark,
        timing.power_of_two_floor,
        {1: 1, 3: 2, 2**29: 2**29, 2**62 - 1: 2**61},
        "bigint",
    )


def test_merge_attributes_prefers_override_even_when_null(spark):
    defaults = F.create_map(*map(F.lit, "a1b2"))
    merged = apply(
        spark,
        lambda overrides: dicom.merge_attributes(defaults, overrides),
        [{"a": None, "c": "3"}, None],
        "map<string,string>",
    )
    assert merged == [{"a": None, "b": "2", "c": "3"}, {"a": "1", "b": "2"}]


def test_uids_are_valid_for_any_id(spark):
    cases = {0: "2.999.7.1.0", 12: "2.999.7.1.12", -1: f"2.999.7.1.{2**64 - 1}"}
    assert_column_function_results(
        spark,
        lambda row_id: dicom.generate_uid("2.999", 7, UidKind.INSTANCE, row_id),
        cases,
        "bigint",
    )


def test_generate_uid_rejects_invalid_roots(spark):
    with pytest.raises(ValueError, match="dotted decimal"):
        dicom.generate_uid("2.0999", 7, UidKind.INSTANCE, F.lit(1))
    with pytest.raises(SparkRuntimeException, match="too little room"):
        apply(
            spark,
            lambda row_id: dicom.generate_uid(
                "2." + "9" * 50, 7, UidKind.INSTANCE, row_id
            ),
            [10**9],
            "bigint",
        )
