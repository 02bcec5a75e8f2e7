"""Tests for parsing and merging registry releases. The records and corrupt archives are synthetic."""

from datetime import date

import pytest

from medweave.jobs.registry import CurrentRegistry, load_registry
from medweave.plans.collection import upsert_registry_releases
from medweave.sources.registry import filter_valid_records, parse_releases
from medweave.sources.tables import REGISTRY_COLUMNS, load_table
from tests.brute_force import registry_values, read_release_records, parse_slash_date
from tests.odd_tables import make_release_zip
from tests.support import (
    assert_rows_equal,
    make_files,
    collect_sorted_rows,
    sample_dir,
    read_sample_rows,
    table,
)


def compute_expected_merge(submissions, releases):
    def sort_key(row):
        values = [(value is not None, value) for value in registry_values(row)]
        return parse_slash_date(row["decisiondate"]) or date.min, values

    base = {
        row["knumber"]: registry_values(row)
        for row in sorted(submissions, key=sort_key)
    }
    records = sorted(
        read_release_records(releases),
        key=lambda r: (r["published_at"], r["file_name"], r["line_no"]),
    )
    merged = base | {record["knumber"]: registry_values(record) for record in records}
    return [
        (
            *row,
            (
                "inserted"
                if key not in base
                else "unchanged" if row == base[key] else "updated"
            ),
        )
        for key, row in merged.items()
        if key is not None
    ]


@pytest.mark.parametrize("block_bytes", [70, 2**20])
def test_parsed_records_match_csv_module(spark, odd_rows, block_bytes):
    releases = odd_rows["registry_files"]
    parsed_df = parse_releases(
        table(spark, "registry_files", releases), block_bytes=block_bytes
    )
    expected = [
        (r["file_name"], r["line_no"], *registry_values(r))
        for r in read_release_records(releases)
    ]
    assert_rows_equal(
        filter_valid_records(parsed_df).select(
            "file_name", "line_no", *REGISTRY_COLUMNS
        ),
        expected,
    )


def test_load_pads_short_lines_and_quarantines_long_lines_and_corrupt_archives(
    spark, tmp_path
):
    release = make_release_zip(
        'KNUMBER|DECISIONDATE|APPLICANT\r\nK1|1/2/2021|"Café | 6"" Tip"\r\n\r\nNA\r\nK3|x|y|\r\n'
    )
    corrupted = release[:50] + bytes([release[50] ^ 1]) + release[51:]
    input_dir = make_files(
        tmp_path / "in",
        {"good.zip": release, "cut.zip": release[:60], "flipped.zip": corrupted},
    )
    loaded_df = load_registry(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(
        loaded_df, "line_no", "knumber", "applicant", "panel", "decision_date"
    ) == [
        (2, "K1", 'Café | 6" Tip', None, date(2021, 1, 2)),
        (4, "NA", None, None, None),
    ]
    assert collect_sorted_rows(load_table(spark, str(tmp_path), "quarantine")) == [
        ("cut.zip", None, "unreadable_archive", None),
        ("flipped.zip", None, "unreadable_archive", None),
        ("good.zip", 5, "too_many_fields", "K3|x|y|"),
    ]


def test_upsert_of_sample_releases_matches_reference(spark):
    expected = compute_expected_merge(
        read_sample_rows("sf0.01", "submissions"),
        read_sample_rows("sf0.01", "registry_files"),
    )
    assert_rows_equal(upsert_registry_releases(spark, sample_dir("sf0.01")), expected)


def test_handles_out_of_order_and_duplicate_releases(spark, odd_rows, tmp_path):
    submissions = odd_rows["submissions"]
    releases = odd_rows["registry_files"]
    for batch in (releases[2:], releases[:3], releases[:1]):
        registry = CurrentRegistry(spark, str(tmp_path))
        registry.start_from(table(spark, "submissions", submissions))
        registry.apply(table(spark, "registry_files", batch))
    assert_rows_equal(registry.rows(), compute_expected_merge(submissions, releases))
    quarantined = collect_sorted_rows(
        registry.quarantine.current(), "fault", "file_name", "line_no"
    )
    assert len(set(quarantined)) == len(quarantined)
    assert {fault for fault, *_ in quarantined} == {
        "missing_key",
        "too_many_fields",
        "unreadable_archive",
    }
