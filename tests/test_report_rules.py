"""Tests for ties, nulls and boundary conditions in reports, against hand-computed rows. All input is synthetic."""

from datetime import date, datetime

from medweave.plans import citations, imaging, latency
from tests.odd_tables import write_tables
from tests.support import assert_rows_equal


def cited(*pairs):
    return [{"device": device, "predicate": predicate} for device, predicate in pairs]


def attempts(*overrides):
    defaults = {
        "run_id": 1,
        "pdu_label": "1MB",
        "image_bytes": 1,
        "established": True,
        "store_status": 0,
    }
    return [
        defaults | {"attempt_id": attempt_id, "start_time": 0.0} | override
        for attempt_id, override in enumerate(overrides)
    ]


def test_most_cited_predicates_break_ties_by_id_and_compute_share_of_panel_total(
    spark, tmp_path
):
    panels = [("X", "B"), ("X", "A"), ("X", None), ("p05", None)]
    pairs = [("d", f"p{n:02d}") for n in range(11)] + [
        ("e", "p10"),
        ("e", "p10"),
        ("d", "X"),
        ("X", "X"),
        (None, "X"),
    ]
    tables = {
        "submissions": [{"knumber": k, "panel": panel} for k, panel in panels],
        "citations": cited(*pairs),
    }
    tied_rows = [(None, n + 2, f"p{n:02d}", 1, 1 / 12) for n in range(9)]
    assert_rows_equal(
        citations.most_cited_predicates(spark, write_tables(tables, tmp_path)),
        [("A", 1, "X", 1, 1.0), (None, 1, "p10", 2, 2 / 12), *tied_rows],
    )


def test_unknown_predicate_resolves_only_with_exactly_one_plausible_candidate(
    spark, tmp_path
):
    codes = [
        ("K100", "A"),
        ("K121", "A"),
        ("K121", "A"),
        ("K122", "B"),
        ("P120", "A"),
        ("K12X", "A"),
        ("K900", None),
    ]
    codes += [("K501", "A"), ("K502", "A"), ("K901", None)]
    pairs = [
        ("K100", "K120"),
        ("K100", "K120"),
        ("K100", "K503"),
        ("K900", "K903"),
        ("K100", "K121"),
        ("K100", "K1"),
    ]
    tables = {
        "submissions": [{"knumber": k, "productcode": code} for k, code in codes],
        "citations": cited(*pairs),
    }
    assert_rows_equal(
        citations.resolve_unknown_predicates(spark, write_tables(tables, tmp_path)),
        [
            ("K100", "K120", 3, 1, "K121"),
            ("K100", "K503", 2, 2, None),
            ("K900", "K903", 2, 0, None),
            ("K100", "K1", 0, 0, None),
        ],
    )


def test_slow_transfers_strictly_exceed_peer_group_threshold(spark, tmp_path):
    peers = [{"end_time": float(seconds)} for seconds in (1, 1, 2, 2, 2, 2, 5, 6)]
    non_peers = [
        {"image_bytes": 1_000_000},
        {"image_bytes": 0},
        {"pdu_label": None},
        {"store_status": None},
    ]
    rows = attempts(
        *peers,
        *(override | {"end_time": 99.0} for override in non_peers),
        {"end_time": float("inf")},
    )
    result_df = latency.slow_transfers(
        spark, write_tables({"transfer_attempts": rows + [rows[7]] * 5}, tmp_path)
    )
    assert_rows_equal(result_df, [(7, 1, "1MB", 0, 6.0, 5.0)])


def test_load_includes_failures_and_simultaneous_starts_but_excludes_just_ended_transfers(
    spark, tmp_path
):
    rows = attempts(
        {"end_time": 2.0},
        {"end_time": 4.0, "established": None},
        {"start_time": 2.0, "end_time": 5.0},
        {"start_time": 3.0, "end_time": 3.0},
        {"start_time": 3.0, "end_time": 4.0, "pdu_label": None},
        {"start_time": 3.0, "end_time": 9.0, "run_id": 2},
    )
    result_df = latency.latency_by_load(
        spark, write_tables({"transfer_attempts": rows * 2}, tmp_path)
    )
    assert_rows_equal(
        result_df,
        [("1MB", 1, 1, 6.0, 6.0), ("1MB", 2, 2, 2.5, 3.0), (None, 3, 1, 1.0, 1.0)],
    )


def test_study_catalog_counts_latest_arrivals_and_links_to_strictly_earlier_study(
    spark, tmp_path
):
    columns = (
        "sop_instance_uid",
        "study_instance_uid",
        "patient_id",
        "study_date",
        "modality",
        "pixel_data",
    )
    arrivals = [
        ("1", "replaced", "p", "20200101", "CT", b"xx"),
        ("1", "a", "p", "20200101", "MR", b"x"),
        ("2", "a", "", "20190231", "CT", None),
        ("3", "b", "p", "20200101", None, None),
        ("4", "c", "p", "20200102", "US", b"xyz"),
        ("5", "d", None, "20200103", "US", None),
        (None, "e", "p", "20190101", "US", None),
    ]
    rows = [
        dict(zip(columns, row), arrival_id=n, received_at=datetime(2025, 3, 1))
        for n, row in enumerate(arrivals)
    ]
    assert_rows_equal(
        imaging.study_catalog(
            spark, write_tables({"received_instances": rows}, tmp_path)
        ),
        [
            ("a", "p", date(2020, 1, 1), "CT,MR", 0, 2, 1, None),
            ("b", "p", date(2020, 1, 1), "", 0, 1, 0, None),
            ("c", "p", date(2020, 1, 2), "US", 0, 1, 3, "b"),
            ("d", None, date(2020, 1, 3), "US", 0, 1, 0, None),
        ],
    )
