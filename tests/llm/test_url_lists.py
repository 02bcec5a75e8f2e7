"""Tests for URL blocklist and allowlist filtering. All sites and lists are synthetic."""

import random
from datetime import datetime, timedelta

from medweave.llm.url_lists import ACTIONS, filter_urls, build_validity_intervals
from tests.llm.support import with_colliding_columns
from tests.support import assert_rows_equal, collect_sorted_rows


def day(offset):
    return None if offset is None else datetime(2024, 3, 1) + timedelta(days=offset)


def make_entries_df(spark, rows):
    dated_rows = [
        (pattern, action, category, day(offset))
        for pattern, action, category, offset in rows
    ]
    return spark.createDataFrame(
        dated_rows,
        "pattern string, action string, category string, dated timestamp_ntz",
    )


def make_captures_df(spark, rows):
    return spark.createDataFrame(
        [(url, day(offset)) for url, offset in rows],
        "url string, fetched_at timestamp_ntz",
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example.", "block", "spam", 1),
        ("https://a.example/", "remove", None, 3),
        ("a.example", "allow", "news", 5),
        ("a.example", "block", None, 5),
        ("a.example", "block", None, 5),
        ("b.example", "remove", None, 1),
        (None, "block", "x", 1),
        ("/path", "block", "x", 1),
        ("c.example", None, "x", 1),
        ("c.example", "block", "x", None),
    ]
    assert_rows_equal(
        build_validity_intervals(make_entries_df(spark, entries)),
        [
            ("a.example", "block", "spam", day(1), day(3)),
            ("a.example", "block", None, day(5), None),
        ],
    )


def test_handles_url_edge_cases_and_interval_boundaries(spark):
    entries = [
        ("bad.example", "block", "spam", 2),
        ("bad.example", "remove", None, 4),
        ("[::1]", "block", "local", 0),
    ]
    entries += [("bad.example/news", "allow", "news", 0)]
    cases = [
        *(
            (f"http://bad.example/{offset}", offset, blocked)
            for offset, blocked in ((1, False), (2, True), (4, False))
        ),
        (" HTTPS://user:pw@WWW.Bad.Example.:8080/a?b=/news#c", 3, True),
        ("bad.example", 3, True),
        ("http://bad.example//news/today", 3, False),
        ("http://bad.example/newsletter", 3, True),
        ("http://notbad.example/", 3, False),
        ("http://bad.example@good.example/?u=http://bad.example", 3, False),
        ("http://[::1]:80/", 3, True),
        ("http://" + "a." * 20_000 + "bad.example" + "/x" * 20_000, 3, True),
        ("http://bad.example/", None, False),
        ("", 3, False),
        (None, 3, False),
    ] * 2
    captures_df = with_colliding_columns(
        make_captures_df(spark, [case[:2] for case in cases])
    )
    result_df = filter_urls(
        captures_df, with_colliding_columns(make_entries_df(spark, entries))
    )
    assert_rows_equal(
        result_df.select("url", "fetched_at", "blocked", "key"),
        [(u, day(n), b, "extra") for u, n, b in cases],
    )


def test_matches_history_replay_for_frequently_updated_list(spark, like_a_cluster):
    rng = random.Random(3)
    hosts = ["hot.example"] * 6 + ["m.hot.example", "example", "other.test"]
    paths = ["", "/a", "/a/b"]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            f"c{n}",
            rng.randrange(60),
        )
        for n in range(150)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-2, 62))
        for _ in range(600)
    ]

    def replay_history(host, path, as_of_day):
        history = sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[1]), entry[2])
        )
        state = {
            pattern: (action, category)
            for pattern, action, category, entry_day in history
            if entry_day <= as_of_day
        }
        domains = [
            host.split(".", n_skipped)[-1] for n_skipped in range(host.count(".") + 1)
        ]
        matches = (
            state.get(domain + prefix)
            for domain in domains
            for prefix in paths[::-1]
            if path.startswith(prefix)
        )
        action, category = next(
            (entry for entry in matches if entry and entry[0] != "remove"), (None, None)
        )
        return action == "block", category

    captures_df = make_captures_df(
        spark, [(f"http://{host}{path}", offset) for host, path, offset in captures]
    )
    result_df = filter_urls(captures_df, make_entries_df(spark, entries)).select(
        "url", "fetched_at", "blocked", "entry.category"
    )
    assert_rows_equal(
        result_df,
        [
            (f"http://{host}{path}", day(n), *replay_history(host, path, n))
            for host, path, n in captures
        ],
    )


def test_empty_list_blocks_nothing_and_empty_captures_return_no_rows(spark):
    assert collect_sorted_rows(
        filter_urls(
            make_captures_df(spark, [("a.example", 1)]), make_entries_df(spark, [])
        ),
        "blocked",
    ) == [(False,)]
    assert (
        filter_urls(
            make_captures_df(spark, []),
            make_entries_df(spark, [("a.example", "block", "", 1)]),
        ).collect()
        == []
    )
