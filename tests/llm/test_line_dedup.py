"""Tests for near-duplicate line removal, using synthetic lines and typos."""

import random
import re
import time

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from medweave.llm import edit_similarity, line_join
from medweave.llm.edit_similarity import edit_similar, may_be_similar
from medweave.llm.line_blocks import BLOCK_DTYPE, BlockingScheme, compute_simhashes
from medweave.llm.line_dedup import dedup_lines, extract_distinct_lines
from medweave.llm.line_join import _tiles, find_candidate_pairs
from medweave.operators.skew import union_all
from medweave.sources.scratch import materialize
from tests.llm.support import (
    documents,
    apply_random_edits,
    reference_connected_components,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal


def normalise_line(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def is_similar(left, right):
    """Return whether edit similarity is at least 0.8. DuckDB counts bytes, so characters are mapped to ASCII first."""
    ascii_map = {ord(char): 33 + n for n, char in enumerate(set(left + right))}
    encoded = [left.translate(ascii_map), right.translate(ascii_map)]
    [(distance,)] = duckdb.execute("SELECT levenshtein(?, ?)", encoded).fetchall()
    return 5 * distance <= max(len(left), len(right))


def brute_force_similar_pairs(lines):
    """Return every pair of lines that is similar according to ``is_similar``, without blocking."""
    ascii_map = {ord(char): 33 + n for n, char in enumerate(set("".join(lines)))}
    query = """WITH lines AS (SELECT unnest(?) AS line, unnest(?) AS coded)
        SELECT a.line, b.line FROM lines a JOIN lines b ON a.line < b.line
        WHERE 5 * levenshtein(a.coded, b.coded) <= greatest(length(a.coded), length(b.coded))"""
    return duckdb.execute(
        query, [lines, [line.translate(ascii_map) for line in lines]]
    ).fetchall()


def brute_force_dedup(rows):
    first_seen = {}
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(text.split("\n")):
            first_seen.setdefault(normalise_line(line), (doc_id, line_no))
    edges = [
        (first_seen[left], first_seen[right])
        for left, right in brute_force_similar_pairs(
            [line for line in first_seen if line]
        )
    ]
    assert len(edges) > 50
    representatives = set(
        reference_connected_components(first_seen.values(), edges).values()
    )
    for doc_id, text in rows:
        lines = text.split("\n")
        retained_lines = [
            line
            for n, line in enumerate(lines)
            if (doc_id, n) in representatives or not normalise_line(line)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("shape", [{"run_lines": 4, "min_pass_blocks": 5_000}, {}])
def test_dedup_matches_brute_force(spark, shape):
    rng, lines = (
        random.Random(9),
        ["", "---", "Read more!", "read  MORE", random_text(1, 80)] * 4,
    )
    lines += [
        apply_random_edits(random_text(seed, 80), n + 100 * seed, n % 3 + 1)
        for seed in (1, 2)
        for n in range(40)
    ]
    for n in range(30):
        lines.append(apply_random_edits(lines[-1], 1_000 + n, 1))
    # Only some permutations of the same words are similar by edit distance.
    for _ in range(6):
        words = rng.sample(random_text(3, 30).split(), 30)
        lines += [" ".join(words), " ".join(words[1:] + words[:1])]
    lines += [random_text(2_000 + n, n + 1) for n in range(40)]
    lines += [f"{random_text(4, 4)} {7**n}" for n in range(14)]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::30])) for n in range(30)]
    deduped = dedup_lines(documents(spark, rows[::-1]), **shape)
    assert_rows_equal(
        deduped.select("doc_id", "text", "n_lines", "n_removed"),
        brute_force_dedup(rows),
    )


def test_detects_isolated_pairs_near_similarity_threshold_at_every_length(spark):
    pairs = []
    for seed, num_words in enumerate([5, 10, 15, 30, 50, 100, 400] * 30):
        words, replacements = (
            random_text(seed, num_words).split(),
            random_text(1_000 + seed, num_words).split(),
        )
        changed = set(random.Random(seed).sample(range(num_words), num_words // 5))
        pairs.append(
            (
                " ".join(words),
                " ".join(
                    replacements[n] if n in changed else words[n]
                    for n in range(num_words)
                ),
            )
        )
    similar_ids = {n for n, pair in enumerate(pairs) if is_similar(*pair)}
    deduped = dedup_lines(
        documents(spark, [(n, "\n".join(pair)) for n, pair in enumerate(pairs)])
    )
    detected_ids = {row.doc_id for row in deduped.filter("n_removed > 0").collect()}
    assert (
        detected_ids <= similar_ids
        and len(detected_ids) >= 0.99 * len(similar_ids) > 100
    )


def test_dedup_matches_brute_force_on_short_lines_with_typos(spark):
    rng, rows = random.Random(3), []
    for n in range(300):
        line = variant = random_text(n, 3)[: 4 + n % 9]
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(variant))
            variant = (
                variant[:pos]
                + rng.choice(["", "x", "ß"])
                + variant[pos + rng.randint(0, 1) :]
            )
        rows += [(n, line), (1_000 + n, variant)]
    deduped = dedup_lines(documents(spark, rows))
    assert_rows_equal(
        deduped.select("doc_id", "text", "n_lines", "n_removed"),
        brute_force_dedup(rows),
    )


def test_handles_edge_case_rows(spark):
    long_line = random_text(1, 70_000)
    number_lines = "\n".join(map(str, range(30_000)))
    cases = [
        (1, None, None, 0, 0),
        (2, "", "", 1, 0),
        (3, "Menu\n\n* * *\nmenu!\r\nÉté 😀\n", "Menu\n\n* * *\nÉté 😀\n", 6, 1),
        (4, "ÉTÉ\nMENU", "", 2, 2),
        (None, "menu\nnameless", "nameless", 2, 1),
        (5, "own\nmenu", "own", 2, 1),
        (5, "own\nmenu", "own", 2, 1),
        (6, long_line, long_line, 1, 0),
        (7, f"{long_line} more\nend", "end", 2, 1),
        # One edit in five digits gives a similarity of 0.8, so all four- and five-digit numbers form one component.
        (
            8,
            f"{number_lines}\n{number_lines}",
            "\n".join(map(str, range(1_001))),
            60_000,
            58_999,
        ),
    ]
    deduped = dedup_lines(
        with_colliding_columns(documents(spark, [case[:2] for case in cases]))
    )
    actual = deduped.select("doc_id", "text", "n_lines", "n_removed", "_kept")
    assert_rows_equal(
        actual, [(doc_id, *expected, "extra") for doc_id, _, *expected in cases]
    )


def test_removes_templated_footers_but_keeps_dissimilar_numeric_lines(spark):
    footers = [
        f"Last updated on {n % 28 + 1} May {1700 + n} by the editors"
        for n in range(300)
    ]
    numeric_lines = [f"total {n} {n * n}" for n in range(300)]
    rows = [(n, f"{footers[n]}\n{numeric_lines[n]}") for n in range(300)]
    docs = documents(spark, rows)
    expected = [row[:2] for row in brute_force_dedup(rows)]
    assert [doc_id for doc_id, text in expected if "updated" in text] == [0]
    assert_rows_equal(
        dedup_lines(docs, run_lines=20).select("doc_id", "text"), expected
    )
    assert extract_distinct_lines(docs).select("simhash").distinct().count() >= len(
        numeric_lines
    )


def test_edit_similarity_is_exact_on_long_misaligned_texts():
    text = random_text(4, 400)
    pairs = [
        (text, text[offset:]) for offset in (1, 300, len(text) // 5, len(text) // 5 + 1)
    ]
    pairs += [(text, apply_random_edits(text, n, n)) for n in (20, 80, 100, 140)] + [
        ("abcde", "abcdx"),
        ("abcd", "abcx"),
    ]
    assert [edit_similar(*pair, 0.8) for pair in pairs] == [
        is_similar(*pair) for pair in pairs
    ]


@given(
    st.text("abé", max_size=80),
    st.text("abé", max_size=9),
    st.integers(0, 80),
    st.integers(0, 9),
)
def test_edit_similarity_is_exact_on_short_texts(text, inserted, pos, num_removed):
    variant = text[1:pos] + inserted + text[pos + num_removed :] + "b"
    assert edit_similar(text, variant, 0.8) == is_similar(text, variant)


def test_handles_very_long_lines_with_scattered_edits_or_swapped_halves(spark):
    line = random_text(5, 150_000)
    rows = [
        (1, line),
        (2, apply_random_edits(line, 6, 1_500)),
        (3, line[len(line) // 2 :] + line[: len(line) // 2]),
    ]
    assert_rows_equal(
        dedup_lines(documents(spark, rows)).select("doc_id", "n_removed"),
        [(1, 0), (2, 1), (3, 0)],
    )


def mistyped(line, seed, typo_rate):
    rng, chars = random.Random(seed), list(line)
    for pos in rng.sample(range(len(line)), int(typo_rate * len(line))):
        chars[pos] = rng.choice(
            ["", rng.choice("xyzß"), chars[pos] + rng.choice("xyzß")]
        )
    return normalise_line("".join(chars))


def test_recall_is_at_least_90_percent_at_every_length_and_typo_rate(spark):
    similar_ids_by_case, rows = {}, []
    for num_words in (3, 6, 12, 30, 70, 300):
        for typo_rate in (0.05, 0.1, 0.15, 0.19):
            for n in range(len(rows), len(rows) + 150):
                line = random_text(n, num_words)
                rows.append((n, f"{line}\n{(variant := mistyped(line, n, typo_rate))}"))
                similar_ids_by_case.setdefault((num_words, typo_rate), set()).update(
                    [n] * edit_similar(line, variant, 0.8)
                )
    detected_ids = {
        row.doc_id
        for row in dedup_lines(documents(spark, rows)).filter("n_removed > 0").collect()
    }
    assert detected_ids <= set().union(*similar_ids_by_case.values())
    assert (
        min(
            len(detected_ids & similar_ids) / len(similar_ids)
            for similar_ids in similar_ids_by_case.values()
        )
        >= 0.9
    )


def test_similar_lines_up_to_28_characters_are_always_candidates_even_if_repetitive():
    rng = random.Random(2)
    scheme = BlockingScheme(0.8, 0.2)
    originals = [
        "".join(rng.choices(rng.choice(["x", "xxxy", "abcdefg"]), k=5 + n % 24))
        for n in range(3_000)
    ]
    pairs = [(line, mistyped(line, n, 0.2)) for n, line in enumerate(originals)]
    lines = [line for pair in pairs if len(pair[1]) <= 28 for line in pair]
    records = np.zeros(len(lines), BLOCK_DTYPE)
    records["node"], records["length"], records["simhash"] = (
        range(len(lines)),
        list(map(len, lines)),
        compute_simhashes(lines),
    )
    blocks = scheme.blocks(lines, records, kind=1)
    # Give each pair its own buckets so that it cannot be matched through other lines.
    blocks["bucket"] += (blocks["node"] // 2).astype(np.uint64)
    left_indices, _, _ = scheme.close_pairs(blocks, blocks["node"][None])
    assert set(blocks["node"][left_indices] // 2) == set(range(len(lines) // 2))


def test_hamming_distance_tracks_fraction_of_changed_words():
    lines = [random_text(n, 100) for n in range(100)]
    edited_sets = [
        [apply_random_edits(line, n, num_edits) for n, line in enumerate(lines)]
        for num_edits in (0, 2, 20)
    ]
    distances = [
        np.bitwise_count(compute_simhashes(lines) ^ compute_simhashes(others)).mean()
        * 4
        for others in (*edited_sets, lines[::-1])
    ]
    assert distances == pytest.approx([0, 18, 52, 128], abs=6)


@given(st.sets(st.integers(0, 255), max_size=7))
def test_simhashes_within_hamming_distance_seven_share_a_block(flipped_bits):
    records = np.zeros(2, BLOCK_DTYPE)
    records["simhash"] = compute_simhashes([random_text(1, 50)] * 2)
    records["simhash"][1] ^= np.packbits(
        np.isin(np.arange(256), list(flipped_bits))
    ).view(np.uint64)
    left_buckets, right_buckets = (
        BlockingScheme(0.8, 0.2)
        .blocks(["", ""], records, kind=0)["bucket"]
        .reshape(2, -1)
    )
    assert (
        8 - len(flipped_bits)
        <= (left_buckets == right_buckets).sum()
        <= 8 - bool(flipped_bits)
    )


@pytest.mark.parametrize("run_lines", [3, 200])
def test_links_large_near_duplicate_cluster_without_enumerating_all_pairs(
    spark, run_lines
):
    rows = [(n, apply_random_edits(random_text(1, 60), n, 2)) for n in range(600)]
    docs = documents(spark, rows)
    lines = materialize(
        extract_distinct_lines(docs).selectExpr(
            "*", "monotonically_increasing_id() AS node"
        )
    )
    candidates = (
        union_all(
            find_candidate_pairs(lines, BlockingScheme(0.8, 0.2), run_lines, 10**6)
        )
        .select("source", "target")
        .dropna()
    )
    assert candidates.distinct().count() < 25 * len(rows)
    assert_rows_equal(
        dedup_lines(docs, run_lines=run_lines).filter("n_removed = 0").select("doc_id"),
        [(0,)],
    )


def test_lines_sharing_a_passage_are_removed_only_if_similar_overall(spark):
    rows = [
        (n, f"{random_text(n, 1 + n % 15)} {random_text(999, 25)}") for n in range(150)
    ]
    deduped = dedup_lines(documents(spark, rows), typo_rate=0.1, run_lines=20)
    assert_rows_equal(
        deduped.select("doc_id", "text", "n_lines", "n_removed"),
        brute_force_dedup(rows),
    )


@pytest.mark.parametrize("min_similarity", [0.3, 0.8, 0.95, 1])
def test_prefilter_has_no_false_negatives_and_few_false_positives(min_similarity):
    rng, pairs = random.Random(5), [("", ""), ("", "a")]
    for n in range(2_000):
        line = "".join(
            rng.choices(
                rng.choice(["ab", "abcdefg"]),
                k=rng.choice([1, 9, 63, 64, 65, 128, 200, 500]),
            )
        )
        trim = int(len(line) * (1 - min_similarity) * rng.uniform(0.4, 1.1))
        with_typos = mistyped(
            line, n, min((1 - min_similarity) * rng.uniform(0.8, 1.8), 1)
        ).replace("ß", "w")
        variant = rng.choice(
            [
                with_typos,
                line[trim:],
                line[: len(line) - trim],
                line[trim // 2 :] + "x" * (trim - trim // 2),
            ]
        )
        pairs += [(line, variant), (variant, line)]
    is_match = np.array([edit_similar(*pair, min_similarity) for pair in pairs])
    is_candidate = may_be_similar(*zip(*pairs), min_similarity)
    assert (
        is_candidate[is_match].all()
        and is_candidate[~is_match].sum() <= 0.02 * len(pairs)
        and is_match.any()
        and not is_match.all()
    )
    assert may_be_similar([], [], min_similarity).tolist() == []


def test_prefilter_keeps_similar_pairs_in_non_latin_scripts():
    rng = random.Random(6)
    alphabet = [chr(start + n) for start in (0x430, 0x4E00, 0x20000) for n in range(32)]
    lines = ["".join(rng.choices(alphabet, k=90)) for _ in range(99)]
    assert may_be_similar(lines, [line[18:] for line in lines], 0.8).all()
    assert not may_be_similar(lines[1:], lines[:-1], 0.8).any()


@pytest.mark.parametrize("min_similarity", [0.3, 0.8, 0.95, 1])
def test_batch_similarity_matches_per_pair_check_in_any_script(min_similarity):
    rng = random.Random(7)
    pairs = [("", ""), ("", "a")]
    for _ in range(2_000):
        alphabet = rng.choice(["ab", "p0q1 ", "abcdefg", "aš", "éǩ", "aA\0", "абвг"])
        line = rng.choices(
            rng.choice([alphabet, "ab"]),
            k=rng.choice([1, 9, 63, 64, 65, 128, 200, 500]),
        )
        with_typos = list(line)
        num_edits = min(
            int(len(line) * (1 - min_similarity) * rng.uniform(0.5, 2)), len(line)
        )
        for pos in rng.sample(range(len(line)), num_edits):
            with_typos[pos] = rng.choice(
                ["", rng.choice(alphabet), with_typos[pos] + rng.choice(alphabet)]
            )
        shifted = line[num_edits // 2 :] + rng.choices(alphabet, k=num_edits // 2)
        pairs.append(
            (
                "".join(line),
                "".join(rng.choice([with_typos, shifted, line[num_edits:]])),
            )
        )
    actual = edit_similarity.are_similar(*zip(*pairs), min_similarity)
    assert actual.tolist() == [edit_similar(*pair, min_similarity) for pair in pairs]
    assert edit_similarity.are_similar([], [], min_similarity).tolist() == []


def test_batch_similarity_skips_per_pair_fallback_for_simple_matches(monkeypatch):
    lines = [f"order {n} left the warehouse today" for n in range(100, 200)]
    monkeypatch.setattr(
        edit_similarity, "edit_similar", lambda *_: pytest.fail("measured again")
    )
    assert edit_similarity.are_similar(
        lines, [f"é{line[2:]}" for line in lines], 0.8
    ).all()


def test_filter_on_deduplicated_text_does_not_repeat_split_per_line(spark):
    text = "title" + "\n-" * 40_000
    deduped = dedup_lines(documents(spark, [(1, f"{text}\ntitle")]))
    durations = []
    for df in (deduped, deduped.filter("length(text) > 5")):
        start = time.perf_counter()
        assert [row.text for row in df.collect()] == [text]
        durations.append(time.perf_counter() - start)
    assert durations[1] < 5 + 3 * durations[0]


def test_hot_bucket_replication_grows_linearly_with_line_count(spark):
    def count_tile_rows(num_lines):
        columns = [
            "id AS node",
            "id AS group",
            "id AS passage",
            "1L AS bucket",
            "X'00' AS context",
        ]
        return _tiles(spark.range(num_lines).selectExpr(*columns), 200).count()

    # Each line is replicated to five tiles, except the one whose run needs no self-comparison.
    assert [count_tile_rows(2_000), count_tile_rows(10_000)] == [
        5 * 2_000 - 1,
        5 * 10_000 - 1,
    ]


@pytest.mark.parametrize("count", [30, 700])
def test_every_cross_group_pair_in_hot_bucket_shares_a_bounded_tile(spark, count):
    columns = [
        "id AS node",
        "if(id % 3 = 0, 0, id) AS group",
        "id AS passage",
        "1L AS bucket",
        "X'00' AS context",
    ]
    tiles = materialize(_tiles(spark.range(count).selectExpr(*columns), 2))
    pairs = (
        tiles.alias("a")
        .join(tiles.alias("b"), "tile")
        .filter("a.side != b.side AND a.group != b.group")
    )
    group_size = len(range(0, count, 3))
    assert pairs.select("a.node", "b.node").distinct().count() == count * (
        count - 1
    ) - group_size * (group_size - 1)
    assert tiles.groupBy("tile").count().filter("count > 250").isEmpty()


def test_lines_sharing_many_buckets_are_tiled_once(spark, monkeypatch):
    tile_row_counts = []

    def spy_tiles(*args):
        tiles = materialize(_tiles(*args))
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(line_join, "_tiles", spy_tiles)
    for num_lines in (100, 500):
        texts = [random_text(n, 20) for n in range(num_lines - 1)] + [
            f"{random_text(0, 20)} end"
        ]
        rows = zip(
            range(num_lines),
            texts,
            map(len, texts),
            map(bytes, compute_simhashes(texts)),
        )
        lines = materialize(
            spark.createDataFrame(
                rows, "node long, line string, length int, simhash binary"
            )
        )
        members = lines.selectExpr(
            "node",
            "explode(sequence(8L, 96L, 8L)) bucket",
            "left(binary(line), 24) context",
        )
        groups = lines.selectExpr("node", "node AS group")
        assert_rows_equal(
            line_join.link_hot_buckets(
                members, lines, groups, BlockingScheme(0.8, 0.2), 200
            ),
            [(0, num_lines - 1)],
        )
    assert tile_row_counts == [100, 500]


@pytest.fixture
def crowded_tiles(monkeypatch):
    """Return tiles of lines with identical SimHashes and the expected candidate pairs, forcing a small batch size."""
    monkeypatch.setattr(line_join, "_MEETINGS_AT_ONCE", 3_000)
    rng, rows, passages = random.Random(1), [], []
    for n in range(200):
        passages.append(
            {
                bucket: rng.choice([-1] * bucket + [n])
                for bucket in rng.sample(range(6), 4)
            }
        )
        contexts = [
            {"bucket": bucket, "context": bytes(24), "passage": label}
            for bucket, label in passages[n].items()
        ]
        labels = {
            "tile": n // 70,
            "group": rng.choice([0, 0, n]),
            "side": rng.choice([n, n % 2]),
        }
        rows.append(
            labels
            | {
                "node": n,
                "length": rng.randint(40, 90),
                "simhash": bytes(32),
                "context": contexts,
            }
        )
    pairs = [
        (m, n)
        for n, right in enumerate(rows)
        for m, left in enumerate(rows[:n])
        if left["tile"] == right["tile"]
        and left["group"] != right["group"]
        and left["side"] != right["side"]
        if 5 * abs(left["length"] - right["length"])
        <= max(left["length"], right["length"])
        if any(
            passages[n].get(bucket, label) != label
            for bucket, label in passages[m].items()
        )
    ]
    return pa.Table.from_pylist(rows), sorted(pairs)


def test_tile_candidate_pairs_match_per_bucket_comparison(crowded_tiles):
    table, expected = crowded_tiles
    batches = list(line_join._iter_candidate_pairs(table, BlockingScheme(0.8, 0.2)))
    assert len(batches) > 3 and {
        tuple(sorted(pair)) for pair in np.hstack(batches).T.tolist()
    } == set(expected)


def test_tile_candidate_pairs_are_deduplicated_across_buckets(crowded_tiles):
    table, expected = crowded_tiles
    batches = line_join._deduplicate_pairs(
        line_join._iter_candidate_pairs(table, BlockingScheme(0.8, 0.2)),
        table["tile"].to_numpy(),
    )
    assert sorted(map(tuple, np.hstack(list(batches)).T.tolist())) == expected


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
