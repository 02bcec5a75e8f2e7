"""Tests for spelling correction. All words and typos are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from medweave.llm import spelling
from medweave.llm.spelling import group_spellings, find_one_edit_pairs, word_occurrences
from medweave.llm.word_filters import ShardLayout, WordBatch
from tests.llm.support import documents, random_text, with_colliding_columns
from tests.support import assert_rows_equal, read_sample_rows


def extract_letter_runs(text):
    return [
        re.sub("[A-Z]", lambda match: match[0].lower(), run)
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def are_near_spellings(left, right):
    if abs(len(left) - len(right)) > 1:
        return False
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_len:], right[prefix_len:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def brute_force_corrections(occurrences):
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 6 and n >= 5
    }
    neighbors = {
        word: [other for other in counts if are_near_spellings(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if counts[neighbor] >= 5 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


def test_matches_brute_force_on_sample_data(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows("sf0.01", "documents")[:400]
    ]
    expected = list(
        brute_force_corrections(
            run for _, text in rows for run in extract_letter_runs(text)
        )
    )
    assert sum(correction is not None for _, correction, *_ in expected) > 5
    assert_rows_equal(
        group_spellings(word_occurrences(documents(spark, rows))), expected
    )


def test_matches_brute_force_on_chains_ties_and_edge_cases(spark):
    long_word = random_text(1, 30_000).replace(" ", "")
    counts = {
        "colours": 3_125,
        "colors": 625,
        "Colars": 125,
        "collars": 25,
        "dollars": 5,
        "dolars": 4,
        "color": 9_000,
    }
    counts |= {
        "banner": 5,
        "bannér": 25,
        "bannez": 25,
        "bannÉr": 24,
        "aaaaaaa": 5,
        "aaaaaa": 30,
        long_word: 25,
        long_word[1:]: 5,
    }
    rows = [(n, f"{word}, 1" * count) for n, (word, count) in enumerate(counts.items())]
    rows += [(20, None), (21, ""), (None, "alone×"), *[(22, "alone×😀")] * 4]
    expected = list(
        brute_force_corrections(
            run for _, text in rows for run in extract_letter_runs(text)
        )
    )
    assert {("dollars", "collars", "colours"), ("banner", "bannez", "bannez")} <= {
        row[:3] for row in expected
    }
    assert_rows_equal(
        group_spellings(
            with_colliding_columns(documents(spark, rows)).transform(word_occurrences)
        ),
        expected,
    )


@pytest.mark.parametrize("bits_per_word, limit", [(1, 10**6), (32, 1_200)])
def test_pairs_are_unaffected_by_false_positives_or_broadcast_limit(
    spark, monkeypatch, bits_per_word, limit
):
    def spy_filter_blocks(*args):
        sizes.append((blocks := original_filter_blocks(*args)).nbytes)
        return blocks

    rng = random.Random(1)
    original_filter_blocks = spelling._filter_blocks
    sizes = []
    monkeypatch.setattr(spelling, "_filter_blocks", spy_filter_blocks)
    words = {
        "x" * rng.choice([0, 60]) + "".join(rng.choices("abé😀", k=rng.randint(1, 6)))
        for _ in range(900)
    }
    vocabulary_df = spark.createDataFrame(
        [(word,) for word in [*words, "", None]], "word string"
    )
    expected = [
        (left, right)
        for left in words
        for right in words
        if are_near_spellings(left, right)
    ]
    assert_rows_equal(
        find_one_edit_pairs(vocabulary_df, bits_per_word, limit), expected
    )
    assert max(sizes) <= limit and len(sizes) == -(-sum(sizes) // limit)


def test_bloom_filters_have_no_false_negatives_and_few_false_positives():
    inserted, probes = (WordBatch(random_text(seed, 30_000).split()) for seed in (1, 2))
    layout = ShardLayout.sized_for(
        Counter(inserted.lengths.tolist()), spelling.BITS_PER_WORD
    )
    blocks = np.zeros(layout.bounds[-1], np.int64)
    np.bitwise_or.at(blocks, *layout.places(inserted.lengths, inserted.hashes))
    block_indices, masks = layout.places(probes.lengths, probes.hashes)
    is_hit = blocks[block_indices] & masks == masks
    is_member = np.isin(probes.hashes, inserted.hashes)
    assert (
        is_member.any()
        and is_hit[is_member].all()
        and is_hit[~is_member].mean() < 0.001
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(group_spellings(word_occurrences(documents(spark, []))), [])
