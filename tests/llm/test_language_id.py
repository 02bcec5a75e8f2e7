"""Tests for language identification, using synthetic languages and texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from medweave.llm import partial_matching
from medweave.llm.language_id import (
    LanguageModels,
    fit_language_models,
    identify_languages,
)
from medweave.llm.partial_matching import compute_code_lengths
from medweave.llm.queries import predicted_languages
from tests.llm.support import write_data_dir, random_text, with_colliding_columns
from tests.support import (
    assert_rows_equal,
    physical_plan,
    collect_sorted_rows,
    sample_dir,
    read_sample_rows,
)

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"ka": ["ka", "ro", "mi ", "é"], "zu": ["zu", "ro ", "ß", "😀"]}


def generate_text(lang, seed, num_syllables):
    return "".join(random.Random(seed).choices(SYLLABLES[lang], k=num_syllables))


LABELLED_DOCS = [
    (n, generate_text(lang, n, 40), lang) for n, lang in enumerate([*SYLLABLES] * 5)
]


def reference_code_length(text, training_texts, order):
    """Return the code length in bits from a textbook byte-by-byte PPM coder with escapes and exclusion."""
    context_counts, bits = defaultdict(Counter), 0.0
    for padded in (b"\xff" * order + sample for sample in training_texts):
        for pos in range(order, len(padded)):
            for size in range(order + 1):
                context_counts[padded[pos - size : pos]][padded[pos]] += 1
    padded = b"\xff" * order + text
    for pos in range(order, len(padded)):
        byte, excluded = padded[pos], set()
        for counts in filter(
            None,
            (context_counts[padded[pos - size : pos]] for size in range(order, -1, -1)),
        ):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 5])
def test_code_lengths_match_reference_across_chunk_boundaries(
    spark, monkeypatch, order
):
    monkeypatch.setattr(partial_matching, "_BYTES_AT_ONCE", 50)
    (trees,) = fit_language_models(
        spark.createDataFrame(LABELLED_DOCS, SCHEMA), order
    ).shelves()
    mixed_text = generate_text("zu", 78, 9) + "unseen\0" + generate_text("ka", 79, 9)
    texts = [
        text.encode() for text in ("", "k", generate_text("ka", 77, 60), mixed_text)
    ]
    training_sets = [
        [text.encode() for _, text, label in LABELLED_DOCS if label == lang]
        for lang in trees
    ]
    expected = [
        [reference_code_length(text, samples, order) for samples in training_sets]
        for text in texts
    ]
    np.testing.assert_allclose(
        compute_code_lengths(texts, list(trees.values()), order), expected, rtol=1e-12
    )


def build_context_tree(text, order):
    ((ngrams, _, counts),) = partial_matching.count_ngrams(
        [text], np.zeros(1, int), order
    )
    key_counts = Counter()
    for ngram, count in zip(ngrams.tolist(), counts.tolist()):
        key_counts.update(
            {ngram % 256**size + 256**size: count for size in range(1, order + 2)}
        )
    return partial_matching.ContextTree.of(
        np.array(list(key_counts)), np.array(list(key_counts.values()))
    )


@pytest.mark.parametrize("order", [0, 5])
def test_code_lengths_match_reference_for_empty_duplicate_and_padding_byte_texts(
    monkeypatch, order
):
    training_text = generate_text("ka", 1, 200).encode()
    tree = build_context_tree(training_text, order)
    texts = [*[b""] * 20, b"\xff" * 9, b"karo", b"karo", b"\0", b""]
    monkeypatch.setattr(partial_matching, "_BYTES_AT_ONCE", 50)
    expected = [[reference_code_length(text, [training_text], order)] for text in texts]
    np.testing.assert_allclose(
        compute_code_lengths(texts, [tree], order), expected, rtol=1e-12
    )


def test_scoring_cost_does_not_grow_with_duplicate_ngrams(monkeypatch):
    tree = build_context_tree(generate_text("ka", 1, 200).encode(), 4)
    original_unique = np.unique
    sort_sizes = []
    monkeypatch.setattr(
        np,
        "unique",
        lambda keys, **kwargs: sort_sizes.append(len(keys))
        or original_unique(keys, **kwargs),
    )

    def count_sorted_keys(num_copies):
        sort_sizes.clear()
        compute_code_lengths(
            [generate_text("zu", 2, 200).encode()] * num_copies, [tree], 4
        )
        return sum(sort_sizes)

    assert count_sorted_keys(100) == count_sorted_keys(1)


@pytest.mark.parametrize("max_entries", [1, 60, 10_000])
def test_next_byte_probabilities_sum_to_one_after_pruning(spark, max_entries):
    (batch,) = fit_language_models(
        spark.createDataFrame(LABELLED_DOCS, SCHEMA), 4, max_entries
    ).shelves()
    trees = list(batch.values())
    assert all(
        len(tree.keys) <= max_entries or len(tree.contexts) == 1 for tree in trees
    )
    for prefix in b"", b"karo", b"xyzu":
        lengths = compute_code_lengths(
            [prefix + bytes(suffix) for suffix in [[], *zip(range(256))]], trees, 4
        )
        np.testing.assert_allclose(np.exp2(lengths[0] - lengths[1:]).sum(axis=0), 1)


def test_held_out_sample_documents_are_classified_accurately_without_shuffle(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("sf0.01", "documents")
    }
    report = predicted_languages(spark, sample_dir("sf0.01"))
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in report.collect() if row.held_out
    ]
    assert (
        len(is_correct) > 150
        and np.mean(is_correct) > 0.97
        and "Exchange" not in physical_plan(report)
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    docs = spark.createDataFrame(
        [(n, generate_text("zu", n, 30), None) for n in range(100, 140)]
        + LABELLED_DOCS,
        SCHEMA,
    )
    docs = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 5 = 0, 'secret', lang) AS lang"
    )
    report = predicted_languages(spark, write_data_dir(tmp_path, documents=docs))
    assert set(collect_sorted_rows(report, "lang_pred")) == {("ka",), ("zu",)}


def test_batching_hundreds_of_saved_models_does_not_change_predictions(spark, tmp_path):
    labelled_rows = [(n, random_text(n, 12), f"lang{n}") for n in range(600)]
    fit_language_models(spark.createDataFrame(labelled_rows, SCHEMA), order=2).save(
        str(tmp_path)
    )
    models = LanguageModels.load(spark, str(tmp_path))
    max_bytes = 2**20
    batches = list(models.shelves(max_bytes))
    assert len(batches) > 2 and [lang for batch in batches for lang in batch] == sorted(
        row[2] for row in labelled_rows
    )
    assert all(
        sum(array.nbytes for tree in batch.values() for array in tree) <= max_bytes
        for batch in batches
    )
    docs = spark.createDataFrame(
        labelled_rows[::40]
        + [(-n, random_text(1_000 + n, 1), None) for n in range(1, 20)],
        SCHEMA,
    )
    unbatched = identify_languages(docs, models).collect()
    assert (
        all(row.lang in (None, row.lang_pred) for row in unbatched)
        and min(row.score for row in unbatched) < 0.5
    )
    assert_rows_equal(identify_languages(docs, models, max_bytes), unbatched)


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 1])
def test_handles_edge_case_rows(spark, max_broadcast_bytes):
    relabelled_rows = [
        (doc_id, text, "zz") for doc_id, text, lang in LABELLED_DOCS if lang == "zu"
    ]
    invalid_rows = [(20, None, "null"), (21, "", "empty"), (22, "karo", None)]
    models = fit_language_models(
        with_colliding_columns(
            spark.createDataFrame(
                LABELLED_DOCS + relabelled_rows + invalid_rows, SCHEMA
            )
        )
    )
    assert list(map(list, models.shelves())) == [["ka", "zu", "zz"]]
    cases = [(1, None, "und", 0.0), (2, "", "und", 0.0), (3, "12 😀 -", "und", 0.0)]
    cases += [
        (None, generate_text("zu", 1, 99), "zu", 0.5),
        *[(5, generate_text("ka", 4, 99), "ka", 1.0)] * 2,
    ]
    cases += [
        (
            4,
            generate_text("zu", 2, 1_000_000) + generate_text("ka", 3, 4_000_000),
            "ka",
            1.0,
        )
    ]
    docs = with_colliding_columns(
        spark.createDataFrame([(*case[:2], None) for case in cases], SCHEMA)
    )
    actual = identify_languages(docs, models, max_broadcast_bytes).select(
        "doc_id", "lang_pred", "score", "_found"
    )
    assert_rows_equal(
        actual, [(doc_id, *expected, "extra") for doc_id, _, *expected in cases]
    )


def test_handles_empty_training_set_and_empty_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    docs = spark.createDataFrame(LABELLED_DOCS, SCHEMA)
    assert set(
        collect_sorted_rows(
            identify_languages(docs, fit_language_models(empty_df)),
            "lang_pred",
            "score",
        )
    ) == {("und", 0.0)}
    assert (
        collect_sorted_rows(identify_languages(empty_df, fit_language_models(docs)))
        == []
    )
