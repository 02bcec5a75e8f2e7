"""Tests for the quality classifier. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest

from medweave.llm import byte_network
from medweave.llm.byte_network import ByteNetwork
from medweave.llm.quality_classifier import (
    fit_quality_network,
    score_quality,
    sample_training_data,
)
from medweave.llm.queries import quality_scores
from tests.llm.support import (
    write_data_dir,
    documents,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows, sample_dir, read_sample_rows


def make_labels_df(spark, rows, label_col="label"):
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_held_out_labels_on_sample_data(spark):
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, sample_dir("sf0.01")).collect()
    }
    assert all(
        row.held_out == is_held_out(n) and row.predicted == (row.score >= 0.5)
        for n, row in rows_by_id.items()
    )
    for quality in (0, 1):
        doc_ids = [
            row["doc_id"]
            for row in read_sample_rows("sf0.01", "labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean(
                [rows_by_id[n].predicted == quality for n in doc_ids if is_held_out(n)]
            )
            > 0.9
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            (n, random_text(n, 5).upper() if n % 2 else random_text(n, 5))
            for n in range(40)
        ]
        + [(None, None)],
    )
    results = []
    for flipped in (False, True):
        labels_df = make_labels_df(
            spark,
            [(n, (n + 1 + (flipped and is_held_out(n))) % 2) for n in range(40)],
            "quality",
        )
        data_dir = write_data_dir(
            tmp_path / str(flipped), documents=docs_df, labels=labels_df
        )
        results.append(collect_sorted_rows(quality_scores(spark, data_dir)))
    assert (
        results[0] == results[1] and [row[3] for row in results[0][:40]] == [1, 0] * 20
    )


def test_detects_marker_at_any_offset_in_long_text():
    clean_texts = [random_text(n, 60).encode() for n in range(200)]
    marked_texts = [text[:n] + b"@@@" + text[n:] for n, text in enumerate(clean_texts)]
    network = byte_network.train(
        clean_texts + marked_texts, [1] * 200 + [0] * 200, steps=150, rate=0.02, seed=0
    )
    long_text = random_text(999, 3_000).encode()
    offsets = [0, byte_network.CHUNK_BYTES - 1, len(long_text) // 2, len(long_text)]
    assert all(
        network.probability(long_text[:n] + b"@@@" + long_text[n:])
        < 0.5
        < network.probability(long_text)
        for n in offsets
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    text = random_text(1, 70).encode()
    network = ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteNetwork.untrained(rng))
    )
    for name, gradient in network.gradient(text, 1)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        loss_delta = np.log(network.probability(text) / perturbed.probability(text))
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_training_sample_respects_limits_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark,
        [(n, "x" * 10) for n in range(30)] + [(0, "y" * 10), (30, None), (None, "z")],
    )
    dirty_labels_df = make_labels_df(
        spark,
        [
            (0, 1),
            (0, 1),
            (1, 0),
            (1, 1),
            (2, None),
            (3, 7),
            (None, 1),
            (30, 0),
            (99, 1),
        ],
    )
    assert sample_training_data(
        with_colliding_columns(docs_df), dirty_labels_df, 10, 100
    ) == [(b"x" * 10, 1), (b"", 0)]
    valid_labels_df = make_labels_df(spark, [(n, 1) for n in range(30)])
    assert [
        len(sample_training_data(docs_df, valid_labels_df, *limits))
        for limits in ((7, 1_000), (30, 45))
    ] == [7, 4]


def test_scores_edge_cases_and_returns_neutral_score_without_labels(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "😀"),
        (3, random_text(1, 60_000)),
        (3, random_text(1, 60_000)),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    network = byte_network.train([b"a b", b"A!"], [1, 0], steps=5, rate=0.02, seed=0)
    _, (null_text, empty_text, long_text, duplicate, null_id) = zip(
        *collect_sorted_rows(score_quality(docs_df, network), "doc_id", "score")
    )
    assert (
        null_text == empty_text
        and long_text == duplicate
        and all(0 < score < 1 for score in (empty_text, long_text, null_id))
    )
    untrained_network = fit_quality_network(
        documents(spark, []), make_labels_df(spark, [])
    )
    assert (
        collect_sorted_rows(
            score_quality(docs_df, untrained_network), "score", "predicted"
        )
        == [(0.5, 1)] * 5
    )
    assert score_quality(documents(spark, []), untrained_network).collect() == []


@pytest.mark.parametrize("size", [0, 3, 128, 129, 4_500])
def test_forward_pass_matches_loop_reference(size):
    rng = np.random.default_rng(size)
    network = ByteNetwork(
        *(rng.normal(0, 0.3, weights.shape) for weights in ByteNetwork.untrained(rng))
    )
    text = rng.bytes(size)
    chunk_size = byte_network.CHUNK_BYTES
    width = byte_network.FILTER_WIDTH
    tokens = [*text, *[256] * (chunk_size - size)]
    chunk_features = []
    for start in [
        *range(0, len(tokens) - chunk_size, byte_network.CHUNK_STRIDE),
        len(tokens) - chunk_size,
    ]:
        windows = (
            tokens[offset : offset + width]
            for offset in range(start, start + chunk_size - width + 1)
        )
        activations = [
            sum(network.filters[n, token] for n, token in enumerate(window))
            for window in windows
        ]
        chunk_features.append(
            np.tanh(np.max(activations, axis=0) @ network.hidden + network.hidden_bias)
        )
    logit = (
        np.dot(
            [*np.mean(chunk_features, axis=0), *np.max(chunk_features, axis=0)],
            network.output,
        )
        + network.output_bias[0]
    )
    assert network.probability(text) == pytest.approx(1 / (1 + np.exp(-logit)))
