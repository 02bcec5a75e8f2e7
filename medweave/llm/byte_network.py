"""A small byte-level convolutional network that is language-agnostic and needs no tokenizer.

A text is split into overlapping chunks. Each chunk goes through a convolution, max pooling and a hidden layer to
produce an embedding. The embeddings are mean- and max-pooled over all chunks to give one probability, so the model
can detect both a defect that affects the whole text and a single bad passage.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTH = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 16
CHUNK_BYTES = 128
CHUNK_STRIDE = 120

_PAD_TOKEN = 256
_CONV_OUTPUT_LENGTH = CHUNK_BYTES - FILTER_WIDTH + 1
_CHUNK_BATCH_SIZE = 32
_TRAIN_BATCH_SIZE = 16


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into rows of ``CHUNK_BYTES`` tokens. The last row is end-aligned; only short texts are padded."""
    tokens = np.full(max(len(text), CHUNK_BYTES), _PAD_TOKEN, np.int16)
    tokens[: len(text)] = np.frombuffer(text, np.uint8)
    last_start = len(tokens) - CHUNK_BYTES
    return sliding_window_view(tokens, CHUNK_BYTES)[
        [*range(0, last_start, CHUNK_STRIDE), last_start]
    ]


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[i, b]`` holds each filter's weight for byte ``b`` at kernel offset ``i``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, texts: Sequence[bytes] = ()) -> Self:
        """Initialize a network with random filters and a zero output layer, so it predicts 0.5 for every text.

        Only a filter's maximum activation receives a gradient. Bytes that are rarer in ``texts`` therefore get larger
        initial weights, so that common bytes do not always dominate the max pooling.
        """
        byte_counts = np.ones(_PAD_TOKEN + 1)
        for text in texts:
            byte_counts += np.bincount(
                np.frombuffer(text, np.uint8), minlength=len(byte_counts)
            )
        init_std = np.where(
            byte_counts > 1,
            np.minimum(0.05 * np.sqrt(byte_counts.sum() / byte_counts), 1),
            0,
        )
        weights = (
            rng.normal(
                0, init_std[:, None], (FILTER_WIDTH, _PAD_TOKEN + 1, NUM_FILTERS)
            ),
            rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(2 * HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield activations of shape (position, chunk, filter), in batches small enough to fit in the CPU cache."""
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            tokens = np.ascontiguousarray(
                chunks[start : start + _CHUNK_BATCH_SIZE].T, np.intp
            )
            activations = self.filters[0].take(tokens[:_CONV_OUTPUT_LENGTH], axis=0)
            for offset in range(1, FILTER_WIDTH):
                activations += self.filters[offset].take(
                    tokens[offset : offset + _CONV_OUTPUT_LENGTH], axis=0
                )
            yield activations

    def _combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the chunk embeddings, the text embedding and the predicted probability."""
        chunk_embeddings = np.tanh(pooled @ self.hidden + self.hidden_bias)
        text_embedding = np.concatenate(
            [chunk_embeddings.mean(axis=0), chunk_embeddings.max(axis=0)]
        )
        logit = float(text_embedding @ self.output + self.output_bias[0])
        return chunk_embeddings, text_embedding, float(0.5 + 0.5 * np.tanh(logit / 2))

    def pooled(self, text: bytes) -> np.ndarray:
        """Return the maximum activation of each filter in each chunk."""
        return np.concatenate(
            [batch.max(axis=0) for batch in self._responses(split_into_chunks(text))]
        )

    def probability(self, text: bytes) -> float:
        """Return the probability that the text has label 1."""
        return self._combine(self.pooled(text))[2]

    def gradient(self, text: bytes, label: int) -> Self:
        """Compute the gradient of the log loss for one text. Max pooling backpropagates only to the argmax."""
        chunks = split_into_chunks(text)
        maxima = [
            (batch.max(axis=0), batch.argmax(axis=0))
            for batch in self._responses(chunks)
        ]
        pooled, max_indices = map(np.concatenate, zip(*maxima))
        chunk_embeddings, text_embedding, probability = self._combine(pooled)
        error = probability - label
        d_embeddings = np.tile(
            error * self.output[:HIDDEN_UNITS] / len(chunks), (len(chunks), 1)
        )
        d_embeddings[chunk_embeddings.argmax(axis=0), np.arange(HIDDEN_UNITS)] += (
            error * self.output[HIDDEN_UNITS:]
        )
        d_hidden = d_embeddings * (1 - chunk_embeddings**2)
        d_pooled = d_hidden @ self.hidden.T
        d_filters = np.zeros_like(self.filters)
        for offset in range(FILTER_WIDTH):
            indices = np.take_along_axis(
                chunks, max_indices + offset, axis=1
            ) * NUM_FILTERS + np.arange(NUM_FILTERS)
            np.add.at(d_filters[offset].reshape(-1), indices.ravel(), d_pooled.ravel())
        return type(self)(
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            error * text_embedding,
            np.array([error]),
        )


def train(
    texts: Sequence[bytes], labels: Sequence[int], steps: int, rate: float, seed: int
) -> ByteNetwork:
    """Train a network with Adam (Kingma and Ba, 2015) on random mini-batches, with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    sample_batch = partial(rng.integers, len(texts), size=_TRAIN_BATCH_SIZE)
    network = ByteNetwork.untrained(rng, texts)
    if not texts:
        return network
    # Center the pooled activations: they all start out positive, which would saturate the hidden layer.
    network.filters[0] -= np.concatenate(
        [network.pooled(texts[i]) for i in sample_batch()]
    ).mean(axis=0)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_gradients = [
            network.gradient(texts[i], labels[i]) for i in sample_batch()
        ]
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, m, v, gradients in zip(
            network, first_moments, second_moments, zip(*batch_gradients)
        ):
            gradient = sum(gradients) / len(gradients)
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
