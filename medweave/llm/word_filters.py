"""Blocked Bloom filters sharded by word length, and hashing of single-character edits, for use on executors.

A word's hash is the sum of its code points, each weighted by a position-dependent multiplier. The hash of any single
edit can therefore be derived in constant time, without constructing the edited string.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple, Self

import numpy as np

# Longer words share the shard for this length.
MAX_SHARD_INDEX = 64

# Each block is one long, so a probe costs one memory access. Each word sets _BITS_SET bits in its block.
_BLOCK_BITS, _BITS_SET = 64, 6
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values + _GAMMA
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31


class WordBatch:
    """A batch of non-empty words with their ``lengths`` and ``hashes``."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._letters = np.frombuffer(
            "".join(words).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        self._owners = np.repeat(np.arange(len(words)), self.lengths)
        self._firsts = self.lengths.cumsum() - self.lengths
        self._places = (
            np.arange(len(self._letters)) - self._firsts[self._owners]
        ).astype(np.uint64)
        self.hashes = np.add.reduceat(
            self._letters * _mix_hashes(self._places), self._firsts
        )

    def edits(self, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the word index, position, new length and new hash of each deletion and substitution.

        Only substitutions to a higher code point are generated, so for any two words at edit distance 1, exactly
        one appears among the other's edits.
        """
        code_points = self._letters
        word_indices = self._owners
        weights = _mix_hashes(self._places)
        partial_hashes = self.hashes[word_indices] - code_points * weights
        shift_deltas = (
            code_points * (_mix_hashes(self._places - np.uint64(1)) - weights)
        ).cumsum()
        deletion_hashes = (
            partial_hashes
            + shift_deltas[self._firsts + self.lengths - 1][word_indices]
            - shift_deltas
        )
        deletions = np.flatnonzero(
            (self._places == 0) | (code_points != np.roll(code_points, 1))
        )
        yield word_indices[deletions], self._places[deletions], self.lengths[
            word_indices[deletions]
        ] - 1, deletion_hashes[deletions]
        for replacement in alphabet:
            indices = np.flatnonzero(code_points < replacement)
            yield word_indices[indices], self._places[indices], self.lengths[
                word_indices[indices]
            ], partial_hashes[indices] + replacement * weights[indices]


class ShardLayout(NamedTuple):
    """Shard offsets in a flat block array. The filter for length ``n`` occupies ``bounds[n]:bounds[n + 1]``."""

    bounds: np.ndarray

    @classmethod
    def sized_for(cls, counts_by_length: Mapping[int, int], bits_per_word: int) -> Self:
        """Size the shards from word counts. Each gets at least one block, so that any length can be probed."""
        sizes = [
            counts_by_length.get(length, 0) * bits_per_word // _BLOCK_BITS + 1
            for length in range(MAX_SHARD_INDEX + 1)
        ]
        return cls(np.cumsum([0, *sizes]))

    def places(
        self, lengths: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block index and bit mask of each word."""
        shards = np.minimum(lengths, MAX_SHARD_INDEX)
        mixed_hashes = _mix_hashes(hashes)
        blocks = (
            self.bounds[shards]
            + (mixed_hashes >> 1).view(np.int64) % np.diff(self.bounds)[shards]
        )
        mixed_hashes = _mix_hashes(mixed_hashes)
        masks = np.zeros(len(hashes), np.uint64)
        for i in range(_BITS_SET):
            masks |= np.uint64(1) << (mixed_hashes >> 6 * i & _BLOCK_BITS - 1)
        return blocks, masks.view(np.int64)

    def lengths_in(self, blocks: range) -> tuple[int, int]:
        """Return the minimum and maximum word length whose shards overlap ``blocks``."""
        return tuple(
            (
                np.searchsorted(self.bounds, [blocks[0], blocks[-1]], "right") - 1
            ).tolist()
        )
