"""Prediction by partial matching (Cleary and Witten, 1984) under frozen statistics, for use inside tasks.

A byte is coded in the longest context that has seen it. Each longer context that has not is escaped from, at the
price of method C (Moffat, 1990): a context with ``n`` bytes of ``q`` kinds escapes with probability ``q / (n + q)``.
The bytes that it had are then excluded from the next shorter one. Since no counts change, all of that is worked
out once per context, and coding a text is a matter of lookups.

A gram is a byte with the bytes before it, as a number whose lowest byte is the last. A key is a gram with a one in
front, which tells its order; less its last byte, that is the key of its context.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

MAX_ORDER, LABEL_BITS = 5, 16

# Stands before every text, so that its first bytes have contexts too. UTF-8 never has this byte.
_MARGIN = b"\xff" * 7
_BYTES_AT_ONCE = 2**22


def _run_length_encode(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array, and how often each occurs."""
    is_edge = np.ones(len(ordered) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_edge[1:-1])
    edges = np.flatnonzero(is_edge)
    return ordered[edges[:-1]], np.diff(edges)


def count_ngrams(
    texts: Sequence[bytes], labels: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Sorted grams with a label and a count for each, a bounded stretch of the texts at a time."""
    joined = _MARGIN.join([b"", *texts])
    ends = np.cumsum([[len(_MARGIN), len(text)] for text in texts])
    owners = (
        np.stack([np.full(len(labels), -1), labels], axis=1).ravel().astype(np.int32)
    )
    for first in range(len(_MARGIN), len(joined), _BYTES_AT_ONCE):
        count = min(_BYTES_AT_ONCE, len(joined) - first)
        sizes = np.diff(ends.clip(first, first + count), prepend=first)
        cells = np.ndarray(count, ">u8", joined, first - 7, 1) & np.uint64(
            256 ** (order + 1) - 1
        )
        cells <<= LABEL_BITS
        # The margins' owner, -1, sets every bit, so their cells sort last and are cut off.
        np.bitwise_or(
            cells,
            np.repeat(owners, sizes),
            out=cells,
            dtype=np.uint64,
            casting="unsafe",
        )
        cells.sort()
        cells, counts = _run_length_encode(cells[: sizes[owners >= 0].sum()])
        if len(cells):
            yield (cells >> LABEL_BITS).view(np.int64), cells.astype(np.uint16), counts


def _looked_up(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: float
) -> np.ndarray:
    """The value of each of the sorted, distinct ``wanted``. A tree has fewer keys, so those are searched for."""
    places = np.searchsorted(wanted, keys).clip(max=len(wanted) - 1)
    found = wanted[places] == keys
    result = np.full(len(wanted), otherwise)
    result[places[found]] = values[found]
    return result


class ContextTree(NamedTuple):
    """One language's sorted keys with the bits that each costs, and its contexts with the bits for leaving them."""

    keys: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> Self:
        """From the counts of whole contexts, each with all its shorter ones."""
        in_order = np.argsort(keys)
        keys, counts = keys[in_order], counts[in_order]
        contexts, firsts, kinds = np.unique(
            keys >> 8, return_index=True, return_counts=True
        )
        totals = np.add.reduceat(counts, firsts) + kinds
        shorter_front = np.int64(1) << np.log2(keys).astype(np.int64) // 8 * 8 - 8
        shorter = np.searchsorted(keys, keys % shorter_front + shorter_front)
        excluded = (
            np.add.reduceat(counts[shorter], firsts)
            / np.repeat(totals, kinds)[shorter[firsts]]
        )
        # Below the empty context, all bytes that it lacks are equally likely.
        excluded[0] = min(kinds[0], 255) / 256
        return cls(
            keys,
            np.log2(np.repeat(totals, kinds) / counts),
            contexts,
            np.log2(totals / kinds * (1 - excluded)),
        )


def _iter_ngram_costs(
    grams: np.ndarray, trees: Sequence[ContextTree], order: int
) -> Iterator[np.ndarray]:
    """For each tree, the bits that each of some sorted, distinct grams costs."""
    orders, shorter = [grams + 256 ** (order + 1)], []
    for front in (256**size for size in range(order, 0, -1)):
        keys, places = np.unique(orders[0] & (front - 1) | front, return_inverse=True)
        orders.insert(0, keys)
        shorter.insert(0, places)
    # Longer keys are greater, so one sorted array holds all orders.
    keys = np.concatenate(orders)
    cuts = np.cumsum([len(own) for own in orders])[:-1]
    contexts, kinds = _run_length_encode(keys >> 8)
    for tree in trees:
        known = np.split(_looked_up(tree.keys, tree.bits, keys, np.nan), cuts)
        escapes = np.split(
            _looked_up(tree.contexts, tree.escape_bits, contexts, 0.0).repeat(kinds),
            cuts,
        )
        bits = np.array([8.0])
        for own, escape, places in zip(known, escapes, [0, *shorter]):
            bits = np.where(np.isnan(own), bits[places] + escape, own)
        yield bits


def compute_code_lengths(
    texts: Sequence[bytes], trees: Sequence[ContextTree], order: int
) -> np.ndarray:
    """The bits that each text costs under each tree. A gram is priced once, however often it occurs."""
    lengths = np.zeros((len(texts), len(trees)))
    for first in range(0, len(texts), 2**LABEL_BITS):
        some = texts[first : first + 2**LABEL_BITS]
        for grams, owners, counts in count_ngrams(some, np.arange(len(some)), order):
            grams, users = _run_length_encode(grams)
            owners = owners.astype(np.intp)
            counts = counts.astype(float)
            for number, bits in enumerate(_iter_ngram_costs(grams, trees, order)):
                spent = bits.repeat(users)
                spent *= counts
                lengths[first : first + len(some), number] += np.bincount(
                    owners, spent, len(some)
                )
    return lengths
