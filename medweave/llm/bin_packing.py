"""Bin packing within one partition: best-fit decreasing, and a lower bound that can certify optimality."""

from bisect import bisect_left, insort

import numpy as np

_ROUNDING_STEPS = range(1, 21)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the first item placed in that bin) and its offset in the bin.

    Items are placed longest first, with ties in input order, each in the bin where it leaves the least free space.
    """
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = item, capacity
        if (fit_index := bisect_left(free_spaces, length)) < len(free_spaces):
            free_space = free_spaces[fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[fit_index]
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if (remaining := free_space - length) not in bins_by_free_space:
            insort(free_spaces, remaining)
        bins_by_free_space.setdefault(remaining, []).append(bin_id)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function maps lengths so that any items that fit in a bin still fit, so the mapped total divided
    by the mapped capacity is a bound. This takes the best composition of two families (Fekete and Schepers, 2001).
    One drops items shorter than a cutoff and assigns a whole bin to those that leave less free space than the
    cutoff. The other rounds lengths down to multiples of 1 / (k + 1) and counts those as multiples of 1 / k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    cutoffs = np.arange(capacity // 2 + 1)
    num_large_items = len(lengths) - np.cumsum(counts)[capacity - cutoffs]
    best_bound = 0
    for mapped_sizes in [
        sizes,
        *(_round_sizes(sizes, capacity, k) for k in _ROUNDING_STEPS),
    ]:
        prefix_sums = np.concatenate([[0], np.cumsum(mapped_sizes * counts)])
        medium_total = prefix_sums[capacity - cutoffs + 1] - prefix_sums[cutoffs]
        best_bound = max(
            best_bound,
            int(np.max(num_large_items - (-medium_total // mapped_sizes[capacity]))),
        )
    return best_bound


def _round_sizes(sizes: np.ndarray, capacity: int, k: int) -> np.ndarray:
    """Apply the rounding function for step ``k``, scaled so that a bin has capacity k * (k + 1)."""
    quotient, remainder = np.divmod(sizes * (k + 1), capacity)
    return np.where(remainder == 0, quotient * k, quotient * (k + 1))
