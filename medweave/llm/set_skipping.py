"""Jaccard similarity join within one bounded tile of sets, using set relations to skip redundant work.

Implements two optimizations from Wang, Qin, Lin, Zhang and Chang (2017). First, inverted lists are partitioned into
blocks by set size and sorted by token position, so one comparison can skip the rest of a block. Second, a set's
overlaps are computed incrementally from those of a very similar set, checking only the tokens in which they differ.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple


class TokenSet(NamedTuple):
    """A token set and its prefix of ``(position, token)`` pairs. Sets that share a ``label`` are already connected."""

    set_id: int
    label: int
    tokens: frozenset[int]
    prefix: Sequence[tuple[int, int]]


def min_required_overlap(threshold: Fraction, size: int, other_size: int) -> int:
    """Return the minimum overlap for two sets of these sizes to reach the Jaccard ``threshold``."""
    return -(
        -threshold.numerator
        * (size + other_size)
        // (threshold.numerator + threshold.denominator)
    )


class BlockIndex:
    """Inverted index from prefix tokens to sets, in blocks of equal set size sorted by token position."""

    def __init__(self, sets: Sequence[TokenSet], threshold: Fraction):
        self._sets, self._threshold = sets, threshold
        postings = defaultdict(lambda: defaultdict(list))
        for set_index, (_, _, tokens, prefix) in enumerate(sets):
            max_position = len(tokens) - min_required_overlap(
                threshold, len(tokens), len(tokens)
            )
            for position, token in prefix:
                if position <= max_position:
                    postings[token][len(tokens)].append((position, set_index))
        self._blocks = {
            token: [
                (size, *zip(*sorted(entries)))
                for size, entries in sorted(by_size.items())
            ]
            for token, by_size in postings.items()
        }

    def candidates(self, probe: TokenSet) -> list[TokenSet]:
        """Return the sets that may be similar to ``probe`` and precede it in ``(size, id)`` order.

        Applies a positional filter: starting at their first common token, both sets must have enough tokens left
        to reach the required overlap.
        """
        probe_size = len(probe.tokens)
        candidate_indices = set()
        for position, token in probe.prefix:
            for size, positions, set_indices in self._blocks.get(token, ()):
                min_overlap = min_required_overlap(self._threshold, size, probe_size)
                if size > probe_size or probe_size - position < min_overlap:
                    break
                candidate_indices.update(
                    set_indices[: bisect_right(positions, size - min_overlap)]
                )
        candidate_sets = (
            self._sets[set_index] for set_index in sorted(candidate_indices)
        )
        return [
            other
            for other in candidate_sets
            if (len(other.tokens), other.set_id) < (probe_size, probe.set_id)
        ]


class OverlapCache:
    """Cache of exact overlaps that derives a set's overlaps incrementally from those of a very similar set."""

    def __init__(self):
        self.full_intersections = 0
        self._known: dict[int, dict[int, int]] = defaultdict(dict)
        self._relatives: dict[int, tuple[TokenSet, frozenset[int], frozenset[int]]] = {}

    def _looked_up(self, left: TokenSet, right: TokenSet) -> int:
        cached_overlaps = self._known[left.set_id]
        if right.set_id not in cached_overlaps:
            self.full_intersections += 1
            cached_overlaps[right.set_id] = len(left.tokens & right.tokens)
        return cached_overlaps[right.set_id]

    def between(self, probe: TokenSet, other: TokenSet) -> int:
        """Return the intersection size. The first set very similar to ``probe`` is its reference for later calls."""
        if probe.set_id in self._relatives:
            reference, added, removed = self._relatives[probe.set_id]
            overlap = (
                self._looked_up(reference, other)
                + len(added & other.tokens)
                - len(removed & other.tokens)
            )
        else:
            overlap = self._looked_up(probe, other)
            if 2 * (len(probe.tokens) + len(other.tokens) - 2 * overlap) < overlap:
                self._relatives[probe.set_id] = (
                    other,
                    probe.tokens - other.tokens,
                    other.tokens - probe.tokens,
                )
        self._known[probe.set_id][other.set_id] = self._known[other.set_id][
            probe.set_id
        ] = overlap
        return overlap


class _UnionFind:
    """Union-find over labels in which ``preferred_root`` always remains the root of its component."""

    def __init__(self, preferred_root: int):
        self._favourite = preferred_root
        self._parents = {}

    def root(self, label: int) -> int:
        while (parent := self._parents.get(label, label)) != label:
            self._parents[label] = self._parents.get(parent, parent)
            label = parent
        return label

    def join(self, left: int, right: int) -> None:
        parent, child = sorted(
            (self.root(left), self.root(right)),
            key=lambda root: (root != self._favourite, root),
        )
        self._parents[child] = parent


def join_tile(
    indexed: Sequence[TokenSet],
    probes: Sequence[TokenSet],
    threshold: Fraction,
    all_links: bool,
) -> Iterator[tuple[int, int, int, int]]:
    """Return ``(probe id, indexed id, overlap, label)`` for similar pairs, labeled by their merged component.

    Unless ``all_links`` is true, pairs that are already connected are skipped. The component containing the first
    indexed set keeps that set's label.
    """
    index = BlockIndex(indexed, threshold)
    overlaps = OverlapCache()
    components = _UnionFind(indexed[0].label)
    links = []
    for probe in probes:
        for other in index.candidates(probe):
            if all_links or components.root(probe.label) != components.root(
                other.label
            ):
                overlap = overlaps.between(probe, other)
                if overlap >= min_required_overlap(
                    threshold, len(probe.tokens), len(other.tokens)
                ):
                    components.join(probe.label, other.label)
                    links.append((probe, other, overlap))
    return (
        (probe.set_id, other.set_id, overlap, components.root(probe.label))
        for probe, other, overlap in links
    )
