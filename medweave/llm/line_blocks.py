"""SimHash fingerprints of lines, and the pigeonhole blocks on which similar lines meet, for use inside tasks.

A line is read as a ring, its end joined to its start. Its trigrams vote on a SimHash of 256 bits (Charikar, 2002),
and lines beyond a Hamming radius of each other are not compared. They meet on two kinds of block.

- Eight blocks of the fingerprint (Manku, Jain and Das Sarma, 2007). Seven differing bits leave one of them equal.
- Stretches of the ring. At a similarity of 0.8 a third of the bits may differ, and blocks of bits narrow enough for
  that would bring most lines together. But k edits leave a ring in at most k unchanged runs, so one of them is long.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from medweave.llm.edit_similarity import max_edit_distance

# The characters after a stretch must be alike too. Unrelated ones are about 17 edits apart.
_CONTEXT, _CONTEXT_EDITS, _BAND = 24, 10, 5
BLOCK_DTYPE = np.dtype(
    [
        ("bucket", "u8"),
        ("node", "i8"),
        ("simhash", "u8", 4),
        ("length", "i4"),
        ("start", "i4"),
        ("context", "u1", 24),
    ]
)
# The lowest bits of a bucket tell its kind: 0 for the fingerprint's blocks, then one for each width of stretch.
KIND_MASK = 7
SUBSTRINGS_PER_LINE = 48

_BITS = 256
_FINGERPRINT_BLOCKS = 8
_GRAM = 3
_FEATURE_BITS = 9
# The first part of a line is this much longer than the second, so that a periodic line does not cancel out.
_HEAD_START = 12

# From each line length on, the widest stretch of which one survives errors in a fifth of all places nine times in ten.
_SIZED_FOR = 0.2
_STRETCH_WIDTHS = {0: 5, 32: 7, 72: 9, 184: 11, 480: 12}
_MIN_TYPO_RATE = 0.02

# 2**64 divided by the golden ratio, the usual odd multiplier for spreading bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARACTERS_AT_ONCE = 2**17
_PAIRS_AT_ONCE = 2**18
_PAIRS_IN_CACHE = 2**14


def _iter_batch_slices(lines: list[str]) -> Iterator[slice]:
    """Slices of the lines whose arrays fit the processor's cache."""
    ends = np.cumsum([len(line) + _BITS for line in lines]) // _CHARACTERS_AT_ONCE
    cuts = [*np.flatnonzero(np.diff(ends, prepend=-1)), len(lines)]
    return map(slice, cuts, cuts[1:])


def _encode_circular(lines: list[str], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest byte of each character of the rings, which each go on for ``reach`` more, and their sizes."""
    text = "".join([f"{line}\n{line[:reach]:\n<{reach}}" for line in lines])
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint8)
    return codes, np.fromiter(map(len, lines), np.int64, len(lines)) + 1


def _hash_windows(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each place on, read eight at a time. Its upper bits are well mixed."""
    words = np.ndarray(
        len(codes) + width,
        "<u8",
        np.append(codes, np.zeros(width + 8, np.uint8)),
        strides=1,
    )
    hashes = None
    for offset in range(0, width, 8):
        word = words[offset : offset + len(codes)] & np.uint64(
            256 ** min(width - offset, 8) - 1
        )
        hashes = (
            word if hashes is None else word + (hashes ^ hashes >> 32)
        ) * _HASH_MULTIPLIER
    return hashes


def compute_simhashes(lines: list[str]) -> np.ndarray:
    """Each line's fingerprint, as a row of four longs.

    Trigrams in the second half of a line vote the other way. So those that are frequent in all text cancel out, and
    unrelated lines agree in half of their bits whatever their language, without any statistics of the corpus.
    """
    votes = (
        np.random.default_rng(0)
        .integers(-127, 128, (2**_FEATURE_BITS, _BITS))
        .astype(np.float32)
    )
    fingerprints = np.empty((len(lines), _BITS // 8), np.uint8)
    for part in _iter_batch_slices(lines):
        codes, sizes = _encode_circular(lines[part], _GRAM)
        heads = np.minimum((sizes + _HEAD_START) // 2, sizes)
        spans = np.stack([heads, sizes - heads, np.full_like(sizes, _GRAM)], axis=1)
        ways = np.repeat(np.tile([1.0, -1.0, 0.0], len(sizes)), spans.ravel())
        features = (_hash_windows(codes, _GRAM) >> 64 - _FEATURE_BITS).view(np.int64)
        cells = (
            np.repeat(np.arange(len(sizes)) << _FEATURE_BITS, sizes + _GRAM) + features
        )
        weights = np.bincount(cells, ways, len(sizes) << _FEATURE_BITS).reshape(
            len(sizes), -1
        )
        fingerprints[part] = np.packbits(weights.astype(np.float32) @ votes > 0, axis=1)
    return fingerprints.view(np.uint64)


def _sample_substrings(
    lines: list[str], width: int, part: int, parts: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """The line, hash, start and context of stretches. Long lines keep those with the least hashes, so they agree."""
    for some in _iter_batch_slices(lines):
        codes, sizes = _encode_circular(lines[some], width + _CONTEXT)
        spans = sizes + width + _CONTEXT
        hashes = _hash_windows(codes, width)
        limits = np.minimum(SUBSTRINGS_PER_LINE * 2**32 // sizes, 2**32 - 1).astype(
            np.uint32
        )
        places = np.flatnonzero(hashes.view("<u4")[1::2] <= np.repeat(limits, spans))
        places = places[(hashes[places] >> 24) % parts == part]
        firsts = np.cumsum(spans) - spans
        owners = np.searchsorted(firsts, places, "right") - 1
        on_ring = places - firsts[owners] < sizes[owners]
        places, owners = places[on_ring], owners[on_ring]
        contexts = sliding_window_view(codes, _CONTEXT)[places + width]
        if sizes.min() < width + _CONTEXT:
            contexts[np.arange(_CONTEXT) >= sizes[owners, None] - width] = 0
        yield owners + some.start, hashes[places], places - firsts[owners], contexts


def _context_distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The edit distance of each two rows of bytes, with no charge for a shift at their ends."""
    padded = np.zeros((_CONTEXT + 2 * _BAND, len(other)), np.uint8)
    padded[_BAND:-_BAND] = other.T
    band = np.abs(np.arange(-_BAND, _BAND + 1, dtype=np.int8))[:, None]
    for place, letters in enumerate(np.ascontiguousarray(one.T)):
        above = band
        band = band + (padded[place : place + len(band)] != letters).view(np.int8)
        np.minimum(band[:-1], above[1:] + 1, out=band[:-1])
        for shift in range(1, len(band)):
            np.minimum(band[shift], band[shift - 1] + 1, out=band[shift])
    return band.min(axis=0)


class BlockingScheme(NamedTuple):
    """The blocks for a search down to ``min_similarity``, with errors scattered over up to ``typo_rate`` of a line."""

    min_similarity: float
    typo_rate: float

    @property
    def _widths(self) -> dict[int, int]:
        """Half as many errors leave runs twice as long."""
        scale = _SIZED_FOR / max(self.typo_rate, _MIN_TYPO_RATE)
        return {
            round(low * scale): round(width * scale)
            for low, width in _STRETCH_WIDTHS.items()
        }

    @property
    def kinds(self) -> list[tuple[int, int, int]]:
        """For each kind of block, the least and the greatest length of the lines that have it, and how many at most.

        A line has stretches of its own width and of that of any longer line that it can be similar to.
        """
        limits = [*self._widths, 2**31]
        spans = (
            (int(low * self.min_similarity), high - 1)
            for low, high in zip(limits, limits[1:])
        )
        return [
            (0, 2**31 - 1, _FINGERPRINT_BLOCKS),
            *((*span, SUBSTRINGS_PER_LINE) for span in spans),
        ]

    def blocks(
        self,
        lines: list[str],
        owners: np.ndarray,
        kind: int,
        part: int = 0,
        parts: int = 1,
    ) -> np.ndarray:
        """The blocks of one kind, or one of some ``parts`` of them. ``owners`` has a ``BLOCK`` for each line."""
        if kind:
            found = _sample_substrings(
                lines, list(self._widths.values())[kind - 1], part, parts
            )
            rows, hashes, starts, contexts = map(np.concatenate, zip(*found))
        else:
            numbers = np.arange(part, _FINGERPRINT_BLOCKS, parts, dtype=np.uint64)
            hashes = (
                owners["simhash"].view("<u4")[:, numbers] + (numbers << 32)
            ).ravel()
            rows = np.repeat(np.arange(len(owners)), len(numbers))
            starts = 0
            contexts = 0
        blocks = owners.take(rows)
        blocks["bucket"] = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER & ~np.uint64(
            KIND_MASK
        ) | np.uint64(kind)
        blocks["start"], blocks["context"] = starts, contexts
        return blocks

    def _radius(self, common: float) -> int:
        """The Hamming distance of lines with this share of their trigrams in common, plus 2.5 standard deviations."""
        share = math.acos(common) / math.pi
        return round(_BITS * share + 2.5 * math.sqrt(_BITS * share * (1 - share)))

    def _near(
        self,
        blocks: dict[str, np.ndarray],
        one: np.ndarray,
        counts: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """The pairs that pass a quick first test, as all do that are ``_close``.

        Each block of ``one`` is held against those at its first ``counts`` of the ``offsets``, few enough at a time to
        fit the processor's cache.
        """
        short = blocks["length"][one] < min(self._widths.values()) + _CONTEXT
        radii = np.where(
            short, _BITS, self._radius(self.min_similarity**_GRAM)
        ).astype(np.int16)
        width = max(_PAIRS_IN_CACHE // len(offsets), 1)
        pairs = []
        for first in range(0, len(one), width):
            some = one[first : first + width]
            others = some + offsets[:, None]
            differing = np.zeros(others.shape, np.int16)
            for word in blocks["simhash"]:
                bits = word.take(others, mode="clip")
                differing += np.bitwise_count(
                    np.bitwise_xor(bits, word[some], out=bits)
                )
            near = np.flatnonzero(differing <= radii[first : first + width])
            near = near[near // len(some) < counts[first + near % len(some)]]
            pairs.append(np.stack([some[near % len(some)], others.take(near)]))
        return np.concatenate(pairs, axis=1)

    def _close(
        self, blocks: dict[str, np.ndarray], one: np.ndarray, other: np.ndarray
    ) -> np.ndarray:
        """Which pairs of blocks, the longer line second, belong to lines that are worth comparing.

        An error spoils three trigrams if it stands alone. Where a whole context is unchanged the errors do not, and
        the radius is smaller. A line that is all stretch and context has too few trigrams for a steady vote.
        """
        differing = sum(
            np.bitwise_count(word[one] ^ word[other]).astype(np.int16)
            for word in blocks["simhash"]
        )
        longer = blocks["length"][other]
        differing[longer < min(self._widths.values()) + _CONTEXT] = 0
        near = np.flatnonzero(differing <= self._radius(self.min_similarity**_GRAM))
        drift = np.abs(blocks["start"][one[near]] - blocks["start"][other[near]])
        near = near[drift <= max_edit_distance(longer[near], self.min_similarity)]
        edits = _context_distances(
            *(blocks["context"].take(rows[near], axis=0) for rows in (one, other))
        )
        alike = edits <= np.minimum(
            max_edit_distance(1.25 * longer[near], self.min_similarity), _CONTEXT_EDITS
        )
        return near[
            alike
            & (
                (edits > 0)
                | (differing[near] <= self._radius(self.min_similarity ** (_GRAM / 2)))
            )
        ]

    def close_pairs(
        self,
        blocks: np.ndarray,
        labels: np.ndarray,
        enough: float = math.inf,
        idle: np.ndarray | None = None,
    ) -> tuple[np.ndarray, ...]:
        """The rows of each two close blocks of a bucket that differ in every row of ``labels``, and those left open.

        A block looks at ever more of the longer lines in its bucket, and stops once it has found ``enough``. It is
        then left open, and so is each block that it has not seen, unless that finds no close line among the shorter.

        Blocks that are ``idle`` do not look. The others see them all, so only pairs of two idle ones are left out.
        """
        _, buckets, sizes = np.unique(
            blocks["bucket"], return_inverse=True, return_counts=True
        )
        rows = np.flatnonzero(sizes[buckets] > 1)
        rows = rows[
            np.lexsort(
                (blocks["node"][rows], buckets[rows] << 32 | blocks["length"][rows])
            )
        ]
        blocks, labels, buckets = (
            blocks.take(rows),
            labels[:, rows],
            buckets[rows] << 32,
        )
        columns = {
            name: np.ascontiguousarray(blocks[name])
            for name in ("length", "start", "context")
        }
        columns["simhash"] = np.ascontiguousarray(blocks["simhash"].T)
        places = np.arange(len(rows))
        keys = buckets | columns["length"]

        def look(unseen: np.ndarray, way: int, enough: float) -> np.ndarray:
            """The close pairs that each block finds among its ``unseen`` neighbours, whose count goes down."""
            looking = np.flatnonzero(unseen)
            seen = 0
            found = np.zeros_like(unseen)
            pairs = [np.empty((2, 0), int)]
            while len(looking):
                step = max(min(seen, _PAIRS_AT_ONCE // len(looking)), 1)
                counts = np.minimum(unseen[looking], step)
                one, other = self._near(
                    columns, looking, counts, way * (seen + 1 + np.arange(step))
                )
                apart = np.logical_and.reduce(
                    [label[one] != label[other] for label in labels]
                )
                one, other = one[apart], other[apart]
                close = self._close(columns, *(one, other)[::way])
                pairs.append(np.stack([one[close], other[close]]))
                np.add.at(found, one[close], 1)
                unseen[looking] -= counts
                looking = looking[(unseen[looking] > 0) & (found[looking] < enough)]
                seen = seen + step
            return np.concatenate(pairs, axis=1)

        longest = np.minimum(
            columns["length"] / self.min_similarity + 1e-3, 2**31
        ).astype(np.int64)
        ends = np.searchsorted(keys, buckets | longest, "right")
        active = np.ones(len(rows), bool) if idle is None else ~idle[rows]
        pairs = look(unseen := (ends - places - 1) * active, 1, enough)
        overlooked = (unseen == 0) & (
            places < np.maximum.accumulate(np.where(unseen > 0, ends, 0))
        )
        shorter = places - np.searchsorted(
            keys, keys - max_edit_distance(columns["length"], self.min_similarity)
        )
        involved, _ = look(shorter * overlooked, -1, 1)
        if not active.all():
            back = look(
                shorter * (active & np.isin(buckets, buckets[~active])), -1, math.inf
            )
            pairs = np.concatenate([pairs, back[::-1, ~active[back[1]]]], axis=1)
        return *rows[pairs], rows[np.union1d(np.flatnonzero(unseen), involved)]
