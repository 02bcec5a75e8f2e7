"""Whether two texts are within an edit similarity of each other, for use inside tasks."""

from collections.abc import Sequence

import numpy as np

# Longer texts are first aligned in parts, which are cut where both have the same run of this many characters.
_MEASURED_AT_ONCE = 2_000
_ANCHOR = 12
_ANCHOR_TRIES = 64
_COLUMNS_BETWEEN_CHECKS = 32
# Pairs of like length are screened together, unless they are so few or so long that one by one is faster.
_FEWEST_SCREENED = 32
_LONGEST_SCREENED = 8_000
_SCREENED_AT_ONCE = 2**19
_LIKE_LENGTH = 1.3
_SYMBOLS, _WORD = 64, 64
# Each plain character has a symbol to itself. All others share the remaining ones.
_PLAIN = b" 0123456789abcdefghijklmnopqrstuvwxyz"
_FOLDED = (len(_PLAIN) + np.arange(256) % (_SYMBOLS - len(_PLAIN))).astype(np.uint8)
_FOLDED[list(_PLAIN)] = range(len(_PLAIN))


def max_edit_distance(length: int | np.ndarray, min_similarity: float) -> np.ndarray:
    """The greatest edit distance at which two texts, the longer of this length, are still similar."""
    return np.int64(length * (1 - min_similarity) + 1e-6)


def _common_prefix_length(one: str, other: str) -> int:
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if one[low:middle] == other[low:middle]
            else (low, middle - 1)
        )
    return low


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    """The texts without their common start and end, which leaves their distance as it is."""
    for _ in range(2):
        common = _common_prefix_length(one, other)
        one = one[common:][::-1]
        other = other[common:][::-1]
    return one, other


def _bounded_edit_distance(one: str, other: str, limit: int) -> int:
    """The edit distance, or any number above ``limit`` as soon as it is known to be greater.

    A column of the distance matrix is two integers, whose bits tell where it rises and falls (Myers, 1999).
    """
    shorter, longer = sorted((one, other), key=len)
    places: dict[str, int] = {}
    for place, letter in enumerate(longer):
        places[letter] = places.get(letter, 0) | 1 << place
    every = rises = (1 << len(longer)) - 1
    falls, distance = 0, len(longer) - len(shorter)
    for first in range(0, len(shorter), _COLUMNS_BETWEEN_CHECKS):
        done = min(first + _COLUMNS_BETWEEN_CHECKS, len(shorter))
        for letter in shorter[first:done]:
            equal = places.get(letter, 0) | falls
            level = (((equal & rises) + rises) ^ rises) | equal
            grows = (falls | (level | rises) ^ every) << 1 | 1
            rises = ((rises & level) << 1 | (level | grows) ^ every) & every
            falls = grows & level & every
        # No diagonal ever falls, so the one that ends in the last cell bounds the result all along.
        above = (1 << len(longer) - len(shorter) + done) - 1
        if (
            distance := done + (rises & above).bit_count() - (falls & above).bit_count()
        ) > limit:
            break
    return distance


def _distance_upper_bound(one: str, other: str) -> int:
    """An upper bound of the distance, at about linear cost."""
    one, other = _strip_common_affixes(one, other)
    longer = max(len(one), len(other))
    if longer <= _MEASURED_AT_ONCE:
        return _bounded_edit_distance(one, other, longer)
    for cut in range(len(one) // 2, len(one) - _ANCHOR, _ANCHOR)[:_ANCHOR_TRIES]:
        anchor = one[cut : cut + _ANCHOR]
        if (found := other.find(anchor)) >= 0 and found == other.rfind(anchor):
            return _distance_upper_bound(
                one[:cut], other[:found]
            ) + _distance_upper_bound(one[cut:], other[found:])
    return longer


def edit_similar(one: str, other: str, min_similarity: float) -> bool:
    """Whether one minus the edit distance over the greater length is ``min_similarity`` or more. This is exact."""
    allowed = int(max_edit_distance(max(len(one), len(other)), min_similarity))
    one, other = _strip_common_affixes(one, other)
    longer = max(len(one), len(other))
    if longer <= allowed or (
        longer > _MEASURED_AT_ONCE and _distance_upper_bound(one, other) <= allowed
    ):
        return True
    return _bounded_edit_distance(one, other, allowed) <= allowed


def _encode_texts(texts: np.ndarray, width: int) -> np.ndarray:
    """A row for each text, with its characters folded into a small alphabet."""
    codes = texts.astype(f"U{width}").view(np.uint32).reshape(-1, width)
    return _FOLDED.take(
        codes.astype(np.uint8) | (codes > 127).view(np.uint8) * np.uint8(128)
    )


def _is_plain(text: str) -> bool:
    return text.isascii() and not text.encode().translate(None, _PLAIN)


def _within_edit_limits(
    shorter: np.ndarray,
    longer: np.ndarray,
    sizes: np.ndarray,
    gaps: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Which pairs are within their ``limits`` once folded. The longer text has ``gaps`` more than ``sizes`` characters.

    This is ``_distance`` for all pairs at once. A column is cut into machine words, each a step behind the one above
    it, and a word moves only while it touches the diagonals that a path within the limit can use. Past its end a
    shorter text matches everything, which carries its distance along the diagonal to the last column.
    """
    columns = max(int(sizes.max()), 1)
    count = len(sizes)
    words = np.arange(-(-(columns + gaps.max()) // _WORD))
    rows = _encode_texts(longer, len(words) * _WORD)
    places = np.full((_SYMBOLS + 1, len(words), count), ~np.uint64(0))
    for bit in (1 << n for n in range(_SYMBOLS.bit_length() - 1)):
        having = np.packbits(rows & bit, axis=1, bitorder="little").view("<u8").T.copy()
        places[bit : 2 * bit] = places[:bit] & having
        places[:bit] &= ~having
    letters = np.where(
        np.arange(columns) < sizes[:, None], _encode_texts(shorter, columns), _SYMBOLS
    )
    cells = letters.T.astype(np.int64, order="C") * places[0].size + np.arange(count)
    firsts = words + np.maximum(words * _WORD - (limits + gaps).max() // 2, 0)
    lasts = (
        words
        + np.minimum((words + 1) * _WORD + (limits - gaps).max() // 2, columns)
        - 1
    )
    steps = np.arange(lasts[-1] + 1)
    word_cells = words[:, None] * count
    all_rises = places[_SYMBOLS].copy()
    all_falls = np.zeros_like(places[0])
    grown = np.ones((len(words) + 1, count), np.uint64)
    shrunk = np.zeros((len(words) + 1, count), np.uint64)
    for step, low, high in zip(
        steps, np.searchsorted(lasts, steps), np.searchsorted(firsts, steps, "right")
    ):
        rises = all_rises[low:high]
        falls = all_falls[low:high]
        equal = places.take(
            cells[step - high + 1 : step - low + 1][::-1] + word_cells[low:high]
        )
        equal |= falls | shrunk[low:high]
        level = (((equal & rises) + rises) ^ rises) | equal
        grows = falls | ~(level | rises)
        shrinks = rises & level
        grows_below = grows << 1 | grown[low:high]
        shrinks_below = shrinks << 1 | shrunk[low:high]
        rises[:], falls[:] = shrinks_below | ~(level | grows_below), grows_below & level
        grown[low + 1 : high + 1], shrunk[low + 1 : high + 1] = (
            grows >> _WORD - 1,
            shrinks >> _WORD - 1,
        )
        grown[low], shrunk[low] = 1, 0
    above = (
        np.packbits(
            np.arange(rows.shape[1]) < (columns + gaps)[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<u8")
        .T
    )
    rise, fall = (
        np.bitwise_count(bits & above).sum(axis=0, dtype=np.int64)
        for bits in (all_rises, all_falls)
    )
    return columns + rise - fall <= limits


def _prefilter_pairs(
    ones: Sequence[str], others: Sequence[str], min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs may be similar, and which were measured to tell."""
    texts = np.array([ones, others], object)
    lengths = np.array(
        [np.fromiter(map(len, side), np.int64, len(side)) for side in (ones, others)]
    )
    texts = np.where(lengths[0] <= lengths[1], texts, texts[::-1])
    sizes = lengths.min(axis=0)
    longest = lengths.max(axis=0)
    gaps = longest - sizes
    limits = max_edit_distance(longest, min_similarity)
    possible = gaps <= limits
    measured = np.zeros(len(gaps), bool)
    waiting = np.flatnonzero(possible & (longest <= _LONGEST_SCREENED))
    waiting = waiting[np.argsort(longest[waiting], kind="stable")]
    reaches, done = longest[waiting], 0
    while done < len(waiting):
        reach = max(int(reaches[done] * _LIKE_LENGTH), _WORD)
        some = waiting[
            done : min(
                np.searchsorted(reaches, reach, "right"),
                done + _SCREENED_AT_ONCE // reach,
            )
        ]
        if len(some) >= _FEWEST_SCREENED:
            possible[some] = _within_edit_limits(
                *texts[:, some], sizes[some], gaps[some], limits[some]
            )
            measured[some] = True
        done += len(some)
    return possible, measured


def may_be_similar(
    ones: Sequence[str], others: Sequence[str], min_similarity: float
) -> np.ndarray:
    """For many pairs at once, false only where ``edit_similar`` is false, and nearly everywhere that it is.

    Characters are folded into a small alphabet, which can only bring two texts closer.
    """
    return _prefilter_pairs(ones, others, min_similarity)[0]


def are_similar(
    ones: Sequence[str], others: Sequence[str], min_similarity: float
) -> np.ndarray:
    """``edit_similar`` for many pairs at once. Folding keeps each distance from a plain text as it is."""
    similar, measured = _prefilter_pairs(ones, others, min_similarity)
    for n in np.flatnonzero(similar).tolist():
        if not (measured[n] and (_is_plain(ones[n]) or _is_plain(others[n]))):
            similar[n] = edit_similar(ones[n], others[n], min_similarity)
    return similar
