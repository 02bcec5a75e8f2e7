"""Word and n-gram hashing for use on executors.

Words are delimited by ASCII whitespace, matching ``bytes.split`` on UTF-8. Hashes are 64-bit and are only used
as a proxy for equality within a single document or between a pair of documents.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2**64 divided by the golden ratio, the standard odd multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(text: bytes) -> np.ndarray:
    """Return the hash of each word, in order."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each word n-gram, in order, or an empty array if there are fewer than ``n`` words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams]
    for offset in range(1, n):
        ngram_hashes = (
            ngram_hashes ^ (ngram_hashes >> np.uint64(32))
        ) * _HASH_MULTIPLIER + word_hashes[offset : offset + num_ngrams]
    return ngram_hashes
