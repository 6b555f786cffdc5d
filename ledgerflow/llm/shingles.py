"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


class WordCodes(dict):
    """Hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _SHIFT)) * _MULTIPLIER
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, width: int, codes: WordCodes) -> np.ndarray:
    """Distinct runs of ``width`` words, A-Z lower-cased, words parted by
    ASCII white space.  A shorter text is one run; no words, no runs."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mix(runs + hashes[i:len(runs) + i])
    return np.unique(runs)
