"""Words of a text and 64-bit hashes of words and word windows, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

#: ASCII upper case to lower case; bytes of longer UTF-8 sequences are never in this range.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
WINDOW_FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTOR = np.uint64(0xD6E8FEB86659FD93)
SHIFT = np.uint64(32)


class WordHashes(dict):
    """Hash of each word, remembered while the table is small; a worker's memory stays bounded."""

    MOST = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    data = (text or "").encode("utf-8")
    return (data.translate(LOWER) if lower else data).split()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order says nothing about their origin."""
    h = (h ^ (h >> SHIFT)) * MIX_FACTOR
    h = (h ^ (h >> SHIFT)) * MIX_FACTOR
    return h ^ (h >> SHIFT)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` neighbouring word hashes; none if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * WINDOW_FACTOR + hashes[i : i + n]
    return mix(total)
