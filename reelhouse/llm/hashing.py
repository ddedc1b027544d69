"""Word and shingle hashes of whole texts in NumPy, a few array operations per text."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that any part of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended to the longest stretch seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 14)
            self.up, self.down = (
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base)]), dtype=np.uint64)
                for base in (_ODD, _ODD_INVERSE))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text whose words are separated by single spaces."""
    if not text:
        return np.empty(0, np.uint64)
    if len(text) > CHUNK_BYTES and (cut := text.find(b" ", CHUNK_BYTES)) > 0:
        parts = []
        while cut > 0:
            parts.append(text[:cut])
            text = text[cut + 1:]
            cut = text.find(b" ", CHUNK_BYTES)
        return np.concatenate([word_hashes(p) for p in [*parts, text] if p])
    data = np.frombuffer(text, np.uint8)
    gaps = np.flatnonzero(data == _SPACE)
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashes of every run of ``words`` words; a shorter text is one shingle."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    n = max(1, len(hashes) - words + 1)
    total = np.zeros(n, np.uint64)
    for j in range(min(words, len(hashes))):
        total = (total + hashes[j:j + n]) * _ODD
    return np.unique(mix(total))


def min_hashes(shingles: np.ndarray, n: int) -> np.ndarray:
    """The least value of the set under each of ``n`` hash functions, as 32-bit integers."""
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * _ODD)
    factors, shifts = (seeds[:n] | np.uint64(1))[:, None], seeds[n:, None]
    least = np.full(n, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[start:start + 4096] * factors + shifts).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
