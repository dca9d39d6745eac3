"""Sets of hashed word shingles for many texts at once, in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scattered so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LETTER = mixed((_LOWER + np.uint64(1)) * _ODD)


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    step = lambda b: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b, np.uint64)]))
    return step(_BASE), step(inverse)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, A-Z in lower case, and where each text's words begin (one entry more)."""
    parts = [t.encode() for t in texts]
    ends = np.cumsum([0, *[len(p) + 1 for p in parts]])
    data = np.frombuffer(b" ".join([*parts, b""]), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    starts, stops = edge[::2], edge[1::2]
    power, inverse = powers(1 << (len(data) - 1).bit_length())
    total = np.append(np.uint64(0), np.cumsum(_LETTER[data] * power[: len(data)], dtype=np.uint64))
    hashes = mixed((total[stops] - total[starts]) * inverse[starts] + (stops - starts).astype(np.uint64) * _ODD)
    return hashes, np.searchsorted(starts, ends)


def shingle_sets(texts: list[str], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes. Fewer than ``width`` words make one shingle, no words none."""
    words, ends = word_hashes(texts)
    counts = np.diff(ends)
    at, stop = np.arange(len(words)), np.repeat(ends[1:], counts)
    length = np.minimum(stop - at, width)
    hashes, padded = length.astype(np.uint64) * _ODD, np.append(words, np.zeros(width, np.uint64))
    factors = _ODD * powers(width)[0]
    for j in range(width):
        hashes += np.where(j < length, padded[j : j + len(words)], np.uint64(0)) * factors[j]
    hashes = mixed(hashes)
    last = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return [np.unique(hashes[a : a + n]) for a, n in zip(ends[:-1].tolist(), last.tolist())]
