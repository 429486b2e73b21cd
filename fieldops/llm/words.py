"""Hashes of the words of whole texts, computed on arrays of bytes."""

from __future__ import annotations

import numpy as np

# Words are lower-cased in A-Z and parted by space and the controls from tab to carriage return.
_LOWER = np.arange(256, dtype="u1")
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_PLACES = 64
_TABLE = np.random.default_rng(20240229).integers(1 << 64, size=_PLACES * 256, dtype="u8")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """A 64-bit hash of each word in order: the sum of a random number for each byte and place."""
    data = text.encode() if isinstance(text, str) else text or b""
    codes = _LOWER[np.frombuffer(data, "u1")]
    inner = ~_SPACE[codes]
    starts = np.flatnonzero(inner & ~np.concatenate(([False], inner[:-1])))
    if not starts.size:
        return np.empty(0, "u8")
    at = np.flatnonzero(inner)
    first = np.searchsorted(at, starts)
    place = at - np.repeat(starts, np.diff(np.append(first, at.size)))
    values = _TABLE[(place & (_PLACES - 1)) << 8 | codes[at]]
    if place.max() >= _PLACES:
        values = values * (2 * (place // _PLACES) + 1).astype("u8")
    return mix(np.add.reduceat(values, first))


def run_hashes(text: str | bytes | None, words: int) -> np.ndarray:
    """Hashes of the runs of ``words`` words in order; a shorter text is one run itself."""
    h = word_hashes(text)
    n = min(words, h.size)
    if not n:
        return h
    runs = np.full(h.size - n + 1, n, "u8")
    for k in range(n):
        runs = mix(runs + h[k:h.size - n + 1 + k])
    return runs


def shingle_set(text: str | bytes | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run itself."""
    return np.unique(run_hashes(text, words))
