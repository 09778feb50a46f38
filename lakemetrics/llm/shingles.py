"""Hashes of words and word sequences for a batch of texts, computed with numpy.

Words are runs of bytes other than space and \\t \\n \\v \\f \\r; A-Z count as a-z."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_LETTER = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_IS_GAP = np.zeros(256, bool)
_IS_GAP[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word in a UTF-8 text."""
    codes = np.frombuffer(text, np.uint8)
    inside = ~_IS_GAP[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    lengths = ends - starts
    powers = np.cumprod(np.full(lengths.max(), _STEP))
    kept = codes[inside]
    at = np.arange(len(kept)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sums = np.add.reduceat(_LETTER[kept] * powers[at], np.cumsum(lengths) - lengths)
    return mix(sums), starts, ends


def sequences(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive words; of all of them if there are fewer, and
    nothing if there are none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = mix(out * _STEP + words[k:k + len(out)])
    return out
