"""Hashes of words and word shingles, for whole texts at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NEAR, _FAR = (_RANDOM.integers(1, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(pattern: str) -> np.ndarray:
    """A table of the bytes that belong to words: those in ``pattern``, and all
    bytes of characters outside ASCII."""
    table = np.zeros(256, dtype=bool)
    table[list(pattern.encode())] = True
    table[128:] = True
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: bytes, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every run of word bytes in ``data``."""
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[codes]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts, ends
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
    values = _BYTE[codes[inside[1:-1] > 0]] * _NEAR[at & 4095]
    if int(lengths.max()) > 4096:
        values *= _FAR[(at >> 12) & 4095]
    return mix(np.add.reduceat(values, offsets)), starts, ends


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` words in a row."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total += words[i : i + n] * _PLACE[i]
    return mix(total)


class HashSet:
    """A set of hashes that answers for whole arrays: a table of their low bits
    rules most values out, and a binary search decides on the rest."""

    def __init__(self, hashes: np.ndarray):
        self.sorted = np.unique(hashes)
        self.mask = np.uint64((1 << max(16, 4 + len(self.sorted).bit_length())) - 1)
        self.table = np.zeros(int(self.mask) + 1, dtype=bool)
        self.table[self.sorted & self.mask] = True

    def places(self, values: np.ndarray) -> np.ndarray:
        """Where in ``values`` a member stands."""
        at = np.flatnonzero(self.table[values & self.mask])
        if not len(at):
            return at
        found = np.minimum(np.searchsorted(self.sorted, values[at]), len(self.sorted) - 1)
        return at[self.sorted[found] == values[at]]
