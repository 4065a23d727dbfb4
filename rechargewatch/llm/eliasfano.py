"""Elias-Fano coding of ascending integers, with select.

``n`` integers below ``u`` take about ``2 + log2(u / n)`` bits each: their low
bits stand side by side, and their high bits are a bit vector with a one for
each integer after as many zeros as the high part says.  The places of every
``SAMPLE``-th one are kept, so ``select`` reads a short stretch only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SAMPLE = 256


class EliasFano(NamedTuple):
    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes


def encode(values: np.ndarray) -> EliasFano:
    """``values``: ascending, repeats allowed, not negative."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    if not n:
        return EliasFano(0, 0, b"", b"", b"")
    low_bits = max(0, int(int(values[-1]) // n).bit_length() - 1)
    shifts = np.arange(low_bits, dtype=np.uint64)
    low = ((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
    high[ones] = 1
    return EliasFano(n, low_bits, np.packbits(low, bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype("<u8").tobytes())


def _low(coded: EliasFano, first: int, last: int) -> np.ndarray:
    """Low parts of the integers from ``first`` to before ``last``."""
    if not coded.low_bits:
        return np.zeros(last - first, dtype=np.int64)
    start, end = first * coded.low_bits, last * coded.low_bits
    data = np.frombuffer(coded.low, dtype=np.uint8, count=-(-end // 8) - start // 8, offset=start // 8)
    bits = np.unpackbits(data, bitorder="little")[start % 8 :][: end - start].reshape(-1, coded.low_bits)
    return bits.astype(np.int64) @ (1 << np.arange(coded.low_bits, dtype=np.int64))


def select(coded: EliasFano, i: int) -> int:
    """The ``i``-th integer, from the samples and the bits after one of them."""
    if not 0 <= i < coded.count:
        raise IndexError(i)
    at = int(np.frombuffer(coded.samples, dtype="<u8", count=1, offset=8 * (i // SAMPLE))[0])
    left, byte = i % SAMPLE, at // 8
    skip = int(coded.high[byte] & ((1 << at % 8) - 1)).bit_count()
    left += skip
    while (here := coded.high[byte].bit_count()) <= left:
        left, byte = left - here, byte + 1
    ones = [b for b in range(8) if coded.high[byte] >> b & 1]
    return int(8 * byte + ones[left] - i << coded.low_bits) + int(_low(coded, i, i + 1)[0])


def decode(coded: EliasFano) -> np.ndarray:
    """All integers."""
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(coded.high, dtype=np.uint8), bitorder="little"))
    return ((ones - np.arange(coded.count)) << coded.low_bits) + _low(coded, 0, coded.count)
