"""Numbers and byte strings packed into one binary column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ZSTD = pa.Codec("zstd", compression_level=6)


def squeeze(values: np.ndarray | list, kind: str) -> bytes:
    """Numbers as compressed bytes, first their lowest bytes, then the next."""
    numbers = np.ascontiguousarray(values, dtype=kind)
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return deflate(planes)


def expand(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(inflate(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def bind(parts: list[bytes]) -> bytes:
    """Byte strings in one, each after its length."""
    return b"".join(len(x).to_bytes(8, "little") + x for x in parts)


def unbind(data: bytes) -> list[bytes]:
    parts, at = [], 0
    while at < len(data):
        size = int.from_bytes(data[at : at + 8], "little")
        parts.append(data[at + 8 : at + 8 + size])
        at += 8 + size
    return parts


def deflate(data: bytes) -> bytes:
    """Compressed bytes that know their length."""
    return len(data).to_bytes(8, "little") + ZSTD.compress(data, asbytes=True)


def inflate(data: bytes) -> bytes:
    return ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
