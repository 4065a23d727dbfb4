"""Benchmark decontamination: find benchmark items inside documents.

A document is read in windows as long as an item.  A window's SimHash is
looked up among those of the items of that length through blocks of bits: two
fingerprints within the radius agree in at least one block up to a small
Hamming ball.  What is found is verified by the exact weighted similarity of
the word shingles.  A window that shares no shingle with any item has
similarity zero, so only the surroundings of shared shingles are read.
"""

from __future__ import annotations

import string
import unicodedata
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargewatch.llm.arrow import text_udf
from rechargewatch.llm.shingles import HashSet, byte_class, shingle_hashes, word_hashes

WORD_BYTES = byte_class(string.ascii_lowercase + string.digits)
RADIUS = 16
BLOCKS = 8
STRETCH = 4_000  # windows compared with all items of a length at once
LEAKS = "array<struct<item_id: long, first_word: int, last_word: int, similarity: double>>"
NEAR_BYTES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // BLOCKS


class Items(NamedTuple):
    """The items of one length in words."""

    ids: list[int]
    shingles: list[Counter]
    prints: np.ndarray
    near: np.ndarray  # [block, byte, item]: within the block's ball


class BenchmarkIndex(NamedTuple):
    by_length: dict[int, Items]
    known: dict[int, HashSet]  # all shingles, by their size in words
    shingle_words: int


def plain_spelling(text: str) -> str:
    """The text in one Unicode form, without invisible characters such as soft
    hyphens, and with a space for each character outside ASCII that is no letter,
    mark or digit, so that curly quotes and dashes do not stick to words."""
    if text.isascii():
        return text
    text = unicodedata.normalize("NFC", text)
    kinds = {c: unicodedata.category(c) for c in set(text) if not c.isascii()}
    return text.translate({ord(c): "" if kind == "Cf" else " " for c, kind in kinds.items() if kind[0] not in "LM" and kind != "Nd"})


def words_of(text: str | None) -> np.ndarray:
    return word_hashes(plain_spelling((text or "").lower()).encode("utf-8", "replace"), WORD_BYTES)[0]


def window_prints(shingles: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every ``width`` shingles in a row."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(bits) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    ones = sums[width:] - sums[:-width]
    return np.packbits(2 * ones > width, axis=1, bitorder="little").view("<u8").ravel()


def index_items(items: list[tuple[int, str | None]], shingle_words: int = 5) -> BenchmarkIndex:
    """``items``: (id, text).  Items without words are left out; those with
    fewer words than a shingle count as one shingle."""
    lengths: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item, text in items:
        words = words_of(text)
        if len(words):
            lengths.setdefault(len(words), []).append((item, shingle_hashes(words, min(shingle_words, len(words)))))
    by_length, known = {}, {}
    for length, own in lengths.items():
        prints = np.concatenate([window_prints(s, len(s)) for _, s in own])
        near = np.stack([NEAR_BYTES[:, prints.view(np.uint8).reshape(-1, 8)[:, b]] for b in range(BLOCKS)])
        by_length[length] = Items([i for i, _ in own], [Counter(s.tolist()) for _, s in own], prints, near)
        known.setdefault(min(shingle_words, length), []).extend(s for _, s in own)
    return BenchmarkIndex(by_length, {k: HashSet(np.concatenate(v)) for k, v in known.items()}, shingle_words)


def stretches(hits: np.ndarray, reach: int, end: int) -> Iterator[tuple[int, int]]:
    """Parts of a document, from hit to hit, with ``reach`` shingles around."""
    for part in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * reach) + 1):
        for at in range(int(part[0]), int(part[-1]) + 1, STRETCH):
            yield max(0, at - reach), min(end, min(at + STRETCH, int(part[-1]) + 1) + reach)


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared weight of two shingle multisets over their joint weight."""
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def find_leaks(text: str | None, index: BenchmarkIndex, similarity: float = 0.8) -> list[tuple[int, int, int, float]]:
    """(item, first word, last word, similarity) of each place at which an item
    stands, the best window of overlapping ones."""
    words = words_of(text)
    shingles = {size: shingle_hashes(words, size) for size in index.known}
    hits = {size: index.known[size].places(s) for size, s in shingles.items()}
    found = set()
    for length, items in index.by_length.items() if any(len(h) for h in hits.values()) else ():
        size = min(index.shingle_words, length)
        width = length - size + 1
        if not len(hits[size]) or len(shingles[size]) < width:
            continue
        for lo, hi in stretches(hits[size], width - 1, len(shingles[size])):
            if hi - lo < width:
                continue
            own = shingles[size][lo:hi]
            prints = window_prints(own, width)
            parts = prints.view(np.uint8).reshape(-1, 8)
            near = np.zeros((len(prints), len(items.ids)), dtype=bool)
            for block in range(BLOCKS):
                near |= items.near[block][parts[:, block]]
            for at, which in zip(*np.nonzero(near), strict=True):
                if int(prints[at] ^ items.prints[which]).bit_count() <= RADIUS:
                    alike = weighted_similarity(Counter(own[at : at + width].tolist()), items.shingles[which])
                    if alike >= similarity:
                        found.add((-alike, lo + int(at), length, items.ids[which]))
    kept: dict[int, list[tuple[int, int, int, float]]] = {}
    for alike, first, length, item in sorted(found):
        places = kept.setdefault(item, [])
        if all(first > last or first + length <= start for _, start, last, _ in places):
            places.append((item, first, first + length - 1, -alike))
    return sorted((p for places in kept.values() for p in places), key=lambda p: (p[1], p[0]))


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_items: int) -> Iterator[BenchmarkIndex]:
    """Indexes of at most ``block_items`` items each."""
    held: list[tuple[int, str]] = []
    for row in benchmark.where(F.col(id_col).isNotNull()).select(id_col, text_col).toLocalIterator():
        held.append((row[0], row[1]))
        if len(held) == block_items:
            yield index_items(held)
            held = []
    if held:
        yield index_items(held)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_items: int = 20_000) -> Column:
    """For each text of ``docs``, the benchmark items it holds.

    The benchmark is the query set: each block of items is compared with all
    documents.  Items without an id or words never match; null and empty
    texts hold nothing.
    """
    found = [leaks_in(F.col(text_col), index) for index in item_blocks(benchmark, item_col, item_text_col, block_items)]
    return F.concat(*found) if found else F.from_json(F.lit("[]"), LEAKS)


def leaks_in(text: Column, index: BenchmarkIndex) -> Column:
    return text_udf(lambda: lambda t: find_leaks(t, index), LEAKS)(text)
