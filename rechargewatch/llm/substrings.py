"""Substring deduplication by relative Lempel-Ziv parsing.

Each document is parsed against the texts of earlier ones: at every place the
parse takes the longest factor of at least ``window`` words that stands in a
document with a smaller id, then looks again at the first window that crosses
the factor's end, so no repeat is lost at a boundary.  Factors are removed.

Parsing every document against every block of the corpus would grow with the
square of the corpus.  Blocks are therefore made of the texts that can match:

1. of the word shingles in a window, the one with the smallest hash is its
   anchor, so equal windows have equal anchors.  Windows in a row with one anchor
   form a stretch of text, and the anchor names the block it belongs to;
2. documents are packed into chunks, which send each distinct stretch once;
3. a block indexes its stretches and parses each against the earlier ones;
4. the factors go back to the chunks, which join them at stretch boundaries.

Shingles that would fill a block by themselves are the anchor only where a
window has no other.  Such windows lie within very common passages, of which each
chunk sends one copy; what stands around the copies goes to other blocks.
Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargewatch.llm.packing import bind, deflate, expand, inflate, squeeze, unbind
from rechargewatch.llm.shingles import mix, shingle_hashes, word_hashes

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
PACKED = "chunk long, part int, body binary"
NO_ID = np.iinfo(np.int64).max
ANCHOR_WORDS = 5


class Stretches(NamedTuple):
    """Runs of windows with one anchor, in the order of the text."""

    first: np.ndarray  # place of the first word
    windows: np.ndarray  # number of windows
    anchor: np.ndarray  # hash of the anchor
    start: np.ndarray  # first byte
    end: np.ndarray  # byte after the last


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, one run after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def cut_stretches(texts: list[bytes], window: int, common: np.ndarray) -> tuple[np.ndarray, Stretches]:
    """Number of words of each text, and the stretches of all texts together.

    Words of the texts must be apart by one space; bytes are counted as if
    one space stood between the texts that have words, too."""
    hashed = [word_hashes(text, NOT_SPACE) for text in texts]
    counts = np.array([len(h[0]) for h in hashed], dtype=np.int64)
    words = np.concatenate([np.empty(0, dtype=np.uint64), *[h[0] for h in hashed]])
    ends = np.cumsum(np.concatenate([np.empty(0, dtype=np.int64), *[h[2] - h[1] for h in hashed]]) + 1) - 1
    at = ragged(np.cumsum(counts) - counts, np.maximum(counts - window + 1, 0))
    size = min(ANCHOR_WORDS, window)
    shingles = shingle_hashes(words, size)
    if not len(at):
        return counts, Stretches(*[np.empty(0, dtype=np.int64)] * 2, np.empty(0, dtype=np.uint64), *[np.empty(0, dtype=np.int64)] * 2)
    order = shingles >> np.uint64(1)
    if len(common):
        order |= np.isin(shingles, common).astype(np.uint64) << np.uint64(63)
    places = len(words) - window + 1
    least, anchor = order[:places].copy(), np.arange(places)
    for i in range(1, window - size + 1):
        less = np.flatnonzero(order[i : i + places] < least)
        least[less], anchor[less] = order[less + i], less + i
    anchor = anchor[at]
    cuts = np.flatnonzero(np.diff(anchor, prepend=-1))
    first, windows = at[cuts], np.diff(cuts, append=len(at))
    starts = np.concatenate(([0], ends[:-1] + 1))
    return counts, Stretches(first, windows, shingles[anchor[cuts]], starts[first], ends[first + windows + window - 2])


def read_chunks(batches: Iterator[pd.DataFrame], chunk_bytes: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids in ascending order, and texts with one space between words."""
    held, size = [], 0
    for batch in batches:
        for doc, text in zip(batch.iloc[:, 0].tolist(), batch.iloc[:, 1].tolist(), strict=True):
            words = text.encode("utf-8", "replace").split() if isinstance(text, str) else []
            held.append((NO_ID if pd.isna(doc) else int(doc), b" ".join(words)))
            size += len(held[-1][1])
            if size >= chunk_bytes:
                held.sort(key=lambda d: d[0])
                yield np.array([d[0] for d in held], dtype=np.int64), [d[1] for d in held]
                held, size = [], 0
    if held:
        held.sort(key=lambda d: d[0])
        yield np.array([d[0] for d in held], dtype=np.int64), [d[1] for d in held]


def weigh_anchors(batches: Iterator[pd.DataFrame], share: float, window: int, chunk_bytes: int) -> Iterator[pd.DataFrame]:
    """Anchors whose stretches are at least ``share`` of a chunk's text, with
    the bytes of those stretches."""
    for _, texts in read_chunks(batches, chunk_bytes):
        found = cut_stretches(texts, window, np.empty(0, dtype=np.uint64))[1]
        anchors, which = np.unique(found.anchor, return_inverse=True)
        weights = np.bincount(which, found.end - found.start, len(anchors)).astype(np.int64)
        heavy = weights >= share * sum(map(len, texts))
        yield pd.DataFrame({"anchor": anchors[heavy].view(np.int64), "weight": weights[heavy]})


def pack_chunks(batches: Iterator[pd.DataFrame], parts: int, window: int, chunk_bytes: int, common: np.ndarray) -> Iterator[pd.DataFrame]:
    """One row with the texts of a chunk, and one for each block with the
    chunk's distinct stretches in it and the smallest document of each."""
    task = TaskContext.get().partitionId() << 32
    for chunk, (ids, texts) in enumerate(read_chunks(batches, chunk_bytes), task):
        counts, found = cut_stretches(texts, window, common)
        joined = b" ".join(filter(None, texts))
        pieces = [joined[i:j] for i, j in zip(found.start.tolist(), found.end.tolist(), strict=True)]
        numbers: dict[bytes, int] = {}
        which = np.array([numbers.setdefault(piece, len(numbers)) for piece in pieces], dtype=np.int64)
        lone = np.unique(which, return_index=True)[1]
        part = ((mix(found.anchor[lone]) >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        whole = [squeeze(ids, "<i8"), squeeze(counts, "<i8"), deflate(joined), squeeze(np.diff(found.first, prepend=0), "<i8"), squeeze(found.windows, "<i8"), squeeze(place[which], "<i8")]
        out = [(chunk, -1, bind(whole))]
        lone, cuts = lone[order], np.searchsorted(part[order], np.arange(parts + 1))
        owner = ids[np.searchsorted(np.cumsum(counts), found.first[lone], side="right")]
        for block in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(cuts[block], cuts[block + 1])
            body = [squeeze(owner[own], "<i8"), squeeze(found.windows[lone[own]], "<i8"), deflate(b" ".join([pieces[i] for i in lone[own].tolist()]))]
            out.append((chunk, block, bind(body)))
        yield pd.DataFrame(out, columns=["chunk", "part", "body"])


def parse_block(owner: np.ndarray, windows: np.ndarray, words: np.ndarray, window: int) -> np.ndarray:
    """Greedy parse of the stretches of a block, all at once, against those of
    documents with smaller ids: for each window, whether a factor holds it."""
    sizes = windows + window - 1
    ends = np.cumsum(sizes)
    at, stop = ends - sizes, ends - window + 1
    places = ragged(at, windows)
    seeds = shingle_hashes(words, window)
    stretch = np.repeat(np.arange(len(owner)), windows)
    order = np.lexsort((owner[stretch], seeds[places]))
    index = seeds[places[order]]
    heads = np.flatnonzero(np.concatenate(([True], index[1:] != index[:-1])))
    index, source, source_stretch = index[heads], places[order[heads]], stretch[order[heads]]

    held = np.zeros(len(words) + 1, dtype=np.int8)
    live = np.arange(len(owner))
    while len(live):
        here = at[live]
        entry = np.searchsorted(index, seeds[here])
        known = np.flatnonzero(owner[source_stretch[entry]] < owner[live])
        grown = here + 1
        growing, shift = known, source[entry] - here
        room = np.minimum(stop[live], stop[source_stretch[entry]] - shift)
        while len(growing):
            growing = growing[grown[growing] < room[growing]]
            last = grown[growing] + window - 1
            growing = growing[words[last] == words[last + shift[growing]]]
            grown[growing] += 1
        held[here[known]] += 1
        held[grown[known]] -= 1
        at[live] = grown
        live = live[grown < stop[live]]
    return np.cumsum(held, dtype=np.int8)[places] > 0


def parse_blocks(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Replace the stretches of each row by a bit for each window: set if a
    factor holds it.  All rows of a block reach one task."""
    blocks: dict[int, list[tuple[int, bytes]]] = {}
    for batch in batches:
        yield batch[batch["part"] < 0]
        for chunk, part, body in batch[batch["part"] >= 0].itertuples(index=False):
            blocks.setdefault(part, []).append((chunk, body))
    while blocks:
        part, rows = blocks.popitem()
        owner, windows, words = [], [], []
        for _, body in rows:
            own, many, text = unbind(body)
            owner.append(expand(own, "<i8"))
            windows.append(expand(many, "<i8"))
            words.append(word_hashes(inflate(text), NOT_SPACE)[0])
        marks = parse_block(np.concatenate(owner), np.concatenate(windows), np.concatenate(words), window)
        sizes = [int(many.sum()) for many in windows]
        out = [(chunk, part, bind([size.to_bytes(8, "little"), np.packbits(own).tobytes()])) for (chunk, _), size, own in zip(rows, sizes, np.split(marks, np.cumsum(sizes)[:-1]), strict=True)]
        yield pd.DataFrame(out, columns=["chunk", "part", "body"])


def join_factors(known: np.ndarray, window: int) -> list[tuple[int, int]]:
    """(first word, end) of the factors of a document.  Those that overlap or
    touch at their boundary are one."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], known, [False])).astype(np.int8)))
    found: list[tuple[int, int]] = []
    for first, after in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if found and first <= found[-1][1]:
            found[-1] = (found[-1][0], after - 1 + window)
        else:
            found.append((first, after - 1 + window))
    return found


def strip_chunk(chunk: pd.DataFrame, window: int) -> pd.DataFrame:
    """The documents of a chunk without their factors."""
    ids, counts, joined, first, windows, place = unbind(chunk.loc[chunk["part"] < 0, "body"].iloc[0])
    ids, counts, first, windows, place = (expand(x, "<i8") for x in (ids, counts, first, windows, place))
    first, ends, words = np.cumsum(first), np.cumsum(counts), inflate(joined).split()
    marks = [np.empty(0, dtype=bool)]
    for body in chunk[chunk["part"] >= 0].sort_values("part")["body"]:
        size, bits = unbind(body)
        marks.append(np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=int.from_bytes(size, "little")).astype(bool))
    # A stretch that an earlier document of the chunk has, too, is a factor as a whole.
    lone = np.unique(place, return_index=True)[1]
    owner = ids[np.searchsorted(ends, first, side="right")]
    sizes = windows[lone]
    repeated = np.repeat(owner[lone][place] < owner, windows)
    known = np.zeros(len(words), dtype=bool)
    known[ragged(first, windows)] = repeated | np.concatenate(marks)[ragged((np.cumsum(sizes) - sizes)[place], windows)]
    out = []
    for doc, start, end in zip(ids.tolist(), (ends - counts).tolist(), ends.tolist(), strict=True):
        removed, at, kept = 0, start, []
        for i, j in join_factors(known[start:end], window):
            kept += words[at : start + i]
            removed, at = removed + j - i, start + j
        kept += words[at:end]
        out.append((None if doc == NO_ID else doc, b" ".join(kept).decode(), end - start, removed))
    table = pd.DataFrame(out, columns=["id", "kept_text", "n_words", "n_removed"])
    return table.astype({"id": "Int64"})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, chunk_bytes: int = 6_000_000, block_bytes: int = 24_000_000) -> DataFrame:
    """(id, kept_text, n_words, n_removed) for every row of ``docs``.

    A word goes if some ``window`` words in a row that cover it also stand in
    a document with a smaller id; the rest is joined by single spaces.  Words
    are split at ASCII white space.  Null texts have no words.  Rows with the
    same id do not count as earlier than each other; those without an id come
    after all others.

    ``chunk_bytes`` bounds the documents that one task holds, beyond the length
    of a single one, and ``block_bytes`` is about the text in a block.  The number
    of blocks follows from the length of all texts.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    # Stretches overlap: together they are three to four times as long as the texts.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * total // block_bytes)
    heavy = block_bytes // 4
    weights = docs.mapInPandas(lambda b: weigh_anchors(b, heavy / total / 2, window, chunk_bytes), "anchor long, weight long")
    # At most 16 for each block, as the stretches are at most four times the text.
    heavy_rows = weights.groupBy("anchor").agg(F.sum("weight").alias("weight")).where(F.col("weight") > heavy).select("anchor").collect()
    common = np.array([r.anchor for r in heavy_rows], dtype=np.int64).view(np.uint64)

    packed = docs.mapInPandas(lambda b: pack_chunks(b, parts, window, chunk_bytes, common), PACKED)
    dealt = packed.repartition(parts, F.when(F.col("part") < 0, F.col("chunk")).otherwise(F.col("part").cast("long")))
    parsed = dealt.mapInPandas(lambda b: parse_blocks(b, window), PACKED)
    columns = "id long, kept_text string, n_words long, n_removed long"
    return parsed.groupBy("chunk").applyInPandas(lambda c: strip_chunk(c, window), columns).withColumnRenamed("id", id_col)
