"""Byte-level BPE encoding and decoding with a global distinct-word shuffle.

A word's token ids do not depend on its neighbours, so each distinct word is
encoded once for the whole corpus:

1. documents are packed into chunks; a chunk keeps its distinct words once and,
   for every document, the positions at which they stand;
2. the distinct words are dealt out by hash, and each is encoded once where
   all its chunks meet;
3. the ids go back to the chunks, which put the documents together again.

Only distinct words and packed positions are shuffled, never one row for each
occurrence, so a word in every document costs one entry for each chunk.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.llm.packing import bind, deflate, expand, inflate, squeeze, unbind

GPT_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The white space of the split pattern.  No match of the pattern reaches from
# a character that isn't white space into white space that follows, so a text
# can be cut there without changing its tokens.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

PACKED = "chunk long, part int, docs binary, places binary, words binary, ids binary"


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """A rank file: one base-64 token and its id on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def decoder(content: bytes) -> Callable[[bytes], bytes]:
    """The bytes that little-endian 32-bit token ids stand for."""
    table = {rank: token for token, rank in parse_ranks(content).items()}
    return lambda ids: b"".join([table[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])


@lru_cache(maxsize=2)
def encoder(content: bytes, split: str) -> Callable[[str], list[int]]:
    import tiktoken

    return tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=parse_ranks(content), special_tokens={}).encode_ordinary


def pack_documents(batches: Iterator[pd.DataFrame], parts: int, chunk_chars: int) -> Iterator[pd.DataFrame]:
    """Chunks of documents: one row with their ids and word positions, and
    rows with the distinct words of each hash part."""
    task, made = TaskContext.get(), 0

    def rows() -> pd.DataFrame:
        chunk = (task.partitionId() << 32) + made
        known = np.array([d is not None for d in docs], dtype=bool)
        head = [squeeze([d or 0 for d in docs], "<i8"), squeeze(known, "u1"), squeeze(sizes, "<u4")]
        dealt: list[list[bytes]] = [[] for _ in range(parts)]
        routes = []
        # The commonest words get the smallest numbers, which compress best.
        numbers = np.concatenate(places)
        order = np.argsort(-np.bincount(numbers, minlength=len(words)), kind="stable")
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        names = list(words)
        for number in order.tolist():
            spelled = names[number].encode()
            routes.append(zlib.crc32(spelled) % parts)
            dealt[routes[-1]].append(spelled)
        head.append(squeeze(routes, "<u4"))
        return pd.DataFrame(
            [(chunk, -1, bind(head), squeeze(ranks[numbers], "<u4"), None, None)]
            + [(chunk, part, None, None, bind([squeeze([len(w) for w in own], "<u4"), deflate(b"".join(own))]), None) for part, own in enumerate(dealt) if own],
            columns=["chunk", "part", "docs", "places", "words", "ids"],
        )

    docs, sizes, places, words, chars = [], [], [np.empty(0, dtype="<u4")], {}, 0
    for batch in batches:
        for doc, text in zip(batch.iloc[:, 0].tolist(), batch.iloc[:, 1].tolist(), strict=True):
            pieces = PIECE.findall(text) if isinstance(text, str) else []
            docs.append(int(doc) if isinstance(doc, str) else None)
            sizes.append(len(pieces))
            places.append(np.array([words.setdefault(w, len(words)) for w in pieces], dtype="<u4"))
            chars += len(text) if isinstance(text, str) else 0
            if chars >= chunk_chars:
                yield rows()
                made += 1
                docs, sizes, places, words, chars = [], [], [np.empty(0, dtype="<u4")], {}, 0
    if docs:
        yield rows()


def encode_words(batches: Iterator[pd.DataFrame], ranks: bytes, split: str) -> Iterator[pd.DataFrame]:
    """Replace the words of each row by their token ids.  All rows with one
    word reach the same task, which encodes it once."""
    encode, done = encoder(ranks, split), {}
    for batch in batches:
        out = []
        for words in batch["words"]:
            if words is None:
                out.append(None)
                continue
            ids = []
            lengths, joined = unbind(words)
            ends, joined = np.cumsum(expand(lengths, "<u4"), dtype=np.int64).tolist(), inflate(joined)
            for w in (joined[i:j] for i, j in zip([0, *ends], ends, strict=False)):
                if (known := done.get(w)) is None:
                    known = done[w] = np.array(encode(w.decode()), dtype="<u4").tobytes()
                ids.append(known)
            out.append(bind([squeeze([len(x) // 4 for x in ids], "<u4"), squeeze(np.frombuffer(b"".join(ids), dtype="<u4"), "<u4")]))
        yield batch.assign(ids=out, words=None)


def join_documents(chunk: pd.DataFrame, decode: Callable[[bytes], bytes] | None) -> pd.DataFrame:
    """(id, ids) of the documents of one chunk, from all its rows, and the
    bytes that ``decode`` makes of the ids."""
    head = chunk[chunk["part"] < 0].iloc[0]
    docs, known, sizes, routes = (expand(x, kind) for x, kind in zip(unbind(head["docs"]), ("<i8", "u1", "<u4", "<u4"), strict=True))
    words: list[bytes] = [b""] * len(routes)
    numbers = iter(np.argsort(routes, kind="stable").tolist())
    for own in chunk[chunk["part"] >= 0].sort_values("part")["ids"]:
        lengths, stream = unbind(own)
        ends = (4 * np.cumsum(expand(lengths, "<u4"), dtype=np.int64)).tolist()
        stream = expand(stream, "<u4").tobytes()
        for i, j in zip([0, *ends], ends, strict=False):
            words[next(numbers)] = stream[i:j]
    places, at, ids = expand(head["places"], "<u4"), 0, []
    for size in sizes.tolist():
        ids.append(b"".join([words[i] for i in places[at : at + size].tolist()]))
        at += size
    table = pd.DataFrame({"id": pd.arrays.IntegerArray(docs, known == 0), "ids": ids})
    return table.assign(decoded=[decode(x) for x in ids]) if decode else table


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", split: str = GPT_SPLIT, decode: bool = False, chunk_chars: int = 16_000_000) -> DataFrame:
    """(id, ids) for every row of ``docs``: its token ids as little-endian
    unsigned 32-bit integers, without special tokens.  With ``decode`` also
    ``decoded``, the bytes that these ids stand for.

    Null texts have no tokens, like empty ones.  Rows are kept as they are,
    repeated and null ids included.  ``chunk_chars`` bounds what one task
    holds, beyond the length of a single document.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = spark.sparkContext.broadcast(ranks)
    # As text, an id keeps all its digits beside null ones.
    packed = docs.select(F.col(id_col).cast("long").cast("string"), text_col).mapInPandas(lambda b: pack_documents(b, parts, chunk_chars), PACKED)
    # The rows of a hash part meet; those with positions go anywhere.
    dealt = packed.repartition(parts, F.when(F.col("part") < 0, F.col("chunk")).otherwise(F.col("part").cast("long")))
    encoded = dealt.mapInPandas(lambda b: encode_words(b, table.value, split), PACKED)

    def join(chunk: pd.DataFrame) -> pd.DataFrame:
        return join_documents(chunk, decoder(table.value) if decode else None)

    return encoded.groupBy("chunk").applyInPandas(join, "id long, ids binary" + ", decoded binary" * decode).withColumnRenamed("id", id_col)


def decode_ids(ids: Column, ranks: bytes, spark: SparkSession) -> Column:
    """The bytes that each array of token ids stands for."""
    content = spark.sparkContext.broadcast(ranks)

    def batches(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = decoder(content.value)
        for rows in series:
            yield pd.Series([None if r is None else decode(r) for r in rows], dtype=object)

    return F.pandas_udf(batches, "binary")(ids)
