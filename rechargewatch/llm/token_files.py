"""Token-id files: concatenated ids with Elias-Fano document boundaries.

A token file set is a Parquet folder.  Each row is a block: the ids of some
consecutive documents as one array of 16- or 32-bit integers, the ends of the
documents in it and their ids, both Elias-Fano coded.  Blocks are in ascending
document order by (shard, block) and know the number of ids before them in their
shard, so a trainer can map a global token offset to a block and to a document by ``select``, without
a table of 64-bit offsets.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargewatch.llm import eliasfano
from rechargewatch.llm.eliasfano import EliasFano

CODED = "count: int, low_bits: int, low: binary, high: binary, samples: binary"
BLOCKS = f"shard int, block int, before long, documents long, tokens long, width int, ids binary, ends struct<{CODED}>, without_id int, first_id long, doc_ids struct<{CODED}>"
# Words may be encoded alone: the tokenizer drops white space.
WORD = re.compile(r"[^ \t\n\r]+")
# Letters, then perhaps punctuation: two pieces to a tokenizer that splits
# letters from signs.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


@lru_cache(maxsize=1)
def load_tokenizer(content: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    return tokenizer, {}


class WordEncoder:
    """Encodes texts word by word and remembers the words it has seen."""

    def __init__(self, content: str, remember: int = 1_000_000):
        self.tokenizer, self.known = load_tokenizer(content)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        normal = self.tokenizer.normalizer
        self.fold = str.lower if normal and normal.normalize_str("AÉ") == "aé" else str
        self.remember = remember

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=f"<u{self.width}").tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode words that are new, letters apart from the signs after them."""
        known, split, letters, others = self.known, [], set(), set()
        for w in words:
            m = PLAIN.fullmatch(w)
            if m:
                core, signs = self.fold(m[1]), m[2]
                letters.add(core)
                others.add(signs)
                split.append((w, core, signs))
            else:
                others.add(w)
        some, others = [x for x in letters if x not in known], [x for x in others if x not in known]
        # Many words of letters in one text cost half of what they cost alone.
        texts = [some[i : i + 256] for i in range(0, len(some), 256)]
        for part, e in zip(texts, self.tokenizer.encode_batch_fast([" ".join(t) for t in texts], add_special_tokens=False), strict=True):
            ids = np.array(e.ids, dtype=f"<u{self.width}")
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * self.width).tolist()
            if len(ends) == len(part):
                ids = ids.tobytes()
                known.update(zip(part, [ids[i:j] for i, j in zip([0, *ends], ends, strict=False)], strict=True))
            else:
                others += part
        for x, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[x] = self.pack(e.ids)
        for w, core, signs in split:
            known[w] = known[core] + known[signs]

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        """The ids of each text and ``end_id``, ``width`` bytes each."""
        if len(self.known) > self.remember:
            self.known.clear()
        split = [WORD.findall(text) if isinstance(text, str) else [] for text in texts]
        self.learn(list(set().union(*split).difference(self.known)))
        known, end = self.known, self.pack([end_id])
        return [b"".join([known[w] for w in words]) + end for words in split]


def pack_blocks(batches: Iterator[pd.DataFrame], content: str, end_id: int, block_bytes: int) -> Iterator[pd.DataFrame]:
    """Blocks of the documents of one task, which come in ascending id order."""
    encoder, shard, block = WordEncoder(content), TaskContext.get().partitionId(), 0
    ids, docs, held, before = [], [], 0, 0

    def row() -> pd.DataFrame:
        known = np.array([d for d in docs if d is not None], dtype=np.int64)
        first = int(known[0]) if len(known) else 0
        ends = np.cumsum([len(x) // encoder.width for x in ids])
        return pd.DataFrame(
            [(shard, block, before, len(ids), int(ends[-1]), encoder.width, b"".join(ids), eliasfano.encode(ends)._asdict(), len(docs) - len(known), first, eliasfano.encode(known - first)._asdict())],
            columns=["shard", "block", "before", "documents", "tokens", "width", "ids", "ends", "without_id", "first_id", "doc_ids"],
        )

    for batch in batches:
        for at in range(0, len(batch), 64):
            part = batch.iloc[at : at + 64]
            for doc, tokens in zip(part.iloc[:, 0].tolist(), encoder.encode(part.iloc[:, 1].tolist(), end_id), strict=True):
                ids.append(tokens)
                docs.append(None if pd.isna(doc) else int(doc))
                held += len(tokens)
                if held >= block_bytes:
                    yield row()
                    before += held // encoder.width
                    ids, docs, held, block = [], [], 0, block + 1
    if ids:
        yield row()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 1 << 20) -> None:
    """Encode every text and write the ids in ascending document order.

    ``tokenizer`` is the JSON text of a tokenizer that drops white space.
    Each document ends with ``end_id``; null texts have only that.  Documents
    without an id come first.  A document is never split over blocks.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    blocks = ordered.mapInPandas(lambda b: pack_blocks(b, shared.value, end_id, block_bytes), BLOCKS)
    blocks.write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path)


def block_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            ends = eliasfano.decode(EliasFano(**row.ends))
            starts = np.concatenate(([0], ends[:-1]))
            known = eliasfano.decode(EliasFano(**row.doc_ids)) + row.first_id
            docs = pd.arrays.IntegerArray(np.concatenate((np.zeros(row.without_id, dtype=np.int64), known)), np.arange(len(ends)) < row.without_id)
            ids = np.frombuffer(row.ids, dtype=f"<u{row.width}").astype("<u4").tobytes()
            yield pd.DataFrame({"id": docs, "start": row.before + starts, "ids": [ids[4 * i : 4 * j] for i, j in zip(starts.tolist(), ends.tolist(), strict=True)]})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in a token file set.

    ``start`` is the number of ids before the document in the whole set;
    ``ids`` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each shard, which is a file.
    shards = blocks.groupBy("shard").agg(F.sum("tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = blocks.join(F.broadcast(shards.select("shard", before.alias("shard_before"))), "shard").withColumn("before", F.col("before") + F.col("shard_before"))
    return placed.select("width", "ids", "ends", "without_id", "first_id", "doc_ids", "before").mapInPandas(block_documents, "id long, start long, ids binary").withColumnRenamed("id", "doc_id")
