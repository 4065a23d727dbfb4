"""BPE encoding and decoding of texts that are first cut at forced boundaries.

A merge can only join two symbols if their joint spelling is a token.  So two
neighbouring bytes that stand side by side in no token of the vocabulary never
end up in one token: between them a word can be cut, its fragments encoded one
by one, and their ids put in a row.  White space and special tokens are such
cuts too.  Each task remembers the ids of words and of the pieces between white
space, so that common ones are cut and encoded once.

For tokenizer files with word ends (``end_of_word_suffix``): only the last
fragment of a word carries the end, the others are encoded without it.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space in every definition of it; a tokenizer may know more.
PIECE = re.compile(r"[^ \t\n\r\f\v]+")
# How the split pattern of these files divides a lower-case ASCII piece.
ASCII_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t\n\r\f\va-z0-9]+")
# What the normalizer or a definition of white space could treat in another way.
NOT_PLAIN = re.compile(r"[^\t\n\r -~]")
# Longer pieces and words are encoded anew each time, and so many shorter ones are kept.
LONGEST_KEPT, MOST_KEPT = 64, 300_000


class Memory(dict):
    """Ids of short texts; starts anew when it is full."""

    def keep(self, text: str, ids: bytes) -> bytes:
        if len(text) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[text] = ids
        return ids


def joined_pairs(tokens: list[str], suffix: str) -> set[str]:
    """All pairs of characters that stand side by side in a token."""
    found = set()
    for token in tokens:
        for spelled in {token, token.removesuffix(suffix)} if suffix else {token}:
            found.update(map("".join, zip(spelled, spelled[1:], strict=False)))
    return found


def cut(word: str, pairs: set[str]) -> list[str]:
    """The fragments of ``word`` between its forced boundaries."""
    edges = [i for i, pair in enumerate(map(add, word, word[1:]), 1) if pair not in pairs]
    if not edges:
        return [word]
    return [word[i:j] for i, j in zip([0, *edges], [*edges, len(word)], strict=True)]


class FragmentTokenizer:
    """Encoder and decoder for the content of a ``tokenizer.json`` file."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        whole, spec = Tokenizer.from_str(content), json.loads(content)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or spec["decoder"] is not None:
            raise ValueError("only BPE files with word ends and without a decoder can be cut into fragments")
        self.normalize = whole.normalizer.normalize_str if whole.normalizer else str
        self.split_words = whole.pre_tokenizer.pre_tokenize_str
        suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        # The end of a word belongs to its last fragment only.
        self.inner = BPE(vocab=model["vocab"], merges=merges)
        self.last = BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=suffix) if suffix else self.inner
        self.pairs = joined_pairs(list(model["vocab"]), suffix)
        self.names = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.find_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")" if self.special else "(?!)")
        # Plain ASCII needs neither the normalizer nor the general split.
        self.plain = f'"{json.dumps(ASCII_SPLIT)[1:-1]}"' in json.dumps(spec["pre_tokenizer"]) and '"Lowercase"' in json.dumps(spec["normalizer"])
        self.pieces, self.words = Memory(), Memory()

    def encode_word(self, word: str) -> bytes:
        *inner, last = cut(word, self.pairs)
        ids = [t.id for fragment in inner for t in self.inner.tokenize(fragment)] + [t.id for t in self.last.tokenize(last)]
        return self.words.keep(word, array("I", ids).tobytes())

    def words_of(self, text: str) -> list[str]:
        if self.plain and not NOT_PLAIN.search(text):
            return ASCII_WORD.findall(text.lower())
        return [w for w, _ in self.split_words(self.normalize(text))]

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a text without white space, as 32-bit integers."""
        ids, known = [], self.words
        for part in self.find_special.split(piece):
            if part in self.special:
                ids.append(array("I", [self.special[part]]).tobytes())
                continue
            ids += [known.get(w) or self.encode_word(w) for w in self.words_of(part)]
        return self.pieces.keep(piece, b"".join(ids))

    def encode(self, text: str) -> np.ndarray:
        if self.plain and not NOT_PLAIN.search(text) and not self.find_special.search(text):
            known, word_ids = self.words.get, self.encode_word
            return np.frombuffer(b"".join([known(w) or word_ids(w) for w in ASCII_WORD.findall(text.lower())]), dtype=np.int32)
        known, piece_ids = self.pieces.get, self.encode_piece
        return np.frombuffer(b"".join([known(p) or piece_ids(p) for p in PIECE.findall(text)]), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens with spaces between them, special ones included."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def tokenizer(content: str) -> FragmentTokenizer:
    return FragmentTokenizer(content)


def encode_documents(docs: DataFrame, content: str, id_col: str = "doc_id", text_col: str = "text", chars_at_once: int = 1_000_000) -> DataFrame:
    """(id, ids, decoded) for every row of ``docs``.

    ``ids`` are the token ids of the whole text without added special tokens
    (those spelled in the text count), ``decoded`` the text that the ids stand
    for.  A null or empty text has no ids and decodes to an empty text.  Rows are
    kept as they are, repeated and null ids included.  ``chars_at_once`` bounds
    what a task returns at a time, beyond the length of a single document.
    """
    file = docs.sparkSession.sparkContext.broadcast(content)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = tokenizer(file.value)
        for batch in batches:
            sizes = batch["text"].str.len().fillna(0).astype("int64")
            for _, few in batch.groupby(sizes.cumsum() // chars_at_once):
                ids = [own.encode(t) if isinstance(t, str) else np.empty(0, dtype=np.int32) for t in few["text"]]
                yield pd.DataFrame({"id": few["id"].to_numpy(), "ids": pd.Series(ids, dtype=object), "decoded": pd.Series([own.decode(i) for i in ids], dtype=object)})

    # As text, an id keeps all its digits beside null ones.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInPandas(encode, "id string, ids array<int>, decoded string")
    return found.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "ids", "decoded")
