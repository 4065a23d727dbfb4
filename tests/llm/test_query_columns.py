"""Columns that the queries return, against plain Python over a small table."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from rechargewatch.llm import queries

# Made-up texts: odd spaces, repeats, license phrases, nothing at all.
PASSAGE = " ".join(f"word{i}" for i in range(20))
TEXTS = {
    7: f"Start {PASSAGE} end.",
    3: f"{PASSAGE}\n\tÜber 日本語   x",
    12: "Under the MIT License, or under the\nmit license; CC-BY-NC",
    20: "Apache License, Version 2.0",
    5: "",
    6: None,
    9: " \t\n",
}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def save(texts, folder) -> str:
    texts(list(TEXTS.values()), list(TEXTS)).write.parquet(os.path.join(folder, "documents.parquet"))
    return str(folder)


def test_token_columns(spark, texts, tokenizer_dir, tmp_path):
    folder, tokenizer = save(texts, tmp_path), Tokenizer.from_file(os.path.join(tokenizer_dir, queries.WORD_BPE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = {doc: tokenizer.encode(text or "", add_special_tokens=False).ids for doc, text in sorted(TEXTS.items())}
    expected, start = set(), 0
    for doc, own in ids.items():
        own = [*own, queries.END_ID]
        expected.add((doc, start, len(own), zlib.crc32(np.array(own, dtype="<u4").tobytes())))
        start += len(own)
    assert {tuple(r)[:4] for r in queries.token_file_index(spark, folder).collect()} == expected
    found = queries.fragment_bpe_round_trip(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert {tuple(r) for r in found} == {(doc, len(x), digest(" ".join(map(str, x))), digest(tokenizer.decode(x, skip_special_tokens=False))) for doc, x in ids.items()}


def test_passage_and_license_columns(spark, texts, tmp_path):
    folder = save(texts, tmp_path)
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in TEXTS.items()}
    kept = {doc: own if doc != 7 else ["Start", "end."] for doc, own in words.items()}
    found = queries.repeated_passages(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert {tuple(r) for r in found} == {(doc, len(own), len(own) - len(kept[doc]), digest(" ".join(kept[doc]))) for doc, own in words.items()}

    rows = {r.doc_id: r for r in queries.license_scan(spark, folder).collect()}
    for doc, text in TEXTS.items():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = []
        for phrase, label in {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}.items():
            size = len(phrase.split())
            places += [(i, label) for i in range(len(own)) if own[i : i + size] == phrase.split()]
        starts, labels = [p[0] for p in places], {p[1] for p in places}
        r = rows[doc]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1
