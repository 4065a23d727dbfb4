"""Operators on single texts, against brute force and round trips.

All secrets in these texts are made up for the test.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rechargewatch.llm import bpe, decontamination, eliasfano, language, licenses, secrets, token_files, toxicity

SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "sol"], "bb": ["zug", "wex", "fy", "quo", "jib"]}


def prose(lang: str, seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def checksum_token(prefix: str) -> str:
    body, rest, digits = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5", 0, ""
    rest = zlib.crc32(body.encode())
    while rest:
        rest, d = divmod(rest, 62)
        digits = secrets.BASE62[d] + digits
    return prefix + body + digits.rjust(6, "0")


SECRET_TEXTS = [
    "",
    "password = hunter22hunter and PassWD:'abc' token=tokentoken=12345678",
    "İİ api_key: ABCDEFGH İ " + "deadbeef" * 3 + " AKIA" + "Q" * 16,
    "AKIAAKIA" + "Z" * 20 + " AKIAshort " + "0123456789abcdef" * 2 + "A" + "f" * 23,
    "token" * 50 + "=" + "secret" * 10,
    "DEADBEEF" * 4 + "deadbeef" * 4,
]


@pytest.mark.parametrize("text", SECRET_TEXTS)
def test_secrets_match_plain_scan(text):
    plain = []
    for detector in secrets.DETECTORS[:3]:
        plain += [(m.start(), secrets.KINDS.index(detector.kind), m.end()) for m in detector.pattern.finditer(text) if detector.accept(m)]
    found = [s for s in secrets.find_secrets(text) if s[0] in ("assign", "access", "hex")]
    assert found == [(secrets.KINDS[k], s, e) for s, k, e in sorted(plain)]


def test_checksums_decide():
    good = checksum_token("ghp_")
    assert [s[0] for s in secrets.find_secrets(f"use {good} now")] == ["forge_token"]
    assert not secrets.find_secrets(f"use {good[:-1]}{'A' if good[-1] != 'A' else 'B'} now")


def test_mask_secrets_on_odd_rows(texts):
    docs = texts([None, "", "no secret", "password=abcdefgh " + "ab" * 16])
    rows = docs.select(secrets.mask_secrets(F.col("text")).alias("m"), secrets.secret_spans(F.col("text")).alias("s")).collect()
    assert [r.m for r in rows] == [None, "", "no secret", "[secret] [secret]"]
    assert [len(r.s) for r in rows] == [0, 0, 0, 2]


def test_license_phrases_and_suppression(texts):
    values = ["MIT-License, mit license", "under the GNU Lesser General Public License v3", "mit Licenses", None, "", "a CC BY-NC 4.0 b"]
    words = texts(values).select(licenses.spaced_words(F.col("text")).alias("w"))
    rows = words.select(licenses.phrase_places(F.col("w"), "mit license").alias("p"), licenses.detect(F.col("w")).alias("d")).collect()
    assert tuple(rows[0].p) == (2, 0, 2) and all(r.p is None for r in rows[1:])
    assert rows[1].d.labels == ["lgpl-3"] and rows[5].d.labels == ["cc-by-nc"]
    assert rows[3].d.labels == rows[4].d.labels == [] and rows[4].d.score == 0


def test_licenses_that_share_a_word(texts):
    values = ["GPL, 3-clause BSD", "licensed under the MIT license", "licensed under the Foo license, GPL v3 or later, gpl"]
    rows = texts(values).orderBy("doc_id").select(licenses.detect(licenses.spaced_words(F.col("text"))).alias("d")).collect()
    assert [sorted(r.d.labels) for r in rows] == [["bsd-3-clause", "gpl-3"], ["mit"], ["gpl", "gpl-3", "other"]]


def spellings(expression: str) -> set[str]:
    """Every spelling that an expression of the rules accepts."""

    def choice(at: int) -> tuple[set[str], int]:
        found, own = set(), {""}
        while at < len(expression) and expression[at] != ")":
            c = expression[at]
            if c == "|":
                found, own, at = found | own, {""}, at + 1
                continue
            if expression.startswith("(?!", at):
                at = expression.index(")", at) + 1
                continue
            if c == "(":
                part, at = choice(at + 1)
            elif c == "[":
                part, at = set(expression[at + 1 : expression.index("]", at)]), expression.index("]", at)
            elif c == "\\":
                part, at = {"1"}, at + 1
            else:
                part = {"#" if c == "." else c}
            at += 1
            if expression.startswith("{", at):
                at = expression.index("}", at) + 2
            elif expression.startswith("?", at):
                part, at = part | {""}, at + 1
            own = {a + b for a in own for b in part}
        return found | own, at

    return choice(0)[0]


def test_every_license_rule_has_its_keyword():
    for label, confidence, keyword, expression in licenses.read_rules():
        re.compile(expression)
        assert label and 0 < confidence <= 1
        assert all(f" {keyword}" in f" {spelling}" for spelling in spellings(expression)), expression


def test_licenses_in_other_spellings(texts):
    values = ["the CreativeML Open RAIL-M", "see the file LICENCE", "Neither the names of A nor the names of its contributors may be used to endorse"]
    rows = texts(values).orderBy("doc_id").select(licenses.detect(licenses.spaced_words(F.col("text"))).alias("d")).collect()
    assert [r.d.labels for r in rows] == [["openrail"], ["other"], ["bsd-3-clause"]]


def test_elias_fano_round_trip():
    pick = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 0), (5, 0), (700, 50), (2000, 1 << 40)):
        values = np.sort(pick.integers(0, top + 1, n))
        coded = eliasfano.encode(values)
        assert (eliasfano.decode(coded) == values).all() if n else coded.count == 0
        assert [eliasfano.select(coded, i) for i in range(n)] == values.tolist()


def test_token_files_round_trip(texts, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    values = ["The cat's hat!!", None, "", "é é I'VE   12\n\n<|endoftext|> x\x1cy", "The cat's hat!!", "word " * 5000]
    ids = [9, 3, None, 7, 7, 1]
    with open(path, encoding="utf-8") as f:
        token_files.write_token_files(texts(values, ids), str(tmp_path / "t"), f.read(), 2, block_bytes=1000)
    rows = sorted(token_files.read_token_files(texts([]).sparkSession, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = {(i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])) for i, t in zip(ids, values, strict=True)}
    read = [(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows]
    assert set(read) == expected and [r.doc_id for r in rows] == [None, 1, 3, 7, 7, 9]
    assert [r.start for r in rows] == np.cumsum([0] + [len(x) for _, x in read])[:-1].tolist()


def test_byte_bpe_matches_whole_text_encoding(texts, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    values = ["  two  spaces \n\n end 　x  y", None, "", "don't'll x\x1c\x85z", "été 123 été  ", "ab " * 3000]
    rows = {r.doc_id: r for r in bpe.encode_documents(texts(values), ranks, decode=True, chunk_chars=20).collect()}
    encode = bpe.encoder(ranks, bpe.GPT_SPLIT)
    for i, text in enumerate(values):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == encode(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode()


def test_language_of_held_out_texts(texts, spark):
    rows = [(i, prose(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = texts([prose("aa", 900), prose("bb", 901), None, "", "123 !", "漢字漢字漢字"])
    found = [r.f.lang for r in docs.select(language.language(F.col("text"), model).alias("f")).collect()]
    assert found[:5] == ["aa", "bb", "und", "und", "und"] and found[5] in ("aa", "bb")


def test_more_languages_than_bits_in_a_word(spark):
    pick = random.Random(8)
    texts = {f"l{i}": " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(10)) for i in range(130)}
    rows = [(i, f"{text} " * 3, lang) for i, (lang, text) in enumerate(texts.items())]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [language.identify(text, model)[0] for text in texts.values()] == list(texts)


def test_toxicity_of_held_out_texts(texts, spark):
    docs = texts([prose("aa", i) + (" you grumbold" if i % 3 == 0 else "") for i in range(150)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)] + [(150, 0), (151, None), (None, 1)], "doc_id long, toxic int")
    index = toxicity.fit_toxicity(docs, labels)
    scores = [r.s.score for r in docs.orderBy("doc_id").select(toxicity.toxicity(F.col("text"), index).alias("s")).collect()]
    assert all((s >= 0.5) == (i % 3 == 0) for i, s in enumerate(scores[:150])) and max(scores[150:]) < 0.5
    assert toxicity.text_toxicity("grumbolds", index)["score"] >= 0.5  # by its stem


def test_every_telling_term_counts(texts, spark):
    words = ["".join(w) for w in itertools.islice(itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=3), 4500)]
    docs = texts([" ".join(words) if i % 2 else "calm" for i in range(40)])
    index = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int"))
    assert all(toxicity.text_toxicity(w, index)["neighbours"] for w in (words[0], words[-1]))


def test_nearest_examples_are_exact():
    pick = np.random.default_rng(3)
    idf = pick.uniform(1, 5, 40)
    examples = [(i, int(pick.integers(2)), {int(t): int(pick.integers(1, 4)) for t in pick.choice(40, 3, replace=False)}) for i in range(900)]
    index = toxicity.build_index({str(t): t for t in range(40)}, idf, examples)
    vectors = np.zeros((900, 40))
    for i, _, counts in examples:
        at, w = toxicity.unit_vector(counts, idf)
        vectors[i, at] = w
    at, w = toxicity.unit_vector({1: 1, 5: 2, 9: 1}, idf)
    rows, cosines = toxicity.nearest(index, at, w, 15)
    assert np.allclose(cosines, np.sort(vectors[:, at] @ w)[::-1][:15])


def test_no_labels_and_empty_tables(texts, spark):
    empty = texts([])
    index = toxicity.fit_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.text_toxicity("anything", index)["score"] == 0
    assert language.identify("anything", language.fit_languages(empty)) == ("und", 0.0)


def test_leaks_exact_near_and_clean():
    items = [(1, prose("aa", 1, 40)), (2, prose("bb", 2, 15)), (3, "short one"), (4, None), (5, "")]
    index = decontamination.index_items(items)
    near = items[0][1].split()
    near[3] = "changed"
    text = " ".join([prose("aa", 5, 3000), *near, prose("aa", 6, 70), items[1][1].upper(), "a short one b"])
    found = decontamination.find_leaks(text, index)
    assert [(item, last - first + 1) for item, first, last, _ in found] == [(1, 40), (2, 15), (3, 2)]
    assert found[0][3] >= 0.8 and found[1][3] == 1
    for quoted in (f"“{items[1][1]}”", f"x—{items[1][1]}\u00a0— y"):
        assert [(item, alike) for item, _, _, alike in decontamination.find_leaks(quoted, index)] == [(2, 1)]
    assert not decontamination.find_leaks(prose("aa", 77, 5000), index) and not decontamination.find_leaks(None, index)
