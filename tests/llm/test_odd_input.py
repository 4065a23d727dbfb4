"""Odd rows and spellings, made up for the tests."""

from __future__ import annotations

import os
import unicodedata

import pytest

from rechargewatch.llm import bpe, decontamination, language, queries, toxicity

ITEM = "Où était l'élève pendant la première journée où personne ne savait répondre à cette question"


@pytest.mark.parametrize("text", ["²", "½ ①", "Ⅷ 12", "…", "", None])
def test_texts_without_letters_have_no_language(spark, texts, text):
    docs = texts(["the cat sat on the mat " * 9, "el gato estaba en la casa " * 9]).withColumnRenamed("lang", "other")
    model = language.fit_languages(docs.selectExpr("doc_id", "text", "if(doc_id = 0, 'en', 'es') lang"))
    assert language.identify(text, model) == ("und", 0.0)
    assert language.identify("The cat", model)[0] == "en"


@pytest.mark.parametrize("copy", [unicodedata.normalize("NFD", ITEM), ITEM.replace("é", "é­"), f"«{ITEM.upper()}»", ITEM.replace(" ", " ")])
def test_benchmark_copies_in_other_spellings_are_found(copy):
    found = decontamination.find_leaks(f"Before it all. {copy} And after it.", decontamination.index_items([(5, ITEM)]))
    assert [(item, first) for item, first, _, _ in found] == [(5, 3)] and found[0][3] == pytest.approx(1)


def test_large_ids_stay_exact_beside_missing_ones(texts, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, queries.BYTE_BPE), "rb") as f:
        found = bpe.encode_documents(texts(["a b", "c", None], [2**60 + 1, None, -(2**60) - 1]), f.read(), decode=True)
    assert {(r.doc_id, bytes(r.decoded)) for r in found.collect()} == {(2**60 + 1, b"a b"), (None, b"c"), (-(2**60) - 1, b"")}


def test_a_labelled_id_may_have_several_texts(spark, texts):
    bad, good = "you vile rotten fool", "a calm and pleasant day"
    docs = texts([bad, good] * 20 + [bad + " again", None], [*range(40), 0, 0])
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(40)], "doc_id long, toxic int")
    index = toxicity.fit_toxicity(docs, labels)
    score = {t: toxicity.text_toxicity(t, index, 15)["score"] for t in (bad, good)}
    assert score[bad] > 0.5 > score[good]
