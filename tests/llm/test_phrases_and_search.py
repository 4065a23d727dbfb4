"""Collocations, ranked search and fragment encoding against plain versions,
on texts made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from .plain import collocations as plain_collocations
from .plain import search as plain_search

from rechargewatch.llm import collocations, fragments, queries, ranking

WORDS = "the The cat sat on a mat été ÉTÉ 漢字 dog's x".split()


def made_up(count: int, seed: int) -> list[str | None]:
    draw = random.Random(seed)
    texts = ["".join(draw.choice(WORDS) + draw.choice([" ", " ", " ", "\t", ", ", "\n", ".", "  "]) for _ in range(draw.randrange(60))) for _ in range(count)]
    return [None, "", " \n ", "the", "of the of the " * 400, *texts, *texts[:10]]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = made_up(150, 1)
    rows = [(i if i % 7 else None, t, (None, "en", "und", "fr")[i % 4], "x", 1.5) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string, rank string, score double").repartition(5)


@pytest.mark.parametrize("group_size", [1_000_000, 60])
def test_collocations_equal_a_plain_count(corpus, group_size):
    rows, docs = corpus
    found = collocations.collocations(docs, min_count=4, top=25, group_size=group_size).collect()
    assert sorted(map(tuple, found)) == plain_collocations([(lang, text) for _, text, lang, *_ in rows], 4, 25)
    assert len({r.lang for r in found}) == 3


def test_a_crowded_slot_is_divided_by_the_third_word():
    sizes = np.full(1 << collocations.SLOT_BITS, 3)
    sizes[7], sizes[9] = 100_000, 30
    plan = collocations.plan_groups(sizes, 25)
    assert plan.deep[7] and plan.groups[7] == 4_000
    assert plan.groups[9] == 2 and plan.first[10] > plan.first[9] + 1
    assert plan.first[6] == 0 and plan.first[7] == 1


def test_collocations_of_nothing(spark, texts):
    assert collocations.collocations(texts([None, "", "one two"])).count() == 0
    assert collocations.collocations(texts([]).limit(0)).count() == 0


@pytest.mark.parametrize(("block_chars", "items_at_once"), [(16_000_000, 2_000), (900, 2)])
def test_search_equals_scoring_every_document(spark, corpus, block_chars, items_at_once):
    rows, docs = corpus
    items = [(1, "The cat, the mat"), (2, "été 漢字"), (2, "x"), (None, "dog's"), (5, None), (6, "unheard"), (1, "The cat, the mat")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = ranking.search(docs, table, top=12, block_chars=block_chars, items_at_once=items_at_once)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda r: (repr(r[0]), r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_search([r[:2] for r in rows], items, 12), key=key)


def test_search_stops_before_the_end_of_the_lists():
    impacts = np.arange(10_000, 0, -1)
    read = []

    class Watched(ranking.ImpactList):
        def look_up(self, docs):
            read.append(len(docs))
            return super().look_up(docs)

    lists = [Watched(np.arange(10_000), impacts), Watched(np.arange(10_000), impacts)]
    docs, scores = ranking.best_documents(lists, 10_000, 5, 1)
    assert sum(read) < 500
    assert set(range(5)) <= set(docs.tolist()) and scores.max() == 20_000


def test_search_of_nothing(spark, texts):
    none = spark.createDataFrame([], "item_id string, text string")
    assert ranking.search(texts(["a b"]), none).count() == 0
    assert ranking.search(texts([None, ""]), spark.createDataFrame([("q", "a")], none.schema)).count() == 0


@pytest.fixture(scope="module")
def word_file(tokenizer_dir) -> str:
    with open(os.path.join(tokenizer_dir, queries.WORD_BPE)) as f:
        return f.read()


def test_fragments_encode_like_the_library(texts, word_file):
    from tokenizers import Tokenizer

    library, draw = Tokenizer.from_str(word_file), random.Random(3)
    odd = ["It's DON'T\x1cx\x85y\xa0z", "a</w>b <|endoftext|>c<|startoftext|>", "İΑΣ ΑΣ. é ́x", "zqxj" * 3000, "\x00\x7f", "½ ١٢٣ 　漢字かな 😀😀", None, "", " "]
    odd += ["".join(chr(draw.choice([draw.randrange(1, 600), draw.randrange(0x20, 0x7F), draw.randrange(0xE000, 0x20000)])) for _ in range(100)) for _ in range(100)]
    names = [2**60 + 1 + i for i in range(len(odd))]
    names[3] = None
    rows = fragments.encode_documents(texts(odd, names), word_file, chars_at_once=500).collect()
    assert sorted(r.doc_id or 0 for r in rows) == sorted(i or 0 for i in names)
    for row in rows:
        ids = library.encode(odd[names.index(row.doc_id)] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_words_are_cut_where_no_token_reaches_over(word_file):
    pairs = fragments.joined_pairs(["ab", "bc</w>", "d"], "</w>")
    assert fragments.cut("abcdab", pairs) == ["abc", "d", "ab"]
    assert fragments.cut("x", pairs) == ["x"]
    own = fragments.tokenizer(word_file)
    assert any(len(fragments.cut(w, own.pairs)) > 1 for w in ("qxzjvk", "jqqz"))
