"""Toxicity scores from the nearest labelled examples.

Documents are compared by exact TF-IDF cosine over the terms that tell toxic
examples from clean ones: whole words and word stems cut after four or five
letters, so that inflected and compounded abuse is seen too.  The labelled
examples sit in an inverted index whose postings are cut into blocks with a
known largest weight; a block is opened only if it could still hold one of
the nearest examples.  Their votes, weighted by similarity, give the score,
and the examples themselves are the evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargewatch.llm.arrow import text_udf

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)
BLOCK = 256
VERDICT = "score double, neighbours array<long>"


class ExampleIndex(NamedTuple):
    """A block-max inverted index of labelled examples; its size is bounded
    by the number of examples and terms it was fitted with."""

    terms: dict[str, int]
    idf: np.ndarray
    cuts: np.ndarray  # [term, block]: where its postings in a block begin
    rows: np.ndarray
    weights: np.ndarray
    tops: np.ndarray  # [term, block]: largest weight
    ids: np.ndarray
    toxic: np.ndarray
    base_rate: float
    blank_rate: float  # share of toxic ones among examples without any term


def text_terms(text: str | None) -> Counter:
    """How often each word and each cut stem occurs in ``text``."""
    counts = Counter(WORD.findall((text or "").lower()))
    for word, n in list(counts.items()):
        for size in STEMS:
            if len(word) > size:
                counts[word[:size] + "*"] += n
    return counts


def known_terms(text: str | None, terms: dict[str, int]) -> dict[int, int]:
    """As ``text_terms``, but only the terms of an index, by their number."""
    found: dict[int, int] = {}
    if not text or not terms:
        return found
    for word, n in Counter(WORD.findall(text.lower())).items():
        if (t := terms.get(word)) is not None:
            found[t] = found.get(t, 0) + n
        for size in STEMS:
            if len(word) > size and (t := terms.get(word[:size] + "*")) is not None:
                found[t] = found.get(t, 0) + n
    return found


def unit_vector(counts: dict[int, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Term numbers and their TF-IDF weights, scaled to length one."""
    at = np.array(sorted(counts), dtype=np.int64)
    weights = np.array([1 + math.log(counts[t]) for t in at.tolist()]) * idf[at]
    length = np.linalg.norm(weights)
    return at, weights / length if length else weights


def build_index(terms: dict[str, int], idf: np.ndarray, examples: list[tuple[int, int, dict[int, int]]]) -> ExampleIndex:
    """``examples``: (id, label, term counts)."""
    blocks = -(-len(examples) // BLOCK) or 1
    postings: list[list[tuple[int, float]]] = [[] for _ in terms]
    blank = []
    for row, (_, label, counts) in enumerate(examples):
        if not counts:
            blank.append(label)
        for t, w in zip(*unit_vector(counts, idf), strict=True):
            postings[t].append((row, w))
    rows = np.array([row for p in postings for row, _ in p], dtype=np.int64)
    weights = np.array([w for p in postings for _, w in p], dtype=float)
    owner = np.repeat(np.arange(len(terms)), [len(p) for p in postings])
    cuts = np.searchsorted(owner * blocks + rows // BLOCK, np.arange(len(terms) * blocks + 1)) if len(terms) else np.zeros(1, dtype=np.int64)
    tops = np.zeros(len(terms) * blocks)
    np.maximum.at(tops, owner * blocks + rows // BLOCK, weights)
    toxic = np.array([label for _, label, _ in examples], dtype=float)
    base = float(toxic.mean()) if len(toxic) else 0.0
    return ExampleIndex(
        terms, idf, cuts, rows, weights, tops.reshape(len(terms), blocks), np.array([i for i, _, _ in examples], dtype=np.int64), toxic, base,
        float(sum(blank) + base) / (len(blank) + 1),
    )


def nearest(index: ExampleIndex, at: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and cosines of the ``k`` most similar examples that share a term."""
    blocks = index.tops.shape[1]
    bounds = weights @ index.tops[at]
    rows, cosines = np.empty(0, dtype=np.int64), np.empty(0)
    for block in np.argsort(-bounds, kind="stable"):
        if bounds[block] <= 0 or len(rows) == k and bounds[block] <= cosines[-1]:
            break
        starts = index.cuts[at * blocks + block]
        sizes = index.cuts[at * blocks + block + 1] - starts
        own = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        sums = np.bincount(index.rows[own] - block * BLOCK, np.repeat(weights, sizes) * index.weights[own], BLOCK)
        hit = np.flatnonzero(sums > 0)
        rows, cosines = np.concatenate((rows, hit + block * BLOCK)), np.concatenate((cosines, sums[hit]))
        best = np.lexsort((rows, -cosines))[:k]
        rows, cosines = rows[best], cosines[best]
    return rows, cosines


def text_toxicity(text: str | None, index: ExampleIndex, k: int = 15, prior_weight: float = 0.5) -> dict:
    """Score and nearest examples.  A text without any of the index's terms
    (an empty one, say) scores as the examples without any do."""
    counts = known_terms(text, index.terms)
    if not counts:
        return {"score": index.blank_rate, "neighbours": []}
    rows, cosines = nearest(index, *unit_vector(counts, index.idf), k)
    votes = float(cosines @ index.toxic[rows]) + prior_weight * index.base_rate
    return {"score": min(1.0, votes / (float(cosines.sum()) + prior_weight)), "neighbours": index.ids[rows].tolist()}


def telling_terms(examples: DataFrame) -> list[str]:
    """All terms associated with either label (log-likelihood ratio).

    A term counts only if its ratio exceeds what the largest of as many
    unrelated terms would reach.  ``examples`` has columns text and toxic.
    """
    terms = text_udf(lambda: lambda t: list(text_terms(t)), "array<string>")
    sizes = examples.agg(F.sum("toxic"), F.count("*")).first()
    toxic, total = sizes[0] or 0, sizes[1]
    clean = total - toxic
    if not toxic or not clean:
        return []
    counts = examples.select("toxic", F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.sum("toxic").alias("a"), F.count("*").alias("n")).where("n > 2")

    def part(seen: Column, share: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (F.col("n") * share))).otherwise(0.0)

    def rest(seen: Column, size: int) -> Column:
        left = F.lit(float(size)) - seen
        return F.when(left > 0, left * F.log(left / ((total - F.col("n")) * (size / total)))).otherwise(0.0)

    a, b = F.col("a").cast("double"), (F.col("n") - F.col("a")).cast("double")
    ratio = 2 * (part(a, toxic / total) + part(b, clean / total) + rest(a, toxic) + rest(b, clean))
    scored = counts.select("term", ratio.alias("ratio")).checkpoint()
    floor = 2 * math.log(max(2, scored.count()))
    return [r[0] for r in scored.where(F.col("ratio") > floor).orderBy(F.desc("ratio"), "term").collect()]


def document_frequencies(docs: DataFrame, text_col: str, terms: dict[str, int]) -> tuple[int, np.ndarray]:
    """Number of documents, and in how many of them each term occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = np.zeros(len(terms), dtype=np.int64), 0
        for batch in batches:
            total += len(batch)
            for text in batch.iloc[:, 0]:
                seen[list(known_terms(text, terms))] += 1
        yield pd.DataFrame({"term": [-1, *range(len(terms))], "n": [total, *seen.tolist()]})

    sums = dict(docs.select(text_col).mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect())
    return sums.get(-1, 0), np.array([sums.get(t, 0) for t in range(len(terms))], dtype=float)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_examples: int = 10_000
) -> ExampleIndex:
    """An index of at most ``max_examples`` labelled documents.

    Labels other than 0 and 1 are left out; a document labelled both ways
    counts as toxic.  If there are more, those with the smallest hash of their
    id are taken, the same ones on every run.
    Document frequencies are counted over all of ``docs``.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    chosen = chosen.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(max_examples)
    # At most max_examples rows of two numbers.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = texts.join(F.broadcast(chosen), "id").checkpoint()
    terms = {t: i for i, t in enumerate(telling_terms(examples))}
    total, seen = document_frequencies(docs, text_col, terms)
    idf = np.log((1 + total) / (1 + seen)) + 1
    pairs = text_udf(lambda: lambda t: [x for pair in sorted(known_terms(t, terms).items()) for x in pair], "array<int>")
    rows = examples.select("id", "toxic", pairs(F.col("text")).alias("pairs")).collect()
    return build_index(terms, idf, [(r.id, r.toxic, dict(zip(r.pairs[::2], r.pairs[1::2], strict=True))) for r in sorted(rows)])


def toxicity(text: Column, index: ExampleIndex, k: int = 15) -> Column:
    """Struct of ``score`` (0 to 1) and the ids of the nearest ``neighbours``."""

    def batches(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            yield pd.DataFrame([text_toxicity(t, index, k) for t in texts], columns=["score", "neighbours"])

    return F.pandas_udf(batches, VERDICT)(text)
