"""Language identification with language-bitmask n-gram filters.

One bit-sliced Bloom filter holds the typical character n-grams of all
languages: each slot has one bit for each language, 63 to a word, and the AND of
an n-gram's slots gives every language that has it at once.  A text's language
is the one with the most n-grams, after taking off those that a filter as full
as this one reports by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 4
UNKNOWN = "und"
WORD_BITS = 63  # languages in one mask word
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


class GramFilter(NamedTuple):
    """``slots[w, h]``: a bit for each of the ``w``-th 63 languages."""

    languages: tuple[str, ...]  # the commonest first
    slots: np.ndarray
    hashes: int
    chance: np.ndarray  # share of n-grams each language reports by chance


def gram_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each character n-gram of the lower-cased text.

    ASCII characters other than letters count as one space between words;
    n-grams with a space inside are left out.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    codes[(codes < 97) | (codes > 122) & (codes < 128)] = 32
    n = len(codes) - GRAM + 1
    if n < 1:
        return np.empty(0, dtype=np.uint64)
    space = codes == 32
    inner = np.zeros(n, dtype=bool)
    for i in range(1, GRAM - 1):
        inner |= space[i : i + n]
    total = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(MIX[:GRAM]):
        total += codes[i : i + n] * np.uint64(factor)
    total = total[~inner]
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def slot_numbers(hashes: np.ndarray, which: int, slots: int) -> np.ndarray:
    """The slot of each n-gram for the ``which``-th hash function."""
    return ((hashes >> np.uint64(20 * which)) & np.uint64(slots - 1)).astype(np.int64)


def fit_languages(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", max_documents: int = 8_000, typical: float = 0.25, min_count: int = 3, slot_bits: int = 18
) -> GramFilter:
    """Learn the filters from at most ``max_documents`` documents with a language.

    If there are more, those with the smallest hash of their id are taken.
    An n-gram goes into the filter of a language if its share of that
    language's n-grams is at least ``typical`` of its largest share in any,
    so n-grams that only strayed into a language stay out.  ``slot_bits`` up to 20.
    """
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = usable.select(F.col(id_col).alias("id")).orderBy(F.xxhash64("id"), "id").limit(max_documents).distinct()
    # At most max_documents ids.
    rows = usable.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([gram_hashes(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    counts = rows.select("lang", "text").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = tuple(sorted(totals, key=lambda x: (-totals[x], x)))
    if not languages:
        return GramFilter((), np.zeros((1, 1 << slot_bits), dtype=np.int64), 2, np.zeros(0))
    share = F.col("n") / F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(totals[lang]))]), F.col("lang"))
    number = F.element_at(F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)]), F.col("lang"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), number % WORD_BITS)
    shares = counts.where(F.col("n") >= min_count).select("gram", share.alias("share"), F.floor(number / WORD_BITS).alias("word"), bit.alias("bit"))
    kept = shares.withColumn("most", F.max("share").over(Window.partitionBy("gram"))).where(F.col("share") >= typical * F.col("most"))
    hashes = 2
    places = F.array(*[F.shiftrightunsigned("gram", 20 * i).bitwiseAND(F.lit((1 << slot_bits) - 1)) for i in range(hashes)])
    filled = kept.select(F.explode(places).alias("slot"), "word", "bit").groupBy("word", "slot").agg(F.bit_or("bit").alias("bits")).toPandas()
    slots = np.zeros((-(-len(languages) // WORD_BITS), 1 << slot_bits), dtype=np.int64)
    slots[filled["word"].to_numpy(dtype=np.int64), filled["slot"].to_numpy(dtype=np.int64)] = filled["bits"].to_numpy(dtype=np.int64)
    full = np.array([np.mean(slots[i // WORD_BITS] >> i % WORD_BITS & 1) for i in range(len(languages))])
    return GramFilter(languages, slots, hashes, full**hashes)


def identify(text: str | None, model: GramFilter) -> tuple[str, float]:
    """The language and its share of the n-grams that speak for any.

    ``und`` if the text is null or has no letter; the commonest language,
    with score 0, if no n-gram speaks for any.
    """
    if not text or not any(map(str.isalpha, text)) or not model.languages:
        return UNKNOWN, 0.0
    hashes = gram_hashes(text)
    if not len(hashes):
        return model.languages[0], 0.0
    size = model.slots.shape[1]
    masks = model.slots[:, slot_numbers(hashes, 0, size)]
    for which in range(1, model.hashes):
        masks &= model.slots[:, slot_numbers(hashes, which, size)]
    found = np.array([np.count_nonzero(masks[i // WORD_BITS] & (1 << i % WORD_BITS)) for i in range(len(model.languages))]) / len(hashes)
    true = np.clip((found - model.chance) / (1 - np.minimum(model.chance, 0.99)), 0, None)
    best = int(np.argmax(true))
    return (model.languages[best], float(true[best] / true.sum())) if true[best] > 0 else (model.languages[0], 0.0)


def language(text: Column, model: GramFilter) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each text."""

    def batches(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            yield pd.DataFrame([identify(t, model) for t in texts], columns=["lang", "score"])

    return F.pandas_udf(batches, "lang string, score double")(text)
