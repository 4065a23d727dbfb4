"""Ranked lexical search with the Best Position Algorithm.

Documents are indexed in blocks.  For every search term a block has an impact
list: its documents by falling contribution to the score.  For each item the
lists of its terms are read from the top, side by side.  A document met for the
first time is looked up in the other lists at once, which gives its whole score
and marks its places there as seen.  The best position of a list is the last
one before which every place has been seen, however it was reached; documents
not yet met can at most add up what stands right after the best positions.
Once that sum is below the score of the last document kept, no other can enter,
not even by a tie, and reading stops.

A task searches its blocks one after another and keeps the best documents of
each item, so later blocks stop earlier.  Items meet the lists in joins on the
term, in batches of bounded size; only a filter of fixed size goes to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargewatch.llm.packing import bind, expand, squeeze, unbind
from rechargewatch.llm.shingles import byte_class, word_hashes
from rechargewatch.plans.workspace import work_dir

TERM = byte_class("0123456789abcdefghijklmnopqrstuvwxyz")
# The row of a block that names its documents stands under this term.
DOCUMENTS = 0
FILTER_BITS = 20
FIRST_READ = 64


def term_hashes(text: str) -> np.ndarray:
    """A hash for every term of a text: runs of letters, digits and characters
    outside ASCII, with A-Z lower-cased."""
    hashes = word_hashes(text.encode().lower(), TERM)[0]
    return np.where(hashes == DOCUMENTS, 1, hashes).view(np.int64)


def filter_slot(terms: np.ndarray) -> np.ndarray:
    return terms.view(np.uint64) >> np.uint64(64 - FILTER_BITS)


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, term) once for each term of an item."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"], strict=True):
                yield pd.DataFrame({"item": item, "term": np.unique(term_hashes(text if isinstance(text, str) else ""))})

    return items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).mapInPandas(split, "item long, term long").distinct()


def index_documents(docs: DataFrame, id_col: str, text_col: str, wanted: np.ndarray, block_chars: int) -> DataFrame:
    """The lists of all blocks: one row with the documents of a block, and one
    for each term whose filter slot is in ``wanted``."""
    slots = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keep, task, made = np.unpackbits(slots.value).astype(bool), TaskContext.get().partitionId(), 0

        def block() -> pd.DataFrame:
            at = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
            terms, times = (np.concatenate([x[i] for x in found]) for i in (0, 1))
            order = np.lexsort((at, terms))
            terms, times, at = terms[order], times[order], at[order]
            starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if len(terms) else np.empty(0, dtype=int)
            ends = np.r_[starts[1:], len(terms)] if len(starts) else starts
            known = [i is not None for i in ids]
            head = bind([squeeze([i or 0 for i in ids], "<i8"), squeeze(known, "u1"), squeeze(sizes, "<u4")])
            lists = [bind([squeeze(np.diff(at[i:j], prepend=0), "<u4"), squeeze(times[i:j], "<u4")]) for i, j in zip(starts, ends, strict=True)]
            n_docs = [int(np.count_nonzero(sizes)), *(ends - starts)]
            return pd.DataFrame({"block": (task << 32) + made, "term": [DOCUMENTS, *terms[starts]], "n_docs": n_docs, "n_terms": [sum(sizes)] + [0] * len(starts), "list": [head, *lists]})

        ids, sizes, found, chars = [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch["id"].tolist(), batch["text"], strict=True):
                text = text if isinstance(text, str) else ""
                terms = term_hashes(text)
                ids.append(int(doc) if isinstance(doc, str) else None)
                sizes.append(len(terms))
                found.append(np.unique(terms[keep[filter_slot(terms)]], return_counts=True))
                chars += len(text)
                if chars >= block_chars:
                    yield block()
                    made += 1
                    ids, sizes, found, chars = [], [], [], 0
        if ids:
            yield block()

    # As text, an id keeps all its digits beside null ones.
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(build, "block long, term long, n_docs long, n_terms long, list binary")


class ImpactList:
    """The documents of one term in a block, by falling impact."""

    def __init__(self, docs: np.ndarray, impacts: np.ndarray):
        order = np.argsort(-impacts, kind="stable")
        self.docs, self.impacts = docs, impacts
        self.ranked = docs[order]
        self.falling = np.append(impacts[order], 0)
        self.place = np.empty_like(order)
        self.place[order] = np.arange(len(order))

    def look_up(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``docs`` the list holds, and where in ``self.docs``."""
        at = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        held = self.docs[at] == docs
        return held, at[held]


def best_documents(lists: list[ImpactList], n_docs: int, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents with a score of at least ``least`` that can be among the
    ``top`` best, and their scores."""
    scores = np.full(n_docs, -1, dtype=np.int64)
    seen = [np.zeros(len(x.ranked) + 1, dtype=bool) for x in lists]
    best = [0] * len(lists)
    read, step, kth = 0, max(FIRST_READ, top), least
    while True:
        fresh = np.unique(np.concatenate([x.ranked[read : read + step] for x in lists]))
        fresh = fresh[scores[fresh] < 0]
        total = np.zeros(len(fresh), dtype=np.int64)
        for x, marks in zip(lists, seen, strict=True):
            held, at = x.look_up(fresh)
            total[held] += x.impacts[at]
            marks[x.place[at]] = True
        scores[fresh] = total
        read, step = read + step, 2 * step
        best = [b + int(np.argmin(marks[b:])) for b, marks in zip(best, seen, strict=True)]
        met = scores[scores > 0]
        if len(met) >= top:
            kth = max(least, int(np.partition(met, -top)[-top]))
        unmet = sum(int(x.falling[b]) for b, x in zip(best, lists, strict=True))
        if unmet < kth or unmet == 0:
            found = np.flatnonzero((scores >= max(kth, 1)))
            return found, scores[found]


def search_blocks(batches: Iterator[pd.DataFrame], mean: tuple[int, int], top: int) -> Iterator[pd.DataFrame]:
    """The best documents of every item over all blocks of a task.  The rows of
    a block and batch of items stand together."""
    n_all, l_all = mean
    kept: dict[int, list[tuple[int, bool, int]]] = {}

    def search(rows: list[tuple]) -> None:
        head = next(r.list for r in rows if r.term == DOCUMENTS)
        ids, known, sizes = (expand(x, kind) for x, kind in zip(unbind(head), ("<i8", "u1", "<u4"), strict=True))
        spread = 20 * (50 + 50 * sizes.astype(np.int64) * n_all // max(l_all, 1))
        by_item: dict[int, list[ImpactList]] = {}
        for r in rows:
            if r.term != DOCUMENTS:
                gaps, times = (expand(x, "<u4").astype(np.int64) for x in unbind(r.list))
                docs = np.cumsum(gaps)
                found = ImpactList(docs, r.weight * (1_000_000_000 * times // (1000 * times + spread[docs])))
                for item in r.items:
                    by_item.setdefault(int(item), []).append(found)
        for item, lists in by_item.items():
            old = kept.get(item, [])
            docs, scores = best_documents(lists, len(ids), top, -old[-1][0] if len(old) == top else 1)
            new = [(-s, not known[d], int(ids[d])) for d, s in zip(docs.tolist(), scores.tolist(), strict=True)]
            kept[item] = sorted(old + new)[:top]

    def results() -> pd.DataFrame:
        flat = [(item, -score, None if unnamed else doc) for item, best in kept.items() for score, unnamed, doc in best]
        kept.clear()
        items, scores, docs = zip(*flat, strict=True) if flat else ((), (), ())
        return pd.DataFrame({"item": pd.array(items, "int64"), "score": pd.array(scores, "int64"), "doc": pd.array(docs, "Int64")})

    rows: list[tuple] = []
    for batch in batches:
        for r in batch.itertuples(index=False):
            if rows and (r.batch, r.block) != (rows[-1].batch, rows[-1].block):
                search(rows)
                if r.batch != rows[-1].batch:
                    yield results()
                rows = []
            rows.append(r)
    if rows:
        search(rows)
    yield results()


def search(
    docs: DataFrame, items: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    block_chars: int = 16_000_000, items_at_once: int = 2_000,
) -> DataFrame:
    """(item, rank, document, score): the ``top`` best documents of each item.

    Every term of an item counts once: its weight, from how few documents hold
    it, times a share that grows with its occurrences in the document and falls
    with the document's length.  All numbers but the logarithm of the weight are
    whole.  Equal scores rank by the smaller document id, documents without an
    id last; documents with score 0 are left out.

    Rows of ``items`` with the same id, or none, are one item with the terms of
    all.  Null and empty texts have no terms.  Each row of ``docs`` is a
    document of its own, repeated ids included.  ``block_chars`` bounds what one
    task holds, beyond the length of a single document.
    """
    spark = docs.sparkSession
    # Items get numbers, so that their ids may be of any type or missing.
    named = items.select(F.col(item_col).alias("name")).distinct().withColumn("item", F.monotonically_increasing_id()).checkpoint()
    numbered = items.join(named, items[item_col].eqNullSafe(named["name"])).select("item", F.col(item_text_col).alias("text"))
    terms = item_terms(numbered, "item", "text").checkpoint()
    slot = F.shiftrightunsigned("term", 64 - FILTER_BITS)
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    # At most one row for each slot, however many terms there are.
    wanted[terms.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(dtype=np.int64)] = True

    path = work_dir(spark, "impact-lists")
    index_documents(docs, id_col, text_col, wanted, block_chars).write.parquet(path)
    index = spark.read.parquet(path)
    n_docs, n_terms = index.where(F.col("term") == DOCUMENTS).agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.sum("n_docs") + 1))).cast("long")
    weights = index.where(F.col("term") != DOCUMENTS).groupBy("term").agg(weight.alias("weight"))
    batches = -(-named.count() // items_at_once) or 1
    batch = F.pmod(F.xxhash64("item"), F.lit(batches)).alias("batch")
    asked = terms.groupBy(batch, "term").agg(F.collect_list("item").alias("items")).join(weights, "term").select("batch", "term", "items", "weight")
    heads = spark.range(batches).select(F.col("id").alias("batch"), F.lit(DOCUMENTS).cast("long").alias("term"), F.array().cast("array<long>").alias("items"), F.lit(0).cast("long").alias("weight"))
    lists = index.select("block", "term", "list").join(asked.unionByName(heads), "term").select("batch", "block", "term", "items", "weight", "list")
    together = lists.repartition("batch", "block").sortWithinPartitions("batch", "block")
    found = together.mapInPandas(lambda b: search_blocks(b, (n_docs, n_terms), top), "item long, score long, doc long")

    best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(named, "item").select(F.col("name").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
