"""Phrase collocation mining by vertical partitioning of truncated suffixes.

Every place of a text starts a suffix, cut off after the longest phrase
wanted.  Together the suffixes form a tree whose nodes are phrases and whose
leaf totals count them.  The tree is never built whole:

1. a first pass counts the words, and how many suffixes start with the word
   pairs of each of a fixed number of slots;
2. slots are put together to groups that fit a memory budget.  A slot that
   outgrows it is divided, by the pair, or by the third word too where one pair
   alone is so common;
3. a second pass sends each group its suffixes, equal ones of a stretch of text
   once with their number.  Every group sorts them, which lays its subtree out in
   order, and reads the counts of its phrases from the leaf totals.

Phrases are then compared with their parts in joins.  Words travel as 64-bit
hashes and get their spelling back from the word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargewatch.llm.packing import bind, expand, squeeze, unbind
from rechargewatch.llm.shingles import mix, word_hashes

# What ends a piece of text, what stands between its words, and all others.
ENDS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[list(ENDS + BLANKS)] = False
IS_END = ~IN_WORD
IS_END[list(BLANKS)] = False

SLOT_BITS = 12
# Words hashed at once, and suffixes counted at once (three of their numbers fit 63 bits).
CHARS_AT_ONCE, WORDS_AT_ONCE = 8_000_000, 1 << 20
NUMBER_BITS = 21
# A slot that holds this many times the mean has a pair of its own to thank for it.
CROWDED = 8
UNNAMED = "und"


class Words(NamedTuple):
    """The words of texts in one language: hashes (of the language too), the
    number of the piece that each stands in, and where they are spelled."""

    hashes: np.ndarray
    pieces: np.ndarray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray


class Plan(NamedTuple):
    """For each slot: its first group, the number of its groups, and whether
    the third word counts in choosing among them."""

    first: np.ndarray
    groups: np.ndarray
    deep: np.ndarray


def read_words(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Words]]:
    """The words of many texts at a time, by language."""
    held: dict[str, list[bytes]] = {}
    size = 0

    def release() -> Iterator[tuple[str, Words]]:
        for lang, texts in held.items():
            data = b"\n".join(texts).lower()
            hashes, starts, ends = word_hashes(data, IN_WORD)
            if not len(starts):
                continue
            pieces = np.cumsum(IS_END[np.frombuffer(data, dtype=np.uint8)])[starts]
            salt = word_hashes(b"\0" + lang.encode(), np.ones(256, dtype=bool))[0]
            yield lang, Words(mix(hashes + salt), pieces, data, starts, ends)
        held.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            if isinstance(text, str):
                held.setdefault(lang if isinstance(lang, str) else UNNAMED, []).append(text.encode())
                size += len(text)
            if size >= CHARS_AT_ONCE:
                yield from release()
                size = 0
    yield from release()


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


def slot_of(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows for words (lang, word, hash, n) and for slots (without a word)."""
    slots = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    for lang, words in read_words(batches):
        hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
        spelled = [words.data[i:j].decode() for i, j in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        yield pd.DataFrame({"lang": lang, "word": spelled, "hash": hashes.view(np.int64), "n": n})
        paired = words.pieces[1:] == words.pieces[:-1]
        pairs = pair_hashes(words.hashes[:-1], words.hashes[1:])[paired]
        slots += np.bincount(slot_of(pairs), minlength=len(slots))
    yield pd.DataFrame({"lang": None, "word": None, "hash": np.arange(len(slots)), "n": slots})


def plan_groups(sizes: np.ndarray, budget: int) -> Plan:
    """Put neighbouring slots together up to ``budget`` suffixes, and divide
    those that hold more."""
    groups = np.maximum(1, -(-sizes // budget))
    deep = (groups > 1) & (sizes > CROWDED * sizes.mean())
    first, group, filled = np.zeros_like(sizes), 0, 0
    for slot, (size, own) in enumerate(zip(sizes.tolist(), groups.tolist(), strict=True)):
        if filled and filled + size > budget:
            group, filled = group + 1, 0
        first[slot] = group
        if own > 1:
            group, filled = group + own, 0
        else:
            filled += size
    return Plan(first, groups, deep)


def gather_suffixes(batches: Iterator[pd.DataFrame], plan: Plan) -> Iterator[pd.DataFrame]:
    """(group, suffixes): distinct suffixes of two or three words and their
    numbers, packed."""
    for _, words in read_words(batches):
        for at in range(0, len(words.hashes), WORDS_AT_ONCE):
            # Two words more, for the suffixes that reach beyond the stretch.
            hashes, pieces = words.hashes[at : at + WORDS_AT_ONCE + 2], words.pieces[at : at + WORDS_AT_ONCE + 2]
            names, numbers = np.unique(hashes, return_inverse=True)
            own = min(WORDS_AT_ONCE, len(hashes) - 1)
            follows = np.zeros((2, own), dtype=np.int64)
            for k in (1, 2):
                held = min(own, len(hashes) - k)
                follows[k - 1, :held] = np.where(pieces[k : k + held] == pieces[:held], numbers[k : k + held] + 1, 0)
            keys = numbers[:own] << 2 * NUMBER_BITS | follows[0] << NUMBER_BITS | follows[1]
            keys, n = np.unique(keys[follows[0] > 0], return_counts=True)
            if not len(keys):
                continue
            mask = (1 << NUMBER_BITS) - 1
            triple = np.stack([keys >> 2 * NUMBER_BITS, (keys >> NUMBER_BITS & mask) - 1, (keys & mask) - 1])
            pairs = pair_hashes(names[triple[0]], names[triple[1]])
            third = np.where(triple[2] < 0, np.uint64(0), names[triple[2]])
            slots = slot_of(pairs)
            deal = np.where(plan.deep[slots], pair_hashes(pairs, third), mix(pairs))
            groups = plan.first[slots] + (deal % plan.groups[slots].astype(np.uint64)).astype(np.int64)
            order = np.argsort(groups, kind="stable")
            edges = np.flatnonzero(np.diff(groups[order], prepend=-1, append=-1))
            out = []
            for i, j in zip(edges, edges[1:], strict=False):
                used, local = np.unique(triple[:, order[i:j]], return_inverse=True)
                # Suffixes of two words point to the name -1.
                spelled = np.where(used < 0, np.uint64(0), names[used])
                out.append((int(groups[order[i]]), bind([squeeze(spelled, "<u8"), squeeze(local.ravel(), "<u4"), squeeze(n[order[i:j]], "<u4")])))
            yield pd.DataFrame(out, columns=["group", "suffixes"])


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def count_subtree(group: pd.DataFrame, deep: np.ndarray, min_count: int) -> pd.DataFrame:
    """Counts of the phrases of one group: (first, second, third, n), with
    third 0 for those of two words.

    A pair whose suffixes lie in several groups has only a part of its count
    here, so it is returned however rare it is.
    """
    parts = []
    for packed in group["suffixes"]:
        names, local, n = (expand(x, kind) for x, kind in zip(unbind(packed), ("<u8", "<u4", "<u4"), strict=True))
        parts.append(np.vstack([names[local.reshape(3, -1)], n.astype(np.uint64)]))
    first, second, third, n = np.hstack(parts)
    order = np.lexsort((third, second, first))
    first, second, third, n = (x[order] for x in (first, second, third, n))
    leaves = runs(first, second, third)
    totals = np.add.reduceat(n, leaves)
    first, second, third = first[leaves], second[leaves], third[leaves]
    nodes = runs(first, second)
    pairs = np.add.reduceat(totals, nodes)
    partial = deep[slot_of(pair_hashes(first[nodes], second[nodes]))]
    two, three = (pairs >= min_count) | partial, (totals >= min_count) & (third > 0)
    return pd.DataFrame(
        {
            "first": np.concatenate([first[nodes][two], first[three]]).view(np.int64),
            "second": np.concatenate([second[nodes][two], second[three]]).view(np.int64),
            "third": np.concatenate([np.zeros(int(two.sum()), dtype=np.uint64), third[three]]).view(np.int64),
            "n": np.concatenate([pairs[two], totals[three]]).view(np.int64),
        }
    )


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 10, covered_percent: int = 50, top: int = 2_000, group_size: int = 1_000_000) -> DataFrame:
    """The phrases of two or three words that hold together best, by language:
    ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two
    parts do, ``n`` the number of words of the language.  The score is
    a * a / (l * r) in millionths, for the cut with the lowest one.  Phrases
    rarer than ``min_count`` don't count, nor do pairs of which at least
    ``covered_percent`` per cent stand in one longer phrase.

    A-Z are lower-cased; phrases don't reach over punctuation or line ends.
    Null texts have no words; texts without a language count as ``und``.
    ``group_size`` is how many suffixes one group holds.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counted = rows.mapInPandas(count_words, "lang string, word string, hash long, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")).checkpoint()
    sizes = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    # One row for each slot.
    for slot, n in counted.where("word is null").select("hash", "n").collect():
        sizes[slot] = n
    plan = spark.sparkContext.broadcast(plan_groups(sizes, group_size))
    suffixes = rows.mapInPandas(lambda b: gather_suffixes(b, plan.value), "group long, suffixes binary")
    nodes = suffixes.groupBy("group").applyInPandas(lambda g: count_subtree(g, plan.value.deep, min_count), "first long, second long, third long, n long")
    phrases = nodes.groupBy("first", "second", "third").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count).checkpoint()

    spelled = counted.where(F.col("word").isNotNull())
    totals = spelled.groupBy("lang").agg(F.sum("n").cast("long").alias("n"))
    words = spelled.where(F.col("n") >= min_count)

    def word(side: str) -> DataFrame:
        return words.select(F.col("hash").alias(side), F.col("word").alias(f"{side}_word"), F.col("n").alias(f"{side}_n"), *([F.col("lang")] if side == "first" else []))

    pairs = phrases.where("third = 0").drop("third").join(word("first"), "first").join(word("second"), "second").checkpoint()
    head = pairs.select("lang", "first", "second", "first_word", "second_word", F.col("first_n"), F.col("a").alias("head_n"))
    tail = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("second_word").alias("third_word"), F.col("second_n").alias("third_n"), F.col("a").alias("tail_n"))
    triples = phrases.where("third != 0").join(head, ["first", "second"]).join(tail, ["second", "third"]).checkpoint()

    inside = F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair")
    longest = triples.select(inside, "a").groupBy("pair.first", "pair.second").agg(F.max("a").alias("longer"))
    open_pairs = pairs.join(longest, ["first", "second"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    def parted(left: str, right: str, k: int) -> Column:
        """A cut after ``k`` words; the least of several is the one that counts."""
        a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", left, right))
        score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    two = open_pairs.select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", parted("first_n", "second_n", 1).alias("cut"))
    three = triples.select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a", F.least(parted("first_n", "tail_n", 1), parted("head_n", "third_n", 2)).alias("cut"))
    found = two.unionByName(three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # The best of each part first, so that no task gets a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
