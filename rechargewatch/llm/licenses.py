"""License scan with ordered signature rules, in DataFrame functions only.

A text is reduced to its lower-case words.  All rules whose keyword it holds
are matched on the same words.  A match inside that of a stronger rule
("general public license" inside "lesser general public license") is dropped;
matches that overlap only in part all count.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases whose places are counted, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
ANY_LICENSE = "other"  # label of the last rules
PLACES = "array<struct<start: int, end: int, number: int>>"


def read_rules() -> list[tuple[str, float, str, str]]:
    """(label, confidence, keyword, regular expression), the strongest first."""
    lines = files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8").splitlines()
    rows = [[part.strip() for part in line.split("|", 3)] for line in lines if line and not line.startswith("#")]
    return [(label, float(confidence), keyword, expression) for label, confidence, keyword, expression in rows]


def spaced_words(text: Column) -> Column:
    """The words of a text, each between single spaces; one space if there are none."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD, " "))
    return F.when(words == "", " ").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def count_spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(words: Column, phrase: str) -> Column:
    """Struct of how often a phrase stands in spaced words, and the number of
    the word at which it does so first and last."""
    between = f" {phrase} "
    first = count_spaces(F.substring_index(words, between, 1))
    last = count_spaces(words) - count_spaces(F.substring_index(words, between, -1)) - len(phrase.split()) - 1
    n = F.regexp_count(words, F.lit(f"(?<= ){phrase}(?= )")).cast("long")
    return F.when(F.contains(words, F.lit(between)), F.struct(n.alias("n"), first.alias("first"), last.alias("last")))


def rule_places(words: Column, rule: Column) -> Column:
    """Array of (start, end, rule number) of each match in spaced words.  The
    end is negative, so that of matches with one start the longest sorts first."""
    sizes = F.zip_with(
        F.split(words, rule.expression, -1), F.regexp_extract_all(words, rule.expression, F.lit(0)), lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("hit"))
    )

    def add(done: Column, size: Column) -> Column:
        start = done.at + size.gap
        place = F.struct(start.alias("start"), (-start - size.hit).alias("end"), rule.number.alias("number"))
        return F.struct((start + F.coalesce(size.hit, F.lit(0))).alias("at"), F.when(size.hit.isNull(), done.places).otherwise(F.concat(done.places, F.array(place))).alias("places"))

    return F.aggregate(sizes, F.struct(F.lit(0).alias("at"), F.array().cast(PLACES).alias("places")), add, lambda done: done.places)


def outermost(places: Column) -> Column:
    """Numbers of the rules with a match that no stronger rule's match contains."""

    def visit(done: Column, m: Column) -> Column:
        inside = F.exists(done.open, lambda s: (s.end <= m.end) & (s.number < m.number))
        still_open = F.filter(done.open, lambda s: -s.end > m.start)
        return F.struct(F.concat(still_open, F.array(m)).alias("open"), F.when(inside, done.kept).otherwise(F.array_union(done.kept, F.array(m.number))).alias("kept"))

    nothing = F.struct(F.array().cast(PLACES).alias("open"), F.array().cast("array<int>").alias("kept"))
    return F.aggregate(F.array_sort(places), nothing, visit, lambda done: done.kept)


def detect(words: Column) -> Column:
    """Struct of the labels found in spaced words and the best confidence."""
    rules = read_rules()
    table = F.array(
        *[
            F.struct(F.lit(i).alias("number"), F.lit(a).alias("label"), F.lit(b).alias("confidence"), F.lit(c).alias("keyword"), F.lit(f"(?<= )(?:{d})(?= )").alias("expression"))
            for i, (a, b, c, d) in enumerate(rules)
        ]
    )
    tried = F.filter(table, lambda r: F.contains(words, r.keyword) & F.regexp_like(words, r.expression))

    def unnamed(places: Column) -> Column:
        """Whether a place belongs to a rule for any license, which counts only
        where no license is named."""
        return places.number >= [r[0] for r in rules].index(ANY_LICENSE)

    def choose(places: Column) -> Column:
        named = F.filter(places, lambda m: ~unnamed(m))
        alone = F.filter(places, lambda m: unnamed(m) & ~F.exists(named, lambda n: (n.start < -m.end) & (-n.end > m.start)))
        return F.transform(outermost(F.concat(named, alone)), lambda i: F.get(table, i))

    # A transform over one element computes the places once.
    chosen = F.transform(F.array(F.flatten(F.transform(tried, lambda r: rule_places(words, r)))), choose)
    found = F.get(
        F.transform(
            chosen, lambda c: F.struct(F.array_distinct(F.transform(c, lambda r: r.label)).alias("labels"), F.coalesce(F.array_max(F.transform(c, lambda r: r.confidence)), F.lit(0.0)).alias("score"))
        ),
        F.lit(0),
    )
    # Most texts hold no keyword at all; one search at the word starts tells,
    # with the keywords grouped by their first letter.
    keywords = sorted({c for _, _, c, _ in rules})
    starts = "|".join(f"{letter}(?:{'|'.join(k[1:] for k in same)})" for letter, same in groupby(keywords, key=lambda k: k[0]))
    any_keyword = F.regexp_like(words, F.lit(f" (?:{starts})"))
    return F.when(any_keyword, found).otherwise(F.struct(F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score")))
