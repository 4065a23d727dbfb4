"""SimHash near-duplicate detection with multi-index hashing.

A text's fingerprint takes each bit by majority over the hashes of its word
shingles, so similar texts get fingerprints that differ in few bits.  To find
all fingerprints within a distance without comparing all of them, the bits
are cut into segments: two fingerprints within the distance agree, up to a
small Hamming ball, in at least one segment.  Each fingerprint is filed under
its own segments and looked up under every value in those balls; the complete
distance then decides.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargewatch.llm.arrow import text_udf
from rechargewatch.llm.components import connected_components
from rechargewatch.llm.vectors import forest

BITS = 64
HELD_LINKS = 1_000_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for null and for no words."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[: len(words) - shingle_words] + 1)).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[i:j], 42) for i, j in zip(starts, ends[shingle_words - 1 :].tolist(), strict=True)]
    values = np.array(hashes, dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(values, len(values) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(values), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of each text: A-Z lower-cased, words split at ASCII white space."""
    return text_udf(lambda: lambda t: text_fingerprint(t, shingle_words), T.LongType())(text)


def segment_plan(max_distance: int, segments: int) -> list[tuple[int, int, int]]:
    """(first bit, width, ball radius) of each segment to search.

    If two fingerprints differed by more than its radius in every segment,
    they would differ by more than ``max_distance`` in total.
    """
    radius, wide = divmod(max_distance, segments)
    edges = [BITS * i // segments for i in range(segments + 1)]
    radii = [radius if i <= wide else radius - 1 for i in range(segments)]
    return [(lo, hi - lo, r) for lo, hi, r in zip(edges, edges[1:], radii, strict=False) if r >= 0]


def flips(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` of them set."""
    return [sum(1 << b for b in bits) for n in range(radius + 1) for bits in itertools.combinations(range(width), n)]


def best_segments(count: int, max_distance: int) -> int:
    """The number of segments that takes the fewest look-ups and comparisons
    for ``count`` fingerprints.  More fingerprints call for fewer, wider
    segments, so that each value is still shared by few."""

    def work(segments: int) -> float:
        return sum(math.comb(width, n) * (1 + count / 2**width) for _, width, radius in segment_plan(max_distance, segments) for n in range(radius + 1))

    return min(range(1, max_distance + 2), key=work)


def link_forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fewer links that connect the same numbers, for each ``HELD_LINKS`` links."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= HELD_LINKS:
            yield spanning_links(held)
            held = []
    if held:
        yield spanning_links(held)


def spanning_links(held: list[pd.DataFrame]) -> pd.DataFrame:
    links = pd.concat(held)
    a, b = forest(links["a"].to_numpy(), links["b"].to_numpy())
    return pd.DataFrame({"a": a, "b": b})


def fingerprint_links(prints: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within
    ``max_distance`` bits do.

    ``prints`` has the column fingerprint, with each value once.  Every such
    pair is found, but a task passes on only as many links as connect its
    fingerprints: a large group of near copies gives no square of rows.
    """

    def keys(name: str, ball: bool) -> DataFrame:
        """(segment, value) to file a fingerprint under, or to look up."""
        parts = []
        for i, (lo, width, radius) in enumerate(segment_plan(max_distance, segments)):
            value = F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1))
            masks = F.array(*[F.lit(m).cast("long") for m in flips(width, radius if ball else 0)])
            parts.append(F.transform(masks, lambda m: F.struct(F.lit(i).alias("segment"), value.bitwiseXOR(m).alias("value"))))
        return prints.select(F.col("fingerprint").alias(name), F.explode(F.concat(*parts)).alias("key")).select("key.*", name)

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = keys("a", True).join(keys("b", False), ["segment", "value"]).where((F.col("a") < F.col("b")) & near)
    return pairs.select("a", "b").mapInPandas(link_forests, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4, segments: int | None = None
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links.  Equal
    fingerprints form one class, so copies are never compared with each
    other.  Null, empty and white-space texts share the fingerprint zero.
    Rows without an id are returned with their class, but name no component
    unless the class has an id.  The number of ``segments`` follows from the
    number of rows unless given; it changes the work, not the result.
    """
    prints = docs.select(F.col(id_col).alias("node"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("node").alias("node"))
    links = fingerprint_links(classes.where("node is not null").select("fingerprint"), max_distance, segments or best_segments(prints.count(), max_distance))
    roots = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    rooted = classes.join(roots, "fingerprint", "left").select("fingerprint", "node", F.coalesce("component", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("node").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("node").alias(id_col), "fingerprint", "component_id")
