"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b).

    ``component`` is the smallest node reachable.  Each round first hangs the
    larger neighbours of every node on the smallest one, then the smaller
    ones, until nothing changes; the number of rounds grows with the
    logarithm of the longest chain.  Each round's edges are written to the
    checkpoint folder, so a lost executor costs no earlier round.  Null ends
    and loops are ignored.
    """
    edges = _normal(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
    edges = edges.checkpoint()
    state = _signature(edges)
    while state[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        now = _signature(edges)
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select(F.col("component").alias("node"), "component")
    )


def _normal(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger end ``u`` to its smaller end ``v``."""
    return (
        edges.where("u != v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _normal(edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u").select(F.col("w").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    hung = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _normal(hung.unionByName(least.select("u", F.col("m").alias("v"))))
