"""Near-duplicate vectors by an epsilon grid order join.

Vectors within a cosine of ``c`` lie within a distance of ``sqrt(2 - 2 c)`` on
the unit sphere.  They are sorted by the cells of a grid of that width over
their leading principal dimensions and cut into blocks.  Two blocks are joined
only if their boxes can hold vectors that close; a join halves its intervals
and drops the halves that are provably apart, down to small tiles, which are
compared in full.

A tile reports how many links each vector has and a forest that connects the
linked ones, never all pairs, so a crowd of close vectors stays cheap to ship.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargewatch.llm.components import connected_components

TILE = 1024
AXES = 8  # principal dimensions that boxes are measured in
CELLS = 3  # of these, the ones that make the order
BLOCKS = "block long, nodes binary, copies binary, vectors binary, low array<double>, high array<double>, first_cell int, last_cell int"


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers only, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def padded(rows: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(rows), size))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def principal_axes(classes: DataFrame, size: int, max_sample: int) -> np.ndarray:
    """Leading principal dimensions of at most ``max_sample`` vectors, those
    with the smallest hash of their id."""
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(max_sample).select("vector").toPandas()["vector"]
    _, axes = np.linalg.eigh(np.cov(directions(padded(sample, size)).T).reshape(size, size)) if len(sample) > 1 else (None, np.eye(size))
    return axes[:, ::-1][:, :AXES].copy()


def pack_blocks(batches: Iterator[pd.DataFrame], axes: np.ndarray, reach: float, block_rows: int) -> Iterator[pd.DataFrame]:
    """Consecutive vectors of the sorted sequence, ``block_rows`` at a time."""
    task, made, held = TaskContext.get(), 0, []

    def row(part: pd.DataFrame) -> pd.DataFrame:
        vectors = padded(part["vector"], len(axes))
        at = directions(vectors) @ axes
        low, high = at.min(axis=0), at.max(axis=0)
        return pd.DataFrame(
            [((task.partitionId() << 32) + made, part["node"].to_numpy("<i8").tobytes(), part["copies"].to_numpy("<i8").tobytes(), vectors.tobytes(), low.tolist(), high.tolist(), int(low[0] // reach), int(high[0] // reach))],
            columns=["block", "nodes", "copies", "vectors", "low", "high", "first_cell", "last_cell"],
        )

    for batch in batches:
        held.append(batch)
        while sum(map(len, held)) >= block_rows:
            joined = pd.concat(held)
            yield row(joined.iloc[:block_rows])
            made, held = made + 1, [joined.iloc[block_rows:]]
    if sum(map(len, held)):
        yield row(pd.concat(held))


def close_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """(a, b), a <= b, for the blocks whose boxes are within ``reach``."""
    boxes = blocks.select("block", "low", "high", "first_cell", "last_cell")
    left = boxes.select(F.col("block").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"), F.explode(F.sequence("first_cell", "last_cell")).alias("cell"))
    right = boxes.select(F.col("block").alias("b"), "low", "high", F.explode(F.sequence(F.col("first_cell") - 1, F.col("last_cell") + 1)).alias("cell"))
    gaps = F.zip_with(F.zip_with("low", "high_a", lambda x, y: x - y), F.zip_with("low_a", "high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    return left.join(right, "cell").where((F.col("a") <= F.col("b")) & (apart <= reach * reach * (1 + 1e-9))).select("a", "b").distinct()


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same numbers as the links (a, b), one less than
    there are numbers in each group."""
    names, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b, roots = ends[: len(a)], ends[len(a) :], np.arange(len(names))
    while True:
        least = np.minimum(roots[a], roots[b])
        before = roots.copy()
        np.minimum.at(roots, a, least)
        np.minimum.at(roots, b, least)
        np.minimum.at(roots, before[a], least)
        np.minimum.at(roots, before[b], least)
        roots = roots[roots]
        if (roots == before).all():
            break
    hung = np.flatnonzero(roots != np.arange(len(names)))
    return names[hung], names[roots[hung]]


def join_blocks(pair: pd.DataFrame, axes: np.ndarray, cosine: float) -> pd.DataFrame:
    """Links between two blocks, or inside one: (node, links) and forest links
    (node, mate)."""
    reach = np.sqrt(2 - 2 * cosine) + 1e-9
    sides = []
    for row in pair.sort_values("side").itertuples():
        vectors = directions(np.frombuffer(row.vectors).reshape(-1, len(axes)))
        sides.append((np.frombuffer(row.nodes, dtype="<i8"), np.frombuffer(row.copies, dtype="<i8"), vectors, vectors @ axes))
    (nodes_a, copies_a, a, at_a), (nodes_b, copies_b, b, at_b) = sides[0], sides[-1]
    alone = len(sides) == 1
    links_a, links_b, trees = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64), []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        p, q = at_a[i:j], at_b[k:m]
        gaps = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
        if alone and k > i or gaps @ gaps > reach * reach:
            continue  # the mirror image of a tile that is read, or too far apart
        if max(j - i, m - k) > TILE:
            half_a, half_b = (i + j) // 2, (k + m) // 2
            todo += [(x, y, v, w) for x, y in ((i, half_a), (half_a, j)) for v, w in ((k, half_b), (half_b, m)) if y > x and w > v]
            continue
        near = a[i:j] @ b[k:m].T >= cosine
        if alone and i == k:
            near = np.tril(near, -1)
        x, y = np.nonzero(near)
        if len(x):
            np.add.at(links_a, i + x, copies_b[k + y])
            np.add.at(links_b, k + y, copies_a[i + x])
            trees.append(forest(nodes_a[i + x], nodes_b[k + y]))
    out = [pd.DataFrame({"node": n[c > 0], "links": c[c > 0], "mate": pd.NA}) for n, c in ((nodes_a, links_a), (nodes_b, links_b))]
    out += [pd.DataFrame({"node": x, "links": 0, "mate": y}) for x, y in trees]
    return pd.concat(out).astype("Int64")


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9, block_rows: int = 8192, max_sample: int = 10_000) -> DataFrame:
    """(id, n_links, component_id) for every row of ``vectors``.

    Two vectors are linked if their cosine is at least ``cosine``;
    ``component_id`` is the smallest id reachable over links.  Equal vectors
    are compared once, for all their copies.  Null, empty and zero vectors,
    those with components that are null or not finite, and rows without an id
    link with nothing.  Of vectors of different lengths the shorter counts as
    followed by zeros.  Every vector is compared; only the principal
    dimensions come from a sample of at most ``max_sample``.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = comparable(F.col("vector")) & F.col("id").isNotNull()
    classes = rows.where(usable).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()
    size = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    axes, reach = principal_axes(classes, size, max_sample), float(np.sqrt(2 - 2 * cosine))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = np.floor(directions(padded(batch["vector"], size)) @ axes[:, :CELLS] / reach).astype(int)
            yield batch.assign(cells=cells.tolist())

    kind = vectors.schema[vector_col].dataType.simpleString()
    placed = classes.mapInPandas(place, f"vector {kind}, node long, copies long, cells array<int>")
    ordered = placed.repartitionByRange("cells", "node").sortWithinPartitions("cells", "node")
    blocks = ordered.mapInPandas(lambda b: pack_blocks(b, axes, reach, block_rows), BLOCKS).checkpoint()
    pairs = close_blocks(blocks, reach)
    sent = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block")).withColumn("side", F.col("block") != F.col("a"))
    joined = sent.join(blocks.select("block", "nodes", "copies", "vectors"), "block")
    links = joined.groupBy("a", "b").applyInPandas(lambda p: join_blocks(p, axes, cosine), "node long, links long, mate long").checkpoint()
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(links.where("mate IS NOT NULL").select(F.col("node").alias("a"), F.col("mate").alias("b")))
    found = classes.join(counts, "node", "left").join(roots, "node", "left")
    found = found.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    linked = rows.where(usable).join(found, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("id", id_col)
