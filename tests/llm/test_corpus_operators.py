"""Operators that compare documents or vectors, against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from rechargewatch.llm import components, simhash, substrings, vectors


def groups(nodes, links):
    """Smallest member of each node's group."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            if root[a] != least or root[b] != least:
                root[a] = root[b] = least
                changed = True
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = components.connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long"))
    real = [(a, b) for a, b in links if a != b]
    assert {r.node: r.component for r in found.collect()} == groups({n for link in real for n in link}, real)
    assert not components.connected_components(spark.createDataFrame([], "a long, b long")).count()


def test_segments_cover_every_distance():
    pick = random.Random(2)
    for distance, segments in ((0, 3), (3, 3), (4, 3), (7, 4), (2, 5)):
        plan = simhash.segment_plan(distance, segments)
        for _ in range(300):
            mask = sum(1 << b for b in pick.sample(range(64), distance))
            assert any((mask >> lo & (1 << width) - 1).bit_count() <= radius for lo, width, radius in plan)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(texts):
    pick = random.Random(4)
    base = [pick.choice("abcdefgh") * pick.randint(1, 9) for _ in range(400)]
    values = [" ".join(base)] * 3 + [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(0, 400, 40)]
    values += [None, "", " \t\n", "One two", "one TWO", "É x y z w"] + [" ".join(pick.choices(base, k=50)) for _ in range(20)]
    ids = random.Random(5).sample(range(1000), len(values))
    prints = {i: fingerprint(v) for i, v in zip(ids, values, strict=True)}
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    for segments in (None, 2):
        rows = simhash.near_duplicates(texts(values, ids), segments=segments).collect()
        assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
        assert {r.doc_id: r.component_id for r in rows} == groups(ids, links)


def test_larger_tables_get_wider_segments():
    chosen = [simhash.best_segments(10**n, 4) for n in range(1, 12)]
    assert chosen == sorted(chosen, reverse=True)
    assert chosen[5] > chosen[-1] >= 1


def test_repeated_passages(texts):
    pick = random.Random(6)
    passage = [str(pick.random()) for _ in range(30)]
    values = [" ".join(pick.choices("abc", k=60)) for _ in range(4)]
    values += [" ".join(["x", *passage, "y"]), " ".join(["p", *passage[5:25], "q"]), " ".join(passage[:12]), None, "", " ".join(passage) + "  " + " ".join(passage)]
    ids = [5, 9, 1, 12, 40, 3, 2, 8, 7, 41]
    check_passages(texts, values, ids, chunk_bytes=300)


def test_passages_that_stand_nearly_everywhere(texts):
    pick = random.Random(8)
    common = [str(pick.random()) for _ in range(25)]
    values = [" ".join([*pick.choices("abcdefgh", k=pick.randint(0, 9)), *common[pick.randint(0, 3) :], *pick.choices("abcdefgh", k=9)]) for _ in range(90)]
    values += ["one " * 200, "one " * 40, " ".join(common * 6)]
    check_passages(texts, values, pick.sample(range(1000), len(values)), chunk_bytes=2000, block_bytes=4000)


def check_passages(texts, values, ids, **sizes):
    rows = {r.doc_id: r for r in substrings.remove_repeated_passages(texts(values, ids), **sizes).collect()}
    seen: set = set()
    for i, value in sorted(zip(ids, values, strict=True)):
        words = (value or "").split()
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(13)}
        seen.update(windows)
        assert (rows[i].n_words, rows[i].n_removed) == (len(words), len(gone))
        assert rows[i].kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_similar_vectors(spark):
    pick = np.random.default_rng(7)
    centres = pick.normal(size=(12, 10))
    points = np.concatenate([c + pick.normal(size=(25, 10)) * 0.25 for c in centres]).astype("f4").tolist()
    points += [points[0]] * 6 + [[0.0] * 10, None, [], [float("nan")] * 10, [float("inf"), *[0.0] * 9], [None, *[1.0] * 9]]
    rows = list(enumerate(points))
    found = {r.vec_id: r for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), block_rows=40).collect()}
    whole = np.array(points[:-6], dtype=float)
    whole /= np.linalg.norm(whole, axis=1, keepdims=True)
    near = whole @ whole.T >= 0.9
    np.fill_diagonal(near, False)
    root = groups(range(len(points)), list(zip(*np.nonzero(near), strict=True)))
    links = [*near.sum(axis=1).tolist(), *[0] * 6]
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {i: (links[i], root[i]) for i, _ in rows}
