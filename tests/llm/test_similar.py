"""Near duplicates and neighbours against brute force on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import mercato.llm.near_duplicates as near_duplicates_module
import mercato.llm.nearest_neighbours as neighbours_module
import mercato.llm.vector_duplicates as vector_duplicates_module
from mercato.llm.components import connected_components
from mercato.llm.near_duplicates import drop_near_duplicates, near_duplicates
from mercato.llm.nearest_neighbours import nearest_neighbours
from mercato.llm.vector_duplicates import similar_pairs, vector_duplicates


def components(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == components({n for x in links for n in x}, links)


@pytest.mark.parametrize("tile_rows, tile_shingles", [(256, 1 << 21), (8, 100)])
def test_near_duplicates_equal_brute_force(documents, monkeypatch, tile_rows, tile_shingles):
    monkeypatch.setattr(near_duplicates_module, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(near_duplicates_module, "TILE_SHINGLES", tile_shingles)
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        base = [rng.choice("abcdefghijklmnop") * rng.randrange(1, 5) for _ in range(rng.randrange(3, 80))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "One TWO", "one\ttwo", "one two three", "É a b c d", "é a b c d"]
    rows = [(i + 1, t) for i, t in enumerate(texts)]
    sets = {i: shingle_set((t or "").translate({c: c + 32 for c in range(65, 91)})) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = components(sets, links)
    got = near_duplicates(documents(rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    left = drop_near_duplicates(documents([*rows, rows[0], rows[0]]))
    assert left.columns == ["doc_id", "text", "score", "key"]
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({i for i in sets if root[i] == i})


def test_one_document_of_a_group_stays_whatever_its_ids(documents):
    words = [[f"{w}{i}" for i in range(60)] for w in "abc"]
    copies = [[" ".join([*w, *["end"] * n]) for n in range(3)] for w in words]
    rows = [(None, copies[0][0]), (5, copies[0][1]), (None, copies[0][2]),  # one id in the group
            (None, copies[1][0]), (None, copies[1][1]),  # none
            (7, copies[2][0]), (7, copies[2][1]), (8, copies[2][2]), (None, ""), (9, "")]  # one id for two texts
    left = [(r["doc_id"], (r["text"] or "-")[:1]) for r in drop_near_duplicates(documents(rows)).collect()]
    assert sorted(left, key=str) == sorted([(5, "a"), (None, "b"), (7, "c"), (None, "-"), (9, "-")], key=str)


def test_near_duplicates_of_nothing(documents):
    assert near_duplicates(documents([])).count() == 0


def vectors(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + rng.normal(size=16) * rng.choice([0.0, 0.1, 0.4])).tolist(), i % 3 if i % 7 else 0)
            for i in range(600)]
    rows += [(600, None, 1), (601, [0.0] * 16, 1), (602, [math.nan] * 16, 1), (603, [None] + [1.0] * 15, 1), (604, [], 1),
             (605, [math.inf] * 16, 1), (606, rows[0][1], None), (607, [1.0, 2.0], 1), (700, rows[0][1], 0)]
    return rows, spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, score string")


def usable(v):
    return bool(v) and None not in v and np.isfinite(v).all() and np.any(v)


@pytest.mark.parametrize("tile_rows", [1024, 8])
def test_vector_duplicates_equal_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(vector_duplicates_module, "TILE_ROWS", tile_rows)
    rows, df = vectors(spark)
    data = {i: (np.array(v, np.float32).astype(float), label) for i, v, label in rows if usable(v) and label is not None}
    links = [(a, b) for a, (x, la) in data.items() for b, (y, lb) in data.items()
             if a < b and la == lb and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93]
    root = components([r[0] for r in rows], links)
    count = {r[0]: sum(r[0] in x for x in links) for r in rows}
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_duplicates(df).collect()}
    assert got == {i: (count[i], root[i], root[i] == i) for i in root}
    assert vector_duplicates(df.limit(0)).count() == 0


def test_error_bounds_lose_no_pair():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(300, 24))
    b = a[rng.permutation(300)] + rng.normal(size=(300, 24)) * 0.3
    cosine = (a @ b.T) / np.linalg.norm(a, axis=1)[:, None] / np.linalg.norm(b, axis=1)
    assert set(zip(*similar_pairs(a, b, 0.95))) == set(zip(*np.nonzero(cosine >= 0.95)))


def test_neighbours_among_few_or_repeated_rows(spark):
    schema = "vec_id long, embedding array<float>"
    few = [(100, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [3.0, 0.0]), (2, [3.0, 0.0]), (3, [1.0, 0.0, 0.0]), (200, [5.0, 0.0]), (4, [1.0, -1.0])]
    got = nearest_neighbours(spark.createDataFrame(few, schema), F.col("vec_id") >= 100)
    want = {(100, 1, 1, 1.0), (100, 2, 4, 1.0), (100, 3, 2, 2.0), (100, 4, 200, 4.0), (200, 1, 2, 2.0), (200, 2, 100, 4.0)}
    assert want < set(map(tuple, got.collect())) and got.count() == 8
    assert nearest_neighbours(spark.createDataFrame([], schema), F.col("vec_id") >= 100).collect() == []


@pytest.mark.parametrize("blocks", [(4096, 1024), (60, 4)])
def test_neighbours_are_the_nearest(spark, monkeypatch, blocks):
    for name, value in zip(("BLOCK_VECTORS", "BLOCK_QUERIES"), blocks):
        monkeypatch.setattr(neighbours_module, name, value)
    rows, df = vectors(spark)
    data = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if usable(v)}
    got = nearest_neighbours(df, F.col("vec_id") % 50 == 0, k=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == {i for i in data if i % 50 == 0}
    hits = 0
    for q, near in found.items():
        exact = sorted((float(np.sqrt(((x - data[q]) ** 2).sum())), i) for i, x in data.items() if i != q and len(x) == 16)[:10]
        hits += len({i for i, _ in near} & {i for _, i in exact})
        assert near == sorted(near, key=lambda n: (n[1], n[0])) and len(near) == 10
        assert all(math.isclose(s, np.linalg.norm(data[i] - data[q]), abs_tol=1e-9) for i, s in near)
    assert hits >= 0.97 * 10 * len(found)
