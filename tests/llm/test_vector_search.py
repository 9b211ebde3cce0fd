"""Exact and approximate vector search against brute force."""

from __future__ import annotations

import numpy as np

from scrutin.llm import mtree, neighbour_graph


def test_highest_inner_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(mtree, "SHARD", 150)
    monkeypatch.setattr(mtree, "PAGE", 20)
    rng = np.random.default_rng(1)
    vecs = rng.integers(-4, 5, (900, 6))  # small numbers: many ties
    vecs[300:600] = vecs[0]
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id bigint, vec array<bigint>")
    rows = mtree.top_inner_products(items.where("id % 50 = 0"), items).collect()
    want = set()
    for q in range(0, 900, 50):
        scores = [(-int(vecs[q] @ v), i) for i, v in enumerate(vecs) if i != q]
        want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:5])}
    assert {tuple(r) for r in rows} == want
    assert mtree.top_inner_products(items.limit(0), items.limit(0)).count() == 0
    few = items.where("id < 3")
    assert mtree.top_inner_products(few.where("id = 0"), few).count() == 2


def test_graph_search_recall(spark):
    rng = np.random.default_rng(2)
    vecs = rng.standard_normal((3000, 16)).astype(np.float32)
    vecs[1000:1100] = vecs[0]
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id bigint, vec array<float>")
    rows = neighbour_graph.nearest_vectors(items.where("id % 100 = 0"), items).collect()
    hits = 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((vecs.astype(float) - vecs[q]) ** 2).sum(axis=1))
        near = sorted((d, i) for i, d in enumerate(far) if i != q)[:10]
        found = sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])
        assert len(found) == 10 and all(abs(r.score - far[r.vec_id]) < 1e-9 for r in found)
        hits += len({i for _, i in near} & {r.vec_id for r in found})
    assert hits / 300 >= 0.9
    few = items.where("id < 3")
    assert neighbour_graph.nearest_vectors(few.where("id = 0"), few).count() == 2
    assert neighbour_graph.nearest_vectors(few.limit(0), few.limit(0)).count() == 0


def test_graph_search_with_an_outlier_and_a_tight_group(spark):
    rng = np.random.default_rng(4)
    vecs = rng.standard_normal((1500, 8)).astype(np.float32)
    vecs[600:1200] = vecs[600] + rng.standard_normal((600, 8)) * 1e-3
    vecs[1499] *= 10_000
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id bigint, vec array<float>")
    rows = neighbour_graph.nearest_vectors(items.where("id % 50 = 0"), items).collect()
    hits = 0
    for q in range(0, 1500, 50):
        far = ((vecs.astype(float) - vecs[q]) ** 2).sum(axis=1)
        far[q] = np.inf
        hits += len(set(np.argsort(far)[:10].tolist()) & {r.vec_id for r in rows if r.query_id == q})
    assert hits / 300 >= 0.9
