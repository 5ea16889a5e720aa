"""Clusters against the same rounds over all vectors at once."""

import hashlib

import numpy as np

from caixa.llm import centroids
from caixa.llm.centroids import cluster_vectors


def brute(rows, k, rounds, dims):
    kept = [(i, v) for i, v in rows
            if v is not None and len(v) == dims and None not in v and np.isfinite(v).all() and max(map(abs, v)) < 1e6]
    x = np.floor(64 * np.array([v for _, v in kept])).astype(object)
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), j) for j, (i, _) in enumerate(kept) if i is not None)
    c = [x[j] for _, j in order[:k]]
    for step in range(rounds + 1):
        d = np.array([[int(((a - b) ** 2).sum()) for b in c] for a in x])
        near = d.argmin(axis=1)
        if step < rounds:
            c = [x[near == j].sum(axis=0) // int((near == j).sum()) if (near == j).any() else c[j] for j in range(k)]
    return sorted((str(i), int(a), int(b)) for (i, _), a, b in zip(kept, near, d.min(axis=1))), np.array(c)


def test_equals_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(centroids, "ROWS", 50)
    monkeypatch.setattr(centroids, "COLUMNS", 3)
    rng = np.random.default_rng(1)
    middle = rng.normal(size=(6, 8))
    rows = [(int(i), v.tolist()) for i, v in enumerate(middle[rng.integers(0, 6, 500)] + 0.3 * rng.normal(size=(500, 8)))]
    rows += [(600 + i, rows[0][1]) for i in range(80)]
    rows += [(700, [9e5] * 8), (701, [0.0] * 8), (None, rows[3][1])]
    odd = [(800, None), (801, []), (802, [1.0] * 7), (803, [None] * 8), (804, [float("nan")] * 8),
           (805, [float("-inf")] * 8), (806, [1e300] * 8)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int")
    got, ends = cluster_vectors(vectors.repartition(4), clusters=7, rounds=3, dims=8)
    want, c = brute(rows, 7, 3, 8)
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in got.collect()) == want
    assert (ends == c).all()


def test_few_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert cluster_vectors(none)[0].count() == 0
    two = spark.createDataFrame([(1, [0.5] * 64), (2, [-0.5] * 64)], "vec_id long, embedding array<float>")
    got, ends = cluster_vectors(two)
    assert {r["distance"] for r in got.collect()} == {0} and len(ends) == 2
