"""The range join against all pairs."""

import numpy as np
import pytest

from caixa.llm.vectors import near_vectors


def brute(rows, least):
    ok = [(i, np.asarray(v, float)) for i, v in rows
          if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([v / np.linalg.norm(v) for _, v in ok])
    near = x @ x.T >= least
    label = np.array([i for i, _ in ok])
    while True:
        new = np.where(near, label, 1 << 60).min(axis=1)
        if (new == label).all():
            break
        label = new
    return {i: (int(n) - 1, int(c)) for (i, _), n, c in zip(ok, near.sum(axis=1), label)}


@pytest.mark.parametrize("block", [40, 5000])
def test_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 6))
    x = centres[rng.integers(0, 40, 900)] + 0.25 * rng.normal(size=(900, 6))
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(900), x)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)] + [(2000, [2 * c for c in rows[5][1]])]
    want = brute(rows, 0.9)
    odd = [(3000, None), (3001, []), (3002, [0.0] * 6), (3003, [float("nan")] * 6), (3004, [1.0, None] * 3),
           (3005, [float("inf")] * 6), (None, rows[0][1])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd],
                                    "vec_id long, embedding array<double>, n_links string")
    got = near_vectors(vectors, block=block).collect()
    assert len(got) == len(rows) + len(odd)
    for r in got:
        n, component = want.get(r["vec_id"], (0, r["vec_id"]))
        assert (r["n_links"], r["component_id"]) == (n, component)
        assert r["kept"] == (r["vec_id"] == component)


def test_rescaled_copies(spark):
    """Copies of one vector that differ in their last bits all link, though many of them are pivots."""
    rng = np.random.default_rng(5)
    one = rng.normal(size=12)
    x = np.concatenate([one * rng.uniform(0.1, 9, (500, 1)), rng.normal(size=(300, 12))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=20).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == brute(rows, 0.9)


def test_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
