"""Connected components on chains of every order, against plain union-find."""

import random

import pytest

from caixa.operators import graph
from caixa.operators.graph import link_components


def _expected(links):
    parent = {x: x for link in links for x in link if None not in link}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    linked = {x for a, b in links if None not in (a, b) and a != b for x in (a, b)}
    return {x: find(x) for x in linked}


def _chain(ids):
    return list(zip(ids, ids[1:]))


@pytest.mark.parametrize("links", [
    _chain(list(range(70, 0, -1))),
    _chain([*range(2, 301), 1]),                       # the smallest id sits at the far end
    _chain(random.Random(5).sample(range(1000), 300)),
    [(1, 1), (5, 5), (None, 2), (7, 9), (9, 7), (9, 8)],
    [(0, x) for x in range(1, 50)] + [(99, 98)],
], ids=["descending", "smallest last", "shuffled", "odd rows", "hub"])
def test_components_match_union_find(spark, links):
    rows = link_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["component"] for r in rows} == _expected(links)


@pytest.mark.parametrize("order", ["shuffled", "smallest last"])
def test_rounds_alone_settle_a_chain(spark, order, monkeypatch):
    """With tiny slices, tasks cannot finish the graph on their own."""
    ids = random.Random(6).sample(range(1000), 120) if order == "shuffled" else [*range(2, 121), 1]
    monkeypatch.setattr(graph, "SLICE", 60)
    rows = link_components(spark.createDataFrame(_chain(ids), "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == _expected(_chain(ids))


def test_no_links(spark):
    assert link_components(spark.createDataFrame([], "a long, b long")).count() == 0
