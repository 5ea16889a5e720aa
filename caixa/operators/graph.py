"""Connected components, as alternating star contractions in Spark joins.

Each round replaces the edges by stars that point at smaller ids:

* *large star*: every node hangs its larger neighbours on the smallest node
  it knows;
* *small star*: every node hangs itself and its smaller neighbours on the
  smallest of them.

Paths shrink by a constant factor a round, whatever the order of their ids, so
the number of rounds grows with the logarithm of the longest chain, and the
loop simply runs until nothing is left to contract.  Then every node has one
edge, to the smallest id of its component.

Before each round, tasks contract slices of at most ``SLICE`` edges on their
own with a union-find.  That shrinks large graphs, and once all edges fit one
slice it finishes them.
  Minima are partially aggregated and no
neighbour list is ever gathered, so a node with a third of all edges is safe.
Each round's edges are checkpointed to the shared checkpoint folder: lineage
stays short, and a lost executor costs one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caixa.session import checkpoint_dir

#: Edges that one task contracts at a time; bounds its memory.
SLICE = 500_000


def _roots(us: list, vs: list) -> tuple[list, list]:
    """Every node of the edges but the smallest of each component, with that smallest node."""
    parent: dict = {}

    def find(x):
        root = x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    for u, v in zip(us, vs):
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    return nodes, [find(x) for x in nodes]


def _contract_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def contracted() -> pa.RecordBatch:
        t = pa.Table.from_batches(held)
        us, vs = _roots(t["u"].to_pylist(), t["v"].to_pylist())
        return pa.RecordBatch.from_arrays([pa.array(us, t["u"].type), pa.array(vs, t["v"].type)], ["u", "v"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SLICE:
            yield contracted()
            held = []
    if held:
        yield contracted()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    least = e.groupBy("u").agg(F.min("v").alias("m"))
    hung = (e.join(least, "u").where(F.col("v") != F.col("m"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return hung.unionByName(least.withColumnRenamed("m", "v")).distinct()


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``links`` holds undirected ``(a, b)`` pairs of one orderable type; repeated
    pairs, self links and pairs with a null are allowed and change nothing.
    ``component`` is the smallest node reachable.
    """
    checkpoint_dir(links.sparkSession)
    e = (links.where(F.col(a) != F.col(b))
         .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    left, mark = e.count(), None
    while left:
        slices = -(-left // SLICE)
        e = e.repartition(slices).mapInArrow(_contract_slices, e.schema)
        if slices == 1:
            e = e.checkpoint()
            break
        e = _small_star(_large_star(e.checkpoint())).checkpoint()
        now = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        left, mark = now[0], now
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         attr: str = "attr") -> DataFrame:
    """``(node, component)`` for every distinct node of ``nodes``.

    ``edges`` holds ``(node, attr)`` pairs; entities that share an attribute
    value belong together.  A value links its entities through the smallest of
    them, never pair by pair, so a popular value adds one link per entity.
    ``component`` is the smallest node id reachable through shared values
    (itself if none).
    """
    e = edges.select(F.col(node).alias("n"), F.col(attr).alias("a")).where("n is not null and a is not null")
    hub = e.groupBy("a").agg(F.min("n").alias("h"))
    found = link_components(e.join(hub, "a").select("n", "h"), "n", "h")
    return (nodes.select(F.col(node)).distinct()
            .join(found.withColumnRenamed("node", node), node, "left")
            .select(node, F.coalesce("component", node).alias("component")))
