"""Near-duplicate vectors by an exact metric range join.

On the unit sphere a cosine of at least ``c`` is a distance of at most
``r = sqrt(2 - 2c)``.  Pivots divide the sphere into cells, a vector living in
the cell of its nearest pivot.  Two vectors within ``r`` either share a cell, or
one of them lies within ``r`` of the border between their cells; by the triangle
inequality only such border vectors are copied to the other cell, and only to
the one with the smaller number, so each pair meets once.  Then cells join
independently, by matrix products over blocks of bounded size.

Equal vectors are joined once, as one.  Tasks return a count and one link for
each vector instead of pairs, so dense groups cost no more than sparse ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.operators.graph import link_components
from caixa.session import checkpoint_dir, path_join

#: Vectors of a cell, and of a block that a task holds, and the most pivots.
BLOCK = 4096
MOST_PIVOTS = 1024
#: Vectors compared with a block at a time.
STREAMED = 1024
#: Pivots are this far apart at least: rounding would decide on the border of closer ones.
LEAST_GAP = 1e-3


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def _units(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``(id, key, unit)`` of each vector that can link: its direction and a digest of that."""
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for i, x in zip(b["id"].to_pylist(), b["e"].to_pylist()):
                if x and None not in x:
                    v = np.asarray(x, np.float64)
                    top = np.abs(v).max()
                    if np.isfinite(top) and top > 0:
                        v = v / top  # so that squares neither overflow nor vanish
                        unit = (v / np.sqrt(v @ v) + 0.0).tobytes()
                        found.append((i, hashlib.blake2b(unit, digest_size=16).digest(), unit))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k) for x, k in zip(zip(*found), (pa.int64(), pa.binary(), pa.binary()))],
                    ["id", "key", "unit"])

    return (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("e"))
            .where("id is not null").mapInArrow(scaled, "id long, key binary, unit binary"))


def _joined(rows: Iterator[tuple], least: float) -> Iterator[tuple[list, list, list]]:
    """Links of one block: its residents come first, then the guests to compare with them.

    Yields lists of ids, of the number of vectors linked to each and of one id
    that each is connected with.
    """
    def taken(n: int, guests: bool) -> list[tuple]:
        found = []
        while len(found) < n and held and held[0][2] == guests:
            found.append(held.pop())
            if (row := next(rows, None)) is not None:
                held.append(row)
        return found

    held = [next(rows)]
    home = taken(1 << 62, False)
    if not home:
        return
    ids = np.array([r[3] for r in home])
    copies = np.array([r[4] for r in home])
    units = np.frombuffer(b"".join([r[5] for r in home]), np.float64).reshape(len(home), -1)
    links, root = np.zeros(len(home), np.int64), np.arange(len(home))

    def merge(who: np.ndarray, label: np.ndarray) -> None:
        """Residents with labels that one vector is linked to become one group."""
        pairs = np.unique(np.stack([who, label]), axis=1)
        same = np.flatnonzero(pairs[0, 1:] == pairs[0, :-1])
        if len(same):
            up = {}

            def top(x):
                while x in up:
                    x = up[x]
                return x

            for a, b in {(int(a), int(b)) for a, b in zip(pairs[1, same], pairs[1, same + 1])}:
                a, b = top(a), top(b)
                if a != b:
                    up[max(a, b)] = min(a, b)
            table = np.arange(len(home))
            table[list(up)] = [top(x) for x in up]
            root[:] = table[root]

    for at in range(0, len(home), STREAMED):
        near = units[at:at + STREAMED] @ units.T >= least
        near[np.arange(len(near)), at + np.arange(len(near))] = True
        links[at:at + STREAMED] += near @ copies - copies[at:at + STREAMED]
        who, whom = np.nonzero(near)
        merge(who, root[whom])
    while guests := taken(STREAMED, True):
        other = np.frombuffer(b"".join([r[5] for r in guests]), np.float64).reshape(len(guests), -1)
        near = other @ units.T >= least
        many = np.array([r[4] for r in guests])
        links += many @ near
        who, whom = np.nonzero(near)
        if len(who):
            merge(who, root[whom])
            linked, first = np.unique(who, return_index=True)
            yield [guests[i][3] for i in linked], (near[linked] @ copies).tolist(), ids[whom[first]].tolist()
    linked = np.flatnonzero(links)
    yield ids[linked].tolist(), links[linked].tolist(), ids[root[linked]].tolist()


def _apart(pivots: np.ndarray) -> np.ndarray:
    """``pivots`` without those that lie within ``LEAST_GAP`` of one before them."""
    kept = []
    for i, p in enumerate(pivots):
        if not kept or np.linalg.norm(pivots[kept] - p, axis=1).min() >= LEAST_GAP:
            kept.append(i)
    return pivots[kept]


def near_vectors(vectors: DataFrame, least: float = 0.9, vec_id: str = "vec_id",
                 embedding: str = "embedding", block: int = BLOCK) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    Two vectors link if their cosine is at least ``least`` (above 0).  Vectors
    that are null, empty, zero or hold a null or non-finite component, and rows
    without an id, link with nothing.  Vectors must have one length.  Repeated
    rows count as vectors of their own.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    units = _units(vectors, vec_id, embedding).checkpoint()
    distinct = (units.groupBy("key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                         F.first("unit").alias("unit")).checkpoint())
    cells = min(MOST_PIVOTS, -(-distinct.count() // block))
    pivots = np.array([np.frombuffer(r["unit"], np.float64) for r in
                       distinct.orderBy("key").limit(max(1, cells)).collect()])
    pivots = _apart(pivots)
    cells = len(pivots)
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-9

    def distances(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        squares = np.maximum(0, 2 - 2 * _matrix(batch["unit"]) @ pivots.T)
        return squares, squares.argmin(axis=1)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(max(1, cells), np.int64)
        for b in batches:
            if b.num_rows:
                total += np.bincount(distances(b)[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

    sizes = np.ones(max(1, cells), np.int64)
    for r in distinct.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        sizes[r["cell"]] = max(1, -(-r["n"] // block))
    gap = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T)) if cells else None

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, STREAMED):
                b = whole.slice(at, STREAMED)
                squares, home = distances(b)
                own = np.frombuffer(b"".join([k[:8] for k in b["key"].to_pylist()]), np.uint64)
                own = (own % sizes[home].astype(np.uint64)).astype(np.int64)
                with np.errstate(divide="ignore", invalid="ignore"):
                    border = (squares - squares[np.arange(len(home)), home][:, None]) / (2 * gap[home])
                visits = (border <= reach) & (np.arange(len(sizes)) < home[:, None])
                row, cell, part, guest = [np.arange(len(home))], [home], [own], [np.zeros(len(home), bool)]
                for k in range(int(sizes.max())):
                    for who, to in (np.nonzero(visits & (k < sizes)), (i := np.flatnonzero(k < own), home[i])):
                        row.append(who)
                        cell.append(to)
                        part.append(np.full(len(who), k))
                        guest.append(np.ones(len(who), bool))
                row = pa.array(np.concatenate(row))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.concatenate(x)) for x in (cell, part, guest)),
                     *(b[c].take(row) for c in ("id", "copies", "unit"))],
                    ["cell", "part", "guest", "id", "copies", "unit"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b[c].to_pylist() for c in
                                                  ("cell", "part", "guest", "id", "copies", "unit"))))
        for _, group in groupby(rows, key=lambda r: r[:2]):
            for found in _joined(group, least):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["id", "n", "to"])

    links = (distinct.mapInArrow(dealt, "cell long, part long, guest boolean, id long, copies long, unit binary")
             .repartition("cell", "part").sortWithinPartitions("cell", "part", "guest")
             .mapInArrow(linked, "id long, n long, to long").checkpoint())
    component = link_components(links, "id", "to").withColumnRenamed("node", "first")
    others = links.groupBy(F.col("id").alias("first")).agg(F.sum("n").alias("n"))
    known = (units.select("id", "key").join(distinct.select("key", F.col("id").alias("first"), "copies"), "key")
             .join(others, "first", "left").join(component, "first", "left")
             .groupBy("id").agg((F.first("copies") - 1 + F.coalesce(F.first("n"), F.lit(0))).alias("n_links"),
                                F.min(F.coalesce("component", "first")).alias("component_id")))
    own = F.col(vec_id).cast("long")
    return (vectors.select(own.alias("vec_id")).join(known.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(path_join(data_dir, "embeddings.parquet")))
