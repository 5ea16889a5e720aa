"""Balanced shards by vector bin packing.

Each shard has room for an equal part of the corpus's bytes, tokens and rows.
Groups of documents are placed one by one, heaviest first, each on the shard
where the dot product of the group's needs with the shard's remaining room is
highest.  Equal texts belong to one group.

The number of groups to place is bounded: texts fall into ``CELLS`` groups by
their hash, but those that outweigh a mean group, with all their copies, are
groups of their own.  A text's copies stay on one shard unless that shard would
then exceed the mean by more than ``MOST_OVER``; only then are the copies of its
heaviest text spread.  So the placement is a small table whatever the size of the
corpus, and rows move only to be numbered inside their group, large groups in
parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caixa.session import checkpoint_dir, path_join

#: Groups that texts fall into by their hash.
CELLS = 8192
#: What a kind of load counts in the dot product: equal sizes matter most.
WEIGHTS = {"size": 8, "tokens": 1, "rows": 1}
#: How far a shard may exceed the mean of each load before copies are spread.
MOST_OVER = {"size": 0.05, "tokens": 0.25, "rows": 0.25}


def place(needs: np.ndarray, shards: int, weights=1) -> np.ndarray:
    """The shard of each row of ``needs`` (one column for each kind of load)."""
    total = np.maximum(needs.sum(axis=0), 1)
    share = needs / total
    room = np.full((shards, needs.shape[1]), 1 / shards)
    where = np.zeros(len(needs), np.int64)
    for i in np.lexsort((np.arange(len(needs)), -share.max(axis=1))):
        where[i] = best = int(np.argmax(room @ (share[i] * weights)))
        room[best] -= share[i]
    return where


def place_groups(parts: pd.DataFrame, kinds: list[str], shards: int) -> np.ndarray:
    """The shard of each row of ``parts``; the parts of one ``cell`` stay together if balance allows."""
    share = parts[kinds].to_numpy(float) / np.maximum(parts[kinds].sum().to_numpy(float), 1)
    spread, best, least = set(), None, np.inf
    while True:
        unit = parts.groupby(["cell", parts["part"].where(parts["cell"].isin(spread), 0)]).ngroup().to_numpy()
        where = place(parts.groupby(unit)[kinds].sum().to_numpy(float), shards, [WEIGHTS[k] for k in kinds])[unit]
        loads = np.stack([share[where == s].sum(axis=0) for s in range(shards)]) * shards
        over = ((loads - 1) / [MOST_OVER[k] for k in kinds]).max(axis=1)
        if over.max() >= least:
            return best
        best, least = where, over.max()
        full = parts[(where == over.argmax()) & ~parts["cell"].isin(spread)]
        weights = pd.Series(share.max(axis=1), parts.index)[full.index].groupby(full["cell"]).agg(["sum", "size"])
        weights = weights[weights["size"] > 1]
        if least <= 1 or weights.empty:
            return best
        spread.add(weights["sum"].idxmax())


def shard_documents(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, tokens, shard, slot)`` for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1 and ``tokens`` its words; null
    texts have neither bytes nor words.  Shards hold near equal sums of sizes,
    tokens and rows.  ``slot`` numbers a shard's rows from 0 without gaps.
    Repeated rows and null ids each take a slot.
    """
    checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = (docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
                        F.crc32(body.cast("binary")).alias("text_crc32"),
                        F.regexp_count(body, F.lit(r"[^ \t-\r]+")).cast("long").alias("tokens"),
                        F.xxhash64(body).alias("mark"),
                        F.pmod(F.xxhash64(F.coalesce(F.col(doc_id), F.monotonically_increasing_id()), F.lit(1)),
                               F.lit(3 * CELLS)).cast("int").alias("deal"))
            .checkpoint())
    kinds = ["size", "tokens", "rows"]
    loads = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")]
    total = rows.agg(*loads).first()
    if not total["rows"]:
        return rows.select("doc_id", "size", "text_crc32", "tokens", F.lit(0).alias("shard"),
                           F.lit(0).cast("long").alias("slot"))
    weight = F.greatest(*[F.col(k) / F.lit(float(max(1, total[k]))) for k in kinds])
    # At most CELLS texts can each outweigh a mean group in one kind of load.
    heavy = (rows.groupBy("mark").agg(*loads).select("mark", weight.alias("weight"))
             .where(F.col("weight") * CELLS > 1).orderBy("mark").toPandas())
    heavy["own"] = CELLS + np.arange(len(heavy))
    heavy["parts"] = np.ceil(heavy["weight"] * CELLS)
    own = docs.sparkSession.createDataFrame(heavy[["mark", "own", "parts"]].astype("int64"),
                                            "mark long, own int, parts int")
    groups = (rows.join(F.broadcast(own), "mark", "left")
              .withColumn("cell", F.coalesce("own", F.pmod("mark", F.lit(CELLS)).cast("int")))
              .withColumn("part", F.coalesce(F.col("deal") % F.col("parts"), F.lit(0))))
    loaded = groups.groupBy("cell", "part").agg(*loads).orderBy("cell", "part").toPandas()
    loaded["shard"] = place_groups(loaded, kinds, shards)
    loaded["first"] = loaded.groupby("shard")["rows"].cumsum() - loaded["rows"]
    placed = docs.sparkSession.createDataFrame(
        loaded[["cell", "part", "shard", "first"]].astype("int64"), "cell int, part int, shard int, first long")
    inside = Window.partitionBy("cell", "part").orderBy("doc_id", "text_crc32")
    return (groups.withColumn("n", F.row_number().over(inside) - 1).join(F.broadcast(placed), ["cell", "part"])
            .select("doc_id", "size", "text_crc32", "tokens", "shard", (F.col("first") + F.col("n")).alias("slot")))


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of near equal size."""
    placed = shard_documents(spark.read.parquet(path_join(data_dir, "documents.parquet")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")
