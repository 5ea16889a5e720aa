"""Shards are balanced, complete and numbered without gaps."""

import os
import zlib

import numpy as np

from caixa.llm.sharding import place, shard_documents


def test_place_fills_evenly():
    needs = np.random.default_rng(1).pareto(2, (3000, 3)) + 1
    loads = np.stack([needs[place(needs, 8) == s].sum(axis=0) for s in range(8)])
    assert (loads.max(axis=0) / loads.mean(axis=0) < 1.01).all()


def test_documents(spark):
    # Made-up texts: a third of all rows are copies of one text.
    rng = np.random.default_rng(2)
    rows = [(i, "copy of this text" if i % 3 == 0 else " ".join(["é"] * int(rng.integers(0, 60))) + str(i), "x")
            for i in range(6000)] + [(6000, None, None), (None, "no id", None), (5, "", "x"), (5, "", "x")]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string")).toPandas()
    assert len(got) == len(rows)
    want = sorted(((-1 if i is None else i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode()),
                   len((t or "").encode().split())) for i, t, _ in rows)
    assert want == sorted(zip(got["doc_id"].fillna(-1).astype(int), got["size"], got["text_crc32"], got["tokens"]))
    for column in ("size", "tokens"):
        loads = got.groupby("shard")[column].sum()
        assert len(loads) == 8 and loads.max() < 1.02 * loads.mean()
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    few = spark.createDataFrame(rows[:3], "doc_id long, text string, shard string")
    assert shard_documents(few).count() == 3 and shard_documents(few.limit(0)).count() == 0


def test_copies_stay_together(spark):
    """Texts with a few copies each lie on one shard, in small tables too and beside a text that fills many."""
    # Made-up texts: 700 with three copies, and one with 900.
    rows = [(i, f"text {i % 700} " + "word " * (i % 700 % 7)) for i in range(2100)]
    rows += [(3000 + i, "the same text") for i in range(900)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    shards = got[got["doc_id"] < 3000].groupby(got["doc_id"] % 700)["shard"].nunique()
    assert len(shards) == 700 and (shards == 1).all()
    assert got[got["doc_id"] >= 3000]["shard"].nunique() > 1
    for column in ("size", "tokens"):
        loads = got.groupby("shard")[column].sum()
        assert len(loads) == 8 and loads.max() < 1.02 * loads.mean()


def test_two_large_copies_share_a_shard(spark):
    """Two copies that take a quarter of a shard stay together, since other texts make up for them."""
    rows = [(i, f"word {i}") for i in range(4000)] + [(i, "long " * 120) for i in (5000, 5001)]  # made up for the test
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert got[got["doc_id"] >= 5000]["shard"].nunique() == 1
    assert got.groupby("shard")["size"].sum().max() < 1.05 * got["size"].sum() / 8


def test_given_copies_stay_together(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = shard_documents(spark.read.parquet(os.path.join(folder, "documents.parquet"))).toPandas()
    assert (got.groupby(["size", "text_crc32"])["shard"].nunique() == 1).all()
    assert got.groupby("shard")["size"].sum().max() < 1.05 * got["size"].sum() / 8
